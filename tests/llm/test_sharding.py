"""Shards are balanced and contiguously numbered, and rebalancing limits data movement."""

import zlib
from collections import Counter

import numpy as np
import pytest

from gangway.llm import sharding
from gangway.llm.jobs import assign_shards
from gangway.sources.tables import read_table


def test_shards_are_balanced_and_colocate_duplicate_texts(spark, sample):
    docs = read_table(spark, sample, "documents")
    result = assign_shards(spark, sample).join(docs, "doc_id").toPandas()
    shard_sizes = result.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(16))
    assert shard_sizes.max() < 1.01 * shard_sizes.min()
    assert result.groupby("text").shard.nunique().max() == 1


def test_edge_case_rows_get_unique_contiguous_slots(spark, corpus_dir, rows):
    result = assign_shards(spark, corpus_dir).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded]
    assert Counter(row[:3] for row in result) == Counter(expected)
    for shard, n_rows in Counter(row.shard for row in result).items():
        assert sorted(row.slot for row in result if row.shard == shard) == list(
            range(n_rows)
        )


def test_hot_keys_are_spread_and_slots_move_only_to_new_shard(spark, tmp_path):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'a copy', concat('n', id)) AS text"
    )
    old_map, new_map = (
        sharding.plan_shards(docs, f"{tmp_path}/map", n) for n in (8, 9)
    )
    assert (old_map.version, new_map.version, len(new_map.scattered)) == (1, 2, 1)
    assert sharding.load_slot_map(spark, f"{tmp_path}/map", version=1) == old_map
    assert {new for old, new in zip(old_map.shards, new_map.shards) if old != new} == {
        8
    }

    sharding.write_shards(docs, new_map, f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards").toPandas()
    shard_sizes = (written.text.str.len() + 1).groupby(written.shard).sum()
    assert sorted(written.doc_id) == list(range(30_000))
    assert len(shard_sizes) == 9 and shard_sizes.max() < 1.02 * shard_sizes.min()


def test_rebalance_preserves_balanced_map_and_drains_removed_shards():
    sizes = np.array([5, 5, 5, 5, 0, 10])
    assert sharding.rebalance([0, 0, 1, 1, 2, 2], sizes, 3, 0.01) == [0, 0, 1, 1, 2, 2]
    assert sharding.rebalance([0, 0, 1, 1, 2, 2], sizes, 2, 0.01) == [1, 0, 1, 1, 0, 0]


def test_rejects_more_shards_than_slots(docs, tmp_path):
    with pytest.raises(ValueError, match="1 to 4"):
        sharding.plan_shards(docs, str(tmp_path), n_shards=5, n_slots=4)
