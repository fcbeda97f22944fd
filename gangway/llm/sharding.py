"""Sharding balanced by byte size, using a fixed set of virtual slots.

Records are hashed to slots by text. Only the small slot-to-shard map is planned, versioned and
updated, so rebalancing moves whole slots, and as few as possible. Identical texts share a slot
unless their combined size would overflow a shard. Such hot keys are hashed by id from then on.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.functions.constants import nested_literal, create_local_df
from gangway.operators.ordering import with_row_numbers
from gangway.sources.outputs import VersionedFolder

_MAP_SCHEMA = "version int, n_shards int, shards array<int>, scattered array<bigint>"
_UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """Slot-to-shard assignments. ``scattered`` lists the hashes of hot texts distributed by id."""

    version: int
    n_shards: int
    shards: list[int]
    scattered: list[int]


def record_size() -> Column:
    """Return the text's UTF-8 byte length (0 for null), plus one."""
    return F.zeroifnull(F.octet_length("text")).cast("bigint") + 1


def load_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Load a slot map version (default: latest), or return None if ``folder`` has no versions."""
    paths = VersionedFolder(spark, folder).versions()
    if not paths:
        return None
    return SlotMap(
        *spark.read.schema(_MAP_SCHEMA).parquet(paths[version or max(paths)]).first()
    )


def plan_shards(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    n_slots: int = 8192,
    tolerance: float = 0.01,
) -> SlotMap:
    """Balance the slot map for ``docs``, commit it as a new version in ``folder`` and return it.

    An existing map determines the slot count, and is changed only until no move would reduce an
    imbalance above ``tolerance`` times the mean shard size. Duplicate rows are counted separately.
    For an empty table, slots are assigned round-robin.
    """
    spark = docs.sparkSession
    previous_map = load_slot_map(spark, folder) or SlotMap(
        0, 0, [_UNASSIGNED] * n_slots, []
    )
    n_slots = len(previous_map.shards)
    hot_hashes = previous_map.scattered
    if not 1 <= n_shards <= n_slots:
        raise ValueError(f"there must be 1 to {n_slots} shards, not {n_shards}")

    slot_sizes = _compute_slot_sizes(docs, n_slots, hot_hashes)
    if new_hot_hashes := _find_hot_text_hashes(
        docs, slot_sizes, hot_hashes, slot_sizes.sum() / n_shards
    ):
        hot_hashes = sorted({*hot_hashes, *new_hot_hashes})
        slot_sizes = _compute_slot_sizes(docs, n_slots, hot_hashes)

    shards = rebalance(previous_map.shards, slot_sizes, n_shards, tolerance)
    slot_map = SlotMap(previous_map.version + 1, n_shards, shards, hot_hashes)
    with VersionedFolder(spark, folder).commit(slot_map.version) as path:
        create_local_df(spark, [astuple(slot_map)], _MAP_SCHEMA).write.parquet(path)
    return slot_map


def rebalance(
    previous_shards: Sequence[int],
    slot_sizes: np.ndarray,
    n_shards: int,
    tolerance: float,
) -> list[int]:
    """Return each slot's shard after placing unassigned slots and moving others only as needed."""
    shards = np.array(previous_shards)
    unassigned = (shards == _UNASSIGNED) | (shards >= n_shards)
    loads = np.bincount(shards[~unassigned], slot_sizes[~unassigned], n_shards).astype(
        float
    )
    for slot in sorted(np.flatnonzero(unassigned), key=lambda slot: -slot_sizes[slot]):
        shards[slot] = loads.argmin() if slot_sizes[slot] else slot % n_shards
        loads[shards[slot]] += slot_sizes[slot]

    while True:
        # Moving a slot to the least-loaded shard lowers the sum of squared loads by twice its gain.
        gaps = loads[shards] - loads.min()
        gains = np.where(
            gaps > tolerance * loads.mean(), slot_sizes * (gaps - slot_sizes), 0
        )
        slot, target_shard = gains.argmax(), loads.argmin()
        if gains[slot] <= 0:
            return shards.tolist()
        loads[shards[slot]] -= slot_sizes[slot]
        loads[target_shard] += slot_sizes[slot]
        shards[slot] = target_shard


def with_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` without a shuffle. Null text is treated as empty."""
    slot = _virtual_slot(len(slot_map.shards), slot_map.scattered)
    shard = F.get(nested_literal(slot_map.shards, "array<int>"), "virtual_slot")
    return docs.withColumn("virtual_slot", slot).withColumn("shard", shard)


def build_shard_index(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``virtual_slot`` and ``position``.

    Positions are zero-based within each shard, ordered by slot, id (nulls first) and checksum.
    Duplicate rows each get their own position. No shard is sorted in a single task.
    """
    records_df = with_shards(docs, slot_map).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        "shard",
        "virtual_slot",
    )
    numbered_df = with_row_numbers(
        records_df, ["shard"], ["virtual_slot", "doc_id", "text_crc32"]
    )
    return numbered_df.select(
        *records_df.columns, (F.col("row_number") - 1).alias("position")
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the rows as Parquet, partitioned by shard. ``path`` must not already exist."""
    sort_cols = ["shard", "virtual_slot", "doc_id"]
    sorted_df = (
        with_shards(docs, slot_map)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _virtual_slot(n_slots: int, hot_hashes: Sequence[int]) -> Column:
    slot_hash = F.when(_text_hash().isin(hot_hashes), F.xxhash64("doc_id")).otherwise(
        _text_hash()
    )
    return F.pmod(slot_hash, F.lit(n_slots)).cast("int")


def _compute_slot_sizes(
    docs: DataFrame, n_slots: int, hot_hashes: Sequence[int]
) -> np.ndarray:
    totals = (
        docs.groupBy(_virtual_slot(n_slots, hot_hashes))
        .agg(F.sum(record_size()))
        .toArrow()
    )
    slots, sizes = (column.to_numpy() for column in totals.columns)
    return np.bincount(slots, sizes, n_slots)


def _find_hot_text_hashes(
    docs: DataFrame,
    slot_sizes: np.ndarray,
    hot_hashes: Sequence[int],
    target_shard_size: float,
) -> list[int]:
    """Return the hashes of texts whose duplicates together exceed ``target_shard_size``.

    There are always fewer such texts than shards, so the result is safe to collect.
    """
    oversized_slots = np.flatnonzero(slot_sizes > target_shard_size).tolist()
    if not oversized_slots:
        return []
    text_sizes_df = (
        docs.filter(_virtual_slot(len(slot_sizes), hot_hashes).isin(oversized_slots))
        .groupBy(_text_hash().alias("hash"))
        .agg(F.sum(record_size()).alias("size"))
    )
    return [
        row.hash
        for row in text_sizes_df.filter(
            F.col("size") > float(target_shard_size)
        ).collect()
    ]
