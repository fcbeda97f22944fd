"""Exact deduplication that handles heavy hitters separately to avoid skew.

Misra-Gries summaries identify every digest that could be frequent. An exact aggregation verifies
these candidates and selects the document to keep for each. That small table is broadcast, so
duplicates of frequent texts are resolved without a shuffle. The remaining rows are shuffled by
digest, and none of their groups holds more than 1/``counters`` of all rows.

Texts are duplicates if they are identical, with null treated as an empty string. The largest
``doc_id`` is kept; a null id is kept only if there is no other. Empty input returns no rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gangway.llm.tables import unique_column_name
from gangway.sources.scratch import materialize

DEFAULT_COUNTERS = 8192


def find_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    ``keep_id`` is the id retained for the row's group. Repeated rows are counted separately, and
    every copy of the retained row is marked as kept.
    """
    digests = _compute_digests(docs)
    joined = digests.join(
        F.broadcast(_aggregate_frequent_digests(digests, counters)), "digest", "left"
    )
    window = Window.partitionBy("digest")
    infrequent_rows = joined.filter(F.isnull("group_size")).withColumns(
        {
            "keep_id": F.max("doc_id").over(window),
            "group_size": F.count("*").over(window),
        }
    )
    return (
        joined.filter(F.isnotnull("group_size"))
        .unionByName(infrequent_rows)
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.equal_null("doc_id", "keep_id").alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return exactly one unmodified row per distinct text, even if the retained row is repeated."""
    digest_col, keep_col, rank_col = (
        unique_column_name(docs, prefix) for prefix in ("digest", "winner", "place")
    )
    heavy_hitters = _aggregate_frequent_digests(
        _compute_digests(docs), counters
    ).select(F.col("digest").alias(digest_col), F.struct("keep_id").alias(keep_col))
    window = Window.partitionBy(digest_col).orderBy(F.desc_nulls_last("doc_id"))
    return (
        docs.withColumn(digest_col, _digest())
        .join(F.broadcast(heavy_hitters), digest_col, "left")
        .filter(F.isnull(keep_col) | F.equal_null("doc_id", F.col(keep_col)["keep_id"]))
        .withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(digest_col, keep_col, rank_col)
    )


def find_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return up to ``counters`` digests, including all that occur in over 1/(counters + 1) of rows.

    Each task maintains a Misra-Gries summary. Summing the summaries and keeping the largest
    counters gives a global summary with the same guarantee (Agarwal et al., 2012).
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys = pa.array([], pa.binary())
        counts = np.zeros(0, np.int64)
        for batch in batches:
            encoded = pc.dictionary_encode(
                pa.concat_arrays([keys, batch["digest"].cast(pa.binary())])
            )
            weights = np.concatenate([counts, np.ones(len(batch))])
            counts = np.bincount(encoded.indices.to_numpy(), weights).astype(np.int64)
            if len(counts) > counters:
                counts -= np.partition(counts, -counters - 1)[-counters - 1]
            keys = encoded.dictionary.filter(counts > 0)
            counts = counts[counts > 0]
        yield pa.record_batch({"digest": keys, "n": counts})

    summaries = digests.select("digest").mapInArrow(
        summarize_partition, "digest binary, n bigint"
    )
    merged = summaries.groupBy("digest").agg(F.sum("n").alias("n"))
    return merged.orderBy(F.desc("n"), "digest").limit(counters).select("digest")


def _digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _compute_digests(docs: DataFrame) -> DataFrame:
    return materialize(docs.select("doc_id", _digest().alias("digest")), "digests")


def _aggregate_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``digest``, ``keep_id`` and ``group_size`` for up to ``counters`` frequent texts."""
    heavy_hitters = (
        digests.join(
            F.broadcast(find_frequent_digests(digests, counters)), "digest", "left_semi"
        )
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(digests.count() / (counters + 1), 1))
    )
    return materialize(heavy_hitters, "winners")
