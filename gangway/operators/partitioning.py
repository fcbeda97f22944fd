"""Partitioning and caching helpers for multi-pass workloads."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 2_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def generate_key_sequence(spark: SparkSession, n_rows: int, key_col: str) -> DataFrame:
    """Generate the keys 1 to ``n_rows``, scaling the partition count with the row count."""
    if n_rows < 0:
        raise ValueError(f"the row count must not be negative: {n_rows}")
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    n_partitions = max(parallelism, n_rows // _MAX_ROWS_PER_TASK + 1)
    return spark.range(1, n_rows + 1, numPartitions=n_partitions).toDF(key_col)


def repartition_small_scan(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan with too few splits across all cores before expensive per-row work.

    A table with enough partitions to utilize the cluster is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *partition_cols)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk for the duration of a ``with`` block.

    Lineage is preserved, so partitions on a lost executor are recomputed. A DataFrame that was
    already cached stays cached on exit.
    """
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
