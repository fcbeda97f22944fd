"""DataFrame helpers shared by the corpus operators."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LEVELS_PER_DOUBLING = 8


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition by ``doc_id`` only if there are fewer partitions than the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, "doc_id")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def collect_most_frequent(df: DataFrame, frequency_col: str, limit: int) -> pa.Table:
    """Collect all rows above a frequency threshold chosen to return at most ``limit`` rows.

    Values in ``frequency_col`` must be positive. The threshold comes from a histogram, which avoids
    both a sort and collecting a top-k list from each task.
    """
    bucket_expr = F.floor(F.log2(frequency_col) * _LEVELS_PER_DOUBLING)
    remaining, buckets = limit, []
    for bucket, n_rows in sorted(
        df.groupBy(bucket_expr).count().collect(), reverse=True
    ):
        remaining -= n_rows
        if remaining < 0:
            break
        buckets.append(bucket)
    return df.filter(bucket_expr >= buckets[-1] if buckets else F.lit(False)).toArrow()
