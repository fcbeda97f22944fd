"""Join helpers for skewed keys."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.functions.constants import map_literal
from gangway.operators.partitioning import get_shuffle_partitions

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20

# Caps both the number of hot keys and the replication factor of their lookup rows.
_MAX_SALTS = 2_000


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` to Arrow, or return None if it exceeds ``max_rows`` or the broadcast size.

    Row sizes are computed on the executors. A row that exceeds its share of the byte limit
    initially returns only its size, so the driver never collects more than that limit.
    """
    size = F.octet_length(F.struct("*").cast("string"))
    size_limit = MAX_BROADCAST_BYTES / (max_rows + 1)
    masked_cols = [
        f"if(_size <= {size_limit}, `{name}`, NULL) AS `{name}`" for name in df.columns
    ]
    sized_df = df.withColumn("_size", size).selectExpr(*masked_cols, "_size")
    head = sized_df.limit(max_rows + 1).toArrow()
    sizes = head["_size"].to_numpy()
    if len(sizes) > max_rows or sizes.sum() > MAX_BROADCAST_BYTES:
        return None
    return (
        head.drop_columns("_size")
        if sizes.max(initial=0) <= size_limit
        else df.toArrow()
    )


def localize_if_small(df: DataFrame) -> DataFrame | None:
    """Return a local copy of ``df`` if it is within the broadcast limits, otherwise None."""
    arrow_table = collect_if_small(df, MAX_BROADCAST_ROWS)
    return (
        None
        if arrow_table is None
        else df.sparkSession.createDataFrame(arrow_table, df.schema)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if it is small enough, otherwise return it unchanged for a shuffle join."""
    local_df = localize_if_small(df)
    return df if local_df is None else F.broadcast(local_df)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting hot keys to balance ``df`` across tasks.

    One pass over the join key finds the values that would skew a shuffle partition. Rows with
    those keys or a null key are salted by a hash of ``salt_cols``, and only their lookup rows are
    replicated for every salt. AQE skew handling is not a substitute, because it does not split a
    join that has an aggregation directly beneath it.
    """
    n_salts = _salt_count(df)
    is_hot = F.isnull(key) | F.col(key).isin(_find_frequent_keys(df, key))

    row_salt = F.when(is_hot, F.pmod(F.hash(*salt_cols), F.lit(n_salts))).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    return (
        df.withColumn("_salt", row_salt)
        .join(lookup_df.withColumn("_salt", lookup_salts), [key, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table with a broadcast join if it is small, otherwise with a salted join."""
    local_df = localize_if_small(lookup_df)
    if local_df is None:
        return salted_join(df, lookup_df, key, salt_cols, how)
    return df.join(F.broadcast(local_df), key, how)


def left_join_large_table(
    report_df: DataFrame, table: DataFrame, key: str
) -> DataFrame:
    """Left-join a report to a large table, without shuffling the table if the report is small.

    The preserved side of an outer join cannot be broadcast, so a semi-join prefilters the table.
    """
    local_df = localize_if_small(report_df)
    if local_df is None:
        return report_df.join(table, key, "left")
    return local_df.join(
        table.join(F.broadcast(local_df), key, "left_semi"), key, "left"
    )


def plan_hot_key_shards(df: DataFrame, key: str) -> dict[int, int]:
    """Return the shard count for each integer key that would skew a shuffle partition.

    A single-pass frequent-items sketch finds a bounded set of candidates; only those are counted.
    """
    candidate_key = F.when(F.col(key).isin(_find_frequent_keys(df, key)), F.col(key))
    counts = dict(df.groupBy(candidate_key).count().collect())
    shard_size = sum(counts.values()) / _salt_count(df)
    counts.pop(None, None)
    return {
        value: math.ceil(n / shard_size)
        for value, n in counts.items()
        if n > shard_size
    }


def grid_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join distinct rows on an integer key that may be skewed on either or both sides.

    A hot key's rows are split into shards that form a grid. Each side is replicated along the
    other's axis, so every pair of rows matches in exactly one cell.
    """

    def get_shard_count(df: DataFrame) -> Column:
        shard_counts = map_literal(plan_hot_key_shards(df, key), "bigint", "int")
        return F.coalesce(
            F.try_element_at(shard_counts, F.col(key).cast("bigint")), F.lit(1)
        )

    def assign_cells(
        df: DataFrame, n_shards: Column, n_replicas: Column
    ) -> tuple[Column, Column]:
        return F.pmod(F.hash(*df.columns), n_shards), F.explode(
            F.sequence(F.lit(0), n_replicas - 1)
        )

    height = get_shard_count(left)
    width = get_shard_count(right)
    left = left.withColumns(dict(zip(["_y", "_x"], assign_cells(left, height, width))))
    right = right.withColumns(
        dict(zip(["_x", "_y"], assign_cells(right, width, height)))
    )
    return left.join(right, [key, "_x", "_y"]).drop("_x", "_y")


def _find_frequent_keys(df: DataFrame, key: str) -> list:
    """Return non-null keys with a frequency above 1 / salt count. May include false positives."""
    return df.filter(F.isnotnull(key)).freqItems([key], 1 / _salt_count(df)).first()[0]


def _salt_count(df: DataFrame) -> int:
    return min(2 * get_shuffle_partitions(df.sparkSession), _MAX_SALTS)
