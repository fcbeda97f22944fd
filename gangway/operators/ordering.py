"""Row numbers, running totals and top-N selection within groups of any size.

A window partitioned by a group sorts that whole group in one task. This module range-partitions
the rows into roughly equal parts instead, so a large group spans many tasks. Each task processes
its own slice (one group's rows in one range), and a table with one row per slice supplies the
offset from the preceding slices.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gangway.functions.constants import nested_literal
from gangway.operators.joins import broadcast_if_small
from gangway.operators.partitioning import get_shuffle_partitions
from gangway.sources.scratch import checkpoint_reliably

Order = Sequence[Column | str]

_BUCKETS_PER_GROUP = 256
_SAMPLE_PER_RANGE = 100
_COPIES_PER_RUN = 100_000


def with_row_numbers(df: DataFrame, group: Sequence[str], order_by: Order) -> DataFrame:
    """Add a consecutive, 1-based ``row_number`` within each group, and ``group_size``.

    The rows are shuffled once: within a sorted slice, positions are already consecutive.
    """
    sorted_df = df.repartitionByRange(*group, *order_by).sortWithinPartitions(
        *group, *order_by
    )
    position_cols = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    # Spark resamples range bounds for every query, so checkpoint to keep rows and offsets in sync.
    sliced_df = checkpoint_reliably(sorted_df.withColumns(position_cols))
    preceding_window, group_window = _slice_windows(F.asc)
    offsets_df = (
        sliced_df.groupBy(_slice_key(group).alias("_slice"))
        .agg(F.count("*").alias("size"), F.min("_position").alias("first"))
        .select(
            "_slice",
            (F.zeroifnull(F.sum("size").over(preceding_window)) - F.col("first")).alias(
                "_shift"
            ),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    row_number = F.col("_position") + F.col("_shift") + 1
    return _join_slices(sliced_df, offsets_df, group).select(
        *df.columns, row_number.alias("row_number"), "group_size"
    )


def with_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add ``running_x`` (including the current row) and ``total_x`` for each value column ``x``.

    ``order_by`` must have no ties within a group; aggregate tied rows first. Range bounds are
    precomputed, so slices are aggregated map-side and the rows are shuffled only once.
    """
    n_ranges = get_shuffle_partitions(df.sparkSession)
    sliced_df = _with_fixed_ranges(
        checkpoint_reliably(df), [*group, *order_by], n_ranges
    )
    direction = F.desc if descending else F.asc
    preceding_window, group_window = _slice_windows(direction)
    offsets_df = (
        sliced_df.groupBy(_slice_key(group).alias("_slice"))
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            "_slice",
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in value_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in value_cols
            ],
        )
    )
    # Give each range its own partition; hash partitioning would send several to the same task.
    partitioned_df = sliced_df.repartitionById(n_ranges, "_range")
    slice_window = Window.partitionBy("_range", *group).orderBy(
        *map(direction, order_by)
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    subtotals_df = partitioned_df.withColumns(
        {f"_within_{name}": F.sum(name).over(running_window) for name in value_cols}
    )
    running_cols = [
        (F.zeroifnull(f"_before_{name}") + F.col(f"_within_{name}")).alias(
            f"running_{name}"
        )
        for name in value_cols
    ]
    total_cols = [f"total_{name}" for name in value_cols]
    return _join_slices(subtotals_df, offsets_df, group).select(
        *df.columns, *running_cols, *total_cols
    )


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    ``order_by`` must have no ties. Rows are first ranked within a fixed number of hash buckets per
    group, so the final ranking sees a bounded number of rows however many tasks the input has.
    """
    bucket = F.pmod(F.hash(*df.columns), F.lit(_BUCKETS_PER_GROUP))
    for partition_cols in ([*group, bucket], group):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        df = df.withColumn("place", rank).filter(F.col("place") <= n)
    return df


def latest_per_key(
    df: DataFrame, key: Sequence[str], recency: Sequence[str], kept: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row for each key by the ``recency`` columns, treating nulls as oldest.

    Each ``kept`` column must be non-null in at most one row per key; that value is preserved
    whichever row is latest. This is an aggregation, so hot keys are reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*key, *kept)]
    latest = F.max_by(F.struct(*value_cols), F.struct(*recency)).alias("_latest")
    return (
        df.groupBy(*key)
        .agg(latest, *[F.max(name).alias(name) for name in kept])
        .select(*key, *kept, "_latest.*")
        .select(*df.columns)
    )


def with_occurrence(df: DataFrame) -> DataFrame:
    """Add a 0-based ``occurrence`` index that distinguishes exact duplicate rows.

    Duplicates are counted and then exploded back into rows. Large counts are split across tasks.
    """
    chunks_df = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_first", F.expr(f"explode(sequence(0L, _copies - 1, {_COPIES_PER_RUN}))")
        )
    )
    balanced_df = chunks_df.filter("_first = 0").union(
        chunks_df.filter("_first > 0").repartition(*chunks_df.columns)
    )
    indices = F.expr(
        f"explode(sequence(_first, least(_first + {_COPIES_PER_RUN}, _copies) - 1))"
    )
    return balanced_df.select(*df.columns, indices.alias("occurrence"))


def _with_fixed_ranges(
    df: DataFrame, columns: Sequence[str], n_ranges: int
) -> DataFrame:
    """Add a ``_range`` ID that splits the distinct ``columns`` values into ordered ranges.

    Ranges are roughly equal in size. Their bounds are sampled once and embedded as an array
    literal, which is binary-searched for each row.
    """
    key = F.struct(*columns)
    keys_df = df.select(F.struct(*columns).alias("key"))
    sample_modulus = max(df.count() // (_SAMPLE_PER_RANGE * n_ranges), 1)
    quantiles = F.expr(
        f"""filter(keys, (key, i) ->
        i > 0 AND bigint(i) * {n_ranges} div size(keys) > (i - 1L) * {n_ranges} div size(keys))"""
    )
    (bounds_json,) = (
        keys_df.filter(F.xxhash64("key") % sample_modulus == 0)
        .agg(F.sort_array(F.collect_list("key")).alias("keys"))
        .select(F.to_json(quantiles))
        .first()
    )
    bounds = F.sort_array(
        nested_literal(json.loads(bounds_json), f"array<{keys_df.dtypes[0][1]}>")
    )
    strides = nested_literal(
        [1 << bit for bit in reversed(range(n_ranges.bit_length()))], "array<int>"
    )

    # Use a single aggregate(), as the optimizer would inline chained steps into a huge expression.
    def advance_search(index: Column, stride: Column) -> Column:
        return F.when(
            key >= F.get(bounds, index + stride - 1), index + stride
        ).otherwise(index)

    return df.withColumn("_range", F.aggregate(strides, F.lit(0), advance_search))


def _slice_key(group: Sequence[str]) -> Column:
    """Build a slice's (group, range) join key. Using a struct makes the join null-safe."""
    group_key = F.struct(*group) if group else F.lit(0)
    return F.struct(group_key.alias("group"), F.col("_range").alias("range"))


def _join_slices(
    df: DataFrame, offsets_df: DataFrame, group: Sequence[str]
) -> DataFrame:
    return df.join(broadcast_if_small(offsets_df), _slice_key(group) == F.col("_slice"))


def _slice_windows(direction: Callable[[str], Column]) -> tuple[WindowSpec, WindowSpec]:
    """Return windows over a group's preceding slices and over all its slices.

    Each window covers at most one row per shuffle partition.
    """
    window = Window.partitionBy("_slice.group").orderBy(direction("_slice.range"))
    return (
        window.rowsBetween(Window.unboundedPreceding, -1),
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )
