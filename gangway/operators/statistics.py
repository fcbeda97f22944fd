"""Exact descriptive statistics and statistical tests that never collect a group into one task."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.functions.constants import create_local_df
from gangway.operators.joins import broadcast_if_small
from gangway.operators.ordering import with_running_totals
from gangway.operators.partitioning import cached
from gangway.sources.scratch import checkpoint_reliably


def unpivot_features(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str], data_type: str
) -> DataFrame:
    """Cast ``features`` to a common type and unpivot to ``(*id_cols, feature, value)`` rows."""
    cast_df = df.select(*id_cols, *[F.col(name).cast(data_type) for name in features])
    return cast_df.unpivot(list(id_cols), list(features), "feature", "value")


def compute_summary_stats(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact median of ``value`` per group.

    The built-in exact median keeps all of a group's distinct values in one task's memory. This
    counts each distinct value instead and locates the median from the cumulative counts.
    """
    counts = df.groupBy(*group_cols, "value").agg(F.count("*").alias("n"))
    value = F.col("value")
    n = F.col("n")
    total = F.col("total_n")
    weighted = counts.withColumn("mass", value * n)
    cumulative = with_running_totals(weighted, group_cols, ["value"], ["n", "mass"])

    # Use the value itself as the mean of a constant group, so its stddev is exactly zero.
    mean = F.when(n == total, value).otherwise(F.col("total_mass") / total)
    lower_median = F.min(F.when(2 * F.col("running_n") >= total, value))
    upper_median = F.min(F.when(2 * F.col("running_n") > total, value))
    return cumulative.groupBy(*group_cols).agg(
        F.sum(n).alias("n_rows"),
        F.max(mean).alias("mean_value"),
        F.sqrt(F.try_divide(F.sum(n * (value - mean) ** 2), F.sum(n) - 1)).alias(
            "sd_value"
        ),
        F.min(value).alias("min_value"),
        ((lower_median + upper_median) / 2).alias("median_value"),
        F.max(value).alias("max_value"),
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations of finite ``columns``; null if either is constant.

    A single pass of sums covers all pairs, which is several times faster than a ``corr`` per
    pair. Values are shifted by the first row to avoid catastrophic cancellation and to make the
    sums of a constant column exactly zero.
    """
    names = sorted(columns)
    numeric_df = df.select(*[F.col(name).cast("double") for name in names])
    offsets = numeric_df.first() or [0.0] * len(names)
    pairs = list(combinations_with_replacement(names, 2))
    n_rows, *totals = (
        numeric_df.withColumns(
            {name: F.col(name) - offset for name, offset in zip(names, offsets)}
        )
        .selectExpr(
            "count(*)",
            *[f"sum(`{name}`)" for name in names],
            *[f"sum(`{a}` * `{b}`)" for a, b in pairs],
        )
        .first()
    )
    sums = dict(zip([*names, *pairs], totals))

    def comoment(a: str, b: str) -> float:
        return sums[a, b] - sums[a] * sums[b] / n_rows if n_rows else 0.0

    def correlation(a: str, b: str) -> float | None:
        denominator_sq = comoment(a, a) * comoment(b, b)
        return (
            comoment(a, b) / math.sqrt(denominator_sq) if denominator_sq > 0 else None
        )

    return create_local_df(
        df.sparkSession,
        [(a, b, n_rows, correlation(a, b)) for a, b in pairs if a != b],
        "feature_a string, feature_b string, n_rows bigint, correlation double",
    )


def run_chi_square_tests(
    df: DataFrame, group_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Run Pearson's chi-square independence test of ``value`` and a binary label, per group."""
    # Checkpoint the counts so that the two sides of the join do not each scan the input.
    counts = checkpoint_reliably(
        df.groupBy(*group_cols, "value").agg(
            F.count("*").alias("n"), F.sum(label_col).alias("ones")
        )
    )
    rates = counts.groupBy(*group_cols).agg((F.sum("ones") / F.sum("n")).alias("rate"))

    # With a binary label, a value's two contingency cells deviate equally and sum to this term.
    n, rate = F.col("n"), F.col("rate")
    term = F.try_divide((F.col("ones") - n * rate) ** 2, n * rate * (1 - rate))
    return (
        counts.join(broadcast_if_small(rates), list(group_cols))
        .groupBy(*group_cols)
        .agg(
            F.sum(n).alias("n_rows"),
            F.when(F.count(term) > 1, F.sum(term)).otherwise(0.0).alias("chi_square"),
            F.greatest(F.count(term) - 1, F.lit(0)).cast("int").alias("dof"),
        )
    )


def compute_ks_statistics(
    samples: DataFrame, baseline: DataFrame, sample_col: str
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from the baseline, per sample and feature.

    Both inputs have ``feature`` and ``value`` columns. The empirical CDFs differ most at or just
    below a sample value, so the baseline is ranked once and looked up at those values only,
    rather than replicated per sample. The distance is null if the baseline has no values.
    """
    keys = ["feature", "value"]
    with cached(
        samples.groupBy(sample_col, *keys).agg(F.count("*").alias("own"))
    ) as counts:
        weighted = baseline.select(*keys, F.lit(1).alias("base")).unionByName(
            counts.select(*keys, F.lit(0).alias("base"))
        )
        baseline_counts = weighted.groupBy(*keys).agg(F.sum("base").alias("base"))
        sample_totals = with_running_totals(
            counts, [sample_col, "feature"], ["value"], ["own"]
        )
        baseline_totals = with_running_totals(
            baseline_counts, ["feature"], ["value"], ["base"]
        )

    def cdf_diff(n_sample: Column, n_baseline: Column) -> Column:
        return F.abs(
            n_sample / F.col("total_own") - F.try_divide(n_baseline, "total_base")
        )

    diff_at = cdf_diff(F.col("running_own"), F.col("running_base"))
    diff_below = cdf_diff(
        F.col("running_own") - F.col("own"), F.col("running_base") - F.col("base")
    )
    return (
        sample_totals.join(baseline_totals, keys)
        .groupBy(sample_col, "feature")
        .agg(
            F.sum("own").alias("n_values"),
            F.max(F.greatest(diff_at, diff_below)).alias("distance"),
        )
    )
