"""Data quality reports: missing values, unexpected values, inconsistencies and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.functions.dates import utc_date
from gangway.functions.missing import (
    all_present,
    count_missing,
    is_floating,
    missing_flags,
)
from gangway.operators.encoding import count_categories, most_frequent_first
from gangway.operators.joins import salted_join
from gangway.operators.ordering import top_n_per_group
from gangway.operators.statistics import unpivot_features, compute_ks_statistics
from gangway.passengers import (
    REQUIRED_COLUMNS,
    LABEL,
    NUMERIC_INPUTS,
    PASSENGER_SCHEMA,
    TEXT_COLUMNS,
    drop_incomplete_rows,
    with_derived_features,
)
from gangway.sources.tables import read_table

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Distinct counts are exact up to 2^14 and have a standard error of 0.8% above that.
_SKETCH_SIZE_LOG2 = 14
_SKETCH_MERGE_GROUPS = 512


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's nulls, NaNs and empty strings, and the rows dropped solely due to it."""
    passengers = read_table(spark, data_dir, "passengers")
    flags = missing_flags(passengers, REQUIRED_COLUMNS)
    false_lit = F.lit(False)
    profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(field.name)).alias("n_null"),
            F.count_if(F.isnan(field.name) if is_floating(field) else false_lit).alias(
                "n_nan"
            ),
            F.count_if(
                F.col(field.name) == "" if field.name in TEXT_COLUMNS else false_lit
            ).alias("n_empty"),
            F.count_if(flags.get(field.name, false_lit) & F.col("one_gap")).alias(
                "n_sole_cause"
            ),
        )
        for field in PASSENGER_SCHEMA
    ]
    return (
        passengers.withColumn("one_gap", count_missing(flags) == 1)
        .agg(F.array(*profiles).alias("profiles"))
        .select(F.inline("profiles"))
    )


def drop_bias_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how dropping incomplete rows affects counts and survival rates by class and sex."""
    passengers = read_table(spark, data_dir, "passengers")
    is_complete = F.col("kept")
    label = F.when(F.col(LABEL).isin(0, 1), F.col(LABEL))
    return (
        passengers.withColumn("kept", all_present(passengers, REQUIRED_COLUMNS))
        .groupBy("pclass", "sex")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_complete).alias("n_kept"),
            (F.count_if(is_complete) / F.count("*")).alias("kept_share"),
            F.avg(F.when(is_complete, label)).alias("rate_kept"),
            F.avg(F.when(~is_complete, label)).alias("rate_dropped"),
        )
    )


def frequent_text_values(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """List each text column's most frequent values to help spot placeholders and misspellings."""
    passengers = read_table(spark, data_dir, "passengers")
    counts = count_categories(passengers, TEXT_COLUMNS)
    total_rows = passengers.select(F.count("*")).scalar()
    return top_n_per_group(counts, ["column_name"], most_frequent_first(), top).select(
        "column_name",
        "place",
        F.col("category").alias("text_value"),
        "n_rows",
        (F.col("n_rows") / total_rows).alias("row_share"),
    )


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each text column to determine which can be encoded.

    A theta sketch keeps a column's smallest hashes, so duplicates and row order do not affect it.
    Per-task sketches are merged in two stages so that no single task merges them all.
    """
    partial_aggs, final_aggs = [], []
    for name in TEXT_COLUMNS:
        # Hash the values first: the sketch ignores empty strings, which must be counted here.
        sketch = F.theta_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), _SKETCH_SIZE_LOG2
        )
        partial_aggs += [F.count(name).alias(f"n_{name}"), sketch.alias(name)]
        estimate = F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_SIZE_LOG2))
        final_aggs.append(
            F.struct(F.lit(name), F.zeroifnull(F.sum(f"n_{name}")), estimate)
        )
    return (
        read_table(spark, data_dir, "passengers")
        .withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(*partial_aggs)
        .agg(F.array(*final_aggs).alias("totals"))
        .select(F.inline("totals").alias("column_name", "n_values", "n_distinct"))
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven quantiles of age and fare per class using mergeable sketches."""
    passengers = read_table(spark, data_dir, "passengers")
    values = unpivot_features(passengers, ["pclass"], ["age", "fare"], "double")
    probabilities = [pct / 100 for pct in PERCENTILES]
    quantiles = (
        values.filter(all_present(values, ["value"]))
        .groupBy("pclass", "feature")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    estimates_by_pct = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    )
    return quantiles.select("*", estimates_by_pct.alias("pct", "estimate")).select(
        "pclass", "feature", "pct", "n_values", "estimate"
    )


def alone_versus_shared_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each passenger's family size against the number of passengers on the same ticket.

    One ticket, such as an open pass, can heavily skew the join key, so the join is salted.
    """
    passengers = with_derived_features(
        read_table(spark, data_dir, "passengers")
    ).select(
        "passenger_id",
        "family_size",
        "is_alone",
        F.nullif("ticket", F.lit("")).alias("ticket"),
    )
    ticket_counts = passengers.groupBy("ticket").agg(F.count("*").alias("n_on_ticket"))
    size_diff = F.col("n_on_ticket") - F.col("family_size")
    match_status = (
        F.when(size_diff == 0, "match")
        .when(size_diff > 0, "more_on_ticket")
        .when(size_diff < 0, "fewer_on_ticket")
        .otherwise("unknown")
    )
    return salted_join(
        passengers, ticket_counts, "ticket", ["passenger_id"], "left"
    ).select(
        "passenger_id",
        "family_size",
        "is_alone",
        "n_on_ticket",
        match_status.alias("verdict"),
    )


def feed_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of numeric model inputs against the complete passenger rows.

    Drift is the exact two-sample Kolmogorov-Smirnov statistic. Replayed records are deduplicated.
    """
    passengers = drop_incomplete_rows(read_table(spark, data_dir, "passengers"))
    baseline = unpivot_features(passengers, [], NUMERIC_INPUTS, "double")
    records = (
        read_table(spark, data_dir, "passenger_feed")
        .filter(F.isnotnull("recorded_at"))
        .select(
            "record_id", utc_date("recorded_at").alias("record_date"), *NUMERIC_INPUTS
        )
        .dropDuplicates(["record_id"])
    )
    values = unpivot_features(records, ["record_date"], NUMERIC_INPUTS, "double")
    return compute_ks_statistics(
        values.filter(all_present(values, ["value"])), baseline, "record_date"
    )
