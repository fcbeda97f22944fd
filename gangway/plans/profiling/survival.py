"""Reports on how features relate to survival, computed over the rows usable for training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.functions.features import indicator
from gangway.operators.statistics import (
    run_chi_square_tests,
    compute_correlations,
    unpivot_features,
    compute_summary_stats,
)
from gangway.passengers import (
    DERIVED_FEATURES,
    LABEL,
    NUMERIC_INPUTS,
    filter_usable_rows,
    with_derived_features,
)
from gangway.sources.tables import read_table

CUBE_DIMENSIONS = ("pclass", "sex", "age_group", "embarked")
DISCRETE_COLUMNS = ("pclass", "sex", "sibsp", "parch", "embarked")


def numeric_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the numeric model inputs by survival outcome: mean, spread, range and median."""
    values = unpivot_features(
        _read_usable_passengers(spark, data_dir), [LABEL], NUMERIC_INPUTS, "double"
    )
    return compute_summary_stats(values, [LABEL, "feature"])


def survival_by_derived_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate per derived feature value and its lift over the overall rate."""
    pre_aggregated = (
        _read_usable_passengers(spark, data_dir)
        .groupBy(*DERIVED_FEATURES)
        .agg(*_survival_count_exprs())
    )
    counts = (
        unpivot_features(
            pre_aggregated, ["n_rows", "n_survived"], DERIVED_FEATURES, "string"
        )
        .groupBy("feature", F.col("value").alias("feature_value"))
        .agg(*_survival_rollup_exprs())
    )
    overall_rate = pre_aggregated.select(F.sum("n_survived") / F.sum("n_rows")).scalar()
    return counts.withColumn("lift", F.try_divide("survival_rate", overall_rate))


def survival_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rate and mean fare by class, sex, age group and port; null marks a subtotal.

    Rows are pre-aggregated at the finest grain before being expanded into the 16 grouping sets.
    """
    pre_aggregated = (
        _read_usable_passengers(spark, data_dir)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*_survival_count_exprs(), F.sum("fare").alias("fares"))
    )
    mean_fare = F.sum("fares") / F.sum("n_rows")
    return pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        *_survival_rollup_exprs(), mean_fare.alias("mean_fare")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the label, model inputs and numeric derived features."""
    is_male = indicator(F.col("sex") == "male")
    passengers = _read_usable_passengers(spark, data_dir).withColumn("is_male", is_male)
    return compute_correlations(
        passengers, [LABEL, *NUMERIC_INPUTS, "is_male", "family_size", "is_alone"]
    )


def label_independence_by_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square independence test of survival against each discrete column, per trial.

    This shows whether a holdout score near 0.5 is due to data without signal or a training bug.
    """
    trials = filter_usable_rows(read_table(spark, data_dir, "trial_passengers"))
    values = unpivot_features(trials, ["trial", LABEL], DISCRETE_COLUMNS, "string")
    return run_chi_square_tests(values, ["trial", "feature"], LABEL)


def _read_usable_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_derived_features(
        filter_usable_rows(read_table(spark, data_dir, "passengers"))
    )


def _survival_count_exprs() -> list[Column]:
    return [F.count("*").alias("n_rows"), F.sum(LABEL).alias("n_survived")]


def _survival_rollup_exprs() -> list[Column]:
    return [
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_survived").alias("n_survived"),
        (F.sum("n_survived") / F.sum("n_rows")).alias("survival_rate"),
    ]
