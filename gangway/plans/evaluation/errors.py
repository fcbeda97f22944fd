"""Per-model error analysis and pairwise model comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.functions.metrics import (
    CONFUSION_CELLS,
    balanced_accuracy,
    sum_confusion_counts,
)
from gangway.operators.joins import left_join_large_table
from gangway.operators.ordering import top_n_per_group
from gangway.operators.statistics import unpivot_features
from gangway.passengers import LABEL, with_derived_features
from gangway.plans.evaluation.scores import (
    MODEL_COLUMN,
    read_valid_scores,
    is_correct_prediction,
    confusion_count_exprs,
)
from gangway.sources.tables import read_table

SLICE_FEATURES = ("pclass", "sex", "age_group", "is_alone")


def slice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model on slices by class, sex, age group and travelling alone.

    Scores are pre-aggregated per passenger and model, so a frequently scored passenger
    contributes only one row per model to the join.
    """
    counts = (
        read_valid_scores(spark, data_dir)
        .groupBy("passenger_id", MODEL_COLUMN)
        .agg(*confusion_count_exprs())
    )
    passengers = with_derived_features(read_table(spark, data_dir, "passengers"))
    confusion = (
        counts.join(passengers.select("passenger_id", *SLICE_FEATURES), "passenger_id")
        .groupBy(MODEL_COLUMN, *SLICE_FEATURES)
        .agg(*sum_confusion_counts())
    )
    return (
        unpivot_features(
            confusion, [MODEL_COLUMN, *CONFUSION_CELLS], SLICE_FEATURES, "string"
        )
        .groupBy(MODEL_COLUMN, "feature", F.col("value").alias("feature_value"))
        .agg(*sum_confusion_counts())
        .withColumn("auc", balanced_accuracy())
    )


def worst_predictions(
    spark: SparkSession, data_dir: str, *, top: int = 100
) -> DataFrame:
    """List each model's most confident misclassifications with the passengers' features."""
    abs_error = F.abs(F.col("score") - F.col(LABEL)).alias("miss")
    misclassified = (
        read_valid_scores(spark, data_dir)
        .filter(~is_correct_prediction())
        .select(MODEL_COLUMN, "score_id", "passenger_id", LABEL, abs_error)
    )
    top_errors = top_n_per_group(
        misclassified, [MODEL_COLUMN], [F.desc("miss"), "score_id"], top
    )
    features = ["pclass", "sex", "age", "fare"]
    passengers = read_table(spark, data_dir, "passengers").select(
        "passenger_id", *features
    )
    return left_join_large_table(top_errors, passengers, "passenger_id").select(
        MODEL_COLUMN, "place", "score_id", "passenger_id", LABEL, "miss", *features
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the passengers both have scored, using the latest scores.

    Each passenger is reduced to a pattern of one correctness flag per model, and passengers are
    counted by pattern. Model pairs are generated only from the distinct patterns, of which there
    are at most ``3 ** n_models`` regardless of the number of passengers.
    """
    correctness = (
        read_valid_scores(spark, data_dir)
        .groupBy("passenger_id", MODEL_COLUMN)
        .agg(F.max_by(is_correct_prediction(), "score_id").alias("right"))
    )
    pattern_counts = (
        correctness.groupBy("passenger_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(MODEL_COLUMN, "right"))).alias(
                "pattern"
            )
        )
        .groupBy("pattern")
        .agg(F.count("*").alias("n"))
    )
    remaining_models = F.slice("pattern", F.col("position") + 2, F.size("pattern"))
    pairs = pattern_counts.select(
        "*", F.posexplode("pattern").alias("position", "a")
    ).select("n", "a", F.explode(remaining_models).alias("b"))
    a_correct = F.col("a.right")
    b_correct = F.col("b.right")
    outcomes = {
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    accuracy_gap = (F.col("only_a_right") - F.col("only_b_right")) / F.col("n_shared")
    return (
        pairs.groupBy(
            F.col("a")[MODEL_COLUMN].alias("model_a"),
            F.col("b")[MODEL_COLUMN].alias("model_b"),
        )
        .agg(
            F.sum("n").alias("n_shared"),
            *[
                F.sum(F.col("n") * cond.cast("int")).alias(name)
                for name, cond in outcomes.items()
            ],
        )
        .withColumn("accuracy_gap", accuracy_gap)
    )
