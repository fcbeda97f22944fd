"""Classification accuracy and probability calibration metrics for each model."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gangway.functions.constants import create_local_df
from gangway.functions.dates import utc_date
from gangway.functions.draws import DEFAULT_SEED
from gangway.functions.metrics import (
    CONFUSION_CELLS,
    balanced_accuracy,
    logit,
    log_loss_from_margin,
    log_loss_from_probability,
)
from gangway.operators.bootstrap import bootstrap_balanced_accuracy
from gangway.operators.fitting import fit_by_group
from gangway.operators.logistic import Design
from gangway.operators.partitioning import cached
from gangway.passengers import LABEL
from gangway.plans.evaluation.scores import (
    MODEL_COLUMN,
    read_valid_scores,
    is_valid_score,
    confusion_count_exprs,
)
from gangway.sources.tables import read_table

_DAYS_PER_WEEK = 7


def auc_from_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC from binary predictions, which equals its balanced accuracy."""
    confusion = (
        read_valid_scores(spark, data_dir)
        .groupBy(MODEL_COLUMN)
        .agg(*confusion_count_exprs())
    )
    return confusion.withColumn("auc", balanced_accuracy())


def bootstrap_auc_interval(
    spark: SparkSession,
    data_dir: str,
    *,
    n_resamples: int = 200,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Bootstrap a standard error and 95% interval for each model's binary-prediction AUC."""
    confusion = auc_from_predictions(spark, data_dir)
    return bootstrap_balanced_accuracy(
        confusion, [MODEL_COLUMN], n_resamples, seed=seed
    )


def accuracy_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's accuracy, precision, recall, F1, log loss and Brier score.

    Rows without a valid label and score are counted as skipped.
    """
    score, label = F.col("score"), F.col(LABEL)
    totals = (
        read_table(spark, data_dir, "outside_scores")
        .withColumn("score", F.when(is_valid_score(), score))
        .groupBy(MODEL_COLUMN)
        .agg(
            F.count(score).alias("n_rows"),
            F.count_if(score.isNull()).alias("n_skipped"),
            F.avg(log_loss_from_probability(label, score)).alias("log_loss"),
            F.avg((score - label) * (score - label)).alias("brier"),
            *confusion_count_exprs(),
        )
    )
    tp, fp, tn, fn = map(F.col, CONFUSION_CELLS)
    return totals.select(
        MODEL_COLUMN,
        "n_rows",
        "n_skipped",
        F.try_divide(tp + tn, "n_rows").alias("accuracy"),
        F.try_divide(tp, tp + fp).alias("precision_rate"),
        F.try_divide(tp, tp + fn).alias("recall_rate"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
        "log_loss",
        "brier",
    )


def calibration_table(
    spark: SparkSession, data_dir: str, *, n_bands: int = 10
) -> DataFrame:
    """Compare each model's predicted survival probability with the observed rate, by score band."""
    band = F.least(F.floor(F.col("score") * n_bands), F.lit(n_bands - 1)).cast("int")
    return (
        read_valid_scores(spark, data_dir)
        .groupBy(MODEL_COLUMN, band.alias("band"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(LABEL).alias("n_survived"),
            F.avg("score").alias("mean_score"),
            F.avg(LABEL).alias("survival_rate"),
        )
    )


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling parameters to calibrate each model's scores.

    The calibrated log-odds are ``intercept + slope * (raw log-odds)``, so intercept 0 and slope 1
    mean the model is already calibrated, and a negative slope means its scores are inverted. Both
    are null if the fit has no unique optimum. Log loss is reported before and after calibration.
    """
    logits = read_valid_scores(spark, data_dir).select(
        MODEL_COLUMN, LABEL, logit(F.col("score")).alias("claimed")
    )
    with cached(logits) as df:
        fits = fit_by_group(df, MODEL_COLUMN, Design(LABEL, numeric=("claimed",)))
        loss = F.avg(log_loss_from_margin(F.col(LABEL), F.col("claimed")))
        loss_before = dict(df.groupBy(MODEL_COLUMN).agg(loss).collect())

    calibrations = []
    for model, fit in fits.items():
        intercept, slope = fit.model.terms().values() if fit.is_unique else (None, None)
        calibrations.append(
            (model, fit.n_rows, intercept, slope, loss_before[model], fit.log_loss)
        )
    return create_local_df(
        spark,
        calibrations,
        f"{MODEL_COLUMN} string, n_rows bigint, intercept double, slope double, "
        "loss_before double, loss_after double",
    )


def daily_auc_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's binary-prediction AUC per UTC day and over a trailing 7-day window.

    The rolling AUC sums the confusion counts of seven calendar days. Counts are pre-aggregated,
    so the window runs over one row per day.
    """
    daily_counts = (
        read_valid_scores(spark, data_dir)
        .filter(F.isnotnull("scored_at"))
        .groupBy(MODEL_COLUMN, utc_date("scored_at").alias("score_date"))
        .agg(F.count("*").alias("n_rows"), *confusion_count_exprs())
    )
    model_window = Window.partitionBy(MODEL_COLUMN).orderBy(F.unix_date("score_date"))
    rolling_window = model_window.rangeBetween(1 - _DAYS_PER_WEEK, 0)
    return (
        daily_counts.withColumn("auc", balanced_accuracy())
        .withColumns(
            {cell: F.sum(cell).over(rolling_window) for cell in CONFUSION_CELLS}
        )
        .select(
            MODEL_COLUMN,
            "score_date",
            "n_rows",
            "auc",
            balanced_accuracy().alias("auc_7d"),
        )
    )
