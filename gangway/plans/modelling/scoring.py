"""Predicting survival with the fitted model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.functions.dates import utc_date
from gangway.functions.draws import DEFAULT_SEED, RandomColumns
from gangway.functions.metrics import balanced_accuracy, confusion_counts
from gangway.operators.csv_lines import LINE_KEY
from gangway.operators.holdout import DEFAULT_WEIGHTS, TRAIN, assign_train_test_split
from gangway.operators.logistic import scoring_status, with_margin, with_predictions
from gangway.operators.newton import Fit
from gangway.operators.ordering import latest_per_key
from gangway.passengers import (
    FEED_ORDER_COLUMNS,
    LABEL,
    MODEL_INPUTS,
    SURVIVAL_DESIGN,
    filter_usable_rows,
)
from gangway.plans.intake.manifests import load_manifests, read_manifest_lines
from gangway.plans.modelling.training import (
    fit_survival_model,
    get_new_labelled_passengers,
)
from gangway.sources.csv_files import read_csv, overwrite_csv, schema_to_type_map
from gangway.sources.models import load_fit, save_fit
from gangway.sources.outputs import overwrite_table
from gangway.sources.scratch import make_scratch_path
from gangway.sources.tables import read_table

_RECORD_COLUMNS = ("passenger_id", *FEED_ORDER_COLUMNS, *MODEL_INPUTS)


def predict_survival(passengers: DataFrame, fit: Fit | None) -> DataFrame:
    """Add ``margin``, ``probability``, ``prediction`` and ``status`` to batch or streaming data.

    ``status`` is ``scored``, ``missing_feature`` or ``unseen_sex``. In the last two cases, the
    other added columns are null.
    """
    scored = with_predictions(with_margin(passengers, fit.model if fit else None))
    return scored.withColumn("status", scoring_status(scored, SURVIVAL_DESIGN))


def score_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the usable passengers, fit on the training set and score both sets."""
    split_col = assign_train_test_split(RandomColumns(seed, "passenger_id"), weights)
    split_df = filter_usable_rows(read_table(spark, data_dir, "passengers")).withColumn(
        "side", split_col
    )
    fit = fit_survival_model(split_df.filter(F.col("side") == TRAIN))
    return predict_survival(split_df, fit).select(
        "passenger_id", "side", LABEL, "margin", "probability", "prediction"
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Fit and save the model, load it, and score the latest record of each passenger in the feed.

    Writes the ``model`` and the ``predictions`` table under ``folder``.
    """
    folder = folder or make_scratch_path(spark, "saved-model-scoring")
    fit = fit_survival_model(read_table(spark, data_dir, "passengers"))
    save_fit(spark, fit, f"{folder}/model")

    records = read_table(spark, data_dir, "passenger_feed").select(*_RECORD_COLUMNS)
    latest = latest_per_key(records, ["passenger_id"], FEED_ORDER_COLUMNS)
    predictions = predict_survival(latest, load_fit(spark, f"{folder}/model")).select(
        "passenger_id", "record_id", "status", "probability", "prediction"
    )
    return overwrite_table(predictions, f"{folder}/predictions")


def score_manifests_to_csv(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Train on the passenger table, score the passengers in the manifest files and write CSV.

    Writes ``predictions`` and ``lines`` (both loaded and rejected lines) under ``folder``.
    """
    folder = folder or make_scratch_path(spark, "manifest-scoring")
    fit = fit_survival_model(read_table(spark, data_dir, "passengers"))
    manifest_df = load_manifests(
        read_manifest_lines(spark, data_dir), f"{folder}/lines"
    )
    predictions = predict_survival(manifest_df, fit).select(
        *LINE_KEY, "passenger_id", "probability", "prediction"
    )
    path = overwrite_csv(predictions, f"{folder}/predictions")
    return read_csv(
        spark, path, schema_to_type_map(predictions.schema), line_breaks=False
    )


def newcomer_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fitted model on new passengers in the feed that have a reported outcome.

    Results are grouped by the UTC date of each passenger's latest record (null if unknown).
    Retrain if ``mean_probability`` diverges from ``survival_rate`` or if ``auc`` declines.
    """
    passengers = read_table(spark, data_dir, "passengers")
    new_passengers = get_new_labelled_passengers(
        passengers,
        read_table(spark, data_dir, "passenger_feed").select(*_RECORD_COLUMNS),
        read_table(spark, data_dir, "outcome_reports"),
    )
    label = F.col(LABEL)
    prediction = F.col("prediction")
    return (
        predict_survival(new_passengers, fit_survival_model(passengers))
        .groupBy(utc_date("recorded_at").alias("record_date"))
        .agg(
            F.count(prediction).alias("n_scored"),
            F.count_if(prediction.isNull()).alias("n_unscored"),
            F.avg("probability").alias("mean_probability"),
            F.avg(F.when(prediction.isNotNull(), label)).alias("survival_rate"),
            *confusion_counts(label, prediction),
        )
        .withColumn("auc", balanced_accuracy())
    )
