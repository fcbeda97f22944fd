"""Experiments on one passenger table: single holdout, repeated holdout and cross-validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.functions.draws import DEFAULT_SEED, RandomColumns
from gangway.functions.metrics import (
    CONFUSION_CELLS,
    balanced_accuracy,
    confusion_counts,
)
from gangway.operators.holdout import (
    DEFAULT_TRIALS,
    DEFAULT_WEIGHTS,
    TEST,
    TRAIN,
    cross_validate,
    assign_train_test_split,
    repeat_holdout,
    run_holdouts,
)
from gangway.operators.ordering import with_occurrence
from gangway.operators.partitioning import repartition_small_scan
from gangway.passengers import (
    REQUIRED_COLUMNS,
    LABEL,
    SURVIVAL_DESIGN,
    prepare,
    filter_usable_rows,
)
from gangway.plans.intake.passenger_csv import read_passenger_csv, write_passenger_csv
from gangway.plans.modelling.scoring import predict_survival
from gangway.plans.modelling.training import fit_survival_model
from gangway.sources.outputs import overwrite_table
from gangway.sources.scratch import checkpoint_reliably, make_scratch_path
from gangway.sources.tables import read_table

_KEY = "passenger_id"


def experiment_on_csv(
    spark: SparkSession,
    path: str,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    line_breaks: bool = True,
    unique_ids: bool = False,
) -> DataFrame:
    """Load the passenger CSV at ``path``, prepare and split it, fit, and evaluate on the holdout.

    Returns one row with the row counts, the test set's confusion counts and its binary-prediction
    AUC. A test row whose sex was not seen in training is left unscored. Disable ``line_breaks``
    for a large file without multiline values, so that it can be read in parallel. IDs may be
    missing, blank or duplicated; set ``unique_ids`` if they are known to be unique, to avoid a
    shuffle.
    """
    split_df = _split_csv(spark, path, weights, seed, line_breaks, unique_ids)
    scores = run_holdouts(split_df.withColumn("trial", F.lit(1)), SURVIVAL_DESIGN)
    count_cols = ["n_rows", "n_train", "n_test", *CONFUSION_CELLS]
    # A global aggregation returns one row even when there are no usable passengers.
    totals = scores.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols]
    )
    return totals.withColumn("auc", balanced_accuracy())


def holdout_experiment(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Write the passenger table as CSV and run an end-to-end holdout experiment on it."""
    folder = folder or make_scratch_path(spark, "experiment-csv")
    path = write_passenger_csv(_read_passengers(spark, data_dir), folder)
    return experiment_on_csv(spark, path, weights, seed, unique_ids=True)


def predictions_on_csv(
    spark: SparkSession,
    path: str,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    line_breaks: bool = True,
) -> DataFrame:
    """Run the experiment on the CSV at ``path`` and return each usable row's split and prediction.

    The holdout ``auc`` is repeated on every row.
    """
    split_df = _split_csv(spark, path, weights, seed, line_breaks, unique_ids=False)
    split_df = checkpoint_reliably(split_df.select(*REQUIRED_COLUMNS, "side"))
    scored = predict_survival(
        split_df, fit_survival_model(split_df.filter(F.col("side") == TRAIN))
    )
    holdout = scored.filter(F.col("side") == TEST)
    auc = holdout.agg(*confusion_counts(F.col(LABEL), F.col("prediction")))
    auc = auc.select(balanced_accuracy()).scalar().alias("auc")
    return scored.select(*split_df.columns, "probability", "prediction", auc)


def keyless_csv_experiment(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Write the passengers as CSV without IDs or tickets, and run the experiment on that folder."""
    folder = folder or make_scratch_path(spark, "keyless-csv")
    write_passenger_csv(
        _read_passengers(spark, data_dir).select(*REQUIRED_COLUMNS), folder
    )
    return predictions_on_csv(spark, folder, weights, seed)


def repeated_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    n_trials: int = DEFAULT_TRIALS,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Repeat the holdout experiment to measure how the score varies across random splits."""
    usable_df = filter_usable_rows(_read_passengers(spark, data_dir))
    scores = repeat_holdout(usable_df, _KEY, SURVIVAL_DESIGN, n_trials, weights, seed)
    return scores.select("trial", "n_rows", "n_train", *CONFUSION_CELLS, "auc")


def label_shuffle_control(
    spark: SparkSession,
    data_dir: str,
    *,
    n_trials: int = DEFAULT_TRIALS,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Repeat the experiment with permuted labels to estimate the null distribution of the score."""
    usable_df = filter_usable_rows(_read_passengers(spark, data_dir))
    scores = repeat_holdout(
        usable_df, _KEY, SURVIVAL_DESIGN, n_trials, weights, seed, shuffle_labels=True
    )
    n_survived = F.col("n_positive").alias("n_survived")
    return scores.select(
        "trial", "n_rows", n_survived, "n_train", *CONFUSION_CELLS, "auc"
    )


def cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Return an out-of-fold prediction for every usable passenger.

    Each fold's binary-prediction AUC and the mean across folds are saved to the table ``folder``.
    """
    usable_df = filter_usable_rows(_read_passengers(spark, data_dir))
    predictions = cross_validate(usable_df, _KEY, SURVIVAL_DESIGN, n_folds, seed)
    fold_scores = (
        predictions.groupBy("fold")
        .agg(*confusion_counts(F.col(LABEL), F.col("prediction")))
        .withColumn("auc", balanced_accuracy())
    )
    summary = fold_scores.agg(
        F.collect_list(F.struct("*")).alias("folds"), F.avg("auc").alias("mean_auc")
    ).select(F.inline("folds"), "mean_auc")
    overwrite_table(summary, folder or make_scratch_path(spark, "fold-scores"))
    return predictions.select(_KEY, "fold", LABEL, "probability", "prediction")


def _split_csv(
    spark: SparkSession,
    path: str,
    weights: Sequence[float],
    seed: int,
    line_breaks: bool,
    unique_ids: bool,
) -> DataFrame:
    """Prepare a CSV's usable rows and assign each a train/test ``side``, independent of order."""
    passengers = filter_usable_rows(
        read_passenger_csv(spark, path, infer_types=True, line_breaks=line_breaks)
    )
    if unique_ids:
        key_cols = [_KEY]
    else:
        passengers = with_occurrence(passengers.select(*REQUIRED_COLUMNS))
        key_cols = passengers.columns
    split_df = passengers.withColumn(
        "side", assign_train_test_split(RandomColumns(seed, *key_cols), weights)
    )
    return prepare(split_df, carry=["side"])


def _read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "passengers"), _KEY)
