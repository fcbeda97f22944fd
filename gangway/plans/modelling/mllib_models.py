"""Survival models that use built-in MLlib pipeline stages."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.functions.draws import DEFAULT_SEED, RandomColumns
from gangway.operators.holdout import (
    DEFAULT_WEIGHTS,
    TEST,
    TRAIN,
    assign_train_test_split,
)
from gangway.operators.mllib import (
    fit_forest,
    fit_logistic_pipeline,
    with_pipeline_predictions,
)
from gangway.operators.partitioning import repartition_small_scan
from gangway.passengers import LABEL, MODEL_INPUTS, SURVIVAL_DESIGN, filter_usable_rows
from gangway.sources.outputs import VersionedFolder
from gangway.sources.scratch import make_scratch_path
from gangway.sources.tables import read_table


def load_mllib_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model that ``export_mllib_model`` saved in ``folder``."""
    return PipelineModel.load(VersionedFolder(spark, folder).latest())


def export_mllib_model(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Fit the standard model as an MLlib pipeline, save it and return its holdout predictions.

    Every stage is fitted on the training set only. Any Spark application can load the model saved
    in ``folder`` without this library.
    """
    folder = folder or make_scratch_path(spark, "mllib-model")
    split_col = assign_train_test_split(RandomColumns(seed, "passenger_id"), weights)
    split_df = _read_usable_passengers(spark, data_dir).withColumn("side", split_col)
    train_df, test_df = (
        split_df.filter(F.col("side") == name) for name in (TRAIN, TEST)
    )
    model = fit_logistic_pipeline(train_df, SURVIVAL_DESIGN, MODEL_INPUTS)
    if model is not None:
        with VersionedFolder(spark, folder).commit() as path:
            model.save(path)
    return with_pipeline_predictions(test_df, model, SURVIVAL_DESIGN, train_df).select(
        "passenger_id", LABEL, "probability", "prediction"
    )


def tree_challenger(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit a random forest challenger on the same features as the linear model.

    The forest is trained on the passenger table and scores the usable rows of the trial datasets.
    """
    train_df = _read_usable_passengers(spark, data_dir)
    forest = fit_forest(train_df, SURVIVAL_DESIGN, seed=seed)
    trials = filter_usable_rows(read_table(spark, data_dir, "trial_passengers"))
    return with_pipeline_predictions(trials, forest, SURVIVAL_DESIGN, train_df).select(
        "trial", "passenger_id", LABEL, "probability"
    )


def _read_usable_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_rows(
        repartition_small_scan(
            read_table(spark, data_dir, "passengers"), "passenger_id"
        )
    )
