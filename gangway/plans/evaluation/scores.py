"""Score validation and prediction expressions shared by the evaluation jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.functions.metrics import confusion_counts, predicted_label
from gangway.passengers import LABEL
from gangway.sources.tables import read_table

MODEL_COLUMN = "model_name"


def is_valid_score() -> Column:
    """Return whether a row has a label of 0 or 1 and a score in [0, 1]."""
    return F.col(LABEL).isin(0, 1) & F.col("score").between(0.0, 1.0)


def read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid score rows. Repeated scores for a passenger are not deduplicated."""
    return read_table(spark, data_dir, "outside_scores").filter(is_valid_score())


def is_correct_prediction() -> Column:
    """Return whether the binary prediction from a row's score equals its label."""
    return predicted_label(F.col("score")) == F.col(LABEL)


def confusion_count_exprs() -> list[Column]:
    """Return aggregate expressions for the confusion matrix of the thresholded scores."""
    return confusion_counts(F.col(LABEL), predicted_label(F.col("score")))
