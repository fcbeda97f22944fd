"""Binary classification metrics as row-level and aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}

_MIN_PROBABILITY = 1e-15


def sigmoid(margin: Column) -> Column:
    """Convert the log-odds ``margin`` to a probability."""
    return 1 / (1 + F.exp(-margin))


def logit(probability: Column) -> Column:
    """Convert ``probability`` to log-odds, clipped to stay finite at 0 and 1."""
    return _clipped_log(probability) - _clipped_log(1 - probability)


def predicted_label(probability: Column) -> Column:
    """Return 1 above the decision threshold and 0 at or below it. Nulls propagate."""
    return (probability > DECISION_THRESHOLD).cast("int")


def log_loss_from_margin(label: Column, margin: Column) -> Column:
    """Compute per-row log loss from log-odds, avoiding overflow for extreme margins."""
    signed_margin = (1 - 2 * label) * margin
    return F.greatest(signed_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def log_loss_from_probability(label: Column, probability: Column) -> Column:
    """Compute per-row log loss from a probability, clipped to stay finite at 0 and 1."""
    return -_clipped_log(F.when(label == 1, probability).otherwise(1 - probability))


def confusion_counts(label: Column, prediction: Column) -> list[Column]:
    """Return the ``tp``, ``fp``, ``tn`` and ``fn`` aggregates, ignoring rows with a null input."""
    return [
        F.count_if((label == actual) & (prediction == predicted)).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def sum_confusion_counts() -> list[Column]:
    """Return aggregates that roll up confusion counts from finer-grained groups."""
    return [F.sum(cell).alias(cell) for cell in CONFUSION_CELLS]


def balanced_accuracy() -> Column:
    """Compute balanced accuracy (ROC AUC of 0/1 predictions) from the confusion count columns.

    The ROC curve has one interior point, so its area is the mean of the true-positive and
    true-negative rates. The result is null when either class is absent.
    """
    tp, fp, tn, fn = map(F.col, CONFUSION_CELLS)
    return (F.try_divide(tp, tp + fn) + F.try_divide(tn, tn + fp)) / 2


def _clipped_log(probability: Column) -> Column:
    is_below_min = probability < _MIN_PROBABILITY
    return F.log(F.when(is_below_min, _MIN_PROBABILITY).otherwise(probability))
