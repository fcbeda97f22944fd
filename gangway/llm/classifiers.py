"""Shared text classifier utilities: bounded training samples and sparse logistic regression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gangway.functions.draws import RandomColumns

# Row indices and values of a feature's nonzero entries. Values are between 0 and 1.
SparseColumn = tuple[np.ndarray, np.ndarray]

_MAX_SWEEPS = 200
_SWEEPS_PER_FULL_SWEEP = 20
_CONVERGENCE_TOLERANCE = 1e-3
# Keeps the intercept finite if all labels are equal.
_INTERCEPT_RIDGE = 0.01


def sample_labelled_docs(
    docs: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents labelled 0 or 1, returning ``text`` and ``label``.

    Rows are deduplicated by id and by text so that duplicates are not overweighted. Conflicting
    labels resolve to 1.
    """
    labelled_df = labels_df.filter(F.col(label_col).isin(0, 1)).join(
        docs, "doc_id", "left_semi"
    )
    random_value = RandomColumns(seed, "doc_id").uniform("training sample")
    sampled_df = (
        # Downsample first so that each task doesn't send max_rows rows to the final top-k task.
        labelled_df.filter(random_value < 2 * max_rows / max(labelled_df.count(), 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(random_value, "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_lasso(
    columns: Sequence[SparseColumn],
    labels: np.ndarray,
    lasso: float,
    ridge: float = 0.0,
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression by coordinate descent and return its intercept and weights.

    Minimizes the total log loss plus ``lasso * sum(abs(w)) + ridge * sum(w**2) / 2``. Empty input
    gives a zero intercept and zero weights.
    """
    columns = [(np.arange(len(labels)), np.ones(len(labels))), *columns]
    weights = np.zeros(len(columns))
    margins = np.zeros(len(labels))
    converged = False
    for sweep in range(_MAX_SWEEPS):
        # Most weights stay 0, so update only the active set between occasional full sweeps.
        is_full_sweep = converged or sweep % _SWEEPS_PER_FULL_SWEEP == 0
        max_step = 0.0
        for j in range(len(columns)) if is_full_sweep else np.flatnonzero(weights):
            rows, values = columns[j]
            l1, l2 = (lasso, ridge) if j else (0.0, _INTERCEPT_RIDGE)
            probabilities = logistic(margins[rows])
            curvature = values**2 @ (probabilities * (1 - probabilities)) + 1e-9
            linear_term = curvature * weights[j] + values @ (
                labels[rows] - probabilities
            )
            target_weight = (
                np.sign(linear_term) * max(abs(linear_term) - l1, 0) / (curvature + l2)
            )
            # Clip the step: the quadratic approximation only holds for margin changes up to about 1.
            step = min(max(target_weight - weights[j], -1), 1)
            weights[j] += step
            margins[rows] += step * values
            max_step = max(max_step, abs(step))
        converged = max_step < _CONVERGENCE_TOLERANCE
        if converged and is_full_sweep:
            break
    return float(weights[0]), weights[1:]
