"""Fit the survival model and report its coefficients and convergence."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.functions.constants import create_local_df
from gangway.operators.fitting import fit_by_group, fit_model, build_coefficient_table
from gangway.operators.logistic import INTERCEPT
from gangway.operators.newton import (
    EXACT_COEFFICIENTS,
    EXACT_STANDARD_ERRORS,
    Fit,
    Precision,
)
from gangway.operators.ordering import latest_per_key
from gangway.operators.partitioning import cached
from gangway.passengers import (
    FEED_ORDER_COLUMNS,
    LABEL,
    SURVIVAL_DESIGN,
    filter_usable_rows,
)
from gangway.sources.models import save_fit
from gangway.sources.scratch import make_scratch_path
from gangway.sources.tables import read_table

log = logging.getLogger(__name__)


def fit_survival_model(
    passengers: DataFrame, precision: Precision = EXACT_COEFFICIENTS
) -> Fit | None:
    """Fit the standard model on the usable ``passengers``, or return None if there are none."""
    fit = fit_model(filter_usable_rows(passengers), SURVIVAL_DESIGN, precision)
    if fit is None:
        log.warning("no usable passengers to learn from")
    elif not fit.is_unique:
        log.warning(
            "the survival model has no unique fit: separable labels or dependent columns"
        )
    return fit


def coefficient_table(spark: SparkSession, fit: Fit | None) -> DataFrame:
    """Return ``(term, coefficient, n_rows)`` rows, with null coefficients if ``fit`` is None."""
    return _build_terms_table(spark, fit).drop("std_error")


def get_latest_outcomes(reports: DataFrame) -> DataFrame:
    """Return each passenger's label from their latest report with a valid label."""
    labelled = reports.filter(F.col(LABEL).isin(0, 1))
    latest = latest_per_key(labelled, ["passenger_id"], ["reported_at", "report_id"])
    return latest.select("passenger_id", LABEL)


def get_new_labelled_passengers(
    passengers: DataFrame, feed: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the latest feed record and label for each new passenger with a known outcome."""
    return (
        latest_per_key(feed, ["passenger_id"], FEED_ORDER_COLUMNS)
        .join(passengers, "passenger_id", "left_anti")
        .join(get_latest_outcomes(reports), "passenger_id")
    )


def fit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the survival model on all usable passengers and report its coefficients by name.

    Coefficients are log-odds per unscaled unit. The least frequent ``sex`` value is the reference
    category and has no term.
    """
    return coefficient_table(
        spark, fit_survival_model(read_table(spark, data_dir, "passengers"))
    )


def coefficient_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each coefficient's standard error, z value and odds ratio."""
    fit = fit_survival_model(
        read_table(spark, data_dir, "passengers"), EXACT_STANDARD_ERRORS
    )
    return (
        _build_terms_table(spark, fit)
        .drop("n_rows")
        .withColumns(
            {
                "z_value": F.try_divide("coefficient", "std_error"),
                "odds_ratio": F.exp("coefficient"),
            }
        )
    )


def fit_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training loss after each iteration to check convergence.

    Iteration 0 is the untrained model. ``converged`` is the same on every row and indicates
    whether a unique optimum was reached within the limit of 100 iterations.
    """
    fit = fit_survival_model(read_table(spark, data_dir, "passengers"))
    losses = [*fit.loss_by_pass, fit.log_loss] if fit else []
    rows = [
        (i, loss, losses[i - 1] - loss if i else None, fit.is_unique)
        for i, loss in enumerate(losses)
    ]
    schema = "iteration int, log_loss double, improvement double, converged boolean"
    return create_local_df(spark, rows, schema)


def fit_per_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per trial dataset to show how the coefficients vary between trials.

    A trial without a unique fit keeps its terms, with null coefficients.
    """
    trials = filter_usable_rows(read_table(spark, data_dir, "trial_passengers"))
    with cached(trials.select("trial", *SURVIVAL_DESIGN.columns)) as train_df:
        fits = fit_by_group(train_df, "trial", SURVIVAL_DESIGN)
    coefficient = F.when(F.col("is_unique"), F.col("coefficient")).alias("coefficient")
    trial = F.col("key").alias("trial")
    return build_coefficient_table(spark, fits).select(
        trial, "term", coefficient, "n_rows"
    )


def retrain_with_outcomes(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Retrain on the passenger table plus the new passengers that have a reported outcome.

    The model is saved in ``folder`` and its coefficients are returned.
    """
    passengers = read_table(spark, data_dir, "passengers")
    new_passengers = get_new_labelled_passengers(
        passengers,
        read_table(spark, data_dir, "passenger_feed"),
        read_table(spark, data_dir, "outcome_reports"),
    )
    fit = fit_survival_model(
        passengers.unionByName(new_passengers, allowMissingColumns=True)
    )
    save_fit(spark, fit, folder or make_scratch_path(spark, "retrained-model"))
    return coefficient_table(spark, fit)


def _build_terms_table(spark: SparkSession, fit: Fit | None) -> DataFrame:
    if fit:
        return build_coefficient_table(spark, {0: fit}).drop("key", "is_unique")
    placeholder_rows = [
        (term, None, None, 0) for term in (INTERCEPT, *SURVIVAL_DESIGN.numeric)
    ]
    schema = "term string, coefficient double, std_error double, n_rows bigint"
    return create_local_df(spark, placeholder_rows, schema)
