"""Model selection: compare feature sets, regularization strengths and training set sizes.

Each job fits its candidate models together, so they share every pass over the data.
"""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gangway.functions.constants import map_literal, create_local_df
from gangway.functions.metrics import log_loss_from_margin
from gangway.operators.fitting import fit_by_group, fit_designs, get_models
from gangway.operators.logistic import Design, with_group_margin
from gangway.operators.newton import EXACT_LOSS, Fit
from gangway.operators.partitioning import cached, repartition_small_scan
from gangway.passengers import (
    DERIVED_FEATURES,
    LABEL,
    MODEL_INPUTS,
    SURVIVAL_DESIGN,
    filter_usable_rows,
    with_derived_features,
)
from gangway.sources.tables import read_table

PENALTIES = (0.0, 0.001, 0.01, 0.1, 1.0)
POOL_SIZES = (3, 5, 10, 15, 20)

_EMPTY_VALIDATION_RESULT = Row(n_valid=0, valid_loss=None)


def fit_with_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minimum training loss with no derived features, with each one, and with all."""
    train_df = with_derived_features(_read_training_rows(spark, data_dir))
    string_columns = {
        name for name, data_type in train_df.dtypes if data_type == "string"
    }

    def extend_design(*names: str) -> Design:
        numeric = [name for name in names if name not in string_columns]
        return SURVIVAL_DESIGN.adding(
            numeric, [name for name in names if name in string_columns]
        )

    designs = {
        "plain": SURVIVAL_DESIGN,
        **{name: extend_design(name) for name in DERIVED_FEATURES},
        "all": extend_design(*DERIVED_FEATURES),
    }
    fits = fit_designs(train_df, designs, EXACT_LOSS)
    losses = [(name, *_get_row_count_and_loss(fits.get(name))) for name in designs]
    return create_local_df(
        spark, losses, "feature_set string, n_rows bigint, log_loss double"
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in training loss when the model is refitted without each feature."""
    designs = {"none": SURVIVAL_DESIGN}
    designs |= {name: SURVIVAL_DESIGN.without(name) for name in MODEL_INPUTS}
    fits = fit_designs(_read_training_rows(spark, data_dir), designs, EXACT_LOSS)
    losses = [(name, *_get_row_count_and_loss(fits.get(name))) for name in designs]
    _, baseline_loss = _get_row_count_and_loss(fits.get("none"))
    loss_df = create_local_df(
        spark, losses, "left_out string, n_rows bigint, log_loss double"
    )
    return loss_df.withColumn("loss_rise", F.col("log_loss") - F.lit(baseline_loss))


def penalty_search(
    spark: SparkSession, data_dir: str, *, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Select a ridge penalty by validation loss on the trial datasets. Ties go to the larger."""
    designs = {float(p): replace(SURVIVAL_DESIGN, penalty=p) for p in penalties}
    fits = fit_designs(_read_training_rows(spark, data_dir), designs)

    validation_df = filter_usable_rows(read_table(spark, data_dir, "trial_passengers"))
    exploded = validation_df.withColumn("penalty", F.explode(F.lit(list(designs))))
    metrics = _compute_validation_loss(exploded, "penalty", fits)
    best = min(metrics, key=lambda p: (metrics[p].valid_loss, -p), default=None)

    rows = [
        (
            p,
            _get_row_count_and_loss(fits.get(p))[1],
            metrics.get(p, _EMPTY_VALIDATION_RESULT).valid_loss,
            p == best,
        )
        for p in designs
    ]
    schema = "penalty double, train_loss double, valid_loss double, is_best boolean"
    return create_local_df(spark, rows, schema)


def learning_curve(
    spark: SparkSession, data_dir: str, *, pool_sizes: Sequence[int] = POOL_SIZES
) -> DataFrame:
    """Report training and validation loss as more trial datasets are pooled for training.

    A pool of size n contains the n lowest-numbered trials. Trials outside every pool form the
    validation set.
    """
    trials = read_table(spark, data_dir, "trial_passengers")
    trial_rows = (
        trials.select("trial").distinct().orderBy("trial").take(max(pool_sizes))
    )
    last_trial = {
        n: max((row.trial for row in trial_rows[:n]), default=0) for n in pool_sizes
    }
    pools = F.explode(map_literal(last_trial, "int", "bigint")).alias(
        "n_trials", "last_trial"
    )

    df = filter_usable_rows(trials).select("trial", *SURVIVAL_DESIGN.columns)
    is_pooled = F.col("trial") <= max(last_trial.values())
    with cached(df.filter(is_pooled)) as pooled:
        train_df = pooled.select("*", pools).filter(
            F.col("trial") <= F.col("last_trial")
        )
        fits = fit_by_group(train_df, "n_trials", SURVIVAL_DESIGN)
    metrics = _compute_validation_loss(
        df.filter(~is_pooled).select("*", pools), "n_trials", fits
    )

    curve = []
    for n in pool_sizes:
        n_train, train_loss = _get_row_count_and_loss(fits.get(n))
        pool_metrics = metrics.get(n, _EMPTY_VALIDATION_RESULT)
        curve.append(
            (n, n_train, pool_metrics.n_valid, train_loss, pool_metrics.valid_loss)
        )
    schema = "n_trials int, n_train bigint, n_valid bigint, train_loss double, valid_loss double"
    return create_local_df(spark, curve, schema)


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_rows(
        repartition_small_scan(
            read_table(spark, data_dir, "passengers"), "passenger_id"
        )
    )


def _get_row_count_and_loss(fit: Fit | None) -> tuple[int, float | None]:
    return (fit.n_rows, fit.log_loss) if fit else (0, None)


def _compute_validation_loss(
    df: DataFrame, group_col: str, fits: Mapping[Hashable, Fit]
) -> dict[Hashable, Row]:
    """Return ``n_valid`` and ``valid_loss`` per group, omitting groups with no scored rows."""
    losses = (
        with_group_margin(df, group_col, get_models(fits))
        .groupBy(group_col)
        .agg(
            F.count("margin").alias("n_valid"),
            F.avg(log_loss_from_margin(F.col(LABEL), F.col("margin"))).alias(
                "valid_loss"
            ),
        )
    )
    return {row[group_col]: row for row in losses.collect() if row.n_valid}
