"""Model persistence: one Parquet row per fit, plus a table for any high-cardinality effects."""

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gangway.functions.constants import create_local_df
from gangway.operators.logistic import EffectTable, LogisticModel
from gangway.operators.newton import Fit
from gangway.sources.outputs import VersionedFolder, read_parquet

# Use arrays rather than maps because the order of features and categories is part of the model.
_SCHEMA = """
    intercept double,
    slopes array<struct<feature: string, slope: double>>,
    effects array<struct<feature: string, category: string, effect: double>>,
    n_rows bigint,
    log_loss double,
    is_unique boolean,
    information array<array<double>>,
    errors array<double>,
    loss_by_pass array<double>,
    wide_column string
"""


def save_fit(
    spark: SparkSession, fit: Fit | None, folder: str, version: int | None = None
) -> None:
    """Save ``fit`` as the current model in ``folder``. None records that no model was fitted."""
    rows = [] if fit is None else [_fit_to_row(fit)]
    with VersionedFolder(spark, folder).commit(version) as path:
        create_local_df(spark, rows, _SCHEMA).write.parquet(f"{path}/fit")
        if effect_table := fit and fit.model.table:
            effects_df = effect_table.rows.filter(
                F.col("number") == effect_table.number
            )
            effects_df.drop("number").write.parquet(f"{path}/effects")


def load_fit(spark: SparkSession, folder: str) -> Fit | None:
    """Load the latest fit that ``save_fit`` wrote to ``folder``."""
    path = VersionedFolder(spark, folder).latest()
    row = read_parquet(spark, [f"{path}/fit"], _SCHEMA).first()
    if row is None:
        return None
    effects: dict[str, dict[str, float]] = {}
    for feature, category, effect in row.effects:
        effects.setdefault(feature, {})[category] = effect
    effect_table = None
    if row.wide_column:
        effects_df = spark.read.parquet(f"{path}/effects").withColumn(
            "number", F.lit(0)
        )
        effect_table = EffectTable(row.wide_column, effects_df, number=0)
    return Fit(
        model=LogisticModel(row.intercept, dict(row.slopes), effects, effect_table),
        n_rows=row.n_rows,
        log_loss=row.log_loss,
        is_unique=row.is_unique,
        information=np.array(row.information),
        errors=tuple(row.errors),
        loss_by_pass=tuple(row.loss_by_pass),
    )


def _fit_to_row(fit: Fit) -> tuple:
    effects = [
        (feature, category, effect)
        for feature, categories in fit.model.effects.items()
        for category, effect in categories.items()
    ]
    return (
        fit.model.intercept,
        list(fit.model.slopes.items()),
        effects,
        fit.n_rows,
        fit.log_loss,
        fit.is_unique,
        fit.information.tolist(),
        list(fit.errors),
        list(fit.loss_by_pass),
        fit.model.table and fit.model.table.column,
    )
