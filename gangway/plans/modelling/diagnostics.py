"""Model diagnostics: per-feature contributions and training row influence."""

from dataclasses import replace
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.functions.constants import nested_literal
from gangway.functions.metrics import sigmoid
from gangway.operators.joins import lookup_join
from gangway.operators.logistic import LogisticModel, with_margin
from gangway.operators.newton import EXACT_STANDARD_ERRORS
from gangway.passengers import LABEL, MODEL_INPUTS, NUMERIC_INPUTS, filter_usable_rows
from gangway.plans.modelling.training import fit_survival_model
from gangway.sources.scratch import checkpoint_reliably
from gangway.sources.tables import read_table

_ZERO_SLOPES = dict.fromkeys(NUMERIC_INPUTS, 0.0)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each usable passenger's log-odds into per-feature effects relative to the mean.

    ``base_margin`` plus the six effects equals the log-odds. ``top_input`` is the feature with the
    largest absolute effect; ties go to the first in ``MODEL_INPUTS``.
    """
    df = filter_usable_rows(read_table(spark, data_dir, "passengers"))
    fit = fit_survival_model(df)
    model = fit.model if fit else LogisticModel(0.0, _ZERO_SLOPES, {})
    df = with_margin(df, replace(model, intercept=0.0, slopes=_ZERO_SLOPES))
    terms = [
        F.col(name) * model.slopes[name] if name in model.slopes else F.col("margin")
        for name in MODEL_INPUTS
    ]
    means = df.agg(*[F.zeroifnull(F.avg(term)) for term in terms]).first()

    effects = [term - mean for term, mean in zip(terms, means)]
    abs_effects = F.array(*map(F.abs, effects))
    top_position = F.array_position(abs_effects, F.array_max(abs_effects)).cast("int")
    return df.select(
        "passenger_id",
        F.lit(model.intercept + sum(means)).alias("base_margin"),
        *[
            effect.alias(f"{name}_effect")
            for name, effect in zip(MODEL_INPUTS, effects)
        ],
        F.element_at(F.lit(list(MODEL_INPUTS)), top_position).alias("top_input"),
    )


def training_row_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leverage and Cook's distance for each usable passenger.

    Both need the quadratic form x' M^-1 x, where M is the information matrix. It equals the
    reciprocal of the total weight of the row's ``sex`` group, plus the row's squared Mahalanobis
    distance from the group mean under the within-group scatter matrix. Only a 5x5 matrix is
    inverted, regardless of the cardinality of ``sex``.
    """
    passengers = filter_usable_rows(read_table(spark, data_dir, "passengers"))
    fit = fit_survival_model(passengers, EXACT_STANDARD_ERRORS)
    # Scale features by their coefficients' standard errors so squares cannot overflow or underflow.
    std_errors = dict(zip(fit.model.terms(), fit.errors)) if fit else _ZERO_SLOPES
    margin, weight = F.col("margin"), F.col("weight")
    df = with_margin(passengers, fit and fit.model).select(
        "passenger_id",
        "sex",
        (sigmoid(margin) * sigmoid(-margin)).alias("weight"),
        sigmoid((1 - 2 * F.col(LABEL)) * margin).alias("miss"),
        *[(F.col(name) * std_errors[name]).alias(name) for name in NUMERIC_INPUTS],
    )
    means = [
        F.try_divide(F.sum(weight * F.col(name)), F.sum(weight)).alias(f"mean_{name}")
        for name in NUMERIC_INPUTS
    ]
    sex_stats = checkpoint_reliably(
        df.groupBy("sex").agg(F.sum(weight).alias("sex_weight"), *means)
    )
    centred = lookup_join(df, sex_stats, "sex", ["passenger_id"]).withColumns(
        {name: F.col(name) - F.zeroifnull(f"mean_{name}") for name in NUMERIC_INPUTS}
    )

    pairs = list(product(NUMERIC_INPUTS, repeat=2))
    sums = centred.selectExpr(
        *[f"zeroifnull(sum(weight * {a} * {b}))" for a, b in pairs]
    ).first()
    inverse = np.linalg.pinv(
        np.reshape(sums, (len(NUMERIC_INPUTS), -1)), hermitian=True
    )

    def scaled_quadratic_form(factor: str) -> Column:
        terms = [f"zeroifnull(try_divide(pow({factor}, 2), sex_weight))"] + [
            f"({factor} * {a}) * ({factor} * {b}) * inverse[{i}]"
            for i, (a, b) in enumerate(pairs)
        ]
        return F.expr(" + ".join(terms))

    n_terms = len(NUMERIC_INPUTS) + sex_stats.count()
    distance = F.try_divide(
        scaled_quadratic_form("miss"), n_terms * (1 - F.col("leverage")) ** 2
    )
    return (
        centred.withColumn(
            "inverse", nested_literal(inverse.ravel().tolist(), "array<double>")
        )
        .withColumn("leverage", scaled_quadratic_form("sqrt(weight)"))
        .select("passenger_id", "leverage", distance.alias("cooks_distance"))
    )
