"""Logistic regression as a grouped aggregation, fitting one or many models in the same scan.

MLlib fits one model at a time, so thirty trials would need thirty times as many scans as one.
Here each pass is a single ``groupBy`` that sums the loss, gradient and information matrix of every
active model, and a Newton step on those aggregates gives the coefficients for the next pass. Four
or five passes converge to the maximum-likelihood fit.

Categorical columns are grouping keys rather than one-hot columns. The work per row therefore does
not grow with cardinality, and the first pass learns the encoding as a by-product. Partial
aggregation happens before the shuffle, so skew across models does not matter. When there are many
categories, the highest-cardinality column is solved in Spark (see ``elimination``).
"""

from collections import defaultdict
from collections.abc import Hashable, Mapping
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.functions.constants import create_local_df
from gangway.operators.elimination import HighCardinalityColumn
from gangway.operators.joins import broadcast_if_small, collect_if_small
from gangway.operators.logistic import (
    Design,
    LogisticModel,
    with_margin,
    with_unchecked_margin,
    with_value_per_key,
)
from gangway.operators.newton import (
    EXACT_COEFFICIENTS,
    EXACT_STANDARD_ERRORS,
    SATURATION,
    Cell,
    Fit,
    NewtonSearch,
    Precision,
)
from gangway.operators.partitioning import cached

# A cell aggregates one model's rows for one combination of categories. Above this many cells in
# total, or categories per column in one model, the highest-cardinality column is solved in Spark.
# The resulting fit is the same.
MAX_LOCAL_CELLS = 10_000
MAX_LOCAL_CATEGORIES = 100

_COARSE_PRECISION = Precision(mean_loss=1e-3)


def fit_model(
    df: DataFrame,
    design: Design,
    precision: Precision = EXACT_COEFFICIENTS,
    earlier: Fit | None = None,
) -> Fit | None:
    """Fit one model on ``df``, or return None if it is empty. Label and features must be finite.

    An ``earlier`` fit of the same design acts as a prior, so the result approximates a fit on both
    the old and new data. This requires a fixed set of terms, so only numeric features are allowed.
    """
    if earlier and (design.categorical or design.penalty):
        raise ValueError(
            "only an unpenalized design of numeric features can continue a fit"
        )
    start, prior = (earlier.model, earlier.information) if earlier else (None, None)
    with cached(df.select(*design.columns, F.lit(0).alias("_group"))) as train_df:
        return _fit(
            train_df, "_group", design, precision, start=start, prior=prior
        ).get(0)


def fit_by_group(
    df: DataFrame, by: str, design: Design, precision: Precision = EXACT_COEFFICIENTS
) -> dict[Hashable, Fit]:
    """Fit one model, with its own category encoding, for each non-null value of ``by``.

    ``df`` is scanned once per pass, so it should be cached.
    """
    return _fit(df, by, design, precision)


def fit_subsets(
    subsets_df: DataFrame, by: str, full_df: DataFrame, design: Design
) -> dict[Hashable, Fit]:
    """Fit one model per group, for overlapping random subsets of the cached ``full_df``.

    A pass over all subsets costs far more than a pass over ``full_df``, so the models warm-start
    from a coarse fit on ``full_df``. The more rows there are, the closer that fit is to theirs.
    """
    if design.penalty:
        return fit_by_group(subsets_df, by, design)
    coarse_fit = _fit(
        full_df.withColumn("_group", F.lit(0)), "_group", design, _COARSE_PRECISION
    ).get(0)
    start = coarse_fit.model if coarse_fit and not coarse_fit.model.table else None
    return _fit(subsets_df, by, design, EXACT_COEFFICIENTS, start=start)


def fit_designs(
    df: DataFrame,
    designs: Mapping[Hashable, Design],
    precision: Precision = EXACT_COEFFICIENTS,
) -> dict[Hashable, Fit]:
    """Fit several designs with the same label, each on all of ``df``."""
    full_design = reduce(
        lambda acc, x: acc.adding(x.numeric, x.categorical), designs.values()
    )
    with cached(df.select(*full_design.columns)) as train_df:
        exploded_df = train_df.withColumn("_design", F.explode(F.lit(list(designs))))
        # Null out the columns that a design does not use so they do not split its cells.
        for name in full_design.categorical:
            design_keys = [
                key for key, design in designs.items() if name in design.categorical
            ]
            exploded_df = exploded_df.withColumn(
                name, F.when(F.col("_design").isin(design_keys), F.col(name))
            )
        return _fit(exploded_df, "_design", full_design, precision, designs=designs)


def get_models(fits: Mapping[Hashable, Fit]) -> dict[Hashable, LogisticModel]:
    """Return the fitted model for each key in ``fits``."""
    return {key: fit.model for key, fit in fits.items()}


def build_coefficient_table(spark: SparkSession, fits: Mapping[int, Fit]) -> DataFrame:
    """Build a DataFrame with one row per free term of each fit, for any number of terms.

    The columns are ``key``, ``term``, ``coefficient``, ``std_error``, ``n_rows`` and ``is_unique``.
    The standard error is null if the fit is not unique.
    """
    metadata_schema = "n_rows bigint, is_unique boolean"
    coefficient_rows = [
        (key, term, coefficient, std_error, fit.n_rows, fit.is_unique)
        for key, fit in sorted(fits.items())
        for (term, coefficient), std_error in zip(
            fit.model.terms().items(), fit.standard_errors().values()
        )
    ]
    terms_df = create_local_df(
        spark,
        coefficient_rows,
        f"key bigint, term string, coefficient double, std_error double, {metadata_schema}",
    )
    models_by_table = defaultdict(list)
    for key, fit in fits.items():
        if table := fit.model.table:
            models_by_table[table.rows, table.column].append(
                (table.number, key, fit.n_rows, fit.is_unique)
            )
    for (effects_df, column), rows in models_by_table.items():
        models_df = broadcast_if_small(
            create_local_df(spark, rows, f"number long, key long, {metadata_schema}")
        )
        terms_df = terms_df.union(
            effects_df.filter(~F.col("is_baseline"))
            .join(models_df, "number")
            .select(
                "key",
                F.concat(F.lit(f"{column}="), "category"),
                "effect",
                F.when(F.col("is_unique"), F.col("std_error")),
                "n_rows",
                "is_unique",
            )
        )
    return terms_df


def _fit(
    df: DataFrame,
    by: str,
    full_design: Design,
    precision: Precision,
    designs: Mapping[Hashable, Design] | None = None,
    start: LogisticModel | None = None,
    prior: np.ndarray | None = None,
) -> dict[Hashable, Fit]:
    """Scan ``df`` until every Newton search finishes. Later passes skip finished models.

    Each pass aggregates the features of ``full_design``; ``designs`` may give each model a subset.
    """
    designs = designs or defaultdict(lambda: full_design)
    df = _as_doubles(df.filter(F.isnotnull(by)), by, full_design)
    initial_df = (
        with_margin(df, start) if start else df.withColumn("margin", F.lit(0.0))
    )
    first_pass = collect_if_small(
        _aggregate_cells(initial_df, by, full_design, {}), MAX_LOCAL_CELLS
    )
    if full_design.categorical and (
        first_pass is None or _has_high_cardinality(first_pass, by, full_design)
    ):
        return _fit_high_cardinality(df, by, full_design, designs)
    cells = _group_cells_by_model(
        (
            _aggregate_cells(initial_df, by, full_design, {}).toArrow()
            if first_pass is None
            else first_pass
        ),
        by,
    )

    searches = {
        key: NewtonSearch(
            designs[key], full_design, model_cells, precision, start, prior
        )
        for key, model_cells in cells.items()
    }
    active_searches = searches
    while active_searches:
        for key, search in active_searches.items():
            search.advance(cells[key])
        if active_searches := _get_active_searches(searches):
            cells = _group_cells_by_model(
                _compute_next_cells(df, by, full_design, active_searches).toArrow(), by
            )
    return {key: search.result for key, search in searches.items()}


def _fit_high_cardinality(
    df: DataFrame, by: str, full_design: Design, designs: Mapping[Hashable, Design]
) -> dict[Hashable, Fit]:
    """Fit like ``_fit``, keeping the highest-cardinality column's cells and effects in Spark."""
    high_card_col = HighCardinalityColumn(df, by, full_design, designs)
    reduced_design = full_design.without(high_card_col.name)
    initial_models = {
        key: high_card_col.attach(key, LogisticModel(0.0, {}, {}))
        for key in high_card_col.keys
    }
    initial_df = with_unchecked_margin(df, by, initial_models)
    reduced_cells, blocks = high_card_col.eliminate(
        _aggregate_cells(initial_df, by, full_design, {})
    )
    cells = _group_cells_by_model(reduced_cells, by)

    searches = {
        key: NewtonSearch(
            designs[key].without(high_card_col.name),
            reduced_design,
            model_cells,
            EXACT_STANDARD_ERRORS,
        )
        for key, model_cells in cells.items()
    }
    active_searches = searches
    while active_searches:
        for key, search in active_searches.items():
            search.advance(cells[key], blocks[key])
        high_card_col.follow(active_searches)
        if active_searches := _get_active_searches(searches):
            reduced_cells, blocks = high_card_col.eliminate(
                _compute_next_cells(df, by, full_design, active_searches, high_card_col)
            )
            cells = _group_cells_by_model(reduced_cells, by)
    return high_card_col.results(searches)


def _get_active_searches(
    searches: Mapping[Hashable, NewtonSearch],
) -> dict[Hashable, NewtonSearch]:
    return {key: search for key, search in searches.items() if search.result is None}


def _has_high_cardinality(cells: pa.Table, by: str, design: Design) -> bool:
    counts = cells.group_by(by).aggregate(
        [(name, "count_distinct") for name in design.categorical]
    )
    return any(
        max(n.to_pylist(), default=0) > MAX_LOCAL_CATEGORIES for n in counts.drop(by)
    )


def _group_cells_by_model(cells: pa.Table, by: str) -> dict[Hashable, list[Cell]]:
    cells_by_model = defaultdict(list)
    for cell in cells.to_pylist():
        cells_by_model[cell[by]].append(cell)
    return cells_by_model


def _as_doubles(df: DataFrame, by: str, design: Design) -> DataFrame:
    """Cast numeric features to double and encode the label as ``_sign`` (+1 or -1).

    Invalid values become NaN, since a sum would silently skip nulls.
    """
    return df.selectExpr(
        f"CASE `{design.label}` WHEN 1 THEN 1D WHEN 0 THEN -1D ELSE double('NaN') END AS _sign",
        *[
            f"coalesce(double(`{name}`), double('NaN')) AS `{name}`"
            for name in design.numeric
        ],
        *[f"`{name}`" for name in (by, *design.categorical)],
    )


def _compute_next_cells(
    df: DataFrame,
    by: str,
    design: Design,
    active_searches: Mapping[Hashable, NewtonSearch],
    high_card_col: HighCardinalityColumn | None = None,
) -> DataFrame:
    """Aggregate the cells for each active search at its candidate coefficients."""
    models = {
        key: high_card_col.attach(key, s.model) if high_card_col else s.model
        for key, s in active_searches.items()
    }
    feature_scales = {
        key: search.units for key, search in active_searches.items() if search.units
    }
    return _aggregate_cells(
        with_unchecked_margin(df, by, models, "inner"), by, design, feature_scales
    )


def _aggregate_cells(
    scored_df: DataFrame,
    by: str,
    design: Design,
    feature_scales: Mapping[Hashable, Mapping[str, float]],
) -> DataFrame:
    """Aggregate each cell's loss, gradient and information matrix at the current ``margin``.

    ``information`` holds the upper triangle in row-major order.
    """
    features = [f"`{name}`" for name in design.numeric]
    inputs = ["1D", *features]
    if feature_scales:
        divisors = {
            key: [scales.get(name, 1.0) for name in design.numeric]
            for key, scales in feature_scales.items()
        }
        scored_df = with_value_per_key(
            scored_df, by, "_units", divisors, "array<double>", design.numeric
        )
        inputs[1:] = [
            f"({x} / coalesce(_units[{i}], 1D))" for i, x in enumerate(features)
        ]
    array_aggs = {
        "extent": [f"max(abs({x}) * _is_live)" for x in ("_sign", *features)],
        "gradient": [f"sum(_residual * {x})" for x in inputs],
        "information": [
            f"sum(_variance * {x} * {y})"
            for x, y in combinations_with_replacement(inputs, 2)
        ],
    }
    agg_exprs = ["count(*) AS n_rows", "sum(_loss) AS loss", "min(_agreement) AS worst"]
    agg_exprs += [
        f"array({', '.join(exprs)}) AS {name}" for name, exprs in array_aggs.items()
    ]
    return (
        scored_df.selectExpr(
            "*",
            "_sign * coalesce(margin, 0D) AS _agreement",
            f"if(_agreement >= {SATURATION}, 0D, 1D) AS _is_live",
            # Use the odds of the less likely label to avoid overflow and loss of precision.
            "exp(-abs(_agreement)) * _is_live AS _odds",
            "greatest(-_agreement, 0D) + log1p(_odds) AS _loss",
            "_sign * if(_agreement > 0, _odds, 1D) / (1 + _odds) AS _residual",
            "_odds / ((1 + _odds) * (1 + _odds)) AS _variance",
        )
        .groupBy(by, *design.categorical)
        .agg(*map(F.expr, agg_exprs))
    )
