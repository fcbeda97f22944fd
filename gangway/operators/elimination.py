"""Fit a high-cardinality categorical column without collecting its values to the driver.

Each row has exactly one category, so the column's block of the information matrix is diagonal.
Spark aggregates its Schur complement, which leaves a small system for the other terms. Once that
is solved, each category's step is back-substituted from its own aggregates, also in Spark.
"""

from collections import defaultdict
from collections.abc import Hashable, Mapping
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.functions.constants import create_local_df
from gangway.operators.joins import broadcast_if_small
from gangway.operators.logistic import INTERCEPT, Design, EffectTable, LogisticModel
from gangway.operators.newton import (
    GRADIENT,
    SATURATION,
    EliminatedBlock,
    Fit,
    NewtonSearch,
)
from gangway.sources.scratch import checkpoint_reliably, materialize

# A category with only one label has no finite effect, so it is set directly to this magnitude.
_FULL_SATURATION = SATURATION + 10
# Clip other categories' own steps, since the quadratic approximation is poor with few rows.
_MAX_STEP = 4.0


class HighCardinalityColumn:
    """Tracks the effects of the highest-cardinality categorical column for all models in a fit.

    The state has one row per model ``number`` and ``category``, with the ``effect`` to evaluate
    next. From the model's best pass so far, it also stores the effect (``best``), the information
    (``weight``), the step with all other terms held fixed (``own_step``) and the weighted
    ``means`` of the other terms.
    """

    def __init__(
        self,
        df: DataFrame,
        by: str,
        full_design: Design,
        designs: Mapping[Hashable, Design],
    ):
        cardinalities = df.agg(
            *map(F.approx_count_distinct, full_design.categorical)
        ).first()
        _, self.name = max(zip(cardinalities, full_design.categorical))
        self._spark, self._by, self._narrow = (
            df.sparkSession,
            by,
            full_design.without(self.name),
        )

        counts_df = checkpoint_reliably(
            df.groupBy(F.col(by).alias("key"), F.col(self.name).alias("category")).agg(
                F.count("*").alias("n"), F.avg("_sign").alias("mean_sign")
            )
        )
        rarest_category = F.max(F.struct(-F.col("n"), "category"))["category"]
        has_null = F.bool_or(F.isnull("category"))
        model_stats = (
            counts_df.groupBy("key")
            .agg(F.sum("n"), rarest_category, has_null)
            .collect()
        )
        self.keys = [stats.key for stats in model_stats]
        self._numbers = {}
        model_rows = []
        for model_id, (key, n_rows, baseline, has_null_category) in enumerate(
            model_stats
        ):
            if self.name in designs[key].categorical:
                if has_null_category:
                    raise ValueError(f"{self.name} must not be null in training rows")
                self._numbers[key] = model_id
                model_rows.append(
                    (
                        model_id,
                        key,
                        float(n_rows),
                        baseline,
                        float(designs[key].penalty),
                    )
                )

        schema = f"key {dict(counts_df.dtypes)['key']}, total double, baseline string, penalty double"
        self._state = counts_df.join(
            self._per_model(model_rows, schema), "key"
        ).selectExpr(
            "number",
            "key",
            "category",
            "category = baseline AS is_baseline",
            "penalty * n * (total - n) / greatest(total - 1, 1) AS pull",
            "if(is_baseline OR penalty > 0 OR abs(mean_sign) < 1, 0D, mean_sign) AS only_label",
            f"only_label * {_FULL_SATURATION} AS effect",
            "effect AS best",
            "0D AS weight",
            "0D AS own_step",
            f"map('{INTERCEPT}', 0D) AS means",
        )

    def attach(self, key: Hashable, model: LogisticModel) -> LogisticModel:
        """Return ``model`` with this column's current effects, if its design uses the column."""
        if key not in self._numbers:
            return model
        return replace(
            model, table=EffectTable(self.name, self._state, self._numbers[key])
        )

    def eliminate(
        self, cells_df: DataFrame
    ) -> tuple[pa.Table, Mapping[Hashable, EliminatedBlock]]:
        """Return a pass's cells aggregated over this column, and each model's eliminated block."""
        cells_df = checkpoint_reliably(cells_df)
        self._measured = checkpoint_reliably(
            self._state.join(self._category_sums(cells_df), ["key", "category"], "left")
            .withColumn("new_weight", F.col("sums")[INTERCEPT] + F.col("pull"))
            .withColumn(
                "slope", F.col("sums")[GRADIENT] - F.col("pull") * F.col("effect")
            )
            .withColumn("new_step", F.zeroifnull(F.try_divide("slope", "new_weight")))
            .withColumn(
                "new_means", _weighted_means(F.col("sums"), F.col("new_weight"))
            )
            .drop("sums", "slope")
        )
        free_effects_df = self._measured.filter(
            F.isnotnull("new_weight") & ~F.col("is_baseline")
        )
        entries = F.map_concat("new_means", F.create_map(F.lit(GRADIENT), "new_step"))
        products_df = (
            free_effects_df.select("*", F.explode(entries).alias("a", "x"))
            .select("*", F.explode(entries).alias("b", "y"))
            .groupBy("key", "a", "b")
            .agg(F.expr("sum(new_weight * x * y)"))
        )
        products = defaultdict(dict)
        for key, term_a, term_b, product in products_df.collect():
            products[key][term_a, term_b] = product
        summary_df = free_effects_df.groupBy("key").agg(
            F.expr("sum(pull * effect * effect) / 2"),
            F.expr("max(abs(new_step))"),
            F.expr("min(new_weight) > 0"),
        )
        blocks = {
            key: EliminatedBlock(*stats, products[key])
            for key, *stats in summary_df.collect()
        }
        return self._narrow_cells(cells_df), defaultdict(EliminatedBlock, blocks)

    def follow(self, searches: Mapping[Hashable, NewtonSearch]) -> None:
        """Update the category effects to match the latest step of each Newton search."""
        step_rows = [
            (self._numbers[key], search.improved, float(search.share), search.move())
            for key, search in searches.items()
            if key in self._numbers
        ]
        schema = "improved boolean, share double, move map<string, double>"
        joined_df = self._measured.join(
            self._per_model(step_rows, schema), "number", "left"
        )
        clipped_step = F.expr(f"""CASE
            WHEN only_label != 0 AND new_step != 0 THEN only_label * {_FULL_SATURATION}
            ELSE greatest(least(new_step, {_MAX_STEP}), -{_MAX_STEP}) END""")
        new_values = {
            "best": F.col("effect"),
            "weight": F.col("new_weight"),
            "own_step": clipped_step,
            "means": F.col("new_means"),
        }
        should_update = F.col("improved") & ~F.col("is_baseline")
        updates = {
            name: F.when(should_update, new).otherwise(F.col(name))
            for name, new in new_values.items()
        }
        next_effect = F.expr("best + share * own_step") - _dot(
            F.col("means"), F.col("move")
        )
        # A checkpoint would inherit the size estimate, whose digit count doubles with the joins
        # in each pass.
        self._state = materialize(
            joined_df.withColumns(updates)
            .withColumn("effect", F.coalesce(next_effect, "effect"))
            .select(*self._state.columns),
            "effects",
        )

    def results(self, searches: Mapping[Hashable, NewtonSearch]) -> dict[Hashable, Fit]:
        """Return the final fits, each with its table of effects and their standard errors."""
        covariances = []
        for key, model_id in self._numbers.items():
            terms, matrix = (
                searches[key].model.terms(),
                searches[key].covariance().tolist(),
            )
            covariance_by_term = {
                term: dict(zip(terms, row)) for term, row in zip(terms, matrix)
            }
            covariances.append((model_id, covariance_by_term))
        covariance_df = self._per_model(
            covariances, "covariance map<string, map<string, double>>"
        )
        means = F.col("means")
        propagated_variance = _dot(
            means, F.transform_values("covariance", lambda _, row: _dot(means, row))
        )
        std_error = F.sqrt(
            F.try_divide(F.lit(1.0), "weight") + propagated_variance
        ).alias("std_error")
        self._state = self._state.join(covariance_df, "number").select(
            "number", "category", "effect", std_error, "is_baseline"
        )
        return {
            key: replace(search.result, model=self.attach(key, search.result.model))
            for key, search in searches.items()
        }

    def _per_model(self, rows: list[tuple], schema: str) -> DataFrame:
        return broadcast_if_small(
            create_local_df(self._spark, rows, f"number bigint, {schema}")
        )

    def _category_sums(self, cells_df: DataFrame) -> DataFrame:
        """Aggregate each category's information matrix row and gradient into ``sums``, by term."""
        information = F.col("information")
        numeric_terms = [INTERCEPT, *self._narrow.numeric]
        entries = [(F.lit(GRADIENT), F.col("gradient")[0])]
        entries += [
            (F.lit(name), information[i]) for i, name in enumerate(numeric_terms)
        ]
        entries += [
            (F.concat(F.lit(f"{name}="), name), information[0])
            for name in self._narrow.categorical
        ]
        terms = F.array(
            *[F.struct(term.alias("term"), x.alias("x")) for term, x in entries]
        )
        return (
            cells_df.select(self._by, self.name, F.inline(terms))
            .toDF("key", "category", "term", "x")
            .dropna(subset=["category", "term"])
            .groupBy("key", "category", "term")
            .agg(F.sum("x").alias("x"))
            .groupBy("key", "category")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("term", "x"))).alias("sums")
            )
        )

    def _narrow_cells(self, cells_df: DataFrame) -> pa.Table:
        n_terms = 1 + len(self._narrow.numeric)
        array_aggs = [("extent", F.max, n_terms), ("gradient", F.sum, n_terms)]
        array_aggs.append(("information", F.sum, n_terms * (n_terms + 1) // 2))
        scalar_aggs = [("n_rows", F.sum), ("loss", F.sum), ("worst", F.min)]
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in scalar_aggs] + [
            F.array(*[agg_func(F.col(name)[i]) for i in range(size)]).alias(name)
            for name, agg_func, size in array_aggs
        ]
        return (
            cells_df.groupBy(self._by, *self._narrow.categorical)
            .agg(*agg_exprs)
            .toArrow()
        )


def _weighted_means(sums: Column, weight: Column) -> Column:
    """Return the weighted mean of each term.

    A saturated category has zero weight, so its effect only offsets changes in the intercept.
    """
    terms = F.map_filter(sums, lambda term, _: term != GRADIENT)
    means = F.transform_values(terms, lambda _, total: total / weight)
    return F.when(weight > 0, means).otherwise(
        F.create_map(F.lit(INTERCEPT), F.lit(1.0))
    )


def _dot(left: Column, right: Column) -> Column:
    """Return the dot product of two maps keyed by term, treating missing terms as 0."""
    products = F.transform_values(left, lambda term, x: x * F.zeroifnull(right[term]))
    return F.aggregate(F.map_values(products), F.lit(0.0), lambda acc, x: acc + x)
