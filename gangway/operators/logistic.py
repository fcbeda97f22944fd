"""Logistic regression models and scoring with native column expressions."""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.functions.constants import nested_literal, map_literal, create_local_df
from gangway.functions.metrics import predicted_label, sigmoid
from gangway.functions.missing import all_finite
from gangway.operators.joins import lookup_join

INTERCEPT = "intercept"

# Map literal lookups are linear scans, so a hash join is faster above this many models.
MAX_INLINE_MODELS = 64

_MODEL_TYPE = """struct<
    intercept: double, slopes: array<double>, effects: array<map<string, double>>,
    numbers: array<bigint>
>"""


@dataclass(frozen=True)
class Design:
    """A model specification: label, features and regularization.

    ``label`` is 0 or 1. ``categorical`` string columns are one-hot encoded, dropping the least
    frequent value. ``penalty`` is the strength of a ridge penalty on the standardized coefficients.
    """

    label: str
    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    penalty: float = 0.0

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.label, *self.features)

    def adding(
        self, numeric: Sequence[str] = (), categorical: Sequence[str] = ()
    ) -> "Design":
        """Return a copy with the given features added, skipping duplicates."""
        return replace(
            self,
            numeric=tuple(dict.fromkeys((*self.numeric, *numeric))),
            categorical=tuple(dict.fromkeys((*self.categorical, *categorical))),
        )

    def without(self, feature: str) -> "Design":
        """Return a copy with ``feature`` removed."""
        return replace(
            self,
            numeric=tuple(name for name in self.numeric if name != feature),
            categorical=tuple(name for name in self.categorical if name != feature),
        )


@dataclass(frozen=True)
class EffectTable:
    """The effects of a high-cardinality ``column``, stored in a DataFrame rather than collected.

    ``rows`` has ``number``, ``category``, ``effect``, ``std_error`` and ``is_baseline``. Models
    that were fitted together share the DataFrame and are identified by ``number``.
    """

    column: str
    rows: DataFrame
    number: int


@dataclass(frozen=True)
class LogisticModel:
    """Fitted coefficients and the categorical encoding used to fit them.

    ``slopes`` are log-odds per unscaled unit. ``effects`` lists, for each categorical column, the
    values seen in training from most to least frequent. The last is the baseline, with effect 0.
    One column may have its effects in a ``table`` instead.
    """

    intercept: float
    slopes: dict[str, float]
    effects: dict[str, dict[str, float]]
    table: EffectTable | None = None

    def terms(self) -> dict[str, float]:
        """Return in-memory coefficients by name: intercept, ``column=value`` terms, then slopes."""
        categorical_terms = {
            f"{column}={value}": effect
            for column, effects in self.effects.items()
            for value, effect in list(effects.items())[:-1]
        }
        return {INTERCEPT: self.intercept, **categorical_terms, **self.slopes}


def with_margin(df: DataFrame, model: LogisticModel | None) -> DataFrame:
    """Add ``margin``, the log-odds of label 1.

    It is null for a row with a null, NaN or infinite feature or a category unseen in training,
    and for every row if there is no model.
    """
    models = {} if model is None else {0: model}
    return with_group_margin(df.withColumn("_only", F.lit(0)), "_only", models).drop(
        "_only"
    )


def with_group_margin(
    df: DataFrame, by: str, models: Mapping[Hashable, LogisticModel]
) -> DataFrame:
    """Like ``with_margin``, but score each row with the model keyed by its ``by`` column."""
    finite_margin = F.expr("if(abs(margin) < double('inf'), margin, NULL)")
    return with_unchecked_margin(df, by, models).withColumn("margin", finite_margin)


def with_unchecked_margin(
    df: DataFrame, by: str, models: Mapping[Hashable, LogisticModel], how: str = "left"
) -> DataFrame:
    """Add a ``margin`` that may be infinite or NaN. ``how="inner"`` drops rows without a model."""
    numeric = sorted({name for model in models.values() for name in model.slopes})
    categorical = sorted({name for model in models.values() for name in model.effects})
    tables = {
        model.table.rows: model.table.column for model in models.values() if model.table
    }
    coefficients = {
        key: {
            "intercept": model.intercept,
            "slopes": [model.slopes.get(name) for name in numeric],
            "effects": [model.effects.get(name) for name in categorical],
            "numbers": [
                (
                    model.table.number
                    if model.table and model.table.rows is table
                    else None
                )
                for table in tables
            ],
        }
        for key, model in models.items()
    }
    # A model's coefficient is null for any feature that only other models use.
    terms = [
        f"if(_model.slopes[{i}] IS NULL, 0D, _model.slopes[{i}] * `{name}`)"
        for i, name in enumerate(numeric)
    ] + [
        f"if(_model.effects[{i}] IS NULL, 0D, try_element_at(_model.effects[{i}], `{name}`))"
        for i, name in enumerate(categorical)
    ]
    matched_df = with_value_per_key(
        df, by, "_model", coefficients, _MODEL_TYPE, numeric, how
    )
    scored_df = matched_df.withColumn(
        "margin", F.expr(" + ".join(["_model.intercept", *terms]))
    )
    for i, (table, column) in enumerate(tables.items()):
        model_id = F.col("_model.numbers")[i]
        keyed_df = scored_df.withColumn(
            "_key", F.concat(model_id.cast("string"), F.lit(":"), column)
        )
        effects_df = table.selectExpr(
            "concat(number, ':', category) AS _key", "effect AS _effect"
        )
        joined_df = lookup_join(keyed_df, effects_df, "_key", [by, *numeric], "left")
        effect = F.when(model_id.isNull(), 0.0).otherwise(F.col("_effect"))
        scored_df = joined_df.withColumn("margin", F.col("margin") + effect).select(
            *scored_df.columns
        )
    return scored_df.drop("_model")


def with_value_per_key(
    df: DataFrame,
    by: str,
    output_col: str,
    values: Mapping[Hashable, dict | list],
    data_type: str,
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Add ``output_col`` by looking up ``by`` in ``values``, inlined if small, otherwise joined."""
    key_type = df.schema[by].dataType.simpleString()
    if len(values) > MAX_INLINE_MODELS:
        schema = f"`{by}` {key_type}, {output_col} {data_type}"
        lookup_df = create_local_df(df.sparkSession, values.items(), schema)
        return lookup_join(df, lookup_df, by, [by, *salt_cols], how)
    indices = range(MAX_INLINE_MODELS + 1)
    if key_type in ("int", "bigint") and all(key in indices for key in values):
        lookup_array = nested_literal(
            [values.get(key) for key in indices], f"array<{data_type}>"
        )
        value = F.get(lookup_array, F.col(by).try_cast("int"))
    else:
        value = F.try_element_at(map_literal(values, key_type, data_type), by)
    matched_df = df.withColumn(output_col, value)
    return matched_df.filter(F.isnotnull(output_col)) if how == "inner" else matched_df


def with_predictions(scored_df: DataFrame) -> DataFrame:
    """Add ``probability`` and the 0/1 ``prediction`` to rows that have a ``margin``."""
    probability = sigmoid(F.col("margin"))
    return scored_df.withColumns(
        {"probability": probability, "prediction": predicted_label(probability)}
    )


def scoring_status(scored_df: DataFrame, design: Design) -> Column:
    """Return each row's status: ``scored``, ``missing_feature`` or ``unseen_<column>``."""
    return (
        F.when(~all_finite(scored_df, design.features), "missing_feature")
        .when(F.isnull("margin"), "unseen_" + "_or_".join(design.categorical))
        .otherwise("scored")
    )
