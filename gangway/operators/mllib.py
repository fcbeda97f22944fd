"""MLlib pipelines, for tree models and for serving tools that expect a ``PipelineModel``.

Each pipeline starts with a string indexer that gives every value of the design's categorical
columns its own index. The indexer is part of the model, so a saved pipeline needs no lookup table.
"""

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gangway.functions.draws import DEFAULT_SEED
from gangway.functions.metrics import predicted_label
from gangway.functions.missing import all_finite
from gangway.operators.encoding import most_frequent_first
from gangway.operators.joins import lookup_join
from gangway.operators.logistic import Design
from gangway.operators.partitioning import cached

# At or above this cardinality, a join replaces isin() to detect unseen categories (same result).
_MAX_INLINE_CATEGORIES = 255

_NUMERIC_BINS = 64


def fit_logistic_pipeline(
    rows: DataFrame, design: Design, order: Sequence[str] | None = None
) -> PipelineModel | None:
    """Index, one-hot encode and assemble features in ``order``, then fit a logistic regression.

    Return None if the input is empty.
    """

    def build_stages(n_categories: dict[str, int]) -> list:
        # OneHotEncoder rejects single-category columns, which would produce no features anyway.
        encoded_cols = [name for name, n in n_categories.items() if n > 1]
        # It also names features after the categories and rejects empty strings.
        # Casting the index drops that label metadata.
        cast_exprs = "".join(
            f", int(`{name}_index`) AS `{name}_code`" for name in encoded_cols
        )
        encoder = OneHotEncoder(
            inputCols=[f"{name}_code" for name in encoded_cols],
            outputCols=[f"{name}_vec" for name in encoded_cols],
        )
        input_cols = [
            f"{name}_vec" if name in encoded_cols else name
            for name in order or design.features
            if name in (*encoded_cols, *design.numeric)
        ]
        return [
            SQLTransformer(statement=f"SELECT *{cast_exprs} FROM __THIS__"),
            encoder,
            VectorAssembler(inputCols=input_cols, outputCol="features"),
            LogisticRegression(labelCol=design.label, regParam=design.penalty),
        ]

    return _fit_pipeline(rows, design, build_stages)


def fit_forest(
    rows: DataFrame,
    design: Design,
    n_trees: int = 12,
    depth: int = 7,
    seed: int = DEFAULT_SEED,
) -> PipelineModel | None:
    """Index and assemble features, then fit a random forest. Return None if the input is empty.

    A forest grows all its trees level by level in shared passes, whereas boosting would take
    ``depth`` passes for every tree.
    """

    def build_stages(n_categories: dict[str, int]) -> list:
        input_cols = [
            *design.numeric,
            *[f"{name}_index" for name in design.categorical],
        ]
        forest = RandomForestClassifier(
            labelCol=design.label,
            numTrees=n_trees,
            maxDepth=depth,
            maxBins=max([_NUMERIC_BINS, *n_categories.values()]),
            minInstancesPerNode=10,
            seed=seed,
        )
        return [VectorAssembler(inputCols=input_cols, outputCol="features"), forest]

    return _fit_pipeline(rows, design, build_stages)


def with_pipeline_predictions(
    rows: DataFrame, model: PipelineModel | None, design: Design, train_df: DataFrame
) -> DataFrame:
    """Add ``probability`` and ``prediction``.

    Both are null for a row with a missing feature or a category not present in ``train_df``.
    """
    if model is None:
        null_col = F.lit(None).cast("double")
        return rows.withColumns(
            {"probability": null_col, "prediction": predicted_label(null_col)}
        )

    # The stages raise on unscorable rows, so substitute placeholders and null out the result.
    is_scorable, placeholders = all_finite(rows, design.features), dict.fromkeys(
        design.numeric, 0
    )
    input_df = rows.select(F.struct("*").alias("row"), *design.features)
    for name, categories in zip(design.categorical, model.stages[0].labelsArray):
        if len(categories) < _MAX_INLINE_CATEGORIES:
            is_scorable &= F.col(name).isin(list(categories))
        else:
            seen_df = train_df.select(
                name, F.lit(True).alias(f"{name}_seen")
            ).distinct()
            input_df = lookup_join(input_df, seen_df, name, design.features, "left")
            is_scorable &= F.isnotnull(f"{name}_seen")
        placeholders[name] = categories[0]
    input_df = input_df.select(
        "row",
        is_scorable.alias("scorable"),
        *[
            F.when(is_scorable, F.col(n)).otherwise(value).alias(n)
            for n, value in placeholders.items()
        ],
    )
    # A model trained only on label 0 has no probability entry for label 1.
    probability = F.when(
        F.col("scorable"), 1 - vector_to_array(F.col("probability"))[0]
    )
    scored_df = model.transform(input_df).select(
        "row.*", probability.alias("probability")
    )
    return scored_df.withColumn("prediction", predicted_label(F.col("probability")))


def _fit_pipeline(
    rows: DataFrame, design: Design, build_stages: Callable[[dict[str, int]], list]
) -> PipelineModel | None:
    """Cache the input, build the indexer, then fit the stages built from its category counts."""
    with cached(rows.select(*design.columns)) as train_df:
        labels = [_categories(train_df, name) for name in design.categorical]
        if not all(labels):
            return None
        indexer = StringIndexerModel.from_arrays_of_labels(
            labels,
            list(design.categorical),
            [f"{name}_index" for name in design.categorical],
        )
        stages = build_stages(dict(zip(design.categorical, map(len, labels))))
        return Pipeline(stages=[indexer, *stages]).fit(train_df)


def _categories(rows: DataFrame, column: str) -> list[str]:
    """Return the column's distinct values in index order, most frequent first."""
    counts_df = rows.groupBy(F.col(column).alias("category")).agg(
        F.count("*").alias("n_rows")
    )
    return [row.category for row in counts_df.orderBy(*most_frequent_first()).collect()]
