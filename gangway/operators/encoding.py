"""Category indexing, one-hot encoding and feature assembly using DataFrames and arrays.

The index is a DataFrame, so columns can have any cardinality. Its ordering matches MLlib's
``StringIndexer`` and the vectors match ``OneHotEncoder``, but empty strings and single-valued
columns are also supported.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.functions.features import indicator
from gangway.operators.joins import lookup_join
from gangway.operators.ordering import with_row_numbers


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one ``(*id_cols, column_name, category)`` row per non-null value."""
    unpivoted_df = df.unpivot(list(id_cols), list(columns), "column_name", "category")
    return unpivoted_df.filter(F.isnotnull("category"))


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, category, n_rows)`` per distinct non-null value in ``columns``."""
    unpivoted_df = unpivot_categories(df, columns)
    return unpivoted_df.groupBy("column_name", "category").agg(
        F.count("*").alias("n_rows")
    )


def most_frequent_first() -> list[Column]:
    """Return sort keys for ``count_categories``: descending count, ties in code-point order."""
    return [F.desc("n_rows"), F.asc("category")]


def build_category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return category counts with a 0-based ``category_index`` and ``n_categories`` per column."""
    counts_df = count_categories(df, columns)
    return with_row_numbers(counts_df, ["column_name"], most_frequent_first()).select(
        *counts_df.columns,
        (F.col("row_number") - 1).cast("int").alias("category_index"),
        F.col("group_size").cast("int").alias("n_categories"),
    )


def with_one_hot(
    df: DataFrame, index_df: DataFrame, columns: Sequence[str], row_key: Sequence[str]
) -> DataFrame:
    """Add ``<column>_index`` and ``<column>_vec`` using the output of ``build_category_index``.

    The last category is dropped from the vector and encoded as all zeros. Both columns are null
    for values missing from the index.
    """
    position = F.col("category_index")
    vector_size = F.col("n_categories") - 1
    full_vector = F.array_insert(
        F.array_repeat(F.lit(0.0), vector_size), position + 1, F.lit(1.0)
    )
    for column in columns:
        lookup_df = index_df.filter(F.col("column_name") == column).select(
            F.col("category").alias(column), "category_index", "n_categories"
        )
        df = lookup_join(df, lookup_df, column, row_key, "left").select(
            *df.columns,
            position.alias(f"{column}_index"),
            F.slice(full_vector, 1, vector_size).alias(f"{column}_vec"),
        )
    return df


def with_target_rates(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    row_key: Sequence[str],
    smoothing: float,
) -> DataFrame:
    """Apply leave-one-out target encoding, adding ``n_<column>`` and ``<column>_rate``.

    ``n_<column>`` counts the other labelled rows with the same value. The rate is their mean label,
    smoothed towards the mean of all other rows with a pseudo-count of ``smoothing``. A row's own
    label is excluded to prevent target leakage. Null values never match.
    """
    labelled, positive = (
        indicator(cond) for cond in (F.col(label_col).isin(0, 1), F.col(label_col) == 1)
    )
    count_exprs = [F.sum(labelled).alias("_n"), F.sum(positive).alias("_ones")]
    total_labelled, total_positive = (
        F.lit(total or 0) for total in df.agg(*count_exprs).first()
    )
    prior = F.try_divide(total_positive - positive, total_labelled - labelled)
    encoded_df = df
    for column in columns:
        n_other = F.zeroifnull(F.col("_n") - labelled)
        n_other_positive = F.zeroifnull(F.col("_ones") - positive)
        rate = F.try_divide(n_other_positive + smoothing * prior, n_other + smoothing)
        encoded_df = lookup_join(
            encoded_df, df.groupBy(column).agg(*count_exprs), column, row_key, "left"
        ).select(
            *encoded_df.columns,
            n_other.alias(f"n_{column}"),
            rate.alias(f"{column}_rate"),
        )
    return encoded_df


def feature_vector(input_cols: Sequence[str], encoded_cols: Collection[str]) -> Column:
    """Assemble ``input_cols`` into an array of doubles, using one-hot vectors for encoded ones."""
    return F.concat(
        *[
            (
                F.col(f"{name}_vec")
                if name in encoded_cols
                else F.array(F.col(name).cast("double"))
            )
            for name in input_cols
        ]
    )
