"""Null-safe predicates for missing and non-finite values. They always return true or false."""

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField


def get_required_fields(df: DataFrame, columns: Iterable[str]) -> list[StructField]:
    """Return the schema fields for ``columns``, or raise ``ValueError`` listing missing ones."""
    schema, columns = df.schema, list(columns)
    missing_columns = [name for name in columns if name not in schema.names]
    if missing_columns:
        raise ValueError(f"the input lacks the column(s) {', '.join(missing_columns)}")
    return [schema[name] for name in columns]


def is_floating(field: StructField) -> bool:
    """Return whether the field is floating-point and so can hold NaN and infinity."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_finite(value: Column) -> Column:
    """Check that ``value`` is not null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def all_present(df: DataFrame, columns: Iterable[str]) -> Column:
    """Check that none of ``columns`` is null or NaN. Empty strings count as present.

    Unlike the ``dropna`` predicate, these null checks are pushed down to the Parquet scan.
    """
    fields = get_required_fields(df, columns)
    predicates = [F.isnotnull(field.name) for field in fields]
    predicates += [~F.isnan(field.name) for field in fields if is_floating(field)]
    return reduce(operator.and_, predicates, F.lit(True))


def all_finite(df: DataFrame, columns: Iterable[str]) -> Column:
    """Check that none of ``columns`` is null, NaN or infinite."""
    predicates = [
        is_finite(F.col(field.name)) if is_floating(field) else F.isnotnull(field.name)
        for field in get_required_fields(df, columns)
    ]
    return reduce(operator.and_, predicates, F.lit(True))


def missing_flags(df: DataFrame, columns: Iterable[str]) -> dict[str, Column]:
    """Map each of ``columns`` to a flag that is true where it is null or NaN."""
    return {name: ~all_present(df, [name]) for name in columns}


def count_missing(flags: Mapping[str, Column]) -> Column:
    """Count the ``missing_flags`` that are set in each row."""
    return reduce(operator.add, [flag.cast("int") for flag in flags.values()])
