"""Strict validation and parsing of a single RFC 4180 CSV line.

``from_csv`` is lenient: it repairs malformed quoting and parses ``1d`` or ``Infinity`` as numbers.
Input files need strict validation, so these expressions accept only the documented formats.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, LongType, StringType

# Ordered from narrowest to widest: each type accepts every value of the preceding types.
INFERRED_TYPES = ("int", "bigint", "double", "string")

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_FIELD = r'[^",]*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_FIELD})'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_NEXT_FIELD = rf'\G"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})"?+,'
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN)\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes. Return null for malformed quoting."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD), 1)
    return F.when(line.rlike(_LINE), fields)


def unescape_field(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by ``split_fields``."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def cast_field(field: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is empty, malformed or out of range."""
    if isinstance(data_type, StringType):
        return F.when(field != "", unescape_field(field))
    if isinstance(data_type, IntegralType):
        return F.when(field.rlike(_INTEGER), field.try_cast(data_type.simpleString()))
    if isinstance(data_type, DoubleType):
        value = F.when(field.rlike(_DECIMAL), field.try_cast("double"))
        return F.when(F.abs(value) != math.inf, value)
    raise TypeError(f"a CSV field cannot be read as {data_type.simpleString()}")


def infer_type_index(field: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type that fits a non-empty field."""
    long_value = cast_field(field, LongType())
    return (
        F.when(long_value.between(-(2**31), 2**31 - 1), INFERRED_TYPES.index("int"))
        .when(long_value.isNotNull(), INFERRED_TYPES.index("bigint"))
        .when(field.rlike(_DECIMAL), INFERRED_TYPES.index("double"))
        .otherwise(INFERRED_TYPES.index("string"))
    )
