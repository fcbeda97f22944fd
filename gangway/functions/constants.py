"""Helpers for converting small Python values to Spark literals and local DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal that is sent to the JVM in one call and constant-folded there."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def map_literal(mapping: Mapping, key_type: str, value_type: str) -> Column:
    """Build a map literal, with support for non-string keys."""
    entries = [{"key": key, "value": value} for key, value in mapping.items()]
    entry_type = f"struct<key: {key_type}, value: {value_type}>"
    return F.map_from_entries(nested_literal(entries, f"array<{entry_type}>"))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local relation, which has exact size stats and needs no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
