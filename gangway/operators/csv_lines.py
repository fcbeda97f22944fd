"""Parse CSV files delivered as ``(file_id, line_no, line_text)`` rows, with the header on line 1.

Lines are validated independently, so a large file can be processed in parallel across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from gangway.functions import csv_text
from gangway.functions.features import first_matching
from gangway.operators.joins import lookup_join

LINE_KEY = ("file_id", "line_no")

BAD_QUOTING = "bad_quoting"
BAD_FIELD_COUNT = "bad_field_count"
BAD_NUMBER = "bad_number"
LOADED, QUARANTINED = "loaded", "quarantined"


def is_header() -> Column:
    """Return whether a line is its file's header."""
    return F.col("line_no") == 1


def is_data_line() -> Column:
    """Return whether a line comes after the header and is not empty."""
    return (F.col("line_no") > 1) & (F.col("line_text") != "")


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Add the ``fields`` array, which is null if the line has malformed quoting."""
    return lines_df.withColumn(
        "fields", _evaluate_once(csv_text.split_fields(F.col("line_text")))
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Add the typed columns of ``schema`` and an error ``reason``, which is null for valid lines.

    For an invalid number, ``bad_column`` names the first column that failed to cast. Malformed
    lines never raise an error.
    """
    has_all_fields = F.array_size("fields") == len(schema)
    format_error = F.when(F.isnull("fields"), BAD_QUOTING).when(
        ~has_all_fields, BAD_FIELD_COUNT
    )
    raw_values = F.struct(
        *[F.get("fields", i).alias(name) for i, name in enumerate(schema.names)]
    )
    raw_df = with_fields(lines_df).select(
        *lines_df.columns,
        format_error.alias("reason"),
        F.inline(F.array(F.when(has_all_fields, raw_values))),
    )

    typed_values = F.struct(
        *[
            csv_text.cast_field(F.col(field.name), field.dataType).alias(field.name)
            for field in schema
        ]
    )
    bad_column = first_matching(
        (F.isnull(F.col("values")[field.name]) & (F.col(field.name) != ""), field.name)
        for field in schema
        if field.dataType != StringType()
    ).cast("string")
    return raw_df.withColumn("values", _evaluate_once(typed_values)).select(
        *lines_df.columns,
        "values.*",
        F.coalesce("reason", F.when(bad_column.isNotNull(), BAD_NUMBER)).alias(
            "reason"
        ),
        bad_column.alias("bad_column"),
    )


def classify_lines(parsed_df: DataFrame, schema: StructType) -> DataFrame:
    """Add a loaded or quarantined ``status`` to the output of ``parse_lines``.

    Typed values are kept only for loaded lines, and raw text only for quarantined lines. A single
    write partitioned by status stores both, which keeps them consistent.
    """
    is_valid = F.isnull("reason")
    return parsed_df.select(
        *LINE_KEY,
        *[F.when(is_valid, F.col(name)).alias(name) for name in schema.names],
        F.when(~is_valid, F.col("line_text")).alias("line_text"),
        "reason",
        "bad_column",
        F.when(is_valid, LOADED).otherwise(QUARANTINED).alias("status"),
    )


def get_loaded_lines(classified_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the valid, typed rows with their line keys."""
    return classified_df.filter(F.col("status") == LOADED).select(
        *LINE_KEY, *schema.names
    )


def get_quarantined_lines(classified_df: DataFrame) -> DataFrame:
    """Return the quarantined lines with their raw text and error details."""
    quarantined_df = classified_df.filter(F.col("status") == QUARANTINED)
    return quarantined_df.select(*LINE_KEY, "line_text", "reason", "bad_column")


def infer_file_schemas(lines_df: DataFrame) -> DataFrame:
    """Return the name, narrowest compatible type and non-empty value count of each file's columns.

    Repeated headers and lines with malformed quoting or the wrong field count are ignored.
    A column without values defaults to ``string``.
    """
    headers_df = with_fields(lines_df.filter(is_header()))
    header_lookup_df = headers_df.select(
        "file_id",
        F.col("line_text").alias("header"),
        F.array_size("fields").alias("width"),
    )
    records_df = (
        with_fields(
            lookup_join(
                lines_df.filter(is_data_line()), header_lookup_df, "file_id", LINE_KEY
            )
        )
        .filter(F.col("line_text") != F.col("header"))
        .filter(F.array_size("fields") == F.col("width"))
    )
    column_stats_df = (
        records_df.select("file_id", F.posexplode("fields").alias("position", "field"))
        .filter(F.col("field") != "")
        .groupBy("file_id", "position")
        .agg(
            F.max(csv_text.infer_type_index(F.col("field"))).alias("widest"),
            F.count("*").alias("n_values"),
        )
    )
    data_type = F.get(F.lit(list(csv_text.INFERRED_TYPES)), "widest")
    return (
        headers_df.select(
            "file_id", F.posexplode("fields").alias("position", "heading")
        )
        .join(column_stats_df, ["file_id", "position"], "left")
        .select(
            "file_id",
            (F.col("position") + 1).alias("column_no"),
            csv_text.unescape_field(F.col("heading")).alias("column_name"),
            F.coalesce(data_type, F.lit("string")).alias("data_type"),
            F.coalesce("n_values", F.lit(0)).alias("n_values"),
        )
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a one-row generator so downstream filters cannot inline and recompute it."""
    return F.explode(F.array(expr))
