"""Load, validate and prepare the raw CSV lines of passenger manifests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.functions.missing import all_present
from gangway.operators import csv_lines
from gangway.operators.partitioning import repartition_small_scan
from gangway.passengers import CSV_HEADER, REQUIRED_COLUMNS, PASSENGER_SCHEMA, prepare
from gangway.sources.outputs import overwrite_table
from gangway.sources.scratch import make_scratch_path
from gangway.sources.tables import read_table


def read_manifest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw manifest lines, repartitioning small inputs so they are parsed in parallel."""
    return repartition_small_scan(
        read_table(spark, data_dir, "manifest_lines"), *csv_lines.LINE_KEY
    )


def load_manifests(lines: DataFrame, folder: str) -> DataFrame:
    """Parse each data line once, quarantine malformed lines and return the rest as typed rows.

    A single write overwrites the table in ``folder``. Partition ``status=loaded`` holds the parsed
    values, and ``status=quarantined`` holds the raw text of rejected lines with the reason.
    """
    parsed = csv_lines.parse_lines(
        lines.filter(csv_lines.is_data_line()), PASSENGER_SCHEMA
    )
    stored = overwrite_table(
        csv_lines.classify_lines(parsed, PASSENGER_SCHEMA), folder, ["status"]
    )
    return csv_lines.get_loaded_lines(stored, PASSENGER_SCHEMA)


def csv_load_typed(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Load the manifest lines with the passenger schema, quarantining malformed lines."""
    lines = read_manifest_lines(spark, data_dir)
    return load_manifests(lines, folder or make_scratch_path(spark, "manifest-lines"))


def prepare_manifests(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Build and save the 15-column, model-ready table from the manifest files.

    Under ``folder``, the table goes to ``prepared`` and loaded and quarantined lines to ``lines``.
    """
    folder = folder or make_scratch_path(spark, "prepared-manifests")
    loaded = load_manifests(read_manifest_lines(spark, data_dir), f"{folder}/lines")
    return overwrite_table(prepare(loaded), f"{folder}/prepared")


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each manifest file's schema from all of its lines."""
    return csv_lines.infer_file_schemas(read_manifest_lines(spark, data_dir))


def manifest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header and count its malformed, incomplete and valid data lines.

    The header may differ from the documented one in case and quoting only.
    """
    parsed = csv_lines.parse_lines(
        read_manifest_lines(spark, data_dir), PASSENGER_SCHEMA
    )
    header_pattern = ",".join(
        f'(?:{csv_name}|"{csv_name}")' for csv_name in CSV_HEADER.values()
    )
    header_ok = csv_lines.is_header() & F.col("line_text").rlike(
        rf"(?i)\A{header_pattern}\z"
    )
    line_status = (
        F.when(~csv_lines.is_data_line(), None)
        .when(F.col("reason") == csv_lines.BAD_NUMBER, "bad_number")
        .when(F.isnotnull("reason"), "bad_shape")
        .when(all_present(parsed, REQUIRED_COLUMNS), "kept")
        .otherwise("incomplete")
    )
    return (
        parsed.withColumn("fate", line_status)
        .groupBy("file_id")
        .agg(
            F.bool_or(header_ok).alias("header_ok"),
            F.count("fate").alias("n_lines"),
            *[
                F.count_if(F.col("fate") == status).alias(f"n_{status}")
                for status in ("bad_shape", "bad_number", "incomplete", "kept")
            ],
        )
    )
