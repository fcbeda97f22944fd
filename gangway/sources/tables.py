"""Input tables, each stored as a ``NAME.parquet`` file or folder in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

_PASSENGER_FIELDS_DDL = (
    "pclass int, full_name string, sex string, age double, sibsp int, parch int, "
    "ticket string, fare double, cabin string, embarked string"
)

SCHEMAS = {
    "passengers": f"passenger_id bigint, survived int, {_PASSENGER_FIELDS_DDL}",
    "trial_passengers": f"trial bigint, passenger_id bigint, survived int, {_PASSENGER_FIELDS_DDL}",
    "passenger_feed": (
        f"record_id bigint, passenger_id bigint, {_PASSENGER_FIELDS_DDL}, "
        "recorded_at timestamp, received_at timestamp"
    ),
    "outcome_reports": "report_id bigint, passenger_id bigint, survived int, reported_at timestamp",
    "outside_scores": (
        "score_id bigint, model_name string, passenger_id bigint, survived int, "
        "score double, scored_at timestamp"
    ),
    "manifest_lines": "file_id bigint, line_no bigint, line_text string",
    "name_pool": "entry_id bigint, name_kind string, name_text string",
}

_BATCH_BYTES_PER_CORE = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so a missing column is not silently read as nulls."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream with its declared schema, picking up new files as they are added.

    Micro-batches are limited to ``files_per_batch`` files if set, or else sized to the cluster.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The streaming file source accepts a single file only if the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
