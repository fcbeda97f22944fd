"""Assign surrogate keys to pooled datasets whose passenger IDs overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.operators.ordering import with_row_numbers
from gangway.sources.tables import read_table


def number_pooled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a consecutive ``pooled_id`` starting at 1, ordered by trial and passenger ID."""
    key_columns = ["trial", "passenger_id"]
    keys = read_table(spark, data_dir, "trial_passengers").select(*key_columns)
    return with_row_numbers(keys, [], key_columns).select(
        *key_columns, F.col("row_number").alias("pooled_id")
    )
