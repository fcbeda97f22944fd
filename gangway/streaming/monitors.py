"""Persisted windowed aggregates that update incrementally and accept arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gangway.functions.dates import seconds_between
from gangway.functions.features import indicator
from gangway.functions.metrics import balanced_accuracy
from gangway.functions.missing import all_present
from gangway.passengers import UNLABELLED_COLUMNS
from gangway.plans.evaluation.scores import (
    MODEL_COLUMN,
    is_valid_score,
    confusion_count_exprs,
)
from gangway.sources.keyed_table import KeyedTable
from gangway.sources.outputs import read_parquet
from gangway.sources.scratch import make_scratch_path
from gangway.sources.tables import stream_table
from gangway.streaming.runner import BatchLog, for_each_batch

LATE_AFTER_SECONDS = 3_600
AUC_WINDOW, AUC_SLIDE = "24 hours", "6 hours"

_HOURLY_COMPLETENESS_SCHEMA = (
    "hour_start timestamp, n_records bigint, n_complete bigint, n_late bigint"
)
_WINDOWED_AUC_SCHEMA = (
    f"{MODEL_COLUMN} string, window_start timestamp, tp bigint, fp bigint, tn bigint, fn bigint, "
    "auc double, batch_id bigint"
)


def compute_sliding_auc(scores: DataFrame) -> DataFrame:
    """Compute confusion counts and the AUC of binary predictions per model and sliding window."""
    return (
        scores.filter(is_valid_score())
        .groupBy(
            MODEL_COLUMN,
            F.window("scored_at", AUC_WINDOW, AUC_SLIDE).alias("window_start"),
        )
        .agg(*confusion_count_exprs())
        .withColumns(
            {"window_start": F.col("window_start.start"), "auc": balanced_accuracy()}
        )
    )


def read_hourly_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``stream_hourly_completeness``. Safe to call while the stream runs."""
    paths = [f"{path}/hours" for path in BatchLog(spark, folder).versions().values()]
    return read_parquet(spark, paths[-1:], _HOURLY_COMPLETENESS_SCHEMA)


def get_windowed_auc_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``stream_running_auc``. Safe to read while the stream runs."""
    schema = StructType.fromDDL(_WINDOWED_AUC_SCHEMA)
    key = [MODEL_COLUMN, "window_start"]
    return KeyedTable(spark, f"{folder}/table", schema, key, recency=["batch_id"])


def stream_hourly_completeness(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track hourly counts of complete records and of records that arrive over an hour late.

    Records are deduplicated by ``record_id`` and grouped by the UTC hour of ``recorded_at``.
    """
    folder = folder or make_scratch_path(spark, "hourly-completeness")
    batch_log = BatchLog(spark, folder)

    def write_batch(batch: DataFrame, path: str) -> None:
        batch_log.first_arrivals(batch, "record_id", "records").write.parquet(
            f"{path}/records"
        )
        new_records = read_parquet(spark, [f"{path}/records"], batch.schema).drop(
            "record_id"
        )
        sum_exprs = [F.sum(name).alias(name) for name in new_records.columns[1:]]
        hourly_counts = (
            read_hourly_completeness(spark, folder)
            .union(new_records)
            .groupBy("hour_start")
            .agg(*sum_exprs)
        )
        hourly_counts.write.parquet(f"{path}/hours")

    feed = stream_table(spark, data_dir, "passenger_feed")
    is_late = seconds_between("recorded_at", "received_at") > LATE_AFTER_SECONDS
    records = feed.filter(F.isnotnull("recorded_at")).select(
        "record_id",
        F.window("recorded_at", "1 hour")["start"].alias("hour_start"),
        F.lit(1).alias("n_records"),
        indicator(all_present(feed, UNLABELLED_COLUMNS)).alias("n_complete"),
        indicator(is_late).alias("n_late"),
    )
    batch_log.start(records, write_batch, every).awaitTermination()
    return read_hourly_completeness(spark, folder)


def stream_running_auc(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each model's AUC over 24-hour windows that slide every six hours."""
    folder = folder or make_scratch_path(spark, "running-auc")
    table = get_windowed_auc_table(spark, folder)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.withColumn("batch_id", F.lit(batch_id)), batch_id)

    windowed_auc = compute_sliding_auc(stream_table(spark, data_dir, "outside_scores"))
    for_each_batch(windowed_auc, upsert_batch, folder, every).awaitTermination()
    return table.read().drop("batch_id")
