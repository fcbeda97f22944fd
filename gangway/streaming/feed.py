"""Streaming jobs that prepare, score and upsert check-in records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gangway.operators.partitioning import cached
from gangway.passengers import (
    FEED_ORDER_COLUMNS,
    MODEL_INPUTS,
    UNLABELLED_COLUMNS,
    prepare,
)
from gangway.plans.modelling.scoring import predict_survival
from gangway.plans.modelling.training import fit_survival_model
from gangway.sources.keyed_table import KeyedTable
from gangway.sources.models import load_fit, save_fit
from gangway.sources.outputs import VersionedFolder
from gangway.sources.scratch import make_scratch_path
from gangway.sources.tables import SCHEMAS, read_table, stream_table
from gangway.streaming.runner import BatchLog, for_each_batch

_ID_COLUMNS = ("record_id", "passenger_id")
_PREDICTIONS_SCHEMA = (
    "record_id bigint, passenger_id bigint, probability double, prediction int"
)
_PASSENGER_TABLE_SCHEMA = (
    f"{SCHEMAS['passengers']}, record_id bigint, recorded_at timestamp"
)


def get_passenger_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the stored passenger table. Upserts overwrite every column except the label."""
    return KeyedTable(
        spark,
        f"{folder}/table",
        StructType.fromDDL(_PASSENGER_TABLE_SCHEMA),
        key=["passenger_id"],
        recency=FEED_ORDER_COLUMNS,
        kept=["survived"],
    )


def stream_prepare_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Drop duplicate and incomplete records, derive the five features and append to a table."""
    batch_log = BatchLog(spark, folder or make_scratch_path(spark, "prepared-feed"))

    def write_batch(batch: DataFrame, path: str) -> None:
        batch_log.first_arrivals(batch, "record_id", "prepared").write.parquet(
            f"{path}/prepared"
        )

    feed = stream_table(spark, data_dir, "passenger_feed")
    prepared = prepare(feed, UNLABELLED_COLUMNS, carry=_ID_COLUMNS)
    batch_log.start(prepared, write_batch, every).awaitTermination()
    return batch_log.read_all(prepared.schema, "prepared")


def stream_score_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming records with a saved model and return the predictions.

    The model is fitted on the first run and saved to ``<folder>/model``. Each batch appends to the
    ``predictions`` and ``quarantine`` tables in one atomic commit. Records that cannot be scored
    are quarantined with their inputs and a ``reason``.
    """
    folder = folder or make_scratch_path(spark, "scored-feed")
    model_folder = f"{folder}/model"
    if not VersionedFolder(spark, model_folder).versions():
        save_fit(
            spark,
            fit_survival_model(read_table(spark, data_dir, "passengers")),
            model_folder,
        )
    fit = load_fit(spark, model_folder)
    batch_log = BatchLog(spark, folder)

    def write_batch(batch: DataFrame, path: str) -> None:
        new_records = batch_log.first_arrivals(
            batch, "record_id", "predictions", "quarantine"
        )
        status = F.col("status")
        with cached(predict_survival(new_records, fit)) as scored:
            valid = scored.filter(status == "scored")
            invalid = scored.filter(status != "scored")
            valid.select(*_ID_COLUMNS, "probability", "prediction").write.parquet(
                f"{path}/predictions"
            )
            invalid.select(*batch.columns, status.alias("reason")).write.parquet(
                f"{path}/quarantine"
            )

    feed = stream_table(spark, data_dir, "passenger_feed").select(
        *_ID_COLUMNS, *MODEL_INPUTS
    )
    batch_log.start(feed, write_batch, every).awaitTermination()
    return batch_log.read_all(_PREDICTIONS_SCHEMA, "predictions")


def stream_upsert_passengers(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert new and corrected feed records into a stored copy of the passenger table.

    Each passenger's latest record is retained regardless of arrival order, so no deduplication
    state is needed. ``record_id`` identifies that record and is null for passengers without one.
    """
    folder = folder or make_scratch_path(spark, "passenger-register")
    passenger_table = get_passenger_table(spark, folder)
    passenger_table.start_from(read_table(spark, data_dir, "passengers"))
    feed = stream_table(spark, data_dir, "passenger_feed")
    for_each_batch(feed, passenger_table.upsert, folder, every).awaitTermination()
    return passenger_table.read().drop("recorded_at")
