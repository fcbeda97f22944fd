"""Join check-in records with the outcomes that are reported later.

Records and reports are persisted as they arrive, and each micro-batch is joined with the stored
rows in its matching time range. Either side can therefore arrive first or arbitrarily late, and
skewed passenger keys are detected separately for each batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.operators.joins import grid_join
from gangway.passengers import LABEL
from gangway.sources.outputs import read_parquet
from gangway.sources.scratch import make_scratch_path
from gangway.sources.tables import stream_table
from gangway.streaming.runner import BatchLog

MAX_WAIT = timedelta(hours=168)

# Timestamps are stored as microseconds so integer range filters can skip Parquet files.
_MAX_WAIT_MICROS = MAX_WAIT // timedelta(microseconds=1)
_RECORD_COLUMNS = ("record_id", "passenger_id", "recorded")
_REPORT_COLUMNS = ("report_id", "passenger_id", LABEL, "reported")
_PAIRS_SCHEMA = f"record_id bigint, report_id bigint, passenger_id bigint, {LABEL} int, wait_seconds bigint"


def match_outcomes(records: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each record to all reports for the same passenger within the following week."""
    wait_micros = F.col("reported") - F.col("recorded")
    return (
        grid_join(records, reports, "passenger_id")
        .filter(wait_micros.between(0, _MAX_WAIT_MICROS))
        .withColumn("wait_seconds", F.floor(wait_micros / 1_000_000))
        .select("record_id", "report_id", "passenger_id", LABEL, "wait_seconds")
    )


def stream_match_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append all matched (record, outcome report) pairs to a table and return that table."""
    batch_log = BatchLog(spark, folder or make_scratch_path(spark, "matched-outcomes"))

    def write_new_rows(
        batch_df: DataFrame, path: str, table: str, columns: tuple[str, ...]
    ) -> DataFrame:
        new_df = batch_log.first_arrivals(
            batch_df.select(*columns).dropna(), columns[0], table
        )
        new_df.write.parquet(f"{path}/{table}")
        return read_parquet(batch_df.sparkSession, [f"{path}/{table}"], new_df.schema)

    def write_batch(batch_df: DataFrame, path: str) -> None:
        records = write_new_rows(batch_df, path, "records", _RECORD_COLUMNS)
        reports = write_new_rows(batch_df, path, "reports", _REPORT_COLUMNS)
        if batch_log.versions():
            report_bounds = records.agg(
                F.min("recorded"), F.max("recorded") + _MAX_WAIT_MICROS
            ).first()
            record_bounds = reports.agg(
                F.min("reported") - _MAX_WAIT_MICROS, F.max("reported")
            ).first()
            stored_reports = batch_log.read_all(reports.schema, "reports")
            stored_records = batch_log.read_all(records.schema, "records")
            pairs = match_outcomes(
                records,
                reports.union(
                    stored_reports.filter(F.col("reported").between(*report_bounds))
                ),
            ).union(
                match_outcomes(
                    stored_records.filter(F.col("recorded").between(*record_bounds)),
                    reports,
                )
            )
        else:
            pairs = match_outcomes(records, reports)
        pairs.write.parquet(f"{path}/pairs")

    feed = stream_table(spark, data_dir, "passenger_feed")
    labels = stream_table(spark, data_dir, "outcome_reports").filter(
        F.col(LABEL).isin(0, 1)
    )
    feed = feed.withColumn("recorded", F.unix_micros("recorded_at")).select(
        *_RECORD_COLUMNS
    )
    labels = labels.withColumn("reported", F.unix_micros("reported_at")).select(
        *_REPORT_COLUMNS
    )
    batch_log.start(
        feed.unionByName(labels, allowMissingColumns=True), write_batch, every
    ).awaitTermination()
    return batch_log.read_all(_PAIRS_SCHEMA, "pairs")
