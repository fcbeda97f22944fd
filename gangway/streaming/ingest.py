"""Streaming ingestion of raw CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gangway.functions.missing import all_present
from gangway.operators import csv_lines
from gangway.operators.partitioning import cached
from gangway.passengers import REQUIRED_COLUMNS, PASSENGER_SCHEMA
from gangway.sources.scratch import make_scratch_path
from gangway.sources.tables import SCHEMAS, stream_table
from gangway.streaming.runner import BatchLog

_LOADED_SCHEMA = f"file_id bigint, line_no bigint, {SCHEMAS['passengers']}"
_QUARANTINE_SCHEMA = f"{SCHEMAS['manifest_lines']}, reason string, bad_column string"
_FILE_COUNTS_SCHEMA = "file_id bigint, n_loaded bigint, n_bad bigint, n_complete bigint"


class ManifestIngest:
    """Ingests CSV lines into a typed table, a quarantine and per-file counts under ``folder``.

    Each batch writes all three in one atomic commit, so they are always consistent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._batches = BatchLog(spark, folder)

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start ingesting a stream of lines, resuming from the last checkpoint."""
        parsed = csv_lines.parse_lines(
            lines.filter(csv_lines.is_data_line()), PASSENGER_SCHEMA
        )
        classified = csv_lines.classify_lines(parsed, PASSENGER_SCHEMA)
        return self._batches.start(classified, self._write, every)

    def loaded(self) -> DataFrame:
        """Return the valid lines ingested so far as typed rows."""
        return self._batches.read_all(_LOADED_SCHEMA, "loaded")

    def quarantine(self) -> DataFrame:
        """Return the lines quarantined so far, with their raw text and rejection reason."""
        return self._batches.read_all(_QUARANTINE_SCHEMA, "quarantine")

    def tally(self) -> DataFrame:
        """Return loaded, quarantined and complete counts per file without rescanning the lines."""
        batch_counts = self._batches.read_all(_FILE_COUNTS_SCHEMA, "tally")
        return batch_counts.groupBy("file_id").agg(
            *[F.sum(c).alias(c) for c in batch_counts.columns[1:]]
        )

    def _write(self, batch: DataFrame, path: str) -> None:
        is_loaded = F.col("status") == csv_lines.LOADED
        with cached(batch) as lines:
            csv_lines.get_loaded_lines(lines, PASSENGER_SCHEMA).write.parquet(
                f"{path}/loaded"
            )
            csv_lines.get_quarantined_lines(lines).write.parquet(f"{path}/quarantine")
            lines.groupBy("file_id").agg(
                F.count_if(is_loaded).alias("n_loaded"),
                F.count_if(~is_loaded).alias("n_bad"),
                F.count_if(is_loaded & all_present(lines, REQUIRED_COLUMNS)).alias(
                    "n_complete"
                ),
            ).write.parquet(f"{path}/tally")


def stream_manifest_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest incoming CSV lines into a typed table and a quarantine; return per-file counts."""
    ingest = ManifestIngest(
        spark, folder or make_scratch_path(spark, "manifest-ingest")
    )
    ingest.start(
        stream_table(spark, data_dir, "manifest_lines"), every
    ).awaitTermination()
    return ingest.tally()
