"""A persistent table with one row per key that supports batch upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gangway.operators.ordering import latest_per_key
from gangway.operators.partitioning import cached
from gangway.sources.outputs import VersionedFolder, read_parquet

_ROWS_PER_BUCKET = 1_000_000


class KeyedTable:
    """A Parquet table hash-bucketed by key into partitions such as ``bucket=3-of-64``.

    An upsert rewrites only the buckets that contain its keys. The current snapshot is the latest
    version of each bucket, so reading it is a plain scan. For each key, the row with the highest
    ``recency`` is retained, so batches can arrive in any order. The ``kept`` columns are absent
    from batches and preserve their initial values.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        recency: Sequence[str],
        kept: Sequence[str] = (),
        min_buckets: int = 8,
    ):
        self._spark = spark
        self._schema = schema
        self._writes = VersionedFolder(spark, folder)
        self._key = list(key)
        self._recency = recency
        self._kept = kept
        self._min_buckets = min_buckets

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` unless it already exists. Missing columns are null.

        The initial row count determines the number of buckets, which then stays fixed.
        """
        if not self._writes.versions():
            n_buckets = max(self._min_buckets, df.count() // _ROWS_PER_BUCKET)
            bucketed = self._with_bucket(df.to(self._schema), n_buckets)
            self._write(
                bucketed.repartitionById(n_buckets, "bucket"), n_buckets, number=0
            )

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Batch IDs must increase; replaying a committed batch is idempotent."""
        if self._writes.has(batch_id + 1):
            # A stateful query must still compute a replayed batch to bring its state up to date.
            batch.write.format("noop").mode("append").save()
            return
        paths = self.live_paths()
        n_buckets = int(min(paths).rpartition("-")[2]) if paths else self._min_buckets
        latest = latest_per_key(
            batch.to(self._schema), self._key, self._recency, self._kept
        )
        with cached(self._with_bucket(latest, n_buckets)) as updates:
            affected_buckets = updates.select("bucket").distinct().collect()
            partitions = {
                f"bucket={row.bucket}-of-{n_buckets}" for row in affected_buckets
            } & paths.keys()
            existing = read_parquet(
                self._spark, map(paths.get, partitions), self._schema
            )
            combined = self._with_bucket(existing, n_buckets).union(updates)
            bucketed = combined.repartitionById(n_buckets, "bucket")
            merged = latest_per_key(
                bucketed, ["bucket", *self._key], self._recency, self._kept
            )
            self._write(merged, n_buckets, number=batch_id + 1)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return read_parquet(self._spark, self.live_paths().values(), self._schema)

    def live_paths(self) -> dict[str, str]:
        """Map each bucket name to the path of its latest version. Older ones can be expired."""
        return self._writes.newest_parts()

    def _with_bucket(self, df: DataFrame, n_buckets: int) -> DataFrame:
        return df.withColumn("bucket", F.pmod(F.hash(*self._key), F.lit(n_buckets)))

    def _write(self, df: DataFrame, n_buckets: int, number: int) -> None:
        output_df = df.withColumn(
            "bucket", F.format_string(f"%d-of-{n_buckets}", "bucket")
        )
        with self._writes.commit(number) as path:
            output_df.write.partitionBy("bucket").parquet(path)
