"""Run checkpointed streaming queries and write each micro-batch exactly once.

A job stores its checkpoint and tables under one folder, and restarting with the same folder resumes
from the checkpoint. Late rows are never dropped, so any state is kept on disk in RocksDB rather
than on the executor heap.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gangway.sources.outputs import VersionedFolder, read_parquet
from gangway.sources.scratch import is_local

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``process_batch``.

    Batches can be replayed, so the callback must be idempotent. If ``every`` is a trigger interval
    such as ``"1 minute"``, the query runs until stopped. Otherwise it processes the available data
    and terminates.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _use_state_store_defaults(stream_df.sparkSession):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/checkpoint"
        )


class BatchLog(VersionedFolder):
    """Append-only tables for the job in ``folder``. Each batch writes to all in a single commit."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/batches")
        self._folder = folder

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch(batch_df, path)`` for each uncommitted batch."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self.has(batch_id):
                with self.commit(batch_id) as path:
                    write_batch(batch_df, path)

        return for_each_batch(stream_df, append_batch, self._folder, every)

    def first_arrivals(self, batch_df: DataFrame, key: str, *tables: str) -> DataFrame:
        """Deduplicate ``batch_df`` on ``key`` and drop keys already stored in ``tables``.

        A stateful operator would shuffle all duplicates of a key to one task. Here each task
        deduplicates locally first, which handles skew on any key at any time. Only the key column
        of the stored rows is read, and only from files whose key range overlaps the batch's.
        """
        deduped_df = batch_df.dropDuplicates([key])
        paths = [
            f"{path}/{table}" for path in self.versions().values() for table in tables
        ]
        if not paths:
            return deduped_df
        stored_keys = read_parquet(
            batch_df.sparkSession, paths, batch_df.select(key).schema
        )
        keys_in_range = stored_keys.filter(
            F.col(key).between(*batch_df.agg(F.min(key), F.max(key)).first())
        )
        return deduped_df.join(keys_in_range, key, "left_anti")


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for any unset config keys.

    A query copies the config when it starts, so the caller's session can be restored afterwards.
    """
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Spark's default would open 200 state stores per operator on a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
