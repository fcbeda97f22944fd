"""Sharded token id storage with one wavelet matrix per shard.

A shard holds consecutive whole documents ordered by ``doc_id``. Each is a compressed, single-row
Parquet file containing the document ids, their lengths and the matrix. Files are committed by
Spark's writer, so any supported file system works and task retries leave no duplicates. Besides
full scans, shards support token lookup by position, token counts and occurrence queries.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.llm.byte_bpe import TextEncoder
from gangway.llm.ragged import (
    as_lists,
    to_bytes,
    from_bytes,
    lengths_of,
    lengths_to_offsets,
    slice_by_weight,
)
from gangway.llm.wavelet import WaveletMatrix
from gangway.llm.words import CHUNK_BYTES, sanitized_text
from gangway.operators.joins import broadcast_if_small
from gangway.operators.ordering import with_running_totals

_FILE_SCHEMA = (
    "shard bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "alphabet array<int>, planes binary"
)

# Large enough for a task to benefit from its cache of encoded words.
_TEXT_BYTES_PER_TASK = 128 << 20
_IDS_PER_BATCH = 1 << 20
_LOOKUPS_PER_BATCH = 1 << 14


def write_token_shards(
    docs: DataFrame,
    definition: str,
    end_id: int,
    path: str,
    shard_tokens: int = 1 << 23,
) -> None:
    """Tokenize each full text, append ``end_id`` and write shards to the new directory ``path``.

    A shard is flushed once it reaches ``shard_tokens``. Null or empty text encodes to just
    ``end_id``. Rows are ordered by ``doc_id`` (nulls first), then by text, and duplicate rows are
    preserved. Empty input produces a directory with no shards.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_partitions = parallelism * math.ceil(
        text_bytes / _TEXT_BYTES_PER_TASK / parallelism
    )
    build_shards = partial(
        _build_shards, definition=definition, end_id=end_id, limit=shard_tokens
    )
    (
        texts_df.repartitionByRange(n_partitions, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(build_shards, _FILE_SCHEMA)
        .write.options(compression="zstd", maxRecordsPerFile=1)
        .parquet(path)
    )


class TokenShards:
    """Reader that exposes a directory of shards as one zero-indexed sequence of token ids."""

    def __init__(self, spark: SparkSession, path: str):
        shards_df = spark.read.schema(_FILE_SCHEMA).parquet(path)
        totals_df = with_running_totals(
            shards_df.select("shard", "n_tokens"), [], ["shard"], ["n_tokens"]
        )
        start = F.col("running_n_tokens") - F.col("n_tokens")
        self._starts = totals_df.select(
            "shard", start.alias("start"), "running_n_tokens"
        )
        self._files = shards_df

    def documents(
        self,
        convert: Callable[[pa.ListArray], dict] = lambda ids: {"ids": ids},
        schema: str = "ids array<int>",
    ) -> DataFrame:
        """Return the ``doc_id``, ``start`` position and token ``ids`` of every document.

        Pass ``convert`` to replace the ids during decoding with columns that match ``schema``.
        """

        def decode_documents(shard: _Shard) -> Iterator[dict]:
            ids = as_lists(shard.offsets, shard.matrix.to_array())
            starts = shard.start + shard.offsets[:-1]
            for rows in slice_by_weight(np.diff(shard.offsets), _IDS_PER_BATCH):
                yield {
                    "doc_id": shard.doc_ids[rows],
                    "start": starts[rows],
                    **convert(ids[rows]),
                }

        return self._ask(
            self._files, decode_documents, f"doc_id bigint, start bigint, {schema}"
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in the range ``[start, stop)``.

        Only shards that overlap the range are read.
        """

        def read_range(shard: _Shard) -> Iterator[dict]:
            bounds = np.clip(
                [start - shard.start, stop - shard.start], 0, shard.matrix.length
            )
            for positions in _iter_position_batches(*bounds):
                yield {
                    "position": shard.start + positions,
                    "token": shard.matrix.access(positions),
                }

        overlaps = (F.col("start") < stop) & (F.col("running_n_tokens") > start)
        first_shard, last_shard = (
            self._starts.filter(overlaps).agg(F.min("shard"), F.max("shard")).first()
        )
        shards_df = self._files.filter(F.col("shard").between(first_shard, last_shard))
        return self._ask(shards_df, read_range, "position bigint, token int")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the occurrence count ``n`` of each requested ``token``."""
        unique_tokens = np.unique(tokens).astype(np.int32)

        def count_tokens(shard: _Shard) -> Iterator[dict]:
            counts = [
                shard.matrix.rank(token, shard.offsets[-1:])[0]
                for token in unique_tokens
            ]
            yield {"token": unique_tokens, "n": np.array(counts, np.int64)}

        shard_counts_df = self._ask(self._files, count_tokens, "token int, n bigint")
        return shard_counts_df.groupBy("token").agg(F.sum("n").alias("n"))

    def occurrences(self, token: int) -> DataFrame:
        """Return each ``position`` of ``token`` with its ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: _Shard) -> Iterator[dict]:
            for indices in _iter_position_batches(
                0, shard.matrix.rank(token, shard.offsets[-1:])[0]
            ):
                positions = shard.matrix.select(token, indices)
                doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
                yield {
                    "position": shard.start + positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": positions - shard.offsets[doc_indices],
                }

        return self._ask(
            self._files,
            find_occurrences,
            "position bigint, doc_id bigint, offset bigint",
        )

    def _ask(
        self,
        shards_df: DataFrame,
        query: Callable[["_Shard"], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        def run_query(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield from map(
                        pa.record_batch, query(_Shard(batch.slice(row_index, 1)))
                    )

        return shards_df.join(broadcast_if_small(self._starts), "shard").mapInArrow(
            run_query, schema
        )


class _Shard:
    """A single shard, deserialized inside a task."""

    def __init__(self, row: pa.RecordBatch):
        self.start = row["start"][0].as_py()
        self.doc_ids = row["doc_ids"].flatten()
        self.offsets = lengths_to_offsets(row["lengths"].flatten().to_numpy())
        alphabet, (planes, _) = row["alphabet"].flatten().to_numpy(), to_bytes(
            row["planes"]
        )
        self.matrix = WaveletMatrix(row["n_tokens"][0].as_py(), alphabet, planes)


def _iter_position_batches(start: int, stop: int) -> Iterator[np.ndarray]:
    for batch_start in range(start, stop, _LOOKUPS_PER_BATCH):
        yield np.arange(batch_start, min(batch_start + _LOOKUPS_PER_BATCH, stop))


def _build_shards(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, limit: int
) -> Iterator[pa.RecordBatch]:
    encode = TextEncoder(definition)
    pending = []
    n_tokens = 0
    for batch in batches:
        sizes = np.diff(to_bytes(batch["text"])[1]) + 1
        for rows in slice_by_weight(sizes, min(limit, CHUNK_BYTES)):
            token_lists = encode(batch["text"][rows])
            lengths = lengths_of(token_lists)
            ids = np.insert(
                token_lists.flatten().to_numpy(), np.cumsum(lengths), end_id
            )
            # Copy the rows, because a slice would keep all of the batch's texts in memory.
            doc_keys = batch.select(["row", "doc_id"]).take(
                np.arange(rows.start, rows.stop)
            )
            pending.append(
                (doc_keys, lengths + 1, ids.astype(np.min_scalar_type(ids.max())))
            )
            n_tokens += len(ids)
            if n_tokens >= limit:
                yield _build_shard_row(*zip(*pending))
                pending, n_tokens = [], 0
    if pending:
        yield _build_shard_row(*zip(*pending))


def _build_shard_row(
    doc_keys: Sequence[pa.RecordBatch],
    lengths: Sequence[np.ndarray],
    ids: Sequence[np.ndarray],
) -> pa.RecordBatch:
    """Build a shard record, identified by its first row id so shard ids follow ``doc_id`` order."""

    def wrap_in_list(items: np.ndarray | pa.Array) -> pa.ListArray:
        return as_lists(np.array([0, len(items)]), items)

    matrix = WaveletMatrix.of(np.concatenate(ids))
    return pa.record_batch(
        {
            "shard": doc_keys[0]["row"][:1],
            "n_tokens": [matrix.length],
            "doc_ids": wrap_in_list(
                pa.concat_arrays([batch["doc_id"] for batch in doc_keys])
            ),
            "lengths": wrap_in_list(np.concatenate(lengths)),
            "alphabet": wrap_in_list(matrix.alphabet),
            "planes": from_bytes(
                matrix.planes, np.array([0, len(matrix.planes)]), pa.binary()
            ),
        }
    )
