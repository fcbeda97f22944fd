"""BPE encoding via a lookup table of distinct words, and decoding via a vocabulary join.

The corpus is split into words and each distinct word is encoded once. The token ids are then
joined back by position along two paths. Frequent words, which would be hot keys and account for
most rows, are broadcast, so documents only store their ranks. Rare words are exploded with their
positions, shuffle-joined with the word table and aggregated by document to supply the other ids.

This requires a tokenizer that lowercases text, drops whitespace and never merges across it.
"""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from gangway.llm.ragged import (
    as_lists,
    to_bytes,
    concat_lists,
    from_bytes,
    lengths_of,
    lengths_to_offsets,
    local_indices,
    slice_by_weight,
)
from gangway.llm.tables import collect_most_frequent, unique_column_name
from gangway.llm.tokenizer_files import load_tokenizer
from gangway.llm.words import (
    MAX_VOCAB_WORD_LENGTH,
    Words,
    iter_text_chunks,
    count_words,
    apply_text_udf,
    lookup_indices,
    split_on_whitespace,
)
from gangway.llm.workers import releasing_memory
from gangway.sources.scratch import materialize

# Words for which the tokenizer's lowercasing and split before punctuation are predictable.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[[:punct:]]*$"
_PROBE_TEXT = " Émile's  CAT,\tthe Cat...\n(or 12 cats?) said: No!"

# Sentinel rank for rare words. Frequent word ranks start at 1.
_RARE_WORD_RANK = 0
_ITEMS_PER_BATCH = 1 << 19
# Tokenizer output uses on the order of 100 times the memory of the input words.
_WORD_BYTES_PER_BATCH = 1 << 16
# Aggregating a row costs far more than joining an id, so each row holds a chunk of ids.
_IDS_PER_CHUNK = 16


def build_word_table(docs: DataFrame, definition: str) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its count ``n`` and token ``ids``."""
    tokenizer = load_tokenizer(definition)
    probe_words = _split_words(pa.array([_PROBE_TEXT]))
    per_word_ids = probe_words.expand(_encode(tokenizer, probe_words.distinct))
    if per_word_ids != _encode(tokenizer, pa.array([_PROBE_TEXT])):
        raise ValueError(
            "the tokenizer must lower the case and encode each word by itself"
        )

    @F.arrow_udf("array<int>")
    @releasing_memory
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = partial(_encode, load_tokenizer(definition))
        return map(encode, iter_text_chunks(batches, _WORD_BYTES_PER_BATCH))

    return count_words(docs, _split_words).select(
        "word", "n", encode_words("word").alias("ids")
    )


def with_token_ids(
    docs: DataFrame, definition: str, max_broadcast: int = 500_000
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text, without adding special tokens.

    Null or empty text yields no ids, and duplicate rows are preserved. At most ``max_broadcast``
    words of bounded length are broadcast; this limit does not affect the result.
    """
    words_df = materialize(build_word_table(docs, definition), "bpe-words")
    short_df = words_df.filter(F.length("word") <= MAX_VOCAB_WORD_LENGTH)
    frequent = collect_most_frequent(short_df, "n", max_broadcast).sort_by(
        [("n", "descending")]
    )
    words = frequent["word"].combine_chunks()
    ids = frequent["ids"].combine_chunks()
    min_n = pc.min(frequent["n"]).as_py()
    if min_n is not None:
        words_df = words_df.filter(
            (F.col("n") < min_n) | (F.length("word") > MAX_VOCAB_WORD_LENGTH)
        )

    key, ranks, rare_ids = (
        unique_column_name(docs, base) for base in ("row", "ranks", "fillings")
    )
    keyed_df = docs.withColumn(
        key, F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )
    rare_words = apply_text_udf(partial(_extract_rare_words, words), "array<string>")
    sorted_by_position = F.sort_array(F.collect_set(F.struct("position", "ids")))
    rare_ids_df = (
        keyed_df.select(key, F.posexplode(rare_words).alias("position", "word"))
        .join(words_df, "word")
        .repartition(key)
        .groupBy(key)
        .agg(sorted_by_position["ids"].alias(rare_ids))
    )
    return (
        keyed_df.withColumn(
            ranks, apply_text_udf(partial(_pack_ranks, words), "binary")
        )
        .join(rare_ids_df, key, "left")
        .withColumn("ids", _assemble_token_ids(ids, F.col(ranks), F.col(rare_ids)))
        .drop(key, ranks, rare_ids)
    )


def build_vocab_table(spark: SparkSession, definition: str) -> DataFrame:
    """Return one ``id`` and ``piece`` row per vocabulary token, regardless of corpus size."""
    tokenizer = load_tokenizer(definition)
    if tokenizer.decoder is not None:
        raise ValueError("the tokenizer must decode by joining its pieces with spaces")
    pieces, ids = zip(*tokenizer.get_vocab().items())
    return spark.createDataFrame(
        pa.table({"id": pa.array(ids, pa.int32()), "piece": pieces})
    )


def with_decoded_text(df: DataFrame, definition: str) -> DataFrame:
    """Add a ``decoded`` column with the space-separated token pieces for each row's ``ids``.

    The ids are exploded into small chunks, and each chunk position is joined with the broadcast
    vocabulary. Chunks keep their partition and order, so reassembly needs no shuffle or sort.

    Special tokens are kept. Null and unknown ids have no match and are skipped, a null or empty
    array decodes to an empty string, and duplicate rows are preserved.
    """
    df = df.drop("decoded")
    vocab_df = F.broadcast(
        materialize(build_vocab_table(df.sparkSession, definition), "bpe-pieces")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("ids"), F.lit(1)), F.lit(_IDS_PER_CHUNK)
    )
    id_chunks = F.transform(starts, lambda start: F.slice("ids", start, _IDS_PER_CHUNK))
    # arrays_zip pads with nulls, so only the first chunk includes the original row.
    zipped = F.arrays_zip(F.array(F.struct("*")), id_chunks)
    chunks_df = df.select(F.inline_outer(zipped).alias("row", "run"))

    piece_cols = [f"piece_{position}" for position in range(_IDS_PER_CHUNK)]
    for position, piece_col in enumerate(piece_cols):
        chunks_df = chunks_df.withColumn("id", F.get("run", position))
        chunks_df = chunks_df.join(vocab_df.toDF("id", piece_col), "id", "left")
    passages_df = chunks_df.select(
        "row", F.concat_ws(" ", *piece_cols).alias("passage")
    )
    schema = StructType([*df.schema, StructField("decoded", StringType())])
    return passages_df.mapInArrow(_concat_passages, schema)


def _split_words(texts: pa.Array) -> Words:
    """Split texts on whitespace.

    Plain words are also lowercased and split from trailing punctuation to shrink the word table.
    """
    words = split_on_whitespace(texts)
    is_plain = pc.match_substring_regex(words.distinct, _PLAIN_WORD)
    data, offsets = to_bytes(
        pc.if_else(is_plain, pc.utf8_lower(words.distinct), words.distinct)
    )
    trimmed_sizes = pc.binary_length(
        pc.ascii_rtrim(words.distinct, string.punctuation)
    ).to_numpy()
    bounds = np.repeat(offsets, 2)[1:]
    bounds[1::2] = np.where(is_plain, offsets[:-1] + trimmed_sizes, offsets[1:])
    return words.split(
        as_lists(2 * np.arange(len(offsets)), from_bytes(data, bounds, pa.string()))
    )


def _encode(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _extract_rare_words(frequent: pa.Array, texts: pa.Array) -> pa.ListArray:
    words = _split_words(texts)
    positions = np.flatnonzero(
        (lookup_indices(frequent, words.distinct) < 0)[words.codes]
    )
    rare_words = words.distinct.take(words.codes[positions])
    return as_lists(np.searchsorted(positions, words.offsets), rare_words)


def _pack_ranks(frequent: pa.Array, texts: pa.Array) -> pa.Array:
    """Encode each text's word ranks as LEB128, so the most frequent shuffle as one byte each."""
    words = _split_words(texts)
    ranks = lookup_indices(frequent, words.distinct) + 1
    sizes = 1 + np.searchsorted(128 ** np.arange(1, 5), ranks, "right")
    shifted = np.repeat(ranks, sizes) >> 7 * local_indices(sizes)
    varint_bytes = (shifted & 127 | (shifted > 127) << 7).astype(np.uint8)
    packed = words.expand(as_lists(lengths_to_offsets(sizes), varint_bytes))
    return from_bytes(packed.values.to_numpy(), packed.offsets.to_numpy(), pa.binary())


def _unpack_ranks(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode LEB128 ranks into a flat array and per-text offsets."""
    varint_bytes, offsets = to_bytes(packed)
    bounds = np.concatenate([[0], np.flatnonzero(varint_bytes < 128) + 1])
    shifted = (varint_bytes & 127) << 7 * local_indices(np.diff(bounds))
    return np.add.reduceat(shifted, bounds[:-1]), np.searchsorted(bounds, offsets)


def _assemble_token_ids(
    frequent_ids: pa.ListArray, packed_ranks: Column, rare_ids: Column
) -> Column:
    """Look up token ids by rank, using the next ``rare_ids`` entry for each rare-word sentinel."""

    @F.arrow_udf("array<int>")
    @releasing_memory
    def assemble(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for packed, batch_rare_ids in batches:
            for rows in slice_by_weight(
                pc.binary_length(packed).to_numpy(), _ITEMS_PER_BATCH
            ):
                ranks, offsets = _unpack_ranks(packed[rows])
                lookups = [
                    frequent_ids,
                    batch_rare_ids[rows].flatten().cast(frequent_ids.type),
                ]
                ranks[ranks == _RARE_WORD_RANK] = (
                    len(frequent_ids) + 1 + np.arange(len(lookups[1]))
                )
                yield concat_lists(pa.concat_arrays(lookups).take(ranks - 1), offsets)

    return assemble(packed_ranks, rare_ids)


@releasing_memory
def _concat_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate the decoded chunks of each original row, which starts at a non-null ``row``."""
    for batch in _align_batches_to_rows(batches):
        starts = np.flatnonzero(batch["row"].is_valid())
        is_empty = pc.equal(batch["passage"], "")
        offsets = np.append(starts, len(batch))
        offsets -= np.searchsorted(np.flatnonzero(is_empty), offsets)
        passages = batch["passage"].filter(pc.invert(is_empty)).cast(pa.string())
        rows = pa.RecordBatch.from_struct_array(batch["row"].take(starts))
        yield rows.append_column(
            "decoded", pc.binary_join(as_lists(offsets, passages), " ")
        )


def _align_batches_to_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch chunks so that no original ``row`` spans multiple batches."""
    pending = []
    for batch in batches:
        start = pc.index(batch["row"].is_valid(), True).as_py()
        if pending and start >= 0:
            yield pa.concat_batches([*pending, batch[:start]])
            pending, batch = [], batch[start:]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)
