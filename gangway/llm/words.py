"""Per-task text tokenization, and corpus-level word and n-gram counts.

Tasks process whole texts in chunks of a few megabytes and run expensive operations once per
distinct word.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.llm.ragged import (
    as_lists,
    concat_lists,
    lengths_of,
    lengths_to_offsets,
    parent_indices,
    slice_by_weight,
)
from gangway.llm.workers import releasing_memory

CHUNK_BYTES = 3 << 20

# Longer words are never collected or broadcast, so a row limit also bounds the size in bytes.
MAX_VOCAB_WORD_LENGTH = 48


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> "Words":
        """Build from one list of strings per text, dropping empty strings."""
        encoded = pc.dictionary_encode(word_lists.flatten())
        distinct = encoded.dictionary
        codes = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(lengths_of(word_lists))
        empty_code = pc.index(distinct, "").as_py()
        if empty_code < 0:
            return cls(distinct, codes, offsets)
        empty_positions = np.flatnonzero(codes == empty_code)
        return cls(
            distinct.filter(pc.not_equal(distinct, "")),
            np.delete(codes - (codes > empty_code), empty_positions),
            offsets - np.searchsorted(empty_positions, offsets),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def expand(self, per_word: pa.ListArray) -> pa.ListArray:
        """Look up each word's list in ``per_word`` and concatenate the lists for each text."""
        return concat_lists(per_word.take(self.codes), self.offsets)

    def split(self, per_word: pa.ListArray) -> "Words":
        """Return the texts with each distinct word replaced by its subwords in ``per_word``."""
        subwords = Words.of(per_word)
        codes = self.expand(as_lists(subwords.offsets, subwords.codes))
        return Words(
            subwords.distinct, codes.values.to_numpy(), codes.offsets.to_numpy()
        )

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """Look up each word's value in ``per_word`` and sum the values for each text."""
        totals = np.zeros(len(self.lengths))
        is_nonempty = self.lengths > 0
        starts = self.offsets[:-1][is_nonempty]
        totals[is_nonempty] = np.add.reduceat(
            per_word[self.codes], starts, dtype=np.float64
        )
        return totals

    def tally(self) -> tuple["Words", np.ndarray]:
        """Return each text's deduplicated words and their term frequencies."""
        pairs, counts = np.unique(
            parent_indices(self.lengths) << 32 | self.codes, return_counts=True
        )
        offsets = np.searchsorted(pairs, np.arange(len(self.offsets)) << 32)
        return Words(self.distinct, pairs.astype(np.int32), offsets), counts


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace."""
    return Words.of(pc.ascii_split_whitespace(texts))


def letter_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of letters and combining marks."""
    words = split_on_whitespace(texts)
    return words.split(
        pc.split_pattern_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM]+")
    )


def lookup_indices(table: pa.Array, distinct: pa.Array) -> np.ndarray:
    """Return each ``distinct`` value's index in ``table``, or -1. Only ``distinct`` is hashed."""
    matches = pc.index_in(table, value_set=distinct).fill_null(-1).to_numpy()
    positions = np.full(len(distinct), -1)
    matched_indices = np.flatnonzero(matches >= 0)
    positions[matches[matched_indices]] = matched_indices
    return positions


def sanitized_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def text_key(docs: DataFrame) -> Column:
    """Hash ``text``, salted with ``doc_id`` if present so that duplicates do not cause skew."""
    salt_cols = (
        [F.xxhash64("doc_id").cast("string")] if "doc_id" in docs.columns else []
    )
    return F.unhex(F.sha2(F.concat_ws(":", *salt_cols, "text"), 256))


def word_key() -> Column:
    """Return ``word``, or its hash if it is long, as a key small enough to repeat per n-gram."""
    is_short = F.length("word") <= MAX_VOCAB_WORD_LENGTH
    return F.when(is_short, F.col("word")).otherwise(F.sha2("word", 256))


def iter_text_chunks(
    batches: Iterable[pa.Array], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield texts in chunks of at most ``max_bytes``. A longer text gets its own chunk, unsplit."""
    for texts in batches:
        for chunk_slice in slice_by_weight(
            pc.binary_length(texts).to_numpy(), max_bytes
        ):
            yield texts[chunk_slice].cast(pa.string())


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | None = None
) -> Column:
    """Apply ``func`` to chunks of a non-null ``text`` column, by default ``sanitized_text()``."""

    @F.arrow_udf(return_type)
    @releasing_memory
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, iter_text_chunks(batches))

    return process_batches(sanitized_text() if text is None else text)


def count_words(
    docs: DataFrame, tokenize: Callable[[pa.Array], Words], by: Column | None = None
) -> DataFrame:
    """Count words per group, returning ``group``, ``word`` and the count ``n``.

    The group is ``by`` cast to string; rows where it is null are dropped. Counts are pre-aggregated
    per chunk and per task before the shuffle, so no word becomes a hot key.
    """

    @releasing_memory
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in pc.unique(batch["group"]):
                for texts in iter_text_chunks(
                    [batch["text"].filter(pc.equal(batch["group"], group))]
                ):
                    words = tokenize(texts)
                    counts = np.bincount(words.codes, minlength=len(words.distinct))
                    columns = {
                        "group": pa.repeat(group, len(counts)),
                        "word": words.distinct,
                        "n": counts,
                    }
                    yield pa.record_batch(columns)

    group_col = F.lit("") if by is None else by.cast("string")
    return (
        docs.select(group_col.alias("group"), sanitized_text().alias("text"))
        .filter(F.isnotnull("group"))
        .mapInArrow(count_partition, "group string, word string, n bigint")
        .groupBy("group", "word")
        .agg(F.sum("n").alias("n"))
    )


def count_ngrams(word_counts: DataFrame, max_length: int) -> DataFrame:
    """Count character n-grams of up to ``max_length`` from the output of ``count_words``.

    Returns ``group``, ``ngram`` and ``n``. Words are padded with a space on each side, and the
    space unigram counts once per word. Only the longest n-gram at each position is extracted from
    the words; shorter n-grams are derived as its prefixes.
    """
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    windows = F.regexp_extract_all(padded, F.lit(f"(?=(.{{1,{max_length}}})).(?=.)"), 1)
    return (
        word_counts.withColumn("window", F.explode(windows))
        .groupBy("group", "window")
        .agg(F.sum("n").alias("n"))
        .withColumn("size", F.explode(F.sequence(F.lit(1), F.length("window"))))
        .groupBy("group", F.left("window", "size").alias("ngram"))
        .agg(F.sum("n").alias("n"))
    )
