"""Language-agnostic document statistics for separating prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from gangway.llm.ragged import is_in, to_bytes, parent_indices
from gangway.llm.words import Words, apply_text_udf, split_on_whitespace

_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": _PUNCTUATION,
    "symbol_share": "".join(sorted(set(string.punctuation) - set(_PUNCTUATION))),
}

STATISTICS = (
    "n_words",
    "word_length",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_phrase_share",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
    *_CHARACTER_CLASSES,
)

_SHORT_WORD_LENGTH = 3
_PHRASE_WORDS = 3


def text_statistics() -> Column:
    """Return the ``STATISTICS`` as a struct of doubles. All are 0 for null or empty text."""
    fields = ", ".join(f"{name}: double" for name in STATISTICS)
    return apply_text_udf(_compute_statistics, f"struct<{fields}>")


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = split_on_whitespace(texts)
    lines = Words.of(pc.split_pattern(texts, "\n"))
    n_words = np.maximum(words.lengths, 1)
    n_lines = np.maximum(lines.lengths, 1)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    distinct_words, word_counts = words.tally()
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, parent_indices(distinct_words.lengths), word_counts)

    stats = {
        "n_words": words.lengths.astype(float),
        "word_length": words.total(word_lengths) / n_words,
        "short_word_share": words.total(word_lengths <= _SHORT_WORD_LENGTH) / n_words,
        "letterless_word_share": words.total(~_match_distinct_words(words, r"\pL"))
        / n_words,
        "distinct_word_share": distinct_words.lengths / n_words,
        "top_word_share": top_word_counts / n_words,
        "repeated_phrase_share": _count_repeated_phrases(words) / n_words,
        "words_per_line": words.lengths / n_lines,
        "distinct_line_share": lines.tally()[0].lengths / n_lines,
        "finished_line_share": lines.total(_match_distinct_words(lines, r'[.!?"]\s*$'))
        / n_lines,
    }
    data, offsets = to_bytes(texts)
    n_characters = np.maximum(pc.utf8_length(texts).to_numpy(), 1)
    for name, characters in _CHARACTER_CLASSES.items():
        positions = np.flatnonzero(is_in(data, characters.encode()))
        stats[name] = np.diff(np.searchsorted(positions, offsets)) / n_characters
    return pa.StructArray.from_arrays(
        [pa.array(stats[name]) for name in STATISTICS], STATISTICS
    )


def _match_distinct_words(words: Words, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words.distinct, pattern).to_numpy(
        zero_copy_only=False
    )


def _count_repeated_phrases(words: Words) -> np.ndarray:
    """Count the word n-grams in each text that repeat an earlier n-gram."""
    text_indices = parent_indices(words.lengths)
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + _PHRASE_WORDS <= words.offsets[text_indices + 1]
    )
    # Dictionary-encode the prefixes after each word so the keys fit in 64 bits without collisions.
    phrase_ids = text_indices[starts]
    for offset in range(_PHRASE_WORDS):
        keys = phrase_ids << 32 | words.codes[starts + offset]
        phrase_ids = (
            pc.dictionary_encode(pa.array(keys)).indices.to_numpy().astype(np.int64)
        )
    is_repeat = phrase_ids[1:] <= np.maximum.accumulate(phrase_ids)[:-1]
    return np.bincount(
        text_indices[starts[1:][is_repeat]], minlength=len(words.lengths)
    )
