"""Text deobfuscation with a noisy-channel model: leetspeak, spaced letters and repeated letters.

Each suspect character has several candidates: itself, a letter it resembles, or a deletion. The
candidates form a lattice, and the Viterbi algorithm finds the path that minimizes the obfuscation
cost plus the cost under a character language model. The model's context resets at word boundaries,
so only words with a suspect character need decoding, and each is decoded independently.

Every repeated letter is suspect. Because the model is trained on the texts it restores, an
elongated word would inflate its own probability, so it is scored with leave-one-out counts.

Spark hash-partitions the distinct suspect words into blocks of bounded size. Each block looks up
the n-gram counts it needs once and decodes its short words in batches.
"""

import math
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.llm.ragged import (
    as_lists,
    code_points,
    split_at_offsets,
    is_alpha,
    lengths_of,
    lengths_to_offsets,
    local_indices,
)
from gangway.llm.tables import collect_most_frequent, unique_column_name
from gangway.llm.trellis import (
    BEAM_THRESHOLD,
    CONTEXT_LENGTH,
    LONGER_CONTEXT_WEIGHT,
    UNSEEN_LETTER_PROBABILITY,
    Candidate,
    build_trellises,
)
from gangway.llm.words import (
    Words,
    iter_text_chunks,
    count_ngrams,
    count_words,
    letter_words,
    apply_text_udf,
    lookup_indices,
    text_key,
    sanitized_text,
    word_key,
)
from gangway.llm.workers import releasing_memory
from gangway.operators.joins import broadcast_if_small, collect_if_small
from gangway.sources.scratch import materialize

# Maps each symbol to the letters it may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "+": "t",
    "!": "il",
    "|": "il",
    "(": "c",
    "*": "aeiou",
}
# Characters that may be inserted between the letters of a word.
SEPARATORS = ".-_*~\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH JOINER}"

# Costs are negative log probabilities (natural log).
_OBFUSCATION_COST = 1.0
# Cost of keeping a symbol in a word as a literal. A trailing run is charged only once.
_LITERAL_SYMBOL_COST = 4.0
# Elongated words usually have several extra letters, so all repeats in a word share this cost.
_ELONGATION_COST = 6.0
# A spelling's own counts are trusted once it is this many times as frequent as its replacement.
_MIN_TRUSTED_COUNT = 10

# LRU cache size and maximum length of a cached word.
_REMEMBERED, _LONGEST_REMEMBERED = 1 << 16, 64
# Longer words are too rare to batch efficiently, so they are decoded individually.
_MAX_BATCHED_WORD_LENGTH = 64
_BLOCK_CHARACTERS = 400_000

_SPACE_AND_SEPARATORS = f" {SEPARATORS}"
# Leading and trailing characters that may be ordinary punctuation.
_OPENING = f"({_SPACE_AND_SEPARATORS}"
_CLOSING = f"!{_SPACE_AND_SEPARATORS}"

_LETTER = r"[^\W\d_]"
_SYMBOL = f"[{re.escape(''.join(HOMOGLYPHS))}]"
_SEPARATOR = f"[{re.escape(SEPARATORS)}]"
_LETTER_OR_SYMBOL = f"(?:{_LETTER}|{_SYMBOL})"
_CHARACTER_RUN = re.compile(r"(.)\1*+")
_REPEATED_LETTER = r"(\p{L})\1"
# Three or more evenly spaced single characters. The match starts at the first space.
_SPACED_LETTERS = re.compile(
    rf" (?<!\w. )(?<={_LETTER_OR_SYMBOL} )( ?){_LETTER_OR_SYMBOL}(?: \1{_LETTER_OR_SYMBOL})+(?!\w)"
)
# Prevents words and spaced letters from matching across concatenated texts.
_PADDING = " " * 4

# (word with a repeated letter, total count, count after deduplicating texts)
Spelling = tuple[str, int, int]


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram counts, plus the repeated-letter ``spellings`` that contributed to them.

    The ``frequent`` n-grams are broadcast to every task. Any others stay in the ``rare`` DataFrame.
    """

    frequent: dict[str, int]
    rare: DataFrame | None
    spellings: DataFrame

    def items(self) -> Iterator[tuple[str, int]]:
        """Yield every n-gram and its count, for use by a local ``Decoder``."""
        yield from self.frequent.items()
        if self.rare is not None:
            yield from self.rare.collect()


def fit_character_model(docs: DataFrame, max_ngrams: int = 200_000) -> CharacterModel:
    """Fit a character language model by counting within-word n-grams over the full texts.

    Up to ``max_ngrams`` are broadcast and the rest are joined. The limit does not affect results.
    """
    words = materialize(count_words(docs, letter_words), "character-words")
    ngrams = materialize(count_ngrams(words, CONTEXT_LENGTH + 1), "characters")
    top_ngrams = collect_most_frequent(ngrams, "n", max_ngrams)
    frequent = dict(zip(top_ngrams["ngram"].to_pylist(), top_ngrams["n"].to_pylist()))
    rare = ngrams.filter(F.col("n") < min(frequent.values())) if frequent else ngrams
    rare = None if rare.isEmpty() else rare.selectExpr("ngram AS key", "n")
    frequent[""] = ngrams.filter(F.length("ngram") == 1).agg(F.sum("n")).first()[0] or 0
    return CharacterModel(
        frequent,
        rare,
        materialize(_get_repeated_letter_spellings(docs, words), "spellings"),
    )


def with_restored_text(
    docs: DataFrame, model: CharacterModel, max_broadcast_rows: int = 300_000
) -> DataFrame:
    """Add ``restored``: the most likely deobfuscation of the full text, in lowercase NFKC.

    Null text becomes an empty string. Each distinct suspect word is decoded once. Corrections are
    broadcast if they fit in ``max_broadcast_rows`` and joined otherwise, with the same result.
    """
    words = count_words(
        docs, lambda texts: Words.of(_extract_suspect_words(texts))
    ).select("word")
    corrections = _build_corrections(materialize(words, "doubtful-words"), model)
    local_corrections = collect_if_small(corrections, max_broadcast_rows)
    if local_corrections is not None:
        empty_array = F.array().cast("array<struct<key: string, reading: string>>")
        return docs.withColumn(
            "restored", _apply_corrections(local_corrections, empty_array)
        )

    join_key = unique_column_name(docs, "row")
    corrections_col = unique_column_name(docs, "changes")
    keyed = docs.withColumn(join_key, text_key(docs))
    suspect_words = F.array_distinct(
        apply_text_udf(_extract_suspect_words, "array<string>")
    )
    return (
        keyed.join(
            _collect_matches(
                keyed, join_key, suspect_words, corrections, corrections_col
            ),
            join_key,
            "left",
        )
        .withColumn(
            "restored",
            _apply_corrections(corrections.limit(0).toArrow(), F.col(corrections_col)),
        )
        .drop(join_key, corrections_col)
    )


class Decoder:
    """Viterbi decoder for obfuscated text, with an LRU cache for short words."""

    def __init__(self, ngram_counts: Mapping[str, int] | CharacterModel):
        self._counts = dict(ngram_counts.items())
        self._counts.setdefault(
            "", sum(n for ngram, n in self._counts.items() if len(ngram) == 1)
        )
        self.step = lru_cache(_REMEMBERED)(self._step)
        self.recall = lru_cache(_REMEMBERED)(self.decode)

    def restore(self, text: str) -> str:
        """Replace each suspect word in an out-of-corpus ``text`` with its best decoding."""
        parts = _split_at_suspect_words([text])[0].as_py()
        parts[1::2] = [
            self.recall(word) if len(word) <= _LONGEST_REMEMBERED else self.decode(word)
            for word in parts[1::2]
        ]
        return "".join(parts)

    def decode(self, word: str) -> str:
        """Return the lowest-cost path through the lattice of ``word``."""
        return self._search(word, self.step)

    def decode_discounted(self, word: str, spellings: Sequence[Spelling]) -> str:
        """Decode ``word`` after subtracting the n-gram counts contributed by its ``spellings``.

        A legitimate double letter may also be unique to its word. If the word is far more frequent
        than the n-grams that would replace it, only one occurrence is subtracted.
        """
        if not spellings:
            return self.decode(word)
        with self.adding(
            [(ngram, -n) for part, n, _ in spellings for ngram in _extract_ngrams(part)]
        ):
            decoded = self._search(word, self._step)
            if decoded == word:
                return word
            new_ngrams = {
                g for g in _extract_ngrams(decoded) if g.strip().isalpha()
            } - {*_extract_ngrams(word)}
            support = min(
                (self._counts.get(ngram, 0) for ngram in new_ngrams), default=math.inf
            )
        if (
            min(deduped_count for _, _, deduped_count in spellings)
            < _MIN_TRUSTED_COUNT * support
        ):
            return decoded
        with self.adding(
            [(ngram, -1) for part, _, _ in spellings for ngram in _extract_ngrams(part)]
        ):
            return self._search(word, self._step)

    @contextmanager
    def adding(self, deltas: Sequence[tuple[str, int]]) -> Iterator[None]:
        """Temporarily add ``deltas`` to the n-gram counts, restoring the counts on exit."""
        counts = self._counts
        original_counts = {ngram: counts.get(ngram, 0) for ngram, _ in deltas}
        counts.update(original_counts)
        for ngram, delta in deltas:
            counts[ngram] += delta
        try:
            yield
        finally:
            counts.update(original_counts)
            for ngram in [ngram for ngram, n in original_counts.items() if not n]:
                del counts[ngram]

    def _search(self, word: str, step: Callable[[str, str], tuple[str, float]]) -> str:
        # Maps each context to its best (cost, path), with backpointers stored as nested pairs.
        paths: dict[str, tuple[float, tuple]] = {" ": (0.0, ())}
        for candidates in lattice(word):
            beam_cutoff = min(cost for cost, _ in paths.values()) + BEAM_THRESHOLD
            next_paths = {}
            for context, (cost, path) in paths.items():
                for candidate, channel_cost in candidates if cost < beam_cutoff else ():
                    next_context, lm_cost = step(context, candidate)
                    total_cost = cost + channel_cost + lm_cost
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total_cost, (path, candidate)
            paths = next_paths
        final_context = min(
            paths, key=lambda context: paths[context][0] + step(context, " ")[1]
        )
        path, reversed_chars = paths[final_context][1], []
        while path:
            path, candidate = path
            reversed_chars.append(candidate)
        return "".join(reversed(reversed_chars))

    def _step(self, context: str, reading: str) -> tuple[str, float]:
        """Return the next context and the cost of ``reading``. Non-letters are word boundaries."""
        character = reading if reading.isalpha() else " "
        if not reading or character == context == " ":
            return context, 0.0
        prob = UNSEEN_LETTER_PROBABILITY
        for start in reversed(range(len(context) + 1)):
            if context_count := self._counts.get(context[start:]):
                conditional_prob = (
                    self._counts.get(context[start:] + character, 0) / context_count
                )
                prob += LONGER_CONTEXT_WEIGHT * (conditional_prob - prob)
        return (
            " " if character == " " else (context + character)[-CONTEXT_LENGTH:]
        ), -math.log(prob)


def lattice(word: str) -> Iterator[list[Candidate]]:
    """Yield the candidates for each character. A word with no letters is treated as literal."""
    if not any(map(str.isalpha, word)):
        yield from ([(character, 0.0)] for character in word)
        return
    core = range(len(word) - len(word.lstrip(_OPENING)), len(word.rstrip(_CLOSING)))
    n_separators = sum(word[position] in _SPACE_AND_SEPARATORS for position in core)
    is_spelled_out = n_separators > 1 and 2 * n_separators + 1 >= len(core)
    n_repeats = sum(word[i] == word[j] != " " for i, j in pairwise(core))

    for run in _CHARACTER_RUN.finditer(word):
        character = run[1]
        substitutions = [
            (letter, _OBFUSCATION_COST) for letter in HOMOGLYPHS.get(character, "")
        ]
        cost_divisor = len(run[0]) if run.end() >= core.stop else 1
        literal = character, (
            _LITERAL_SYMBOL_COST / cost_divisor if substitutions else 0.0
        )
        for position in range(*run.span()):
            if position not in core:
                yield [(character, 0.0), *substitutions]
            elif character in _SPACE_AND_SEPARATORS and is_spelled_out:
                yield [(character, _LITERAL_SYMBOL_COST), *substitutions, ("", 0.0)]
            elif character in _SPACE_AND_SEPARATORS:
                yield [literal, *substitutions, ("", _OBFUSCATION_COST)]
            elif position > run.start():
                yield [literal, *substitutions, ("", _ELONGATION_COST / n_repeats)]
            else:
                yield [literal, *substitutions]


def _get_repeated_letter_spellings(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Return a ``Spelling`` row for each corpus word that contains a repeated letter."""
    texts = docs.select("text", F.unhex(F.sha2("text", 256)).alias("digest"))
    groups = texts.groupBy("digest").count().filter(F.col("count") > 1)
    duplicates = (
        texts.join(broadcast_if_small(groups), "digest")
        .select("text", "count")
        .distinct()
    )
    duplicate_word_counts = (
        count_words(duplicates, letter_words, by=F.col("count") - 1)
        .filter(F.col("word").rlike(_REPEATED_LETTER))
        .groupBy("word")
        .agg(F.sum(F.col("n") * F.col("group").cast("bigint")).alias("surplus"))
    )
    return (
        words.filter(F.col("word").rlike(_REPEATED_LETTER))
        .join(duplicate_word_counts, "word", "left")
        .selectExpr("word AS key", "n", "n - zeroifnull(surplus) AS uses")
    )


def _build_corrections(words: DataFrame, model: CharacterModel) -> DataFrame:
    """Map each of the distinct ``words`` (``key``) to its final ``reading``, if they differ.

    A decoded word may itself be a common obfuscation, so any that still contain a repeated letter
    are decoded recursively.
    """
    corrections = materialize(
        _decode_words(words, model).filter("key != reading"), "restored-words"
    )
    suspect_words = corrections.filter(
        F.col("reading").rlike(_REPEATED_LETTER)
    ).selectExpr("reading AS word")
    if suspect_words.isEmpty():
        return corrections
    next_corrections = _build_corrections(suspect_words.distinct(), model).toDF(
        "reading", "final"
    )
    joined = corrections.join(next_corrections, "reading", "left")
    return joined.select("key", F.coalesce("final", "reading").alias("reading"))


def _decode_words(words: DataFrame, model: CharacterModel) -> DataFrame:
    """Decode the distinct ``words``, returning each as ``key`` with its best ``reading``."""
    frequent = pa.table({"key": [*model.frequent], "n": [*model.frequent.values()]})

    def decode_block(block: pa.Table, rare: pa.Table) -> pa.Table:
        counts = pa.concat_tables(
            [frequent, rare.select(["key", "n"]).cast(frequent.schema)]
        )
        batches = block.combine_chunks().to_batches()
        return pa.concat_tables(
            releasing_memory(partial(_decode_batches, counts))(batches)
        )

    n_characters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    n_blocks = n_characters // _BLOCK_CHARACTERS + 1
    words = words.select(
        "word", F.pmod(F.xxhash64("word"), F.lit(n_blocks)).alias("block")
    )
    rare = _lookup_rare_counts(
        words.repartition(n_blocks, "block"), frequent["key"], model.rare
    )

    tokens = F.array_distinct(F.regexp_extract_all("word", F.lit(r"[\p{L}\p{M}]+"), 0))
    repeated_letter_tokens = F.filter(
        tokens, lambda token: token.rlike(_REPEATED_LETTER)
    )
    words = words.withColumn("id", word_key())
    spellings = _collect_matches(
        words, "id", repeated_letter_tokens, model.spellings, "spellings"
    )
    inputs = words.join(spellings, "id", "left").drop("id")
    inputs = inputs.repartition(n_blocks, "block").groupBy("block")
    rare = rare.repartition(n_blocks, "wanted_by").groupBy("wanted_by")
    return inputs.cogroup(rare).applyInArrow(decode_block, "key string, reading string")


def _lookup_rare_counts(
    words: DataFrame, frequent: pa.ChunkedArray, rare: DataFrame | None
) -> DataFrame:
    """Return the ``rare`` rows each block of ``words`` needs, with its id in ``wanted_by``."""
    if rare is None:
        empty = words.sparkSession.range(0, numPartitions=1)
        return empty.selectExpr("string(id) AS key", "id AS wanted_by", "id AS n")

    @releasing_memory
    def find_missing_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches)
        ngrams = _get_required_ngrams(block["word"].combine_chunks())
        ngrams = ngrams.filter(lookup_indices(frequent, ngrams) < 0)
        block_ids = pa.repeat(block["block"][0], len(ngrams))
        yield pa.record_batch({"key": ngrams, "wanted_by": block_ids})

    lookup_keys = words.groupBy("block").applyInArrow(
        find_missing_ngrams, "key string, wanted_by bigint"
    )
    return lookup_keys.join(rare, "key")


def _decode_batches(
    counts: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Yield each ``word`` as ``key``, with a ``reading`` matching ``Decoder.decode_discounted``."""
    keys = counts["key"].combine_chunks()
    ngram_counts = np.append(counts["n"].to_numpy(), 0)
    decoder = Decoder(
        dict(zip(keys.to_numpy(zero_copy_only=False), ngram_counts.tolist()))
    )
    for batch in batches:
        is_short = pc.less_equal(
            pc.utf8_length(batch["word"]), _MAX_BATCHED_WORD_LENGTH
        )
        short_rows = batch.filter(is_short)
        fallback_batches = [batch.filter(pc.invert(is_short))]
        for trellis in build_trellises(short_rows["word"], lattice):
            rows = short_rows[: len(trellis)]
            short_rows = short_rows[len(trellis) :]
            decoded = trellis.best(
                ngram_counts[lookup_indices(keys, trellis.ngrams)], rows["spellings"]
            )
            # A rejected spelling may still be frequent enough to trust, which needs a second pass.
            needs_recheck = pc.and_(
                pc.not_equal(decoded, rows["word"]), pc.is_valid(rows["spellings"])
            )
            fallback_batches.append(rows.filter(needs_recheck))
            yield pa.table({"key": rows["word"], "reading": decoded}).filter(
                pc.invert(needs_recheck)
            )
        for rows in fallback_batches:
            words = rows["word"].to_pylist()
            spellings = _as_tuples(rows["spellings"])
            decoded = pa.array(
                map(decoder.decode_discounted, words, spellings), pa.string()
            )
            yield pa.table({"key": rows["word"], "reading": decoded})


def _get_required_ngrams(words: pa.Array) -> pa.Array:
    """Return the distinct n-grams on any path through the lattices of ``words``."""
    is_short = pc.less_equal(pc.utf8_length(words), _MAX_BATCHED_WORD_LENGTH)
    full_ngrams = set()
    for word in words.filter(pc.invert(is_short)).to_pylist():
        contexts = {" "}
        for candidates in chain(lattice(word), [[(" ", 0.0)]]):
            next_contexts = set()
            for candidate, _ in candidates:
                if not candidate:
                    next_contexts |= contexts
                    continue
                character = candidate if candidate.isalpha() else " "
                for context in contexts:
                    ngram = context + character
                    next_contexts.add(
                        " " if character == " " else ngram[-CONTEXT_LENGTH:]
                    )
                    full_ngrams.add(ngram)
            contexts = next_contexts
    sub_ngrams = {
        g[start:end]
        for g in full_ngrams
        for start in range(len(g))
        for end in (-1, None)
    }
    trellis_ngrams = [
        trellis.ngrams for trellis in build_trellises(words.filter(is_short), lattice)
    ]
    return pc.unique(
        pa.chunked_array([pa.array(sub_ngrams, pa.string()), *trellis_ngrams])
    )


def _collect_matches(
    df: DataFrame, by: str, lookup_keys: Column, table: DataFrame, output_col: str
) -> DataFrame:
    """Collect the ``table`` rows whose ``key`` is in ``lookup_keys``, for each value of ``by``."""
    return (
        df.select(by, F.explode(lookup_keys).alias("key"))
        .join(table, "key")
        .groupBy(by)
        .agg(F.collect_set(F.struct(*table.columns)).alias(output_col))
    )


def _apply_corrections(
    broadcast_corrections: pa.Table, joined_corrections: Column
) -> Column:
    """Correct the text using either the broadcast lookup table or the per-row joined entries."""

    @F.arrow_udf("string")
    @releasing_memory
    def restore(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lookup = (
            broadcast_corrections["key"].combine_chunks(),
            broadcast_corrections["reading"].combine_chunks(),
        )
        for batch, corrections in batches:
            for texts in iter_text_chunks([batch]):
                chunk_lookup = corrections[: len(texts)].flatten()
                corrections = corrections[len(texts) :]
                yield _replace_words(
                    texts, *(chunk_lookup.flatten() if len(chunk_lookup) else lookup)
                )

    return restore(sanitized_text(), joined_corrections)


def _replace_words(texts: pa.Array, keys: pa.Array, replacements: pa.Array) -> pa.Array:
    """Normalize ``texts`` to lowercase NFKC and replace the suspect words found in ``keys``."""
    parts = _split_at_suspect_words(texts.to_pylist())
    suspect_indices = np.flatnonzero(local_indices(lengths_of(parts)) % 2)
    words = pc.dictionary_encode(parts.values.take(suspect_indices))
    key_indices = lookup_indices(keys, words.dictionary)[words.indices.to_numpy()]
    mask = np.zeros(len(parts.values), bool)
    mask[suspect_indices] = key_indices >= 0
    corrected = pc.replace_with_mask(
        parts.values, mask, replacements.take(key_indices[key_indices >= 0])
    )
    return pc.binary_join(pa.ListArray.from_arrays(parts.offsets, corrected), "")


def _as_tuples(lists: pa.ListArray) -> Iterator[list[tuple]]:
    """Convert each list of structs to a list of tuples. Nulls become empty lists."""
    items = zip(*(field.to_pylist() for field in lists.flatten().flatten()))
    return (list(islice(items, n)) for n in lengths_of(lists).tolist())


def _extract_ngrams(text: str) -> list[str]:
    """Return the n-grams counted for one occurrence of ``text``, including the empty context."""
    words = [text]
    if not text.isalpha():
        words = "".join(
            c if unicodedata.category(c)[0] in "LM" else " " for c in text
        ).split()
    return [
        padded[start : start + size]
        for padded in map(" {} ".format, words)
        for size in range(CONTEXT_LENGTH + 2)
        for start in range(len(padded) - max(size - 1, 1))
    ]


def _extract_suspect_words(texts: pa.Array) -> pa.ListArray:
    parts = _split_at_suspect_words(texts.to_pylist())
    lengths = lengths_of(parts)
    return as_lists(
        lengths_to_offsets(lengths // 2),
        parts.values.filter(local_indices(lengths) % 2 == 1),
    )


def _split_at_suspect_words(texts: Sequence[str]) -> pa.ListArray:
    """Normalize each text to lowercase NFKC and split it, with suspect words at odd indices."""
    texts = [unicodedata.normalize("NFKC", text).lower() for text in texts]
    starts = lengths_to_offsets([*map(len, texts)])
    split_offsets = _find_suspect_spans(_PADDING.join(["", *texts, ""])).ravel()
    padding_counts = np.searchsorted(
        starts + len(_PADDING) * np.arange(len(starts)), split_offsets
    )
    split_offsets = np.sort(
        np.concatenate([starts, split_offsets - len(_PADDING) * padding_counts])
    )
    lengths = np.bincount(padding_counts - 1, minlength=len(texts)) + 1
    return as_lists(
        lengths_to_offsets(lengths), split_at_offsets("".join(texts), split_offsets)
    )


def _find_suspect_spans(text: str) -> np.ndarray:
    """Return the spans of words with repeated letters, symbols or separators in padded ``text``."""
    codes = code_points(text)
    is_letter, is_symbol, is_separator, is_numeral = _match_characters(
        codes, _LETTER, _SYMBOL, _SEPARATOR, r"[\d$@]"
    )
    is_word_char = is_letter | is_symbol
    spans = np.flatnonzero(np.diff(is_word_char | is_separator)).reshape(-1, 2) + 1

    idx = np.flatnonzero(codes[:-1] == codes[1:])
    repeats = idx[is_alpha(codes[idx])]
    # Symbols adjacent to a letter, excluding emphasis markers and trailing exclamation marks.
    idx = np.flatnonzero(is_symbol)
    follows_letter = is_letter[idx - 1] & (
        (codes[idx] != ord("!")) | is_numeral[idx + 1]
    )
    symbols = idx[(codes[idx] != ord("*")) & (is_letter[idx + 1] | follows_letter)]
    # Separators inside a word.
    idx = np.flatnonzero(is_separator)
    separators = idx[
        is_letter[idx - 1] & is_word_char[idx + 1]
        | is_symbol[idx - 1] & is_letter[idx + 1]
    ]
    ends = spans[:, 1].copy()
    is_suspect = np.zeros(len(spans), bool)
    is_suspect[
        np.searchsorted(ends, np.concatenate([repeats, symbols, separators]), "right")
    ] = True

    for start, end in _find_spaced_spans(text, codes == ord(" "), is_word_char):
        first, last = np.searchsorted(ends, [start, end])
        # Include the word before the first space in the span, unless it is already suspect.
        spans[last, 0] = start if is_suspect[first] else spans[first, 0]
        is_suspect[first + 1 : last], is_suspect[last] = False, True
    return spans[is_suspect]


def _find_spaced_spans(
    text: str, is_space: np.ndarray, is_word_char: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield spans matching ``_SPACED_LETTERS``, running it only before isolated characters."""
    is_isolated = is_space[:-2] & is_word_char[1:-1] & is_space[2:]
    starts = (
        np.flatnonzero(
            is_word_char[:-4] & is_space[1:-3] & (is_isolated[1:-1] | is_isolated[2:])
        )
        + 1
    )
    end = 0
    for start in starts.tolist():
        if start >= end and (match := _SPACED_LETTERS.match(text, start)):
            end = match.end()
            yield start, end


def _match_characters(codes: np.ndarray, *patterns: str) -> list[np.ndarray]:
    """Return a match mask for each of up to eight patterns, testing distinct characters once."""
    non_latin1_codes = np.unique(codes[codes > 0xFF])
    flags = np.zeros(non_latin1_codes.max(initial=0xFF) + 1, np.uint8)
    characters = "".join(map(chr, [*range(0x100), *non_latin1_codes.tolist()]))
    for bit, pattern in enumerate(patterns):
        flags[code_points("".join(re.findall(pattern, characters)))] |= 1 << bit
    flags = flags[codes]
    return [flags & 1 << bit > 0 for bit in range(len(patterns))]
