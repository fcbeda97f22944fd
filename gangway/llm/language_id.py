"""Word-based language identification with character n-gram backoff.

In-vocabulary words are scored by their log frequency in each language. Out-of-vocabulary (OOV)
words are scored by the mean log frequency of their character n-grams, using the longest n-gram
length with a match in the model. The prediction is the language with the highest total over all
words in the text. The method follows Jauhiainen, Lindén and Jauhiainen (2016).

The vocabulary contains every word and n-gram seen in training. Frequent features are broadcast,
and rare ones are looked up with a shuffle join.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.llm.ragged import (
    as_lists,
    lengths_to_offsets,
    parent_indices,
    local_indices,
)
from gangway.llm.tables import collect_most_frequent, unique_column_name
from gangway.llm.words import (
    MAX_VOCAB_WORD_LENGTH,
    Words,
    count_ngrams,
    count_words,
    letter_words,
    apply_text_udf,
    lookup_indices,
    text_key,
    word_key,
)
from gangway.operators.joins import broadcast_if_small
from gangway.sources.scratch import materialize

UNDETERMINED = "und"

# Frequency floor for features never seen in a language. It is lowered when necessary, so it never
# exceeds half the frequency of a single occurrence.
_UNLISTED_SHARE = 1e-7
# Gains are quantized to this step so their sums do not depend on summation order.
_GAIN_STEP = 2.0**-24
# Sentinel n-gram length that marks a whole-word feature.
_WORD_FEATURE_SIZE = 0

_TEXT_EVIDENCE_TYPE = """struct<
    gains: array<double>, n_words: bigint, has_letter: boolean,
    rare: array<struct<word: string, n: bigint>>
>"""
_WORD_EVIDENCE_TYPE = (
    "struct<size: int, n_found: bigint, gains: array<double>, rare: array<string>>"
)


@dataclass(frozen=True)
class _Features:
    """Sorted words or n-grams with their per-language gains (log frequency above the floor)."""

    keys: pa.Array | np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def add_gains(
        self, totals: np.ndarray, rows: np.ndarray, positions: np.ndarray
    ) -> None:
        """Add the gains of the features at ``positions`` to ``rows`` of a word-language matrix."""
        starts = self.offsets[positions]
        sizes = self.offsets[positions + 1] - starts
        entries = np.repeat(starts, sizes) + local_indices(sizes)
        np.add.at(
            totals,
            (np.repeat(rows, sizes), self.languages[entries]),
            self.gains[entries],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: alphabetically sorted ``languages``, their words and n-grams by length.

    ``words`` and ``ngrams`` hold the frequent features. ``rare`` holds the rest, with columns
    ``size``, ``key`` and ``gains`` (a map keyed by language index).
    """

    languages: tuple[str, ...]
    words: _Features
    ngrams: dict[int, _Features]
    rare: DataFrame
    longest_ngram: int

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text in a local array."""
        table = pa.table({"doc_id": np.arange(len(texts)), "text": texts})
        docs = with_language(self.rare.sparkSession.createDataFrame(table), self)
        result = docs.select("doc_id", "lang_pred", "score").toArrow().sort_by("doc_id")
        return result.drop_columns("doc_id").to_struct_array().combine_chunks()


def fit_language_model(
    docs: DataFrame, longest_ngram: int = 5, max_features: int = 400_000
) -> LanguageModel:
    """Fit a model by counting words and n-grams in the full ``text`` of rows that have a ``lang``.

    At most ``max_features`` counts are broadcast, and each feature is broadcast for all languages
    or none. The limit does not affect predictions. Duplicate rows are counted separately.
    """
    words_df = materialize(
        count_words(docs, letter_words, by=F.col("lang")), "language-words"
    )
    ngrams_df = materialize(count_ngrams(words_df, longest_ngram), "language-ngrams")
    counts_df = words_df.select(
        "group",
        F.lit(_WORD_FEATURE_SIZE).alias("size"),
        F.col("word").alias("key"),
        "n",
    ).union(ngrams_df.select("group", F.length("ngram"), "ngram", "n"))
    totals = counts_df.groupBy("group", "size").agg(F.sum("n").alias("total")).toArrow()
    languages = tuple(sorted(pc.unique(totals["group"]).to_pylist()))
    language_indices = pc.index_in(totals["group"], pa.array(languages, pa.string()))
    floor = min(_UNLISTED_SHARE, 0.5 / (pc.max(totals["total"]).as_py() or 1))
    totals = docs.sparkSession.createDataFrame(
        totals.append_column("language", language_indices)
    )

    frequency = F.col("n") / F.col("total")
    gains = F.map_from_entries(
        F.collect_list(F.struct("language", _quantize_gain(F.log(frequency / floor))))
    )
    features_df = materialize(
        counts_df.join(F.broadcast(totals), ["group", "size"])
        .groupBy("size", "key")
        .agg(F.max(frequency).alias("share"), gains.alias("gains")),
        "language-features",
    )
    is_short = F.length("key") <= MAX_VOCAB_WORD_LENGTH
    entries_df = features_df.select(
        "size", "key", "share", F.explode("gains").alias("language", "gain")
    )
    frequent = collect_most_frequent(
        entries_df.filter(is_short), "share", max_features
    ).sort_by("key")
    if len(frequent):
        features_df = features_df.filter(
            ~is_short | (F.col("share") < pc.min(frequent["share"]).as_py())
        )
    ngram_sizes = set(pc.unique(frequent["size"]).to_pylist()) - {_WORD_FEATURE_SIZE}
    return LanguageModel(
        languages,
        _build_features(frequent, _WORD_FEATURE_SIZE),
        {size: _build_features(frequent, size) for size in ngram_sizes},
        features_df.drop("share"),
        longest_ngram,
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` (0 to 1), based only on the text.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model
    has no languages. Ties, such as for an unknown script, are broken alphabetically.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    join_key = unique_column_name(docs, "row")
    prediction_col = unique_column_name(docs, "language")
    predictions_df = (
        _predict_languages(docs, model).distinct().toDF(join_key, prediction_col)
    )
    return (
        docs.withColumn(join_key, text_key(docs))
        .join(predictions_df, join_key, "left")
        .withColumns(
            {field: F.col(prediction_col)[field] for field in ("lang_pred", "score")}
        )
        .drop(join_key, prediction_col)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language score exceeds ``min_score``, without adding columns.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    join_key = unique_column_name(docs, "row")
    rejected_df = _predict_languages(docs, model).filter(
        F.col("prediction.score") <= min_score
    )
    rejected_df = broadcast_if_small(
        materialize(rejected_df.select("digest").toDF(join_key), "language-rejects")
    )
    return (
        docs.withColumn(join_key, text_key(docs))
        .join(rejected_df, join_key, "left_anti")
        .drop(join_key)
    )


def _predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``digest`` (its ``text_key``) and ``prediction`` without shuffling text."""
    evidence_fn = partial(_compute_text_evidence, model.words, len(model.languages))
    evidence_df = docs.select(
        text_key(docs).alias("digest"),
        apply_text_udf(evidence_fn, _TEXT_EVIDENCE_TYPE).alias("own"),
    )
    row_id = F.monotonically_increasing_id().alias("row")
    evidence_df = materialize(
        evidence_df.select(row_id, "digest", "own.*"), "language-evidence"
    )

    rare_words_df = model.rare.filter(F.col("size") == _WORD_FEATURE_SIZE).selectExpr(
        "key AS word", "gains"
    )
    word_counts_df = evidence_df.select("row", F.inline("rare")).join(
        rare_words_df, "word", "left"
    )
    oov_word = F.when(F.isnull("gains"), F.col("word"))
    word_counts_df = materialize(
        word_counts_df.withColumn("word", oov_word), "language-uses"
    )
    oov_df = word_counts_df.filter(F.isnotnull("word")).drop("gains")
    backoff_gains_df = _compute_backoff_gains(oov_df.select("word").distinct(), model)
    scored_oov_df = oov_df.withColumn("word", word_key()).join(backoff_gains_df, "word")
    totals_df = (
        evidence_df.select("row", F.lit(1).alias("n"), "gains")
        .union(
            word_counts_df.filter(F.isnull("word")).select(
                "row", "n", _gains_to_array(model)
            )
        )
        .union(scored_oov_df.select("row", "n", "gains"))
        .groupBy("row")
        .agg(_sum_gains(model, F.col("n")))
    )

    # Words in a text are highly correlated, so divide the gains by sqrt(n_words) in the softmax.
    max_gain = F.array_max("gains")
    scale = F.sqrt(F.greatest("n_words", F.lit(1)))
    normalizer = F.aggregate(
        "gains", F.lit(0.0), lambda acc, gain: acc + F.exp((gain - max_gain) / scale)
    )
    language = F.element_at(
        F.lit([*model.languages]), F.array_position("gains", max_gain).cast("int")
    )
    prediction = F.struct(
        F.when(F.col("has_letter"), language)
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(F.col("has_letter"), 1 / normalizer).otherwise(0.0).alias("score"),
    )
    return (
        evidence_df.drop("gains")
        .join(totals_df, "row")
        .select("digest", prediction.alias("prediction"))
    )


def _compute_backoff_gains(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each ``word`` (as a ``word_key``) and the mean gains of its longest known n-grams."""
    evidence_fn = partial(
        _compute_word_evidence, model.ngrams, len(model.languages), model.longest_ngram
    )
    words = words.select(
        "word",
        apply_text_udf(evidence_fn, _WORD_EVIDENCE_TYPE, F.col("word")).alias("own"),
    )
    words = materialize(
        words.select(word_key().alias("word"), "own.*"), "language-unseen"
    )
    rare_matches_df = (
        words.select("word", F.explode("rare").alias("key"))
        .join(model.rare.filter(F.col("size") != _WORD_FEATURE_SIZE), "key")
        .select("word", "size", F.lit(1), _gains_to_array(model))
    )
    mean_gains = F.transform(
        "gains", lambda gain: _quantize_gain(gain / F.col("n_found"))
    )
    return (
        words.filter(F.col("n_found") > 0)
        .drop("rare")
        .union(rare_matches_df)
        .groupBy("word", "size")
        .agg(F.sum("n_found").alias("n_found"), _sum_gains(model, F.lit(1)))
        .groupBy("word")
        .agg(F.max_by(mean_gains, "size").alias("gains"))
    )


def _compute_text_evidence(
    frequent: _Features, n_languages: int, texts: pa.Array
) -> pa.StructArray:
    """Sum per-language gains over each text's ``frequent`` words and count its remaining words."""
    words = letter_words(texts)
    positions = lookup_indices(frequent.keys, words.distinct)
    gains = np.zeros((len(positions), n_languages))
    matched_indices = np.flatnonzero(positions >= 0)
    frequent.add_gains(gains, matched_indices, positions[matched_indices])
    rare_indices = np.flatnonzero((positions < 0)[words.codes])
    rare_words = Words(
        words.distinct,
        words.codes[rare_indices],
        np.searchsorted(rare_indices, words.offsets),
    )
    rare_words, counts = rare_words.tally()
    rare_counts = pa.StructArray.from_arrays(
        [words.distinct.take(rare_words.codes), counts], ["word", "n"]
    )
    columns = {
        "gains": _matrix_to_lists(
            np.stack([words.total(column) for column in gains.T], 1)
        ),
        "n_words": words.lengths.astype(np.int64),
        "has_letter": pc.match_substring_regex(texts, r"\pL"),
        "rare": as_lists(rare_words.offsets, rare_counts),
    }
    return pa.record_batch(columns).to_struct_array()


def _compute_word_evidence(
    frequent: dict[int, _Features], n_languages: int, longest: int, words: pa.Array
) -> pa.StructArray:
    """Sum the gains of each word's longest ``frequent`` n-grams.

    Unmatched n-grams of the same length or longer are returned in ``rare``.
    """
    gains = np.zeros((len(words), n_languages))
    pending = np.arange(len(words))
    sizes = np.zeros(len(words), np.int32)
    n_found = np.zeros(len(words), np.int64)
    unmatched_ngrams = [[] for _ in range(len(words))]
    for size in range(longest, 0, -1):
        word_indices, ngrams = _extract_ngrams(words.take(pending), size)
        found = np.zeros(len(ngrams), bool)
        if features := frequent.get(size):
            positions = np.searchsorted(features.keys, ngrams) % len(features.keys)
            found = features.keys[positions] == ngrams
            features.add_gains(gains, pending[word_indices[found]], positions[found])
        for word_index, ngram in zip(
            pending[word_indices[~found]].tolist(), ngrams[~found].tolist()
        ):
            unmatched_ngrams[word_index].append(ngram)
        sizes[pending], n_found[pending] = size, np.bincount(
            word_indices[found], minlength=len(pending)
        )
        pending = pending[n_found[pending] == 0]
    rare = pa.array(unmatched_ngrams, pa.list_(pa.string()))
    columns = {
        "size": sizes,
        "n_found": n_found,
        "gains": _matrix_to_lists(gains),
        "rare": rare,
    }
    return pa.record_batch(columns).to_struct_array()


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return as_lists(matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel())


def _quantize_gain(gain: Column) -> Column:
    return F.rint(gain / _GAIN_STEP) * _GAIN_STEP


def _gains_to_array(model: LanguageModel) -> Column:
    """Convert the ``gains`` map to a dense array with one element per language."""
    language_indices = map(F.lit, range(len(model.languages)))
    return F.array(
        *[F.zeroifnull(F.try_element_at("gains", i)) for i in language_indices]
    )


def _sum_gains(model: LanguageModel, weight: Column) -> Column:
    language_indices = range(len(model.languages))
    return F.array(
        *[F.sum(weight * F.col("gains")[i]) for i in language_indices]
    ).alias("gains")


def _build_features(frequent: pa.Table, size: int) -> _Features:
    rows = frequent.filter(pc.equal(frequent["size"], size))
    keys, counts = pc.value_counts(rows["key"]).flatten()
    return _Features(
        keys if size == _WORD_FEATURE_SIZE else np.array(keys.to_pylist(), f"<U{size}"),
        lengths_to_offsets(counts.to_numpy()),
        rows["language"].to_numpy(),
        rows["gain"].to_numpy(),
    )


def _extract_ngrams(words: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Extract all n-grams of the space-padded words, returning (word indices, n-grams)."""
    lengths = pc.utf8_length(words).to_numpy()
    characters = np.frombuffer(
        f" {' '.join(words.to_pylist())} ".encode("utf-32-le"), "<u4"
    )
    # Skip the padding for unigrams: a lone space would match even in a script unseen in training.
    counts, start_offset = (
        (lengths, 1) if size == 1 else (np.maximum(lengths + 3 - size, 0), 0)
    )
    starts = (
        np.repeat(lengths_to_offsets(lengths + 1)[:-1], counts)
        + local_indices(counts)
        + start_offset
    )
    ngrams = characters[starts[:, None] + np.arange(size)]
    return parent_indices(counts), ngrams.view(f"<U{size}").ravel()
