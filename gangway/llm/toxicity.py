"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first restored by ``deobfuscation``. The features, called cues, are words and prefixes of
the restored text that are significantly more common in toxic documents. Prefixes generalize to
inflected forms missing from the labelled data. Cue weights are fitted with sparse logistic
regression; there is no built-in word list.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gangway.functions.draws import DEFAULT_SEED
from gangway.llm.classifiers import fit_lasso, sample_labelled_docs, logistic
from gangway.llm.deobfuscation import (
    CharacterModel,
    fit_character_model,
    with_restored_text,
)
from gangway.llm.ragged import as_lists, lengths_of, parent_indices
from gangway.llm.words import (
    MAX_VOCAB_WORD_LENGTH,
    Words,
    count_words,
    letter_words,
    apply_text_udf,
    lookup_indices,
)
from gangway.sources.scratch import materialize

_PREFIX_LENGTHS = (4, 5, 6, 7)
# Log-likelihood ratio by which a cue's toxic rate must exceed the base rate.
_MIN_SIGNIFICANCE = 6.0
# A cue's strength saturates at this many matches in a text of this many words. The threshold grows
# with the square root of the length, so long texts neither dilute abuse nor add up chance matches.
_FULL_HITS, _TYPICAL_WORDS = 4, 100

_CUE_MATCHES_TYPE = "array<struct<cue: int, strength: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, plus the intercept and cue weights in log-odds.

    A cue with a trailing space matches a whole word.
    """

    characters: CharacterModel
    intercept: float
    weights: dict[str, float]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_cues: int = 1_000,
    l1_penalty: float = 0.1,
    l2_penalty: float = 0.02,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Fit the character model on all texts and the cues on up to ``max_rows`` labelled documents.

    Only ``toxic`` labels of 0 or 1 are used. With no labelled documents every score is 0.5, and
    with a single class the scores are biased toward that class.
    """
    character_model = fit_character_model(docs)
    sample_df = materialize(
        sample_labelled_docs(docs, labels, "toxic", max_rows, seed), "toxicity-labelled"
    )
    sample_df = with_restored_text(sample_df, character_model).selectExpr(
        "restored AS text", "label"
    )
    sample_df = materialize(sample_df, "toxicity-sample")
    cues = _select_cues(sample_df, max_cues)

    matches = apply_text_udf(
        partial(_match_cues, pa.array(cues, pa.string())), _CUE_MATCHES_TYPE
    ).alias("hits")
    table = sample_df.select(
        matches, "label", F.xxhash64("text").alias("order")
    ).toArrow()
    # Sort so that the fit does not depend on the order in which rows are collected.
    table = table.sort_by("order")
    match_lists = table["hits"].combine_chunks()
    cue_indices, strengths = (
        column.to_numpy() for column in match_lists.flatten().flatten()
    )
    row_indices = parent_indices(lengths_of(match_lists))
    features = [
        (row_indices[cue_indices == i], strengths[cue_indices == i])
        for i in range(len(cues))
    ]
    intercept, weights = fit_lasso(
        features, table["label"].to_numpy(), l1_penalty, l2_penalty
    )
    nonzero_weights = {
        cue: float(weight) for cue, weight in zip(cues, weights) if weight
    }
    return ToxicityModel(character_model, intercept, nonzero_weights)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the ``restored`` text and its toxicity probability, ``score``.

    Each text is scored independently, so identical texts get identical scores. Null or empty text
    matches no cues and gets the baseline score.
    """
    cues = pa.array([*model.weights], pa.string())
    weights = np.array([*model.weights.values()])
    score = apply_text_udf(
        partial(_score_texts, cues, weights, model.intercept),
        "double",
        F.col("restored"),
    )
    return with_restored_text(docs, model.characters).withColumn("score", score)


def _select_cues(sample_df: DataFrame, max_cues: int) -> list[str]:
    """Select the candidates whose toxic rate most significantly exceeds the base rate."""
    counts_df = materialize(
        count_words(sample_df, _extract_text_candidates, by=F.col("label")),
        "toxicity-candidates",
    )
    n = F.sum("n")
    rate = F.sum(F.col("n") * F.col("group").cast("int")) / F.sum("n")
    base_rate = counts_df.agg(rate).first()[0]
    if base_rate in (None, 0, 1):
        return []
    nontoxic_term = F.zeroifnull((1 - rate) * F.log((1 - rate) / (1 - base_rate)))
    log_likelihood_ratio = F.when(
        rate > base_rate, n * (rate * F.log(rate / base_rate) + nontoxic_term)
    )
    top_cues_df = (
        counts_df.filter(F.length("word") <= MAX_VOCAB_WORD_LENGTH)
        .groupBy("word")
        .agg(log_likelihood_ratio.alias("evidence"))
        .filter(F.col("evidence") > _MIN_SIGNIFICANCE)
        .orderBy(F.desc("evidence"), "word")
        .limit(max_cues)
    )
    return [row.word for row in top_cues_df.collect()]


def _generate_candidate_cues(words: pa.Array) -> pa.ListArray:
    """Return each word with a trailing space, plus its prefixes (empty if longer than the word)."""
    candidates = [pc.binary_join_element_wise(words, "", " ")]
    for length in _PREFIX_LENGTHS:
        long_enough = pc.greater_equal(pc.utf8_length(words), length)
        candidates.append(
            pc.if_else(long_enough, pc.utf8_slice_codeunits(words, 0, length), "")
        )
    order = (
        np.arange(len(candidates) * len(words)).reshape(len(candidates), -1).T.ravel()
    )
    return as_lists(
        len(candidates) * np.arange(len(words) + 1),
        pa.concat_arrays(candidates).take(order),
    )


def _extract_text_candidates(texts: pa.Array) -> Words:
    """Extract candidate cues per text. Repeated words count once; variants count separately."""
    words, _ = letter_words(texts).tally()
    return words.split(_generate_candidate_cues(words.distinct))


def _match_cues(cues: pa.Array, texts: pa.Array) -> pa.ListArray:
    """Return each text's matching ``cue`` indices, sorted, with a ``strength`` capped at 1."""
    words = letter_words(texts)
    candidates = _generate_candidate_cues(words.distinct)
    known_cues = pc.if_else(pc.is_in(candidates.values, cues), candidates.values, "")
    matches, counts = words.split(
        pa.ListArray.from_arrays(candidates.offsets, known_cues)
    ).tally()
    text_indices = parent_indices(matches.lengths)
    cue_indices = lookup_indices(cues, matches.distinct)[matches.codes]
    saturation = _FULL_HITS * np.sqrt((words.lengths / _TYPICAL_WORDS + 1) / 2)
    order = np.lexsort([cue_indices, text_indices])
    columns = [
        cue_indices[order].astype(np.int32),
        np.minimum(counts / saturation[text_indices], 1)[order],
    ]
    return as_lists(
        matches.offsets, pa.StructArray.from_arrays(columns, ["cue", "strength"])
    )


def _score_texts(
    cues: pa.Array, weights: np.ndarray, intercept: float, texts: pa.Array
) -> pa.Array:
    matches = _match_cues(cues, texts)
    cue_indices, strengths = (column.to_numpy() for column in matches.values.flatten())
    weighted_sums = np.bincount(
        parent_indices(lengths_of(matches)),
        weights[cue_indices] * strengths,
        len(texts),
    )
    return pa.array(logistic(intercept + weighted_sums))
