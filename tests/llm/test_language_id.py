"""Tests for language identification against hand-computed scores and held-out documents."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from gangway.functions.constants import create_local_df
from gangway.llm import language_id
from gangway.llm.jobs import identify_languages
from gangway.llm.language_id import (
    filter_by_language_score,
    fit_language_model,
    with_language,
)
from gangway.llm.words import count_ngrams, count_words, letter_words
from gangway.sources.tables import read_table
from tests.llm.corpus import SYLLABLES, documents


@pytest.fixture(scope="module")
def model(docs):
    return fit_language_model(docs, max_features=2_000)


def test_language_model_is_accurate_on_holdout(spark, sample):
    docs = read_table(spark, sample, "documents")
    result = identify_languages(spark, sample).join(docs, "doc_id")
    held_out = result.where("held_out").select("lang", "lang_pred").toPandas()
    assert 200 < len(held_out) < 300
    assert (held_out.lang == held_out.lang_pred).mean() > 0.99


def test_edge_case_rows_get_a_language_or_undetermined(docs, rows, model):
    result = with_language(docs, model).collect()
    assert Counter(row[:4] for row in result) == Counter(rows)
    for row in result:
        assert 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert row.lang in (None, row.lang_pred)


def test_unseen_words_back_off_to_ngrams_and_unseen_scripts_tie(model):
    rng = random.Random(2)
    unseen = ["".join(rng.choices(SYLLABLES[lang], k=7)) for lang in SYLLABLES]
    *known, unknown = model.predict(pa.array([*unseen, "ы", "ü", "ไทย"])).to_pylist()
    assert [row["lang_pred"] for row in known] == [*SYLLABLES, "cc", "bb"]
    assert unknown == {"lang_pred": "aa", "score": pytest.approx(1 / 3)}


def test_known_word_is_scored_by_word_frequency_only(spark):
    train_df = documents(
        spark, [(1, "to to to ta", "x", None), (2, "to tot oto toto", "y", None)]
    )
    single, repeated = (
        fit_language_model(train_df)
        .predict(pa.array(["To!", "to to to to"]))
        .to_pylist()
    )
    assert single == {"lang_pred": "x", "score": pytest.approx(3 / 4)}
    assert repeated["score"] == pytest.approx(1 / (1 + math.exp(-2 * math.log(3))))


def test_features_beyond_broadcast_limit_are_used_for_all_languages(spark):
    train_df = documents(
        spark, [(1, "to to to ta", "x", None), (2, "to tot oto ota", "y", None)]
    )
    texts = pa.array(["to", "ta oto oto", "tota at", "otot to", "ไทย"])
    broadcast_preds, joined_preds = (
        fit_language_model(train_df, max_features=n).predict(texts) for n in (1_000, 8)
    )
    assert joined_preds == broadcast_preds
    assert joined_preds[0].as_py() == {"lang_pred": "x", "score": pytest.approx(3 / 4)}


def test_word_below_default_frequency_floor_is_still_known(spark, monkeypatch):
    # Simulate a corpus of more than ten million words.
    monkeypatch.setattr(language_id, "_UNLISTED_SHARE", 0.6)
    train_df = documents(
        spark, [(1, "to to ta ta", "x", None), (2, "to tu tu tu", "y", None)]
    )
    test_df = documents(
        spark, [(1, "to", None, None), (2, "ไทย", None, None), (3, None, None, None)]
    )
    filtered_df = filter_by_language_score(
        test_df, fit_language_model(train_df), min_score=0.66
    )
    assert filtered_df.collect() == test_df.where("doc_id = 1").collect()


def test_ngram_counts_match_brute_force(spark):
    texts = create_local_df(spark, [("Aba, b 𝐀é aba",), (None,)], "text string")
    counts = (
        count_ngrams(count_words(texts, letter_words), 3).select("ngram", "n").collect()
    )
    padded = [f" {word} " for word in ("aba", "b", "𝐀é", "aba")]
    assert dict(counts) == Counter(
        word[i : i + n]
        for word in padded
        for i in range(len(word) - 1)
        for n in range(1, min(3, len(word) - i) + 1)
    )


def test_filter_without_known_languages_drops_only_texts_without_letters(spark):
    rows = [
        (i, text, None, None) for i, text in enumerate(["word", "12", None], start=1)
    ]
    unlabelled_df = documents(spark, rows)
    filtered_df = filter_by_language_score(
        unlabelled_df, fit_language_model(unlabelled_df)
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]
