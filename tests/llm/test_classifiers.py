"""Tests for the quality and toxicity classifiers: holdout accuracy, edge cases and helpers."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gangway.functions.constants import create_local_df
from gangway.llm import jobs
from gangway.llm.classifiers import fit_lasso, sample_labelled_docs, logistic
from gangway.llm.quality import Condition, RuleEnsemble, fit_quality_model, with_quality
from gangway.llm.text_statistics import text_statistics
from gangway.llm.toxicity import fit_toxicity_model, with_toxicity
from gangway.sources.tables import read_table
from tests.brute_force import rank_auc
from tests.llm.corpus import documents, generate_text

# Synthetic insults, mapped to obfuscated variants that must still be detected.
OBFUSCATED_VARIANTS = {
    "blorgish": [
        "bl0rg1sh",
        "B L O R G I S H",
        "b.l.o.r.g.i.s.h",
        "blooooorgishhh",
        "8l0rg!$h",
    ],
    "snarfle": [
        "$n@rfl3",
        "s n 4 r f l e",
        "sn*rfle",
        "snaarfle",
        "snar\u200bfle",
        "ｓｎａｒｆｌｅ",
    ],
}


def get_holdout_scores(job, spark, data_dir):
    result = job(spark, data_dir).join(read_table(spark, data_dir, "labels"), "doc_id")
    return result.where("held_out").toPandas()


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(6)
    insults = [
        " ".join(rng.choices([*OBFUSCATED_VARIANTS], k=2)) * (i % 5 == 0)
        for i in range(300)
    ]
    rows = [
        (i, f"{generate_text(rng, 'aa', 60)} {words}", None, None)
        for i, words in enumerate(insults)
    ]
    labels = [(i, int(bool(words))) for i, words in enumerate(insults)] + [
        (None, 1),
        (1, None),
    ]
    labels = create_local_df(spark, labels, "doc_id bigint, toxic int")
    return fit_toxicity_model(documents(spark, rows), labels)


def test_quality_model_is_accurate_on_holdout(spark, sample):
    scores = get_holdout_scores(jobs.score_quality, spark, sample)
    assert (scores.predicted == (scores.score >= 0.5)).all()
    assert (scores.predicted == scores.quality).mean() > 0.97


def test_toxicity_model_is_accurate_on_holdout(spark, sample):
    scores = get_holdout_scores(jobs.score_toxicity, spark, sample)
    assert (scores.predicted == (scores.score >= 0.3)).all()
    assert rank_auc(scores.toxic, scores.score) > 0.93
    assert scores.predicted[scores.toxic == 1].mean() > 0.85
    assert scores.predicted[scores.toxic == 0].mean() < 0.01


def test_text_statistics_match_hand_computed_values(spark):
    texts = create_local_df(
        spark, [("A b c, 12\nA b c, 12\n## éééé.",), (None,)], "text string"
    )
    stats, null_stats = (
        texts.select(text_statistics().alias("s")).select("s.*").collect()
    )
    assert set(null_stats) == {0}
    assert stats.asDict() == pytest.approx(
        {
            "n_words": 10,
            "word_length": 19 / 10,
            "short_word_share": 9 / 10,
            "letterless_word_share": 3 / 10,
            "distinct_word_share": 6 / 10,
            "top_word_share": 2 / 10,
            "repeated_phrase_share": 2 / 10,
            "words_per_line": 10 / 3,
            "distinct_line_share": 2 / 3,
            "finished_line_share": 1 / 3,
            "capital_share": 2 / 28,
            "digit_share": 4 / 28,
            "punctuation_share": 3 / 28,
            "symbol_share": 2 / 28,
        }
    )


def test_rules_compile_to_column_expression(spark):
    rule = (Condition("n_words", True, 1.5), Condition("digit_share", False, 0.1))
    model = RuleEnsemble(-1.0, {rule: 3.0})
    texts = create_local_df(spark, [("a b",), ("a",), ("1 2",)], "text string")
    scores = [row.score for row in with_quality(texts, model).collect()]
    assert scores == pytest.approx(logistic(np.array([2, -1, -1])))
    assert str(model) == "-1.00\n+3.00 if n_words > 1.5 AND digit_share <= 0.1"


@pytest.mark.parametrize(
    ("label", "low", "high"),
    [("int(length(text) > 200)", 0, 1), ("1", 0.9, 1), ("int(NULL)", 0.5, 0.5)],
)
def test_quality_scores_edge_cases_with_two_one_or_no_classes(
    docs, rows, label, low, high
):
    model = fit_quality_model(docs, docs.selectExpr("doc_id", f"{label} AS quality"))
    scored = with_quality(docs, model).collect()
    assert Counter(row[:4] for row in scored) == Counter(rows)
    assert all(low <= row.score <= high for row in scored)


def test_edge_case_rows_have_low_toxicity(docs, rows, toxicity_model):
    scored = with_toxicity(docs, toxicity_model).collect()
    assert Counter(row[:4] for row in scored) == Counter(rows)
    assert all(0 <= row.score < 0.3 for row in scored)


def test_obfuscated_insults_are_restored_and_scored_as_toxic(spark, toxicity_model):
    cases = [
        (f"kalo {v} mitu, {v}!", word)
        for word, variants in OBFUSCATED_VARIANTS.items()
        for v in variants
    ]
    scored = with_toxicity(
        create_local_df(spark, cases, "text string, word string"), toxicity_model
    )
    for row in scored.collect():
        assert row.restored == f"kalo {row.word} mitu, {row.word}!"
        assert row.score > 0.5


def test_detects_insults_with_doubled_letters_in_training_corpus(spark, tmp_path):
    rng = random.Random(6)
    insults = [
        " ".join(rng.choices([*OBFUSCATED_VARIANTS], k=2)) * (i % 5 == 0)
        for i in range(300)
    ]
    texts = [f"{generate_text(rng, 'aa', 60)} {words}" for words in insults]
    # Synthetic obfuscations: two rare, one recurring and one in a heavily duplicated document.
    texts += [f"kalo {word} mitu, {word}!" for word in ("bllorgish", "ssnnaarrffllee")]
    texts += [f"{generate_text(rng, 'aa', 3)} snaarfle snaarfle." for _ in range(20)]
    texts += ["kalo bloorgish mitu, bloorgish!"] * 1_000
    labels = [(i, int(bool(words))) for i, words in enumerate(insults)]
    for name, rows, schema in [
        ("documents", [*enumerate(texts)], "doc_id bigint, text string"),
        ("labels", labels, "doc_id bigint, toxic int"),
    ]:
        create_local_df(spark, rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    obfuscated_rows = (
        jobs.score_toxicity(spark, str(tmp_path)).where("doc_id >= 300").collect()
    )
    assert (
        sum(row.predicted for row in obfuscated_rows) == len(obfuscated_rows) == 1_022
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(9)
    x = rng.random((2_000, 30)) * (rng.random((2_000, 30)) < 0.3)
    labels = rng.random(2_000) < logistic(3 * x[:, 0] - 3 * x[:, 1])
    intercept, weights = fit_lasso(
        [(c.nonzero()[0], c[c > 0]) for c in x.T], labels, lasso=20
    )
    gradient = x.T @ (labels - logistic(intercept + x @ weights))
    assert list(np.flatnonzero(weights)) == [0, 1]
    assert gradient[:2] == pytest.approx([20, -20], abs=0.2)
    assert abs(gradient[2:]).max() < 20


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = spark.range(5_000).selectExpr("id AS doc_id", "string(id) AS text")
    labels = docs.select("doc_id", (F.col("doc_id") % 3).alias("toxic"))
    baseline, repartitioned = (
        sorted(sample_labelled_docs(df, labels, "toxic", 100, seed=1).collect())
        for df in (docs, docs.repartition(5))
    )
    assert baseline == repartitioned and len(baseline) == 100
    assert all(int(text) % 3 == label < 2 for text, label in baseline)
