"""Tests for grouped logistic regression: parity with MLlib and data without a unique solution."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gangway.functions.constants import create_local_df
from gangway.operators import fitting, logistic, newton
from gangway.operators.logistic import Design
from gangway.operators.mllib import (
    fit_forest,
    fit_logistic_pipeline,
    with_pipeline_predictions,
)
from gangway.passengers import MODEL_INPUTS, SURVIVAL_DESIGN, filter_usable_rows
from gangway.sources.models import load_fit, save_fit
from gangway.sources.tables import read_table
from tests.brute_force import fit_dense_model

DESIGN = Design("survived", numeric=("x",), categorical=("c",))
SCHEMA = "g string, survived int, x double, c string"

NON_SEPARABLE_ROWS = [(0, 1.0, "a"), (1, 2.0, "a"), (0, 3.0, "a"), (1, 4.0, "a")]


def test_fit_matches_mllib_pipeline(spark, sample):
    df = filter_usable_rows(read_table(spark, sample, "passengers"))
    actual = fitting.fit_model(df, SURVIVAL_DESIGN).model.terms()
    mllib_model = fit_logistic_pipeline(df, SURVIVAL_DESIGN, MODEL_INPUTS).stages[-1]
    term_order = [
        "intercept",
        "pclass",
        "sex=male",
        "sex=female",
        "age",
        "sibsp",
        "parch",
        "fare",
    ]
    expected = [mllib_model.intercept, *mllib_model.coefficients]
    np.testing.assert_allclose(
        [actual[term] for term in term_order], expected, atol=1e-4
    )


@pytest.mark.parametrize("learn", [fit_logistic_pipeline, fit_forest])
def test_mllib_models_handle_single_category_single_class_and_unscorable_rows(
    spark, tiny, learn
):
    passengers = read_table(spark, tiny, "passengers")
    train_df = filter_usable_rows(passengers).where("sex = 'male' AND survived = 0")
    model = learn(train_df, SURVIVAL_DESIGN)
    scored = with_pipeline_predictions(
        passengers, model, SURVIVAL_DESIGN, train_df
    ).toPandas()
    is_scorable = (scored.sex == "male") & scored[list(MODEL_INPUTS)].notna().all(
        axis=1
    )
    assert len(scored) == passengers.count()
    np.testing.assert_array_equal(scored.probability, np.where(is_scorable, 0, np.nan))


def test_fit_takes_few_passes_even_with_single_class_category(spark, sample):
    df = filter_usable_rows(read_table(spark, sample, "passengers"))
    assert len(fitting.fit_model(df, SURVIVAL_DESIGN).loss_by_pass) <= 5
    single_class_df = df.where("survived = 1 AND age = 30").withColumn(
        "sex", F.lit("F")
    )
    assert (
        len(fitting.fit_model(df.union(single_class_df), SURVIVAL_DESIGN).loss_by_pass)
        <= 10
    )


def test_detects_non_unique_fits(spark):
    cases = {
        "overlapping": NON_SEPARABLE_ROWS,
        "barely overlapping": [
            (int(i > 50) ^ (i in (50, 51)), float(i), "a") for i in range(100)
        ],
        "one label": [(1, x, c) for _, x, c in NON_SEPARABLE_ROWS],
        "separable": [(int(x > 2), x, c) for _, x, c in NON_SEPARABLE_ROWS],
        "separable but for a tie": [
            (0, 1.0, "a"),
            (0, 2.0, "a"),
            (1, 2.0, "a"),
            (1, 3.0, "a"),
        ],
        "one-sided baseline": [*NON_SEPARABLE_ROWS, (1, 2.0, "b")],
        "one-sided category": [*NON_SEPARABLE_ROWS, *[(0, 2.0, "b")] * 9],
        "constant column": [(y, 7.3, c) for y, _, c in NON_SEPARABLE_ROWS],
        "column of zeros": [(y, 0.0, c) for y, _, c in NON_SEPARABLE_ROWS],
        "dependent columns": [
            (0, 1.0, "a"),
            (1, 1.0, "a"),
            (0, 2.0, "b"),
            (1, 2.0, "b"),
        ],
    }
    df = create_local_df(
        spark, [(g, *row) for g, case in cases.items() for row in case], SCHEMA
    )
    fits = fitting.fit_by_group(df, "g", DESIGN)
    assert {g for g, fit in fits.items() if fit.is_unique} == {
        "overlapping",
        "barely overlapping",
    }
    assert fits["separable"].log_loss == pytest.approx(0, abs=1e-9)
    assert fits["separable but for a tie"].log_loss == pytest.approx(
        math.log(2) / 2, abs=1e-9
    )
    assert fits["dependent columns"].log_loss == pytest.approx(math.log(2))


def test_fit_handles_heavy_tails_class_imbalance_and_many_groups(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_INLINE_MODELS", 3)
    rng = random.Random(3)
    data = [
        (
            str(g),
            int(rng.random() < (0.6 if x > 20 else 0.03)),
            x * 10.0**g,
            rng.choice(["", "'"]),
        )
        for g in range(-4, 5)
        for x in [rng.lognormvariate(0, 2.5) for _ in range(400)]
    ]
    df = create_local_df(spark, data, SCHEMA)
    fits = fitting.fit_by_group(df, "g", DESIGN)
    for g, group_pdf in df.toPandas().groupby("g"):
        scaled = group_pdf.assign(x=group_pdf.x / 10.0 ** int(g))
        assert fits[g].is_unique
        assert fits[g].log_loss == pytest.approx(
            fit_dense_model(scaled, ["x"], ["c"]).log_loss(scaled)
        )


def test_sentinel_value_consistent_with_trend_does_not_change_coefficients(spark):
    data = [("plain", *row) for row in NON_SEPARABLE_ROWS]
    data += [("sentinel", *row) for row in [*NON_SEPARABLE_ROWS, (1, 2.0**31, "a")]]
    fits = fitting.fit_by_group(create_local_df(spark, data, SCHEMA), "g", DESIGN)
    assert fits["sentinel"].is_unique
    assert fits["sentinel"].model.terms() == pytest.approx(fits["plain"].model.terms())


def test_warm_start_matches_cold_start_even_with_different_baseline(spark, tiny):
    full_df = filter_usable_rows(read_table(spark, tiny, "passengers"))
    subsets = full_df.selectExpr("*", "explode(array('male', 'unknown')) AS g").where(
        "sex != g"
    )
    warm_fits = fitting.fit_subsets(subsets, "g", full_df, SURVIVAL_DESIGN)
    for key, cold_fit in fitting.fit_by_group(subsets, "g", SURVIVAL_DESIGN).items():
        assert warm_fits[key].model.terms() == pytest.approx(
            cold_fit.model.terms(), abs=1e-7
        )


def test_fit_raises_when_input_changes_between_passes(spark):
    df = spark.range(1_000_000).selectExpr("1 AS g", "int(id % 3 = 0) AS survived")
    nondeterministic_df = df.where("id <= unix_micros(current_timestamp()) % 1000000")
    with pytest.raises(RuntimeError, match="changed"):
        fitting.fit_by_group(nondeterministic_df, "g", Design("survived"))


def test_fit_returns_best_iterate_at_max_passes(spark, monkeypatch):
    monkeypatch.setattr(newton, "MAX_PASSES", 2)
    fit = fitting.fit_model(
        create_local_df(spark, [("g", *r) for r in NON_SEPARABLE_ROWS], SCHEMA), DESIGN
    )
    assert not fit.is_unique
    assert fit.log_loss == min(fit.loss_by_pass) < math.log(2)


def test_baseline_is_least_frequent_category_and_last_among_ties(spark):
    data = [
        ("g", y, x, c) for c in ("𝐀", "Ａ", "b", "b") for y, x, _ in NON_SEPARABLE_ROWS
    ]
    model = fitting.fit_model(create_local_df(spark, data, SCHEMA), DESIGN).model
    assert list(model.terms()) == ["intercept", "c=b", "c=Ａ", "x"]


@pytest.mark.parametrize(
    ("column", "value"), [("x", math.nan), ("x", None), ("c", None), ("survived", 2)]
)
def test_fit_rejects_invalid_training_rows(spark, column, value):
    df = create_local_df(spark, [("g", *row) for row in NON_SEPARABLE_ROWS], SCHEMA)
    invalid_df = df.withColumn(
        column, F.when(F.col("x") == 2, value).otherwise(F.col(column))
    )
    with pytest.raises(ValueError, match=column):
        fitting.fit_model(invalid_df, DESIGN)


def test_rescoring_overwrites_margin_column(spark):
    df = create_local_df(
        spark, [(2.0, "a"), (2.0, "new"), (math.inf, "a")], "x double, c string"
    )
    scored = logistic.with_margin(df, logistic.LogisticModel(9.0, {}, {}))
    model = logistic.LogisticModel(1.0, {"x": 0.5}, {"c": {"a": -3.0, "b": 0.0}})
    rescored = logistic.with_margin(scored, model)
    assert rescored.columns == ["x", "c", "margin"]
    assert [row.margin for row in rescored.collect()] == [-1.0, None, None]


def test_save_and_load_fit_round_trip(spark, awkward, tmp_path):
    fit = fitting.fit_model(
        filter_usable_rows(read_table(spark, awkward, "passengers")), SURVIVAL_DESIGN
    )
    save_fit(spark, None, str(tmp_path))
    assert load_fit(spark, str(tmp_path)) is None
    save_fit(spark, fit, str(tmp_path))
    loaded = load_fit(spark, str(tmp_path))
    assert loaded.model == fit.model
    assert list(loaded.standard_errors().items()) == list(fit.standard_errors().items())
