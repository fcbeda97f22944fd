"""Tests for model fitting with extreme values and high-cardinality categorical features."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gangway.operators import fitting, mllib
from gangway.operators.logistic import Design, with_margin
from gangway.operators.newton import EXACT_LOSS
from gangway.passengers import SURVIVAL_DESIGN, filter_usable_rows
from gangway.plans.modelling import selection, training
from gangway.sources.models import load_fit, save_fit
from gangway.sources.tables import read_table
from tests.brute_force import NUMERIC_FEATURES, fit_dense_model, read_usable_rows
from tests.made_up import make_passenger, write_tables

EXTREME_FARES = (1e12, 1e18, 1e200)


@pytest.fixture(scope="module")
def spellings(tmp_path_factory):
    """Write a passenger dataset with 1,100 synthetic `sex` categories, each with both labels."""
    rng = random.Random(11)
    rows = [make_passenger(rng, i) for i in range(800)]
    rows += [
        make_passenger(rng, 800 + i, sex=f"s{i // 2}", survived=i % 2)
        for i in range(2_200)
    ]
    return write_tables(tmp_path_factory.mktemp("spellings"), passengers=rows)


@pytest.mark.parametrize("agrees_with_the_trend", [True, False])
def test_fit_reaches_optimum_with_single_fare_outlier(
    spark, tiny, agrees_with_the_trend
):
    # The outlier adds no loss if its label fits the slope's sign; otherwise it forces a zero slope.
    pdf = read_usable_rows(tiny)
    label = int((fit_dense_model(pdf).coefficients.fare > 0) == agrees_with_the_trend)
    outlier_id = int(pdf.passenger_id[pdf.survived == label].min())
    inliers = pdf[pdf.passenger_id != outlier_id]
    expected = fit_dense_model(
        inliers, NUMERIC_FEATURES if agrees_with_the_trend else NUMERIC_FEATURES[:-1]
    )
    expected_loss = expected.log_loss(inliers) * len(inliers) / len(pdf)

    fare = F.when(F.col("passenger_id") == outlier_id, F.col("extreme")).otherwise(
        F.col("fare")
    )
    df = filter_usable_rows(read_table(spark, tiny, "passengers"))
    df = df.withColumn("extreme", F.explode(F.lit([*EXTREME_FARES])))
    df = df.withColumn("fare", fare)
    for fit in fitting.fit_by_group(df, "extreme", SURVIVAL_DESIGN).values():
        assert fit.is_unique
        assert fit.model.terms() == pytest.approx(
            {"fare": 0, **expected.coefficients}, abs=1e-6
        )
    for fit in fitting.fit_by_group(
        df, "extreme", SURVIVAL_DESIGN, EXACT_LOSS
    ).values():
        assert fit.log_loss == pytest.approx(expected_loss, abs=1e-8)


def test_squared_fare_overflow_does_not_affect_other_trials(spark, tmp_path):
    rng = random.Random(12)
    rows = [
        make_passenger(rng, i, trial=trial)
        for trial in range(1, 31)
        for i in range(150)
    ]
    before, after = (
        training.fit_per_trial(
            spark, write_tables(tmp_path / name, trial_passengers=table)
        )
        for name, table in [
            ("plain", rows),
            ("extreme", [rows[0] | {"fare": 1e200}, *rows[1:]]),
        ]
    )
    before, after = (
        fits.orderBy("trial", "term").toPandas() for fits in (before, after)
    )
    is_other = after.trial != 1
    np.testing.assert_allclose(
        after.coefficient[is_other], before.coefficient[is_other], atol=1e-9
    )
    assert np.isfinite(after.coefficient[~is_other]).all()


def test_fit_save_and_score_with_high_cardinality_feature(spark, spellings, tmp_path):
    pdf = read_usable_rows(spellings).sort_values("passenger_id")
    expected = fit_dense_model(pdf, n_steps=7, damping=1.0)
    passengers = read_table(spark, spellings, "passengers")
    save_fit(spark, training.fit_survival_model(passengers), str(tmp_path))
    fit = load_fit(spark, str(tmp_path))
    assert fit.is_unique and not fit.model.effects

    terms = (
        fitting.build_coefficient_table(spark, {0: fit}).toPandas().set_index("term")
    )
    assert dict(terms.coefficient) == pytest.approx(
        dict(expected.coefficients), abs=1e-7
    )
    std_errors = terms.std_error[expected.coefficients.index]
    np.testing.assert_allclose(
        std_errors, np.sqrt(np.diag(expected.covariance)), rtol=1e-5
    )
    margins = (
        with_margin(passengers, fit.model).orderBy("passenger_id").toPandas().margin
    )
    np.testing.assert_allclose(margins, expected.margin(pdf), atol=1e-7)


def test_fits_derived_features_with_high_cardinality_feature(spark, spellings):
    pdf = read_usable_rows(spellings)
    pdf["deck"] = pdf.cabin.str[:1]
    result = selection.fit_with_derived_features(spark, spellings)
    losses = dict(result.select("feature_set", "log_loss").collect())
    expected = fit_dense_model(pdf, categorical=["sex", "deck"], n_steps=7, damping=1.0)
    assert losses["deck"] == pytest.approx(expected.log_loss(pdf), abs=1e-9)
    assert (
        losses["all"]
        < losses["deck"]
        < losses["plain"]
        == pytest.approx(losses["family_size"])
    )


def test_distributed_solver_handles_penalties_and_single_class_categories(
    spark, tiny, monkeypatch
):
    df = filter_usable_rows(read_table(spark, tiny, "passengers"))
    df = df.withColumn(
        "sex", F.expr("if(passenger_id % 40 = 0, string(passenger_id), sex)")
    )
    designs = {
        "plain": SURVIVAL_DESIGN,
        "ridge": Design(
            "survived", NUMERIC_FEATURES, ("sex", "embarked"), penalty=0.01
        ),
        "no sex": SURVIVAL_DESIGN.without("sex"),
    }
    local_fits = fitting.fit_designs(df, designs)
    monkeypatch.setattr(fitting, "MAX_LOCAL_CATEGORIES", 0)
    for name, fit in fitting.fit_designs(df, designs).items():
        assert fit.log_loss == pytest.approx(local_fits[name].log_loss, abs=1e-8)
        assert fit.model.slopes == pytest.approx(
            local_fits[name].model.slopes, abs=1e-6
        )
        assert fit.is_unique == local_fits[name].is_unique == (name != "plain")


def test_grouped_fit_scales_to_250k_group_category_pairs(spark):
    # Each category has one negative row, plus two positive rows if its number is even or one if odd.
    df = (
        spark.range(750_000)
        .where("id % 3 < 2 OR id div 15 % 2 = 0")
        .selectExpr(
            "id div 3 % 5 AS g", "string(id div 15) AS c", "int(id % 3 > 0) AS survived"
        )
    )
    fits = fitting.fit_by_group(df, "g", Design("survived", categorical=("c",)))
    terms = fitting.build_coefficient_table(spark, fits).toPandas()
    assert len(terms) == 250_000 and terms.is_unique.all()
    expected = math.log(2) * terms.term.str.contains("[02468]$")
    np.testing.assert_allclose(terms.coefficient, expected, atol=1e-7)


def test_logistic_pipeline_preserves_every_category_effect(spark, tmp_path):
    rng = random.Random(12)
    # 300 synthetic `sex` categories, each with a survival rate of either 1/3 or 2/3.
    rows = [
        make_passenger(rng, i, sex=f"s{i // 30}", survived=int(i % 3 <= i // 30 % 2))
        for i in range(9_000)
    ]
    data_dir = write_tables(tmp_path, passengers=rows)
    train_df = filter_usable_rows(read_table(spark, data_dir, "passengers")).coalesce(1)
    model = mllib.fit_logistic_pipeline(train_df, SURVIVAL_DESIGN)
    scored = mllib.with_pipeline_predictions(train_df, model, SURVIVAL_DESIGN, train_df)
    result = scored.toPandas().sort_values("passenger_id")
    rows = read_usable_rows(data_dir).sort_values("passenger_id")
    margins = fit_dense_model(rows, n_steps=7, damping=1.0).margin(rows)
    np.testing.assert_allclose(
        result.probability, 1 / (1 + np.exp(-margins)), atol=1e-3
    )


def test_mllib_model_indexes_all_training_categories_and_detects_unseen(
    spark, spellings
):
    df = read_table(spark, spellings, "passengers")
    train_df = df.where("sex != 's999'")
    model = mllib.fit_forest(train_df, SURVIVAL_DESIGN, n_trees=2, depth=3)
    assert set(model.stages[0].labelsArray[0]) == {
        row.sex for row in train_df.collect()
    }
    scored = mllib.with_pipeline_predictions(
        df, model, SURVIVAL_DESIGN, train_df
    ).toPandas()
    assert (
        len(scored) == 3_000
        and (scored.probability.isna() == (scored.sex == "s999")).all()
    )
