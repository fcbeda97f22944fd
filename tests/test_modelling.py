"""Tests that compare the modelling jobs with a dense in-memory reference fit."""

import numpy as np
import pytest

from gangway.plans.evaluation.accuracy import accuracy_and_loss, recalibrate_scores
from gangway.plans.intake.manifests import csv_load_typed
from gangway.plans.modelling import mllib_models, scoring, selection, training
from gangway.sources.models import load_fit
from gangway.sources.outputs import read_current_table
from tests.brute_force import (
    NUMERIC_FEATURES,
    fit_dense_model,
    rank_auc,
    table,
    read_usable_rows,
)

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["sample", "awkward"], indirect=True
)

LATEST_RECORDS_SQL = """(
    SELECT * FROM passenger_feed QUALIFY row_number() OVER (
        PARTITION BY passenger_id ORDER BY recorded_at DESC NULLS LAST, record_id DESC) = 1)"""

NEW_PASSENGERS_SQL = f"""{LATEST_RECORDS_SQL} ANTI JOIN passengers USING (passenger_id) JOIN (
    SELECT passenger_id, survived FROM outcome_reports WHERE survived IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY passenger_id ORDER BY reported_at DESC NULLS LAST, report_id DESC) = 1
    ) USING (passenger_id)"""


def assert_predictions(result, expected_probability):
    np.testing.assert_allclose(result.probability, expected_probability, atol=1e-7)
    expected_prediction = np.where(
        np.isnan(expected_probability), np.nan, result.probability > 0.5
    )
    np.testing.assert_array_equal(result.prediction, expected_prediction)


@parametrize_datasets
def test_coefficients_match_maximum_likelihood_fit(spark, data_dir):
    pdf = read_usable_rows(data_dir)
    result = training.fit_coefficients(spark, data_dir).toPandas().set_index("term")
    assert dict(result.coefficient) == pytest.approx(
        dict(fit_dense_model(pdf).coefficients), abs=1e-7
    )
    assert set(result.n_rows) == {len(pdf)}


@parametrize_datasets
def test_standard_errors_use_inverse_fisher_information(spark, data_dir):
    fit = fit_dense_model(read_usable_rows(data_dir))
    result = (
        training.coefficient_significance(spark, data_dir).toPandas().set_index("term")
    )
    result = result.loc[fit.coefficients.index]
    std_errors = np.sqrt(np.diag(fit.covariance))
    np.testing.assert_allclose(result.std_error, std_errors, rtol=1e-6)
    np.testing.assert_allclose(result.z_value, fit.coefficients / std_errors, rtol=1e-6)
    np.testing.assert_allclose(result.odds_ratio, np.exp(fit.coefficients), rtol=1e-6)


def test_convergence_trace_decreases_from_chance_level_to_minimum_loss(spark, sample):
    pdf = read_usable_rows(sample)
    trace = training.fit_convergence_trace(spark, sample).toPandas()
    assert list(trace.iteration) == list(range(len(trace)))
    assert trace.log_loss.iloc[0] == pytest.approx(np.log(2))
    assert trace.log_loss.iloc[-1] == pytest.approx(
        fit_dense_model(pdf).log_loss(pdf), abs=1e-10
    )
    assert (trace.improvement[1:] >= 0).all()
    assert trace.converged.all()


@pytest.mark.parametrize(
    ("data_dir", "degenerate"),
    [("sample", set()), ("awkward", {1, 3, 5, 6})],
    indirect=["data_dir"],
)
def test_per_trial_coefficients_match_reference_or_are_null(
    spark, data_dir, degenerate
):
    trials = read_usable_rows(data_dir, "trial_passengers")
    result = training.fit_per_trial(spark, data_dir).toPandas().set_index("term")
    assert set(result.trial) == set(trials.trial)
    for trial, pdf in trials.groupby("trial"):
        trial_result = result[result.trial == trial]
        assert list(trial_result.n_rows) == [len(pdf)] * (
            len(NUMERIC_FEATURES) + pdf.sex.nunique()
        )
        if trial in degenerate or pdf.groupby("sex").survived.nunique().min() == 1:
            assert trial_result.coefficient.isna().all()
        else:
            expected = dict(fit_dense_model(pdf).coefficients)
            assert dict(trial_result.coefficient) == pytest.approx(expected, abs=1e-6)


@parametrize_datasets
def test_retraining_includes_labelled_new_passengers(spark, data_dir, tmp_path):
    pdf = read_usable_rows(
        data_dir,
        f"""(SELECT * FROM passengers UNION ALL BY NAME
             SELECT * EXCLUDE (record_id, recorded_at, received_at) FROM {NEW_PASSENGERS_SQL})""",
    )
    fit = fit_dense_model(pdf)
    result = training.retrain_with_outcomes(
        spark, data_dir, folder=str(tmp_path)
    ).toPandas()
    assert set(result.n_rows) == {len(pdf)}
    assert list(result.term) == list(fit.coefficients.index)

    # A rare `sex` category may have a single label, so only the probabilities are identifiable.
    expected_probability = fit.probability(pdf)
    fit.coefficients = result.set_index("term").coefficient
    np.testing.assert_allclose(fit.probability(pdf), expected_probability, atol=1e-5)
    assert load_fit(spark, str(tmp_path)).model.terms() == dict(fit.coefficients)


@parametrize_datasets
def test_holdout_model_is_fitted_on_training_split_only(spark, data_dir):
    pdf = read_usable_rows(data_dir).set_index("passenger_id")
    result = scoring.score_holdout(spark, data_dir).toPandas().set_index("passenger_id")
    assert sorted(result.index) == sorted(pdf.index)
    pdf = pdf.loc[result.index]
    fit = fit_dense_model(pdf[result.side == "train"])
    assert abs((result.side == "train").sum() - 0.7 * len(pdf)) < 2.5 * len(pdf) ** 0.5
    np.testing.assert_allclose(result.margin, fit.margin(pdf), atol=1e-6)
    assert_predictions(result, fit.probability(pdf))


@parametrize_datasets
def test_saved_model_scores_latest_record_per_passenger(spark, data_dir, tmp_path):
    latest = table(data_dir, f"{LATEST_RECORDS_SQL} ORDER BY passenger_id")
    scored = scoring.score_with_saved_model(spark, data_dir, folder=str(tmp_path))
    result = scored.orderBy("passenger_id").toPandas()
    probability = fit_dense_model(read_usable_rows(data_dir)).probability(latest)
    has_missing = latest.sex.isna() | ~np.isfinite(latest[list(NUMERIC_FEATURES)]).all(
        axis=1
    )
    is_unscored = np.isnan(probability)
    status = np.select(
        [has_missing, is_unscored], ["missing_feature", "unseen_sex"], "scored"
    )
    assert list(result.record_id) == list(latest.record_id)
    assert list(result.status) == list(status)
    assert_predictions(result, probability)
    assert read_current_table(spark, f"{tmp_path}/predictions").count() == len(latest)


@parametrize_datasets
def test_every_valid_manifest_line_is_scored(spark, data_dir):
    keys = ["file_id", "line_no"]
    lines = csv_load_typed(spark, data_dir).orderBy(keys).toPandas()
    result = scoring.score_manifests_to_csv(spark, data_dir).orderBy(keys).toPandas()
    assert result[[*keys, "passenger_id"]].equals(lines[[*keys, "passenger_id"]])
    assert_predictions(
        result, fit_dense_model(read_usable_rows(data_dir)).probability(lines)
    )


@pytest.mark.parametrize("data_dir", ["tiny", "awkward"], indirect=True)
def test_derived_feature_fits_reach_minimum_loss_despite_collinearity(spark, data_dir):
    pdf = read_usable_rows(data_dir)
    titles = ["Mr", "Mrs", "Miss"]
    has_title = [
        pdf.full_name.str.contains(f"{title}.", regex=False) for title in titles
    ]
    pdf["title"] = np.select(has_title, titles, "Other")
    pdf["family_size"] = pdf.sibsp + pdf.parch + 1
    pdf["age_group"] = np.select(
        [pdf.age < 18, pdf.age < 65], ["Child", "Adult"], "Elderly"
    )
    pdf["deck"] = pdf.cabin.str[:1]
    pdf["is_alone"] = (pdf.family_size == 1).astype(int)
    num_cols = ["family_size", "is_alone"]
    cat_cols = ["title", "age_group", "deck"]
    features = {"plain": ([], []), "all": (num_cols, cat_cols)}
    features |= {name: ([name], []) for name in num_cols} | {
        name: ([], [name]) for name in cat_cols
    }
    expected = {
        name: fit_dense_model(
            pdf, [*NUMERIC_FEATURES, *numeric], ["sex", *categorical]
        ).log_loss(pdf)
        for name, (numeric, categorical) in features.items()
    }
    result = selection.fit_with_derived_features(spark, data_dir).toPandas()
    assert dict(zip(result.feature_set, result.log_loss)) == pytest.approx(
        expected, abs=1e-8
    )
    assert set(result.n_rows) == {len(pdf)}


@parametrize_datasets
def test_ablation_refits_without_each_feature(spark, data_dir):
    pdf = read_usable_rows(data_dir)
    expected = {
        name: fit_dense_model(
            pdf, set(NUMERIC_FEATURES) - {name}, {"sex"} - {name}
        ).log_loss(pdf)
        for name in ("none", "sex", *NUMERIC_FEATURES)
    }
    result = (
        selection.feature_ablation(spark, data_dir).toPandas().set_index("left_out")
    )
    assert dict(result.log_loss) == pytest.approx(expected, abs=1e-9)
    np.testing.assert_array_equal(
        result.loss_rise, result.log_loss - result.log_loss["none"]
    )


@parametrize_datasets
def test_penalty_search_selects_lowest_validation_loss(spark, data_dir):
    train_pdf = read_usable_rows(data_dir)
    holdout = read_usable_rows(data_dir, "trial_passengers")
    result = selection.penalty_search(spark, data_dir).toPandas()
    assert tuple(result.penalty) == selection.PENALTIES
    for row in result.itertuples():
        fit = fit_dense_model(train_pdf, penalty=row.penalty)
        assert row.train_loss == pytest.approx(fit.log_loss(train_pdf), abs=1e-8)
        assert row.valid_loss == pytest.approx(fit.log_loss(holdout), abs=1e-8)
        assert row.is_best == (row.valid_loss == result.valid_loss.min())


@parametrize_datasets
def test_learning_curve_trains_on_lowest_numbered_trials(spark, data_dir):
    pdf = read_usable_rows(data_dir, "trial_passengers")
    trial_ids = sorted(set(table(data_dir, "trial_passengers").trial))
    holdout = pdf[pdf.trial.isin(trial_ids[20:])]
    result = selection.learning_curve(spark, data_dir).toPandas()
    assert tuple(result.n_trials) == selection.POOL_SIZES
    for row in result.itertuples():
        train_pdf = pdf[pdf.trial.isin(trial_ids[: row.n_trials])]
        fit = fit_dense_model(train_pdf)
        assert (row.n_train, row.n_valid) == (
            len(train_pdf),
            holdout.sex.isin(train_pdf.sex).sum(),
        )
        assert row.train_loss == pytest.approx(fit.log_loss(train_pdf), abs=1e-8)
        assert row.valid_loss == pytest.approx(fit.log_loss(holdout), abs=1e-8)


@pytest.mark.parametrize("data_dir", ["tiny", "sample", "awkward"], indirect=True)
def test_tree_model_auc_is_comparable_to_linear_model(spark, data_dir):
    keys = ["trial", "passenger_id"]
    pdf = read_usable_rows(data_dir)
    holdout = read_usable_rows(data_dir, "trial_passengers").sort_values(
        keys, ignore_index=True
    )
    result = mllib_models.tree_challenger(spark, data_dir).orderBy(keys).toPandas()
    assert result[[*keys, "survived"]].equals(holdout[[*keys, "survived"]])
    assert result.probability.between(0, 1).all()
    linear_auc = rank_auc(holdout.survived, fit_dense_model(pdf).margin(holdout))
    assert (
        rank_auc(result.survived, result.probability)
        > linear_auc - 0.01 - 1.5 / len(pdf) ** 0.5
    )


@parametrize_datasets
def test_exported_mllib_model_matches_standard_model_predictions(
    spark, data_dir, tmp_path
):
    standard = scoring.score_holdout(spark, data_dir).where("side = 'test'")
    exported = mllib_models.export_mllib_model(spark, data_dir, folder=str(tmp_path))
    expected, result = (
        df.orderBy("passenger_id").toPandas() for df in (standard, exported)
    )
    assert list(result.passenger_id) == list(expected.passenger_id)
    np.testing.assert_allclose(result.probability, expected.probability, atol=1e-3)

    input_df = spark.read.parquet(f"{data_dir}/passengers.parquet").where(
        f"passenger_id = {result.passenger_id[0]}"
    )
    loaded = mllib_models.load_mllib_model(spark, str(tmp_path))
    assert loaded.transform(input_df).first().probability[1] == pytest.approx(
        result.probability[0]
    )


@parametrize_datasets
def test_new_passenger_metrics_are_aggregated_by_day(spark, data_dir):
    fit = fit_dense_model(read_usable_rows(data_dir))
    new_pdf = table(data_dir, NEW_PASSENGERS_SQL)
    by_day = dict(
        list(new_pdf.groupby(new_pdf.recorded_at.dt.strftime("%F").fillna("None")))
    )
    result = scoring.newcomer_accuracy(spark, data_dir).collect()
    assert len(result) == len(by_day)
    for row in result:
        day_pdf = by_day[str(row.record_date)]
        scored = day_pdf[~np.isnan(fit.margin(day_pdf))]
        assert (row.n_scored, row.n_unscored) == (
            len(scored),
            len(day_pdf) - len(scored),
        )
        assert (row.tp, row.fp, row.tn, row.fn) == fit.confusion(scored)
        if len(scored):
            assert row.mean_probability == pytest.approx(fit.probability(scored).mean())
            assert row.survival_rate == pytest.approx(scored.survived.mean())


@parametrize_datasets
def test_recalibration_matches_logistic_fit_on_score_log_odds(spark, data_dir):
    scores = table(
        data_dir, "outside_scores WHERE survived IN (0, 1) AND score BETWEEN 0 AND 1"
    )
    scores["claimed"] = np.log(scores.score.clip(1e-15)) - np.log(
        (1 - scores.score).clip(1e-15)
    )
    losses = {
        row.model_name: row.log_loss
        for row in accuracy_and_loss(spark, data_dir).collect()
    }
    result = recalibrate_scores(spark, data_dir).collect()
    assert {row.model_name for row in result} == set(scores.model_name)
    for row in result:
        pdf = scores[scores.model_name == row.model_name]
        assert (
            row.loss_after <= row.loss_before == pytest.approx(losses[row.model_name])
        )
        pos_logits = pdf.claimed[pdf.survived == 1]
        neg_logits = pdf.claimed[pdf.survived == 0]
        if pos_logits.min() < neg_logits.max() and neg_logits.min() < pos_logits.max():
            fit = fit_dense_model(pdf, ["claimed"], [])
            assert [row.intercept, row.slope] == pytest.approx(
                list(fit.coefficients), abs=1e-6
            )
            assert row.loss_after == pytest.approx(fit.log_loss(pdf))
        else:
            assert (row.intercept, row.slope) == (None, None)


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (training.fit_coefficients, 6),
        (training.coefficient_significance, 6),
        (training.fit_convergence_trace, 0),
        (training.fit_per_trial, 0),
        (training.retrain_with_outcomes, 6),
        (scoring.score_holdout, 0),
        (scoring.score_with_saved_model, 0),
        (scoring.score_manifests_to_csv, 0),
        (selection.fit_with_derived_features, 7),
        (selection.feature_ablation, 7),
        (selection.penalty_search, 5),
        (selection.learning_curve, 5),
        (mllib_models.tree_challenger, 0),
        (mllib_models.export_mllib_model, 0),
        (scoring.newcomer_accuracy, 0),
        (recalibrate_scores, 0),
    ],
)
def test_jobs_handle_empty_input(spark, empty, job, n_rows):
    assert len(job(spark, empty).collect()) == n_rows
