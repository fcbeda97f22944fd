"""Compare explanations, influence, simulation and backtesting with dense in-memory references."""

import numpy as np
import pandas as pd
import pytest

from gangway.plans.experiments.backtest import backtest_daily_retraining
from gangway.plans.modelling.diagnostics import (
    explain_predictions,
    training_row_influence,
)
from gangway.plans.modelling.synthesis import synthesize_from_model
from tests.brute_force import NUMERIC_FEATURES, fit_dense_model, table, read_usable_rows


@pytest.fixture(scope="module")
def rows(awkward):
    return read_usable_rows(awkward).sort_values("passenger_id", ignore_index=True)


def test_effects_are_centred_and_sum_to_margin(spark, awkward, rows):
    model = fit_dense_model(rows)
    result = explain_predictions(spark, awkward).orderBy("passenger_id").toPandas()
    effects = result.filter(like="_effect")
    margins = result.base_margin + effects.sum(axis=1)
    np.testing.assert_allclose(margins, model.margin(rows), atol=1e-6)
    np.testing.assert_allclose(effects.mean(), 0, atol=1e-9)
    for name in NUMERIC_FEATURES:
        expected = (rows[name] - rows[name].mean()) * model.coefficients[name]
        np.testing.assert_allclose(effects[f"{name}_effect"], expected, atol=1e-6)
    assert list(result.top_input + "_effect") == list(effects.abs().idxmax(axis=1))


def test_influence_matches_dense_hat_matrix(spark, awkward, rows):
    model = fit_dense_model(rows)
    x = model.matrix(rows).to_numpy()
    p = model.probability(rows)
    leverage = (np.linalg.qr(x * np.sqrt(p * (1 - p))[:, None]).Q ** 2).sum(axis=1)
    quadratic_form = leverage / (p * (1 - p))
    cooks_distance = (
        (rows.survived - p) ** 2 * quadratic_form / (x.shape[1] * (1 - leverage) ** 2)
    )
    result = training_row_influence(spark, awkward).orderBy("passenger_id").toPandas()
    np.testing.assert_allclose(result.leverage, leverage, rtol=0, atol=1e-10)
    np.testing.assert_allclose(
        result.cooks_distance, cooks_distance, rtol=0, atol=1e-10
    )


def test_synthetic_passengers_match_source_distribution(spark, awkward, rows):
    synthetic = synthesize_from_model(spark, awkward, n_rows=40_000).toPandas()
    assert sorted(synthetic.passenger_id) == list(range(1, 40_001))
    np.testing.assert_allclose(
        synthetic.probability, fit_dense_model(rows).probability(synthetic), atol=1e-6
    )
    for _, group in synthetic.groupby(synthetic.probability > 0.5):
        assert group.survived.mean() == pytest.approx(
            group.probability.mean(), abs=0.02
        )
    for name in ("age", "sibsp", "parch", "fare"):
        observed = synthetic.value_counts(["pclass", "sex", name])
        expected = rows.value_counts(["pclass", "sex", name], normalize=True) * len(
            synthetic
        )
        assert (abs(observed - expected) / np.sqrt(expected) < 6).all()
    assert len(synthetic.drop_duplicates(["age", "fare"])) > 10 * len(rows)


def test_backtest_trains_only_on_prior_days(spark, sample):
    feed = table(sample, "passenger_feed ORDER BY recorded_at NULLS FIRST, record_id")
    reports = table(
        sample,
        "outcome_reports WHERE survived IN (0, 1) AND reported_at IS NOT NULL "
        "ORDER BY reported_at, report_id",
    )
    feed["day"], reports["day"] = feed.received_at.dt.date, reports.reported_at.dt.date

    def join_latest_labels(records: pd.DataFrame, labels: pd.DataFrame) -> pd.DataFrame:
        latest = [
            df.drop_duplicates("passenger_id", keep="last") for df in (records, labels)
        ]
        joined = pd.merge(*latest, on="passenger_id").query("sex in ('male', 'female')")
        return joined[np.isfinite(joined[list(NUMERIC_FEATURES)]).all(axis=1)]

    result = backtest_daily_retraining(spark, sample).collect()
    assert [row.test_date for row in result] == sorted(set(feed.day))
    assert (result[0].train_loss, result[0].test_loss) == (None, None)
    for row in result:
        history = feed[feed.day < row.test_date]
        daily_batch = feed[feed.day == row.test_date]
        train = join_latest_labels(history, reports[reports.day < row.test_date])
        test = join_latest_labels(
            daily_batch[~daily_batch.passenger_id.isin(history.passenger_id)], reports
        )
        assert (row.n_train, row.n_test) == (len(train), len(test))
        if len(train) > 100 and len(test):
            model = fit_dense_model(train)
            assert row[3:] == pytest.approx(
                (model.log_loss(train), model.log_loss(test)), abs=1e-9
            )


@pytest.mark.parametrize(
    "job",
    [
        explain_predictions,
        training_row_influence,
        synthesize_from_model,
        backtest_daily_retraining,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
