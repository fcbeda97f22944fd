"""Holdout confusion counts match those of a dense reference model fitted on the same split."""

import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from gangway.functions.draws import DEFAULT_SEED, RandomColumns
from gangway.operators.holdout import assign_train_test_split
from gangway.operators.newton import NewtonSearch
from gangway.passengers import REQUIRED_COLUMNS, filter_usable_rows
from gangway.plans.experiments import series, single_table
from gangway.plans.intake.stand_ins import generate_passenger_csv
from gangway.sources.outputs import VersionedFolder, read_current_table
from gangway.sources.tables import read_table
from tests.brute_force import balanced_accuracy, fit_dense_model, read_usable_rows
from tests.made_up import HEADER

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["sample", "awkward"], indirect=True
)


def assign_holdout_split(df, *key_columns):
    return (
        filter_usable_rows(df)
        .withColumn(
            "side", assign_train_test_split(RandomColumns(DEFAULT_SEED, *key_columns))
        )
        .toPandas()
    )


def assert_matches_dense_holdout(result, rows):
    train = rows[rows.side == "train"]
    test = rows[rows.side == "test"]
    counts = fit_dense_model(train).confusion(test)
    assert (result.n_rows, result.n_train) == (len(rows), len(train))
    assert (result.tp, result.fp, result.tn, result.fn) == counts
    assert result.auc == pytest.approx(balanced_accuracy(*counts))


@parametrize_datasets
def test_end_to_end_csv_experiment_matches_reference(spark, data_dir):
    csv_equivalent_df = read_table(spark, data_dir, "passengers").replace("", None)
    (result,) = single_table.holdout_experiment(spark, data_dir).collect()
    assert_matches_dense_holdout(
        result, assign_holdout_split(csv_equivalent_df, "passenger_id")
    )
    assert result.n_test == result.n_rows - result.n_train


def test_experiment_respects_split_weights(spark, tiny):
    result = single_table.holdout_experiment(
        spark, tiny, weights=(1, 3), seed=5
    ).first()
    assert result.n_train / result.n_rows == pytest.approx(0.25, abs=0.05)


def test_missing_csv_column_raises_with_column_name(spark, tmp_path):
    (tmp_path / "short.csv").write_text(HEADER.removesuffix(",Embarked") + "\n")
    with pytest.raises(ValueError, match="Embarked"):
        single_table.experiment_on_csv(spark, str(tmp_path))


@pytest.mark.parametrize("ids", ["absent", "blank", "repeated"])
def test_split_without_valid_ids_respects_weights_and_ignores_row_order(
    spark, tiny, tmp_path, ids
):
    rows = read_usable_rows(tiny).set_axis(HEADER.split(","), axis=1)
    rows = rows.iloc[[*range(600), *[0] * 600]].assign(
        PassengerId=7 if ids == "repeated" else ""
    )
    rows = rows.drop(columns=["PassengerId", "Ticket"] if ids == "absent" else [])
    rows.to_csv(tmp_path / "forwards.csv", index=False)
    rows[::-1].to_csv(tmp_path / "backwards.csv", index=False)
    first, second = (
        single_table.experiment_on_csv(spark, str(f)).first()
        for f in tmp_path.iterdir()
    )
    assert first == second
    assert first.n_train / first.n_rows == pytest.approx(0.7, abs=0.04)


@pytest.mark.parametrize(
    ("column", "start"), [("Survived", "1,0.9,3"), ("Pclass", "1,1,2.9")]
)
def test_fraction_in_integer_column_raises_with_column_name(
    spark, tmp_path, column, start
):
    # Synthetic CSV file with a deliberately invalid value.
    (tmp_path / "in.csv").write_text(f"{HEADER}\n{start},Bo,male,22,1,0,T,7.5,C1,S\n")
    with pytest.raises(
        Exception, match=f"the column {column} must hold int values, not .\\.9"
    ):
        single_table.experiment_on_csv(spark, str(tmp_path))


def test_experiment_reads_latest_csv_from_generator_output_folder(
    spark, tiny, tmp_path
):
    for n_rows in (300, 200):
        generate_passenger_csv(spark, tiny, n_rows=n_rows, folder=str(tmp_path))
    assert single_table.experiment_on_csv(spark, str(tmp_path)).first().n_rows == 200


def test_keyless_rows_are_scored_by_model_fitted_on_training_split(spark, awkward):
    result = single_table.keyless_csv_experiment(spark, awkward).toPandas()
    columns = list(REQUIRED_COLUMNS)
    rows = read_usable_rows(awkward)[columns].replace("", None).dropna()
    assert sorted(result[columns].to_numpy().tolist()) == sorted(
        rows.to_numpy().tolist()
    )
    model = fit_dense_model(result[result.side == "train"])
    np.testing.assert_allclose(result.probability, model.probability(result), atol=1e-6)
    auc = balanced_accuracy(*model.confusion(result[result.side == "test"]))
    np.testing.assert_allclose(result.auc, auc)


def test_repeated_holdout_uses_new_split_per_trial(spark, sample):
    passengers = read_table(spark, sample, "passengers")
    results = {
        row.trial: row for row in single_table.repeated_holdout(spark, sample).collect()
    }
    assert sorted(results) == list(range(1, 31))
    assert len({(row.tp, row.tn) for row in results.values()}) > 25
    for trial in (1, 17, 30):
        trial_df = passengers.withColumn("trial", F.lit(trial).cast("bigint"))
        assert_matches_dense_holdout(
            results[trial], assign_holdout_split(trial_df, "trial", "passenger_id")
        )


def test_cache_eviction_between_iterations_does_not_change_results(
    spark, tiny, monkeypatch
):
    expected = sorted(
        single_table.label_shuffle_control(spark, tiny, n_trials=3).collect()
    )
    original_advance = NewtonSearch.advance

    def clear_cache_and_advance(search, aggregates):
        spark.catalog.clearCache()
        original_advance(search, aggregates)

    monkeypatch.setattr(NewtonSearch, "advance", clear_cache_and_advance)
    result = single_table.label_shuffle_control(spark, tiny, n_trials=3)
    assert sorted(result.collect()) == expected


@parametrize_datasets
def test_label_shuffle_preserves_class_counts_and_removes_signal(spark, data_dir):
    rows = read_usable_rows(data_dir)
    result = single_table.label_shuffle_control(spark, data_dir).toPandas()
    assert sorted(result.trial) == list(range(1, 31))
    assert set(zip(result.n_rows, result.n_survived)) == {
        (len(rows), rows.survived.sum())
    }
    n_minority = np.minimum(result.tp + result.fn, result.tn + result.fp)
    assert (abs(result.auc - 0.5) < 2 / np.sqrt(n_minority)).all()
    assert result.tn.nunique() > 10


@parametrize_datasets
def test_cross_validation_returns_out_of_fold_predictions(spark, data_dir, tmp_path):
    rows = read_usable_rows(data_dir).set_index("passenger_id")
    predictions = single_table.cross_validation(spark, data_dir, folder=str(tmp_path))
    result = predictions.toPandas().set_index("passenger_id")
    assert sorted(result.index) == sorted(rows.index)
    rows = rows.loc[result.index]
    fold_metrics = read_current_table(spark, str(tmp_path)).toPandas().set_index("fold")
    for fold in range(1, 6):
        in_fold = result.fold == fold
        model = fit_dense_model(rows[~in_fold])
        assert abs(in_fold.sum() - len(rows) / 5) < 2.5 * len(rows) ** 0.5
        np.testing.assert_allclose(
            result.probability[in_fold], model.probability(rows[in_fold]), atol=1e-6
        )
        assert fold_metrics.auc[fold] == pytest.approx(
            balanced_accuracy(*model.confusion(rows[in_fold]))
        )
    np.testing.assert_allclose(fold_metrics.mean_auc, fold_metrics.auc.mean())


def test_each_input_trial_is_evaluated_independently(spark, sample):
    rows = assign_holdout_split(
        read_table(spark, sample, "trial_passengers"), "trial", "passenger_id"
    )
    results = series.trial_experiment_series(spark, sample).collect()
    assert len(results) == 30
    for result in results:
        assert_matches_dense_holdout(result, rows[rows.trial == result.trial])


def test_degenerate_trials_still_produce_result_rows(spark, awkward):
    results = {
        row.trial: row
        for row in series.trial_experiment_series(spark, awkward).collect()
    }
    assert tuple(results[2]) == (2, 0, 0, 0, 0, 0, 0, None)
    assert results[1].auc is None
    assert results[1].tp == results[1].n_rows - results[1].n_train
    assert results[6].n_rows == 1


def test_generated_series_scores_at_chance_level(spark, tiny, tmp_path):
    result = series.generated_experiment_series(
        spark, tiny, folder=str(tmp_path)
    ).toPandas()
    n_test = result.tp + result.fp + result.tn + result.fn
    assert sorted(result.trial) == list(range(1, 31))
    assert set(result.n_rows) == set(result.n_train + n_test) == {10_000}
    assert (abs(result.n_train - 7_000) < 250).all()
    assert (abs(result.auc - 0.5) < 3 / np.sqrt(n_test)).all()
    assert result.tp.nunique() > 20
    assert len(list(tmp_path.glob("data/*/trial=*"))) == 30
    (scores_path,) = tmp_path.glob("scores_*")
    assert re.fullmatch(r"scores_\d{8}T\d{6}\.\d{6}Z", scores_path.name)


def test_generated_series_writes_no_scores_if_a_trial_fails(spark, tiny, tmp_path):
    with pytest.raises(RuntimeError, match="none to train on"):
        series.generated_experiment_series(
            spark, tiny, rows_per_trial=1, folder=str(tmp_path)
        )
    assert not list(tmp_path.glob("scores_*"))


def test_report_summarizes_trials_and_preserves_earlier_reports(
    spark, sample, tmp_path
):
    folder = tmp_path / "not" / "there"
    first_report_df = series.experiment_report(spark, sample, folder=str(folder))
    report = first_report_df.toPandas()
    summary = report[["mean_auc", "sd_auc", "min_auc", "max_auc"]].drop_duplicates()
    np.testing.assert_allclose(summary, [report.auc.agg(["mean", "std", "min", "max"])])

    series.experiment_report(spark, sample, seed=1, folder=str(folder))
    assert len(list(folder.glob("auc_report_*"))) == 2
    assert first_report_df.toPandas().equals(report)


def test_resume_matches_uninterrupted_run_and_is_idempotent(spark, sample, tmp_path):
    expected_auc = dict(
        series.trial_experiment_series(spark, sample).select("trial", "auc").collect()
    )
    resumed = series.resume_experiment_series(
        spark, sample, folder=str(tmp_path)
    ).collect()
    assert sorted((row.trial, row.attempt, row.auc) for row in resumed) == [
        (trial, 1 if trial <= 10 else 2, expected_auc[trial]) for trial in range(1, 31)
    ]
    files = sorted(tmp_path.rglob("*"))
    rerun = series.resume_experiment_series(
        spark, sample, folder=str(tmp_path)
    ).collect()
    assert sorted(rerun) == sorted(resumed)
    assert sorted(tmp_path.rglob("*")) == files


def test_resume_rejects_different_seed(spark, sample, tmp_path):
    trials = read_table(spark, sample, "trial_passengers")
    series.run_pending_trials(trials, str(tmp_path), seed=1, stop_after=1)
    with pytest.raises(ValueError, match="seed 1"):
        series.run_pending_trials(trials, str(tmp_path), seed=2)


def test_uncommitted_trials_are_rerun(spark, sample, tmp_path):
    trials = read_table(spark, sample, "trial_passengers").where("trial <= 5")
    with pytest.raises(OSError), VersionedFolder(spark, str(tmp_path)).commit() as path:
        spark.sql("SELECT 1L trial, 1 attempt, 0L n_rows, 0D auc").write.parquet(path)
        raise OSError("made-up crash before the commit")
    assert list(Path(path).glob("*.parquet"))

    results = series.run_pending_trials(
        trials, str(tmp_path), trials_per_commit=3
    ).collect()
    assert sorted((row.trial, row.attempt) for row in results) == [
        (n, 1) for n in range(1, 6)
    ]
    assert all(row.n_rows > 0 for row in results)


def test_empty_input_returns_zero_counts_or_no_rows(spark, empty):
    assert tuple(single_table.holdout_experiment(spark, empty).first()) == (
        *[0] * 7,
        None,
    )
    for job in (single_table.repeated_holdout, single_table.label_shuffle_control):
        assert [(row.n_rows, row.auc) for row in job(spark, empty).collect()] == [
            (0, None)
        ] * 30
    for job in (
        single_table.cross_validation,
        single_table.keyless_csv_experiment,
        series.trial_experiment_series,
        series.experiment_report,
        series.resume_experiment_series,
    ):
        assert job(spark, empty).collect() == []
