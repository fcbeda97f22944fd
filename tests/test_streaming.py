"""Tests that streaming jobs match batch results across micro-batch splits, restarts and replays."""

import random
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gangway.jobs import JOBS
from gangway.result_sql import get_result_sql
from gangway.sources.outputs import VersionedFolder
from gangway.sources.tables import stream_table
from gangway.streaming import feed, monitors, outcomes
from gangway.streaming.ingest import ManifestIngest, stream_manifest_ingest
from gangway.streaming.online_fit import stream_online_fit
from gangway.streaming.runner import BatchLog
from tests.brute_force import fit_dense_model, table, read_usable_rows
from tests.compare import assert_same_rows, run_sql
from tests.made_up import to_arrow_table, make_edge_case_tables, write_tables

STREAMING_TABLES = (
    "passenger_feed",
    "outcome_reports",
    "outside_scores",
    "manifest_lines",
)


def delete_last_commit(folder: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash just after a batch is written."""
    commits_dir = folder / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_incrementally_with_restarts(job, spark, tmp_path, **options):
    """Run a job on three shuffled batches of skewed edge-case data, simulating crashes between."""
    tables = make_edge_case_tables()
    data_dir = write_tables(tmp_path / "data", passengers=tables["passengers"])
    for name in STREAMING_TABLES:
        random.Random(1).shuffle(tables[name])
        Path(data_dir, f"{name}.parquet").mkdir()
    for batch_index in range(3):
        if batch_index:
            delete_last_commit(tmp_path / "job")
        for name in STREAMING_TABLES:
            batch = to_arrow_table(name, tables[name][batch_index::3])
            pq.write_table(batch, f"{data_dir}/{name}.parquet/{batch_index}.parquet")
        result_df = job(spark, data_dir, folder=str(tmp_path / "job"), **options)
    return result_df, data_dir


@pytest.mark.parametrize(
    "job", [name for name in get_result_sql() if name.startswith("stream_")]
)
def test_restarts_do_not_drop_or_duplicate_rows(spark, tmp_path, job):
    result_df, data_dir = run_incrementally_with_restarts(JOBS[job], spark, tmp_path)
    assert_same_rows(result_df.toArrow(), run_sql(data_dir, get_result_sql()[job]))


def test_records_are_scored_or_quarantined_exactly_once_by_one_model(spark, tmp_path):
    result_df, data_dir = run_incrementally_with_restarts(
        feed.stream_score_feed, spark, tmp_path
    )
    records = table(
        data_dir, "(SELECT DISTINCT * FROM passenger_feed) ORDER BY record_id"
    )
    probability = fit_dense_model(read_usable_rows(data_dir)).probability(records)
    is_scorable = ~np.isnan(probability)

    predictions = result_df.orderBy("record_id").toPandas()
    assert list(predictions.record_id) == list(records.record_id[is_scorable])
    np.testing.assert_allclose(
        predictions.probability, probability[is_scorable], atol=1e-7
    )
    batch_log = BatchLog(spark, f"{tmp_path}/job")
    quarantined = batch_log.read_all(
        "record_id bigint, reason string", "quarantine"
    ).collect()
    assert sorted(row.record_id for row in quarantined) == list(
        records.record_id[~is_scorable]
    )
    assert {row.reason for row in quarantined} == {"missing_feature", "unseen_sex"}
    assert len(VersionedFolder(spark, f"{tmp_path}/job/model").versions()) == 1


def test_loaded_and_quarantined_lines_match_ingest_counts(spark, awkward, tmp_path):
    ingest_counts = stream_manifest_ingest(
        spark, awkward, folder=str(tmp_path)
    ).collect()
    ingest = ManifestIngest(spark, str(tmp_path))
    assert_same_rows(
        ingest.loaded().toArrow(), run_sql(awkward, get_result_sql()["csv_load_typed"])
    )
    quarantine_counts = dict(
        ingest.quarantine()
        .where("line_text != ''")
        .groupBy("file_id")
        .count()
        .collect()
    )
    assert quarantine_counts == {
        row.file_id: row.n_bad for row in ingest_counts if row.n_bad
    }


def test_hot_key_appearing_after_first_run_is_spread_across_tasks(spark, tmp_path):
    session = spark.newSession()
    tables = make_edge_case_tables()
    folder = tmp_path / "job"
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    run_job = partial(
        outcomes.stream_match_outcomes, session, str(tmp_path), folder=str(folder)
    )
    for name in STREAMING_TABLES:
        (tmp_path / f"{name}.parquet").mkdir()
    assert run_job().count() == 0

    for name in STREAMING_TABLES:
        pq.write_table(
            to_arrow_table(name, tables[name]), tmp_path / f"{name}.parquet/0.parquet"
        )
    pairs_by_task = run_job().groupBy(F.input_file_name()).count().toPandas()["count"]
    assert pairs_by_task.max() < 0.3 * pairs_by_task.sum()
    delete_last_commit(folder)
    assert_same_rows(
        run_job().toArrow(),
        run_sql(str(tmp_path), get_result_sql()["stream_match_outcomes"]),
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, tmp_path, capsys):
    skewed_df = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS record_id", "'x' AS value"
    )
    deduped_df = BatchLog(spark, str(tmp_path)).first_arrivals(
        skewed_df, "record_id", "records"
    )
    deduped_df.explain()
    assert "partial_first" in capsys.readouterr().out.partition("Exchange")[2]
    assert deduped_df.count() == 6_001


def test_jobs_start_with_empty_sources(spark, tmp_path):
    for name in STREAMING_TABLES:
        (tmp_path / f"{name}.parquet").mkdir()
    assert outcomes.stream_match_outcomes(spark, str(tmp_path)).count() == 0
    assert monitors.stream_hourly_completeness(spark, str(tmp_path)).count() == 0
    assert stream_manifest_ingest(spark, str(tmp_path)).count() == 0


def test_query_with_trigger_interval_stays_active(spark, awkward, tmp_path):
    ingest = ManifestIngest(spark, str(tmp_path))
    query = ingest.start(
        stream_table(spark, awkward, "manifest_lines"), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert ingest.tally().count() > 0
    finally:
        query.stop()


def test_streaming_does_not_modify_session_config(spark, tiny):
    original_conf = spark.conf.getAll
    feed.stream_prepare_feed(spark, tiny)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("data_dir", ["tiny", "sample", "awkward"], indirect=True)
def test_online_fit_approximates_full_batch_fit(spark, data_dir, tmp_path):
    source_dir = tmp_path / "data" / "trial_passengers.parquet"
    source_dir.mkdir(parents=True)
    predicates = [
        "trial = 1",
        "false",
        "trial BETWEEN 2 AND 14",
        "trial NOT BETWEEN 1 AND 14",
    ]
    for batch_index, predicate in enumerate(predicates):
        if batch_index:
            delete_last_commit(tmp_path / "job")
        batch = run_sql(data_dir, f"SELECT * FROM trial_passengers WHERE {predicate}")
        pq.write_table(batch, source_dir / f"{batch_index}.parquet")
        terms_df = stream_online_fit(
            spark, str(source_dir.parent), folder=str(tmp_path / "job")
        )

    rows = read_usable_rows(data_dir, "trial_passengers").query(
        "sex in ('male', 'female')"
    )
    terms = terms_df.toPandas().set_index("term")
    model = fit_dense_model(rows)
    baseline_loss = model.log_loss(rows)
    assert set(terms.index) == set(model.coefficients.index)
    assert set(terms.n_rows) == {len(rows)}
    model.coefficients = terms.coefficient[model.coefficients.index]
    assert model.log_loss(rows) < baseline_loss + 0.005


def test_online_fit_processes_each_backlog_batch_exactly_once(spark, awkward, tmp_path):
    run_job = partial(
        stream_online_fit, spark, awkward, folder=str(tmp_path), files_per_batch=1
    )
    terms = run_job().toPandas().set_index("term")
    assert len(VersionedFolder(spark, f"{tmp_path}/model").versions()) == 3
    delete_last_commit(tmp_path)
    assert run_job().toPandas().set_index("term").equals(terms)

    rows = read_usable_rows(awkward, "trial_passengers").query(
        "sex in ('male', 'female')"
    )
    model = fit_dense_model(rows)
    baseline_loss = model.log_loss(rows)
    model.coefficients = terms.coefficient[model.coefficients.index]
    assert set(terms.n_rows) == {len(rows)}
    assert model.log_loss(rows) < baseline_loss + 0.005
