"""Tests that each job with a reference SQL query returns the same rows as that query."""

import pytest

from gangway.jobs import JOBS
from gangway.operators import joins
from gangway.result_sql import get_result_sql
from tests.compare import assert_same_rows, run_sql

STATEMENTS = get_result_sql()


@pytest.mark.parametrize("data_dir", ["sample", "awkward", "empty"], indirect=True)
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(
        JOBS[job](spark, data_dir).toArrow(), run_sql(data_dir, STATEMENTS[job])
    )


@pytest.mark.parametrize(
    "job",
    [
        "csv_infer_schema",
        "unseen_categories",
        "impute_age_and_fare",
        "worst_predictions",
    ],
)
def test_job_matches_reference_sql_when_broadcast_limit_is_exceeded(
    spark, awkward, monkeypatch, job
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        JOBS[job](spark, awkward).toArrow(), run_sql(awkward, STATEMENTS[job])
    )
