"""Tests that exact deduplication gives the same result whichever code path handles each digest."""

from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from gangway.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_frequent_digests,
)
from gangway.llm.jobs import EXACT_DUPLICATES_SQL, find_exact_copies
from gangway.sources.tables import read_table
from tests.compare import assert_same_rows


def run_reference_sql(docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        return pa.table(connection.sql(EXACT_DUPLICATES_SQL))


def test_job_matches_reference_sql(spark, sample):
    expected = run_reference_sql(read_table(spark, sample, "documents"))
    assert_same_rows(find_exact_copies(spark, sample).toArrow(), expected)


@pytest.mark.parametrize("counters", [1, 4, 1_000])
def test_edge_cases_match_reference_sql_for_any_number_of_counters(docs, counters):
    assert_same_rows(
        find_exact_duplicates(docs, counters).toArrow(), run_reference_sql(docs)
    )


@pytest.mark.parametrize("counters", [4, 1_000])
def test_keeps_one_row_per_distinct_text(docs, rows, counters):
    max_id_by_text = {}
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        max_id_by_text[text or ""] = doc_id
    deduped_df = drop_exact_duplicates(docs, counters)
    assert deduped_df.columns == docs.columns
    actual = [(row.text or "", row.doc_id) for row in deduped_df.collect()]
    assert Counter(actual) == Counter(max_id_by_text.items())


def test_finds_frequent_digest_appearing_late_in_single_partition(spark):
    digests = spark.range(60_000, numPartitions=3).selectExpr(
        "binary(CASE WHEN id >= 54000 THEN 'late' WHEN id % 8 = 0 THEN 'even' "
        "ELSE string(id) END) AS digest"
    )
    frequent = [
        bytes(row.digest)
        for row in find_frequent_digests(digests, counters=10).collect()
    ]
    assert len(frequent) <= 10 and {b"late", b"even"} <= set(frequent)
