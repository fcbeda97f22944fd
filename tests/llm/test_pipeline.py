"""Tests that run the pipeline stages end to end and every job on empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from gangway.llm import jobs
from gangway.sources.scratch import materialize
from tests.llm.test_simhash import find_near_duplicate_groups, reference_simhash
from tests.llm.test_tokens import reference_token_ids


def test_each_stage_processes_full_output_of_previous_stage(
    spark, docs, rows, corpus_dir
):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(
                stage(spark, results[-1] if results else docs, corpus_dir), name
            )
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    lang_filtered, exact_deduped, near_deduped, mixed, tokenized = (
        result.collect() for result in results
    )

    assert {row for row in rows if row[2]} <= {row[:4] for row in lang_filtered}
    assert all(any(map(str.isalpha, row.text)) for row in lang_filtered)
    assert sorted(row.text for row in exact_deduped) == sorted(
        {row.text for row in lang_filtered}
    )

    groups = find_near_duplicate_groups(
        {reference_simhash(row.text) for row in exact_deduped}
    )
    retained_hashes = {reference_simhash(row.text) for row in near_deduped}
    assert len(near_deduped) == len(groups) < len(exact_deduped)
    assert all(group & retained_hashes for group in groups)

    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 4
    assert Counter(row[:4] for row in tokenized) == Counter(row[:4] for row in mixed)
    assert all(
        row.ids == reference_token_ids(jobs.WORD_TOKENIZER, row.text)
        for row in tokenized
    )


@pytest.mark.parametrize("job", [*jobs.JOBS.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []
