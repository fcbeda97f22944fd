"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from gangway.jobs import JOBS
from gangway.operators import csv_lines
from gangway.passengers import PASSENGER_SCHEMA
from gangway.plans.intake.stand_ins import generate_synthetic_passengers
from gangway.sources.tables import read_table

JVM_HUGE_METHOD_LIMIT = 8_000


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "job",
    ["prepare_passengers", "derive_features", "draw_weighted_names", "score_holdout"],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, tiny, explain, job):
    assert not re.search("Exchange|Python|Pandas", explain(JOBS[job](spark, tiny)))


def test_trillion_synthetic_rows_use_many_partitions_without_shuffle(
    spark, tiny, explain
):
    plan = explain(
        generate_synthetic_passengers(read_table(spark, tiny, "name_pool"), 10**12)
    )
    assert "Exchange" not in plan
    assert int(re.search(r"splits=Some\((\d+)\)", plan).group(1)) >= 100_000


def test_null_filter_and_projection_are_pushed_down(spark, tiny, explain):
    plan = explain(JOBS["prepare_passengers"](spark, tiny))
    assert re.search(r"PushedFilters: .*IsNotNull\(cabin\)", plan)
    assert "ticket" not in plan


def test_evaluation_pushes_down_score_filter_and_prunes_columns(spark, tiny, explain):
    plan = explain(JOBS["auc_from_predictions"](spark, tiny))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(score,1.0\)", plan)
    assert "ReadSchema: struct<model_name:string,survived:int,score:double>" in plan


def test_encoding_does_not_shuffle_passengers(spark, tiny, explain):
    assert "hashpartitioning" not in explain(JOBS["one_hot_categories"](spark, tiny))


def test_top_values_apply_partial_group_limit_before_each_shuffle(spark, tiny, explain):
    plan = explain(JOBS["frequent_text_values"](spark, tiny), "simple")
    assert len(re.findall(r"WindowGroupLimit .*20, Partial", plan)) == 2


def test_line_parser_codegen_stays_under_jvm_huge_method_limit(spark, tiny, explain):
    parsed = csv_lines.parse_lines(
        read_table(spark, tiny, "manifest_lines"), PASSENGER_SCHEMA
    )
    generated_code = explain(
        csv_lines.classify_lines(parsed, PASSENGER_SCHEMA), "codegen"
    )
    (max_method_size,) = re.findall(r"maxMethodCodeSize:(\d+)", generated_code)
    assert int(max_method_size) < JVM_HUGE_METHOD_LIMIT
    assert (
        explain(parsed.where("reason IS NULL AND age > 1")).count("regexp_extract_all")
        == 1
    )
