"""Tests for edge cases in cleaning, derived features and the saved train/test split."""

import math

import pytest
from pyspark.sql import functions as F

from gangway.functions.constants import create_local_df
from gangway.functions.draws import DEFAULT_SEED, RandomColumns
from gangway.functions.features import label_by_upper_bound
from gangway.operators.holdout import assign_train_test_split
from gangway.passengers import (
    DERIVED_FEATURES,
    drop_incomplete_rows,
    prepare,
    with_derived_features,
)
from gangway.plans.preparation import cleaning
from gangway.sources.outputs import VersionedFolder, read_current_table
from gangway.sources.tables import read_table
from tests.compare import assert_same_rows

# Synthetic passengers: (name, age, sibsp, parch, ticket, cabin), expected features, is_retained.
EDGE_CASE_ROWS = [
    (("Ash, Mr. Bo", 17.99, 0, 0, "T1", "C85"), ("Mr", 1, "Child", "C", 1), True),
    (("Ash, Mrs. Cy", 18.0, 1, 0, "T2", "B5 B7"), ("Mrs", 2, "Adult", "B", 0), True),
    (("Elm, Miss. Di", 64.99, 0, 2, None, "A"), ("Miss", 3, "Adult", "A", 0), True),
    (("Mrs. and Mr. Fir", 65.0, 5, 5, "T4", "g1"), ("Mr", 11, "Elderly", "g", 0), True),
    (("Oak, mr. Ed", 0.0, 0, 0, "T5", ""), ("Other", 1, "Child", "", 1), True),
    (("Oak, Mr Flo", None, 1, 1, "T6", "D2"), ("Other", 3, "Elderly", "D", 0), False),
    (
        ("Yew, Dr. Gil", math.nan, 0, 1, "T7", "E3"),
        ("Other", 2, "Elderly", "E", 0),
        False,
    ),
    ((None, 30.0, 0, 0, "T8", "F4"), ("Other", 1, "Adult", "F", 1), False),
    (
        ("Hal M. Pine", 40.0, None, 0, "T9", "A1"),
        ("Other", None, "Adult", "A", 0),
        False,
    ),
    (
        ("Bay, Miss. Io", 89.0, 2, 0, "T10", None),
        ("Miss", 3, "Elderly", "Unknown", 0),
        False,
    ),
    (
        ("Big", math.inf, 2**31 - 1, 1, "", "𝐀9"),
        ("Other", 2**31 + 1, "Elderly", "𝐀", 0),
        True,
    ),
]


def test_derived_features_and_null_filter_handle_edge_cases(spark):
    schema = "full_name string, age double, sibsp int, parch int, ticket string, cabin string"
    df = create_local_df(
        spark, [row for row, _, _ in EDGE_CASE_ROWS], schema
    ).selectExpr(
        "*",
        "1 AS survived",
        "3 AS pclass",
        "'male' AS sex",
        "7.25D AS fare",
        "'S' AS embarked",
    )
    derived = with_derived_features(df).select(*DERIVED_FEATURES).collect()
    assert list(map(tuple, derived)) == [features for _, features, _ in EDGE_CASE_ROWS]
    retained_names = [row.full_name for row in prepare(df).collect()]
    assert retained_names == [
        row[0] for row, _, is_retained in EDGE_CASE_ROWS if is_retained
    ]


def test_binning_supports_separate_label_for_missing_values(spark):
    ages = create_local_df(spark, zip([5.0, 70.0, None, math.nan]), "age double")
    label = label_by_upper_bound(
        F.col("age"), {"young": 18}, default="old", missing="unknown"
    )
    assert [row[0] for row in ages.select(label).collect()] == [
        "young",
        "old",
        *["unknown"] * 2,
    ]


def test_prepare_reports_missing_required_columns(spark, tiny):
    passengers = read_table(spark, tiny, "passengers")
    assert (
        prepare(passengers.drop("ticket", "passenger_id")).count()
        == prepare(passengers).count()
    )
    with pytest.raises(ValueError, match="age, cabin"):
        prepare(passengers.drop("cabin", "age"))


def test_union_of_quarantined_and_retained_rows_equals_input(spark, awkward, tmp_path):
    passengers = read_table(spark, awkward, "passengers")
    cleaning.dropped_rows(spark, awkward, folder=str(tmp_path))
    quarantine = read_current_table(spark, str(tmp_path)).drop(
        "missing_columns", "n_missing"
    )
    assert_same_rows(
        quarantine.unionByName(drop_incomplete_rows(passengers)).toArrow(),
        passengers.toArrow(),
    )


def test_saved_splits_are_disjoint_complete_and_unbiased(spark, sample, tmp_path):
    cleaning.split_holdout(spark, sample, folder=str(tmp_path))
    path = VersionedFolder(spark, str(tmp_path)).latest()
    train_df, test_df = (
        spark.read.parquet(f"{path}/side={split}") for split in ("train", "test")
    )
    expected = drop_incomplete_rows(read_table(spark, sample, "passengers"))
    assert_same_rows(train_df.unionByName(test_df).toArrow(), expected.toArrow())
    splits_pdf = read_current_table(spark, str(tmp_path)).toPandas()
    for column in ("survived", "pclass", "sex"):
        for _, split in splits_pdf.groupby(column).side:
            assert (
                abs((split == "train").sum() - 0.7 * len(split)) < 2 * len(split) ** 0.5
            )


def test_split_depends_on_seed_but_not_partitioning(spark, tiny):
    split_by_id = dict(cleaning.split_holdout(spark, tiny).collect())
    repartitioned = drop_incomplete_rows(
        read_table(spark, tiny, "passengers")
    ).repartition(7, "fare")
    split_col = assign_train_test_split(RandomColumns(DEFAULT_SEED, "passenger_id"))
    assert (
        dict(repartitioned.select("passenger_id", split_col).collect()) == split_by_id
    )
    assert dict(cleaning.split_holdout(spark, tiny, seed=1).collect()) != split_by_id
