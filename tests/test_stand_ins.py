"""Tests that synthetic passengers have the expected distributions and are reproducible."""

import string
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gangway.functions.draws import RandomColumns
from gangway.operators import sampling
from gangway.passengers import DERIVED_FEATURES, REQUIRED_COLUMNS
from gangway.plans.intake import stand_ins
from gangway.sources.outputs import VersionedFolder
from gangway.sources.tables import read_table
from tests.brute_force import table
from tests.made_up import HEADER


def assert_counts_close(observed, expected):
    assert (abs(observed - expected) < 5 * np.sqrt(expected)).to_numpy().all()


@pytest.fixture(scope="module")
def generated(spark, sample):
    return stand_ins.generate_passenger_csv(spark, sample).toPandas()


def test_ids_are_contiguous_and_values_are_in_range(generated, sample):
    assert sorted(generated.passenger_id) == list(
        range(1, len(table(sample, "passengers")) + 1)
    )
    assert generated.notna().all(axis=None)
    assert (set(generated.survived), set(generated.pclass)) == ({0, 1}, {1, 2, 3})
    assert set(generated.sibsp) == set(generated.parch) == {1, 2, 3, 4, 5}
    assert (set(generated.cabin), set(generated.embarked)) == (
        set("ABCDEFG"),
        set("SCQ"),
    )
    assert set(generated.sex) == {"male", "female"}
    for name, low, high in [("age", 1, 89), ("fare", 10, 1000)]:
        assert generated[name].between(low, high).all()
        assert (generated[name] == generated[name].round(2)).all()
    assert generated.ticket.str.fullmatch("[A-Z0-9]{8}").all()
    assert generated.full_name.str.fullmatch(r"\S+ [A-Z]\. \S+").all()


def test_columns_and_adjacent_rows_are_independent_and_uniform(generated):
    rows = generated.sort_values("passenger_id", ignore_index=True)
    samples = {
        name: rows[name]
        for name in (*stand_ins.INTEGER_RANGES, *stand_ins.CATEGORY_VALUES)
    }
    samples |= {
        name: pd.cut(rows[name], 4, labels=False) for name in stand_ins.FLOAT_RANGES
    }
    samples |= {f"ticket{i}": rows.ticket.str[i] < "I" for i in (0, 1, 7)}
    samples["previous"] = np.roll(rows.survived, 1)
    for a, b in combinations(samples.values(), 2):
        counts = pd.crosstab(np.asarray(a), np.asarray(b))
        assert_counts_close(counts, len(rows) / counts.size)


def test_regenerating_overwrites_previous_table(spark, awkward, tmp_path):
    output_dir = str(tmp_path)
    first_df = stand_ins.generate_passenger_csv(
        spark, awkward, n_rows=30_000, seed=1, folder=output_dir
    )
    second_df = stand_ins.generate_passenger_csv(
        spark, awkward, n_rows=50, seed=1, folder=output_dir
    )
    assert sorted(second_df.collect()) == sorted(
        first_df.where("passenger_id <= 50").collect()
    )
    (csv_file,) = Path(VersionedFolder(spark, output_dir).latest()).glob("*.csv")
    lines = csv_file.read_text(encoding="utf-8").splitlines()
    assert (lines[0], len(lines)) == (HEADER, 51)

    reseeded_df = stand_ins.generate_passenger_csv(
        spark, awkward, n_rows=50, seed=2, folder=output_dir
    )
    assert not set(reseeded_df.collect()) & set(second_df.collect())


def test_preparing_synthetic_passengers_preserves_all_rows(spark, awkward):
    prepared_df = stand_ins.prepare_generated_passengers(spark, awkward, n_rows=500)
    raw_df = stand_ins.generate_synthetic_passengers(
        read_table(spark, awkward, "name_pool"), 500
    )
    assert prepared_df.columns == [*REQUIRED_COLUMNS, *DERIVED_FEATURES]
    columns = list(REQUIRED_COLUMNS)
    assert prepared_df.select(columns).dtypes == raw_df.select(columns).dtypes
    assert sorted(prepared_df.select(columns).collect()) == sorted(
        raw_df.select(columns).collect()
    )
    assert (
        prepared_df.where("is_alone = 1 OR deck != cabin OR title != 'Other'").count()
        == 0
    )


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_name_pool_duplicates_act_as_sampling_weights(spark, data_dir):
    pool = table(data_dir, "name_pool")
    names = stand_ins.draw_weighted_names(spark, data_dir).toPandas()
    assert sorted(names.passenger_id) == sorted(
        table(data_dir, "passengers").passenger_id
    )
    for kind in ("first", "last"):
        weights = pool[pool.name_kind == kind].name_text.value_counts(normalize=True)
        assert_counts_close(
            names[f"{kind}_name"].value_counts()[weights.index], weights * len(names)
        )
    assert set(names.middle_initial) == set(string.ascii_uppercase)
    expected_names = (
        names.first_name + " " + names.middle_initial + ". " + names.last_name
    )
    assert (names.stand_in_name == expected_names).all()


def test_pool_above_inline_limit_samples_same_names(spark, tiny, monkeypatch):
    inlined_rows = stand_ins.draw_weighted_names(spark, tiny).collect()
    monkeypatch.setattr(sampling, "MAX_INLINE_POOL", 5)
    assert sorted(stand_ins.draw_weighted_names(spark, tiny).collect()) == sorted(
        inlined_rows
    )


def test_empty_name_pool_raises(spark, tiny):
    first_names_df = read_table(spark, tiny, "name_pool").where("name_kind = 'first'")
    with pytest.raises(ValueError, match="last_name"):
        stand_ins.generate_synthetic_passengers(first_names_df, 10)


def test_frequency_report_matches_generated_data(spark, sample, generated):
    report = stand_ins.generated_value_frequencies(spark, sample).toPandas()
    assert len(report) == 83
    assert_counts_close(report.observed, report.expected)
    observed = report.set_index(["column_name", "value_bin"]).observed
    assert dict(observed["cabin"]) == dict(generated.cabin.value_counts())
    assert dict(observed["ticket"]) == dict(
        generated.ticket.map(list).explode().value_counts()
    )
    age_bins = np.minimum(
        (np.rint(generated.age * 100).astype(int) - 100) // 880 + 1, 10
    )
    assert dict(observed["age"]) == dict(age_bins.astype(str).value_counts())


def test_empty_input_generates_no_synthetic_passengers(spark, empty):
    assert stand_ins.generate_passenger_csv(spark, empty).count() == 0
    assert stand_ins.prepare_generated_passengers(spark, empty).count() == 0
    report = stand_ins.generated_value_frequencies(spark, empty).collect()
    assert [(row.expected, row.observed) for row in report] == [(0.0, 0)] * 83


def test_weighted_choice_frequencies_match_weights(spark):
    choice_col = RandomColumns(3, "id").weighted_choice(
        "pick", {"never": 0, "a": 1, "b": 3, "nor": 0}
    )
    counts = dict(spark.range(40_000).groupBy(choice_col).agg(F.count("*")).collect())
    assert counts == pytest.approx({"a": 10_000, "b": 30_000}, abs=400)


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_weighted_choice_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        RandomColumns(3, "id").weighted_choice("pick", weights)
