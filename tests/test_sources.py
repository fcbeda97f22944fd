"""Tests for CSV round trips, table overwrites, quarantining, upserts and scratch paths."""

import math
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from gangway.functions.constants import create_local_df
from gangway.jobs import JOBS
from gangway.operators.csv_lines import get_quarantined_lines
from gangway.plans.intake.manifests import csv_load_typed
from gangway.plans.intake.passenger_csv import read_passenger_csv
from gangway.sources import scratch
from gangway.sources.csv_files import read_csv, overwrite_csv, schema_to_type_map
from gangway.sources.keyed_table import KeyedTable
from gangway.sources.outputs import read_current_table, overwrite_table
from tests.brute_force import table
from tests.compare import assert_same_rows
from tests.made_up import HEADER


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    # Synthetic strings designed to stress CSV quoting and escaping.
    rng = random.Random(5)
    tokens = [
        *"\",\\ \t\n\r#'a\0\x1f",
        "\r\n",
        "\ufeff",
        "\u2028",
        "\x85",
        "𝐀",
        '""',
        "NaN",
    ]
    numbers = [
        math.nan,
        math.inf,
        -math.inf,
        5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
        None,
    ]

    def make_random_text():
        return "".join(rng.choices(tokens, k=rng.randint(1, 5)))

    source_df = create_local_df(
        spark,
        [
            (i, make_random_text(), rng.choice(numbers), make_random_text())
            for i in range(5_000)
        ],
        "id int, middle string, number double, last string",
    )
    loaded_df = read_csv(
        spark,
        overwrite_csv(source_df, str(tmp_path)),
        schema_to_type_map(source_df.schema),
    )
    assert_same_rows(loaded_df.toArrow(), source_df.toArrow(), tolerance=0)


def test_schema_inference_preserves_string_columns(spark, tmp_path):
    # Synthetic file with CRLF line endings, counts written as decimals and an integer age.
    (tmp_path / "in.csv").write_bytes(
        f"{HEADER}\r\n1,0,3,Bo,male,22,1.0,0,007,7.5,,S\r\n".encode()
    )
    types = [
        dtype for _, dtype in read_csv(spark, str(tmp_path), {}, infer=True).dtypes
    ]
    assert (
        types
        == "int int int string string int double int int double string string".split()
    )
    (row,) = read_passenger_csv(spark, str(tmp_path), infer_types=True).collect()
    assert tuple(row) == (1, 0, 3, "Bo", "male", 22.0, 1, 0, "007", 7.5, None, "S")


def test_passenger_columns_are_resolved_by_name(spark, tmp_path):
    # Synthetic file with its columns in reverse order.
    header = ",".join(reversed(HEADER.split(",")))
    (tmp_path / "in.csv").write_text(f"{header}\nS,C1,7.5,T,0,1,22,male,Bo,3,0,9\n")
    (row,) = read_passenger_csv(spark, str(tmp_path)).collect()
    assert (row.passenger_id, row.age, row.embarked) == (9, 22.0, "S")


@pytest.mark.parametrize("line_breaks", [True, False])
def test_read_csv_rejects_mismatched_headers(spark, tmp_path, line_breaks):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path), {}, line_breaks=line_breaks).collect()


def test_overwrite_preserves_unrelated_files_and_existing_readers(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    previous_df = overwrite_table(spark.range(3), str(tmp_path))
    overwrite_table(spark.range(5), str(tmp_path))
    assert (previous_df.count(), read_current_table(spark, str(tmp_path)).count()) == (
        3,
        5,
    )
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize(
    ("job", "output", "is_csv"),
    [
        ("csv_export", "", True),
        ("generate_passenger_csv", "", True),
        ("prepare_generated_passengers", "", True),
        ("score_manifests_to_csv", "predictions", True),
        ("prepare_manifests", "prepared", False),
        ("score_with_saved_model", "predictions", False),
    ],
)
def test_rerunning_job_does_not_duplicate_output(
    spark, tiny, tmp_path, job, output, is_csv
):
    first_run_df, _ = (JOBS[job](spark, tiny, folder=str(tmp_path)) for _ in range(2))
    output_dir = str(tmp_path / output)
    stored_df = (
        read_csv(spark, output_dir, {})
        if is_csv
        else read_current_table(spark, output_dir)
    )
    assert stored_df.count() == first_run_df.count() > 0


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_current_table(spark, str(tmp_path))
    overwrite_table(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = spark.range(9).selectExpr(
            "if(id = 8, raise_error('made-up failure'), id) AS id"
        )
        overwrite_table(failing_df, str(tmp_path))
    assert read_current_table(spark, str(tmp_path)).count() == 3


def test_every_data_line_is_loaded_or_quarantined(spark, awkward, tmp_path):
    loaded = csv_load_typed(spark, awkward, folder=str(tmp_path)).collect()
    quarantined = get_quarantined_lines(
        read_current_table(spark, str(tmp_path))
    ).collect()
    lines = table(awkward, "manifest_lines WHERE line_no > 1 AND line_text <> ''")
    assert sorted(row[:2] for row in loaded + quarantined) == sorted(
        zip(lines.file_id, lines.line_no)
    )
    reasons = {row.line_text: (row.reason, row.bad_column) for row in quarantined}
    assert reasons['1,0,3,"Cut, Mr. Short'] == ("bad_quoting", None)
    assert reasons["x,y"] == ("bad_field_count", None)
    assert reasons["1,0,3,Count,male,22,1.0,1.0,T,7.25,C1,S"] == ("bad_number", "sibsp")


def test_upsert_keeps_latest_record_and_is_idempotent(spark, tmp_path):
    schema = StructType.fromDDL("id int, label int, time int, value string")
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["id"], ["time"], ["label"])
    keyed_table.start_from(
        create_local_df(spark, [(1, 1, None, "a"), (2, 0, None, "b")], schema)
    )
    keyed_table.start_from(create_local_df(spark, [], schema))
    steps = [
        ([(1, 5, "c"), (1, 4, "d")], [(1, 1, 5, "c"), (2, 0, None, "b")]),
        (
            [(1, 3, "e"), (3, 1, "f")],
            [(1, 1, 5, "c"), (2, 0, None, "b"), (3, None, 1, "f")],
        ),
        (
            [(1, 2, "g"), (2, 1, None)],
            [(1, 1, 5, "c"), (2, 0, 1, None), (3, None, 1, "f")],
        ),
    ]
    for batch_id, (changes, expected) in enumerate(steps):
        batch_df = create_local_df(spark, changes, "id int, time int, value string")
        for _ in range(2):
            keyed_table.upsert(batch_df, batch_id)
            assert sorted(map(tuple, keyed_table.read().collect())) == expected


def test_small_upsert_rewrites_one_bucket_and_read_avoids_shuffle(
    spark, tmp_path, capsys
):
    df = spark.range(50_000).selectExpr("id", "0 AS time")
    KeyedTable(
        spark, str(tmp_path), df.schema, ["id"], ["time"], min_buckets=20
    ).start_from(df)
    keyed_table = KeyedTable(spark, str(tmp_path), df.schema, ["id"], ["time"])
    files_before = set(keyed_table.read().inputFiles())
    keyed_table.upsert(spark.sql("SELECT 7L AS id, 1 AS time"), 0)
    files_after = set(keyed_table.read().inputFiles())
    assert (len(files_before), len(files_after), len(files_after - files_before)) == (
        20,
        20,
        1,
    )
    assert tuple(keyed_table.read().selectExpr("count(*)", "sum(time)").first()) == (
        50_000,
        1,
    )
    keyed_table.read().explain()
    assert "Exchange" not in capsys.readouterr().out


def stub_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_use_configured_checkpoint_dir():
    session = stub_session("yarn", {scratch.CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    first_path, second_path = (
        scratch.make_scratch_path(session, "work") for _ in range(2)
    )
    assert first_path.startswith("hdfs:///shared/gangway/work-")
    assert first_path != second_path


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(scratch.get_checkpoint_dir(stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(stub_session("yarn", {}))
