"""Tests for running jobs by name from the command line."""

import pytest

from gangway.__main__ import parse_arguments, run
from gangway.jobs import JOBS
from gangway.sources.outputs import read_current_table


def test_passes_options_to_job_and_writes_result(spark, tiny, tmp_path, capsys):
    arguments = parse_arguments(
        [
            "split_holdout",
            tiny,
            "--weights",
            "1,0",
            "--seed",
            "3",
            "--folder",
            f"{tmp_path}/sides",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    run(spark, **vars(arguments))
    assert "train" in capsys.readouterr().out
    for table in ("sides", "result"):
        assert set(
            read_current_table(spark, f"{tmp_path}/{table}").toPandas().side
        ) == {"train"}


@pytest.mark.parametrize("seed", ["many", "1 2"])
def test_invalid_option_value_exits_with_usage_error(capsys, seed):
    with pytest.raises(SystemExit):
        parse_arguments(["split_holdout", "data", "--seed", seed])
    assert "--seed" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["--help"])
    usage = capsys.readouterr().out
    assert [name for name in JOBS if name not in usage] == []
