"""Drop incomplete passenger rows, derive features and create the train/test split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.functions.draws import DEFAULT_SEED, RandomColumns
from gangway.functions.missing import all_present, count_missing, missing_flags
from gangway.operators.holdout import DEFAULT_WEIGHTS, assign_train_test_split
from gangway.passengers import (
    DERIVED_FEATURES,
    REQUIRED_COLUMNS,
    drop_incomplete_rows,
    prepare,
    with_derived_features,
)
from gangway.sources.outputs import overwrite_table
from gangway.sources.scratch import make_scratch_path
from gangway.sources.tables import read_table


def prepare_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten passenger columns, drop rows missing any of them and derive five features."""
    return prepare(read_table(spark, data_dir, "passengers"))


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive title, family size, age group, deck and the alone flag, keeping incomplete rows."""
    passengers = read_table(spark, data_dir, "passengers")
    return with_derived_features(passengers).select("passenger_id", *DERIVED_FEATURES)


def dropped_rows(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """List the passengers dropped during preparation and the columns they are missing.

    The full rows are written to a quarantine table in ``folder`` so that they can be repaired.
    """
    passengers = read_table(spark, data_dir, "passengers")
    flags = missing_flags(passengers, REQUIRED_COLUMNS)
    dropped = passengers.filter(~all_present(passengers, REQUIRED_COLUMNS)).withColumns(
        {
            "missing_columns": F.concat_ws(
                ",", *[F.when(flag, name) for name, flag in flags.items()]
            ),
            "n_missing": count_missing(flags),
        }
    )
    quarantine = overwrite_table(
        dropped, folder or make_scratch_path(spark, "dropped-rows")
    )
    return quarantine.select("passenger_id", "missing_columns", "n_missing")


def split_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Write a random train/test split of the complete rows and return the split assignments.

    A single scan writes both sets as the partitions ``side=train`` and ``side=test`` of ``folder``.
    """
    split_col = assign_train_test_split(RandomColumns(seed, "passenger_id"), weights)
    split_df = drop_incomplete_rows(
        read_table(spark, data_dir, "passengers")
    ).withColumn("side", split_col)
    stored = overwrite_table(
        split_df, folder or make_scratch_path(spark, "holdout-split"), ["side"]
    )
    return stored.select("passenger_id", "side")
