"""Generate synthetic passenger tables of any size with purely random labels.

They exercise the pipeline without real data; any model that appears to predict the labels is broken.
Every value is an expression over the row key, so rows are generated directly on the executors.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.functions.constants import create_local_df
from gangway.functions.draws import DEFAULT_SEED, RandomColumns
from gangway.operators.partitioning import generate_key_sequence
from gangway.operators.sampling import with_sampled_value
from gangway.passengers import PASSENGER_SCHEMA, prepare
from gangway.plans.intake.passenger_csv import read_passenger_csv, write_passenger_csv
from gangway.sources.scratch import make_scratch_path
from gangway.sources.tables import read_table

# Value domains for the synthetic columns, all sampled uniformly. Range bounds are inclusive.
INTEGER_RANGES = {
    "survived": (0, 1),
    "pclass": (1, 3),
    "sibsp": (1, 5),
    "parch": (1, 5),
}
FLOAT_RANGES = {"age": (1, 89), "fare": (10, 1000)}
CATEGORY_VALUES = {
    "sex": ("male", "female"),
    "cabin": ("A", "B", "C", "D", "E", "F", "G"),
    "embarked": ("S", "C", "Q"),
}
TICKET_ALPHABET = string.ascii_uppercase + string.digits
TICKET_LENGTH = 8

_BINS_PER_RANGE = 10


def synthetic_column_exprs(rng: RandomColumns) -> dict[str, Column]:
    """Return a random expression for every passenger column except the key and the name."""
    return {
        **{name: rng.integer(name, *bounds) for name, bounds in INTEGER_RANGES.items()},
        **{name: rng.real(name, *bounds) for name, bounds in FLOAT_RANGES.items()},
        **{name: rng.choice(name, values) for name, values in CATEGORY_VALUES.items()},
        "ticket": rng.token("ticket", TICKET_ALPHABET, TICKET_LENGTH),
    }


def with_synthetic_names(
    df: DataFrame, name_pool: DataFrame, rng: RandomColumns
) -> DataFrame:
    """Add ``first_name``, ``middle_initial``, ``last_name`` and ``stand_in_name``."""
    for kind in ("first", "last"):
        entries = name_pool.filter(F.col("name_kind") == kind)
        pool = entries.select("entry_id", F.col("name_text").alias("value"))
        df = with_sampled_value(df, f"{kind}_name", pool, rng.bits(f"{kind}_name"))
    initial = rng.token("middle_initial", string.ascii_uppercase, 1)
    full_name = F.concat("first_name", F.lit(" "), initial, F.lit(". "), "last_name")
    return df.withColumns({"middle_initial": initial, "stand_in_name": full_name})


def generate_synthetic_passengers(
    name_pool: DataFrame, n_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``n_rows`` synthetic passengers with IDs starting at 1."""
    return _populate_passenger_columns(
        generate_key_sequence(name_pool.sparkSession, n_rows, "passenger_id"),
        name_pool,
        seed,
    )


def generate_synthetic_trials(
    name_pool: DataFrame, n_trials: int, rows_per_trial: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate an independent dataset per ``trial``; trial and passenger IDs start at 1."""
    keys = generate_key_sequence(
        name_pool.sparkSession, n_trials * rows_per_trial, "n"
    ).selectExpr(
        f"(n - 1) div {rows_per_trial:d} + 1 AS trial",
        f"(n - 1) % {rows_per_trial:d} + 1 AS passenger_id",
    )
    return _populate_passenger_columns(keys, name_pool, seed, carry=["trial"])


def generate_passenger_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    n_rows: int | None = None,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Write a synthetic passenger table as CSV and return the rows read back.

    ``n_rows`` defaults to the row count of the real passenger table.
    """
    synthetic_df = _build_synthetic_table(spark, data_dir, n_rows, seed)
    path = write_passenger_csv(
        synthetic_df, folder or make_scratch_path(spark, "stand-in-csv")
    )
    return read_passenger_csv(spark, path)


def prepare_generated_passengers(
    spark: SparkSession,
    data_dir: str,
    *,
    n_rows: int | None = None,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Write synthetic passengers as CSV, read them back with schema inference and prepare them."""
    synthetic_df = _build_synthetic_table(spark, data_dir, n_rows, seed)
    path = write_passenger_csv(
        synthetic_df, folder or make_scratch_path(spark, "stand-in-csv")
    )
    return prepare(read_passenger_csv(spark, path, infer_types=True))


def draw_weighted_names(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each passenger a synthetic name determined only by the ID, name pool and seed."""
    ids = read_table(spark, data_dir, "passengers").select("passenger_id")
    name_pool = read_table(spark, data_dir, "name_pool")
    return with_synthetic_names(
        ids, name_pool, RandomColumns(seed, "passenger_id")
    ).select(
        "passenger_id", "first_name", "middle_initial", "last_name", "stand_in_name"
    )


def generated_value_frequencies(
    spark: SparkSession,
    data_dir: str,
    *,
    n_rows: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare the observed and expected value frequencies of a synthetic table.

    Tickets are counted per character; ages and fares are counted in ten equal-width bins.
    """
    n_rows = _resolve_row_count(spark, data_dir, n_rows)
    keys = generate_key_sequence(spark, n_rows, "passenger_id")
    synthetic_df = keys.withColumns(
        synthetic_column_exprs(RandomColumns(seed, "passenger_id"))
    )

    expected_rows, bin_structs = [], []
    for name, (bins, exprs) in _value_bins().items():
        expected_rows += [
            (name, str(value), n_rows * len(exprs) / len(bins)) for value in bins
        ]
        bin_structs += [F.struct(F.lit(name), value.cast("string")) for value in exprs]
    observed = (
        synthetic_df.select(
            F.inline(F.array(*bin_structs)).alias("column_name", "value_bin")
        )
        .groupBy("column_name", "value_bin")
        .agg(F.count("*").alias("observed"))
    )
    schema = "column_name string, value_bin string, expected double"
    expected = create_local_df(spark, expected_rows, schema)
    # A full outer join also exposes values outside the expected domain.
    return expected.join(observed, ["column_name", "value_bin"], "full").fillna(0)


def _value_bins() -> dict[str, tuple[Sequence, list[Column]]]:
    """Map each column to its possible bins and one bin expression per sampled value in a row."""
    bins = {name: (values, [F.col(name)]) for name, values in CATEGORY_VALUES.items()}
    for name, (low, high) in INTEGER_RANGES.items():
        bins[name] = (range(low, high + 1), [F.col(name)])
    for name, (low, high) in FLOAT_RANGES.items():
        # Work in whole hundredths to avoid floating-point error at bin boundaries.
        offset = F.rint(F.col(name) * 100) - low * 100
        bin_index = F.floor(offset * _BINS_PER_RANGE / ((high - low) * 100)) + 1
        bins[name] = (
            range(1, _BINS_PER_RANGE + 1),
            [F.least(bin_index, F.lit(_BINS_PER_RANGE))],
        )
    characters = [F.substring("ticket", i + 1, 1) for i in range(TICKET_LENGTH)]
    return {**bins, "ticket": (TICKET_ALPHABET, characters)}


def _populate_passenger_columns(
    keys: DataFrame, name_pool: DataFrame, seed: int, carry: Sequence[str] = ()
) -> DataFrame:
    rng = RandomColumns(seed, *keys.columns)
    return (
        with_synthetic_names(keys, name_pool, rng)
        .withColumns(
            {"full_name": F.col("stand_in_name"), **synthetic_column_exprs(rng)}
        )
        .select(*carry, *PASSENGER_SCHEMA.names)
    )


def _build_synthetic_table(
    spark: SparkSession, data_dir: str, n_rows: int | None, seed: int
) -> DataFrame:
    name_pool = read_table(spark, data_dir, "name_pool")
    return generate_synthetic_passengers(
        name_pool, _resolve_row_count(spark, data_dir, n_rows), seed
    )


def _resolve_row_count(spark: SparkSession, data_dir: str, n_rows: int | None) -> int:
    return (
        read_table(spark, data_dir, "passengers").count() if n_rows is None else n_rows
    )
