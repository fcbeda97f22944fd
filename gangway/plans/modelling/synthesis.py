"""Simulate passengers with realistic feature distributions and learnable labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.functions.draws import DEFAULT_SEED, RandomColumns
from gangway.functions.features import indicator
from gangway.operators.joins import lookup_join
from gangway.operators.ordering import with_row_numbers
from gangway.operators.partitioning import generate_key_sequence
from gangway.passengers import LABEL, MODEL_INPUTS, filter_usable_rows
from gangway.plans.modelling.scoring import predict_survival
from gangway.plans.modelling.training import fit_survival_model
from gangway.sources.tables import read_table

# These are sampled jointly; every other feature is sampled independently within the stratum.
_STRATA_COLUMNS = ("pclass", "sex")


def simulate_passengers(
    passengers: DataFrame, n_rows: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Simulate ``n_rows`` passengers by resampling the usable source rows.

    ``n_rows`` defaults to the usable row count. The result is empty if no rows are usable.

    Source rows are numbered so that each stratum is a contiguous range. Sampling is then a join on
    a random row number, which avoids skew however large a stratum is.
    """
    source_df = filter_usable_rows(passengers).select("passenger_id", *MODEL_INPUTS)
    source_df = source_df.withColumn("kind", F.concat_ws(":", *_STRATA_COLUMNS))
    numbered = with_row_numbers(source_df, [], ["kind", "passenger_id"])
    strata = numbered.groupBy("kind").agg(F.min("row_number"), F.count("*"))
    donors = lookup_join(
        numbered, strata.toDF("kind", "first", "n"), "kind", ["row_number"]
    )

    rng = RandomColumns(seed, "passenger_id")
    n_source_rows = source_df.count()
    n_rows = n_source_rows if n_rows is None or n_source_rows == 0 else n_rows
    simulated = (
        generate_key_sequence(passengers.sparkSession, n_rows, "passenger_id")
        .withColumn("row_number", 1 + F.pmod(rng.bits("kind"), F.lit(n_source_rows)))
        .join(donors.select("row_number", *_STRATA_COLUMNS, "first", "n"), "row_number")
    )
    for name in (name for name in MODEL_INPUTS if name not in _STRATA_COLUMNS):
        sampled = simulated.withColumn(
            "row_number", F.col("first") + F.pmod(rng.bits(name), "n")
        )
        simulated = sampled.join(numbered.select("row_number", name), "row_number")

    survived = indicator(rng.uniform(LABEL) < F.col("probability")).alias(LABEL)
    scored = predict_survival(simulated, fit_survival_model(passengers))
    return scored.select("passenger_id", survived, *MODEL_INPUTS, "probability")


def synthesize_from_model(
    spark: SparkSession,
    data_dir: str,
    *,
    n_rows: int | None = None,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Simulate passengers from the real table's distributions, labelled by its fitted model."""
    return simulate_passengers(read_table(spark, data_dir, "passengers"), n_rows, seed)
