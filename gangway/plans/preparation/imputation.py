"""Impute missing feature values as an alternative to dropping rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.functions.missing import all_finite, is_finite
from gangway.operators.joins import lookup_join
from gangway.operators.statistics import unpivot_features, compute_summary_stats
from gangway.sources.tables import read_table

IMPUTED_COLUMNS = ("age", "fare")


def impute_age_and_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or infinite ages and fares with the exact median of the passenger's class.

    Falls back to the global median if the class is null or has no finite values.
    ``age_imputed`` and ``fare_imputed`` flag the values that were replaced.
    """
    passengers = read_table(spark, data_dir, "passengers")
    values = unpivot_features(passengers, ["pclass"], IMPUTED_COLUMNS, "double")
    # Count each value once in the global group (null class) and once in its own class.
    group_keys = F.array_distinct(F.array(F.lit(None), "pclass"))
    exploded = values.filter(is_finite(F.col("value"))).withColumn(
        "pclass", F.explode(group_keys)
    )
    medians = (
        compute_summary_stats(exploded, ["pclass", "feature"])
        .groupBy("pclass")
        .pivot("feature", list(IMPUTED_COLUMNS))
        .max("median_value")
        .select("pclass", F.struct(*IMPUTED_COLUMNS).alias("typical"))
    )
    global_row = medians.filter(F.isnull("pclass")).first()
    global_medians = global_row.typical.asDict() if global_row else {}

    imputed, flags = [], []
    for name in IMPUTED_COLUMNS:
        is_valid = all_finite(passengers, [name])
        median = F.coalesce(F.col("typical")[name], F.lit(global_medians.get(name)))
        imputed.append(F.when(is_valid, F.col(name)).otherwise(median).alias(name))
        flags.append((~is_valid & median.isNotNull()).alias(f"{name}_imputed"))
    return lookup_join(passengers, medians, "pclass", ["passenger_id"], "left").select(
        "passenger_id", *imputed, *flags
    )
