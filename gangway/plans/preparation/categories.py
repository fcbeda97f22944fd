"""Encode categorical passenger columns as numeric features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.operators.encoding import (
    build_category_index,
    unpivot_categories,
    feature_vector,
    with_one_hot,
    with_target_rates,
)
from gangway.operators.joins import localize_if_small
from gangway.passengers import (
    LABEL,
    MODEL_INPUTS,
    SURVIVAL_DESIGN,
    drop_incomplete_rows,
)
from gangway.sources.tables import read_table

CATEGORY_COLUMNS = ("sex", "embarked", "cabin")


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each categorical column's values from 0, by descending frequency in complete rows."""
    df = drop_incomplete_rows(read_table(spark, data_dir, "passengers"))
    return build_category_index(df, CATEGORY_COLUMNS).drop("n_categories")


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode ``sex`` and ``embarked`` as an index and a one-hot vector for each complete row."""
    columns = ["sex", "embarked"]
    df = drop_incomplete_rows(read_table(spark, data_dir, "passengers")).select(
        "passenger_id", *columns
    )
    encoded = with_one_hot(
        df, build_category_index(df, columns), columns, ["passenger_id"]
    )
    return encoded.drop(*columns)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and unscaled feature vector for each complete passenger row."""
    columns = SURVIVAL_DESIGN.categorical
    df = drop_incomplete_rows(read_table(spark, data_dir, "passengers"))
    encoded = with_one_hot(
        df, build_category_index(df, columns), columns, ["passenger_id"]
    )
    features = feature_vector(MODEL_INPUTS, columns)
    return encoded.select("passenger_id", LABEL, features.alias("features"))


def target_encode_categories(
    spark: SparkSession, data_dir: str, *, smoothing: float = 1.0
) -> DataFrame:
    """Target-encode ``ticket`` and ``cabin`` using leave-one-out survival rates.

    Their cardinality is too high for one-hot encoding. Empty strings are treated as null and do
    not form a group.
    """
    columns = ["ticket", "cabin"]
    df = read_table(spark, data_dir, "passengers").select(
        "passenger_id",
        LABEL,
        *[F.nullif(name, F.lit("")).alias(name) for name in columns]
    )
    encoded = with_target_rates(df, columns, LABEL, ["passenger_id"], smoothing)
    return encoded.drop(LABEL, *columns)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in the feed that are missing from an encoding fitted on the passenger table.

    If the known categories are small enough to broadcast, they are filtered out during the scan.
    Otherwise both sides are reduced to one row per category before the anti join, to avoid skew.
    """
    join_keys = ["column_name", "category"]
    passengers = drop_incomplete_rows(read_table(spark, data_dir, "passengers"))
    known = unpivot_categories(passengers, CATEGORY_COLUMNS).distinct()
    feed = read_table(spark, data_dir, "passenger_feed")
    incoming = unpivot_categories(
        feed, CATEGORY_COLUMNS, ["record_id", "passenger_id", "received_at"]
    )

    def aggregate_by_category(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .groupBy(*join_keys)
            .agg(
                F.count("*").alias("n_records"),
                F.count_distinct("passenger_id").alias("n_passengers"),
                F.min("received_at").alias("first_received_at"),
            )
        )

    local_known = localize_if_small(known)
    if local_known is None:
        return aggregate_by_category(incoming).join(known, join_keys, "left_anti")
    return aggregate_by_category(
        incoming.join(F.broadcast(local_known), join_keys, "left_anti")
    )
