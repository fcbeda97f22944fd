"""Passenger table schema, data preparation and survival model inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from gangway.functions.features import (
    first_character,
    indicator,
    label_by_upper_bound,
    label_by_substring,
)
from gangway.functions.missing import all_finite, all_present
from gangway.operators.logistic import Design

# The twelve passenger columns in file order: column name, CSV header name, data type.
_COLUMNS = (
    ("passenger_id", "PassengerId", LongType()),
    ("survived", "Survived", IntegerType()),
    ("pclass", "Pclass", IntegerType()),
    ("full_name", "Name", StringType()),
    ("sex", "Sex", StringType()),
    ("age", "Age", DoubleType()),
    ("sibsp", "SibSp", IntegerType()),
    ("parch", "Parch", IntegerType()),
    ("ticket", "Ticket", StringType()),
    ("fare", "Fare", DoubleType()),
    ("cabin", "Cabin", StringType()),
    ("embarked", "Embarked", StringType()),
)

PASSENGER_SCHEMA = StructType(
    [StructField(name, data_type) for name, _, data_type in _COLUMNS]
)
CSV_HEADER = {name: csv_name for name, csv_name, _ in _COLUMNS}
TEXT_COLUMNS = tuple(
    name for name, _, data_type in _COLUMNS if data_type == StringType()
)

LABEL = "survived"

# Preparation selects these ten columns and drops a row only if one of them has a missing value.
REQUIRED_COLUMNS = tuple(
    name for name in CSV_HEADER if name not in ("passenger_id", "ticket")
)
UNLABELLED_COLUMNS = tuple(name for name in REQUIRED_COLUMNS if name != LABEL)

# The model inputs in feature-vector order. Derived features are not included.
MODEL_INPUTS = ("pclass", "sex", "age", "sibsp", "parch", "fare")
NUMERIC_INPUTS = tuple(name for name in MODEL_INPUTS if name not in TEXT_COLUMNS)
SURVIVAL_DESIGN = Design(LABEL, numeric=NUMERIC_INPUTS, categorical=("sex",))

# Sort key for a passenger's check-in records; the last record is the current one.
FEED_ORDER_COLUMNS = ("recorded_at", "record_id")

DERIVED_FEATURES = ("title", "family_size", "age_group", "deck", "is_alone")

# Maps a substring of the name to a title, in order of precedence.
TITLES = {"Mr.": "Mr", "Mrs.": "Mrs", "Miss.": "Miss"}
# Upper bound of each age group, in years.
AGE_GROUP_UPPER_BOUNDS = {"Child": 18, "Adult": 65}


def derived_feature_exprs() -> dict[str, Column]:
    """Return the five derived feature expressions, keyed by column name.

    Missing inputs get defaults: a null name gives the title ``Other``, a null age gives the
    group ``Elderly``, and a null family size gives an ``is_alone`` of 0.
    """
    family_size = F.col("sibsp").cast("bigint") + F.col("parch") + 1
    return {
        "title": label_by_substring(F.col("full_name"), TITLES, default="Other"),
        "family_size": family_size,
        "age_group": label_by_upper_bound(
            F.col("age"), AGE_GROUP_UPPER_BOUNDS, default="Elderly"
        ),
        "deck": first_character(F.col("cabin"), default="Unknown"),
        "is_alone": indicator(family_size == 1),
    }


def with_derived_features(passengers: DataFrame) -> DataFrame:
    """Append the five derived features."""
    return passengers.withColumns(derived_feature_exprs())


def drop_incomplete_rows(passengers: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any required column."""
    return passengers.filter(all_present(passengers, REQUIRED_COLUMNS))


def is_usable(passengers: DataFrame) -> Column:
    """Return whether a row is usable for training: complete, finite and labelled 0 or 1."""
    return all_finite(passengers, REQUIRED_COLUMNS) & F.col(LABEL).isin(0, 1)


def filter_usable_rows(passengers: DataFrame) -> DataFrame:
    """Return the rows that are usable for training."""
    return passengers.filter(is_usable(passengers))


def prepare(
    passengers: DataFrame,
    columns: Sequence[str] = REQUIRED_COLUMNS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Select ``columns``, drop rows with missing values in them and append the derived features.

    The ``carry`` columns, such as a key, are passed through without validation. A missing column
    raises an error that names it. Streaming DataFrames are supported.
    """
    complete_df = passengers.filter(all_present(passengers, columns)).select(
        *carry, *columns
    )
    return with_derived_features(complete_df)
