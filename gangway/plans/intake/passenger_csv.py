"""Read and write passenger tables as CSV files with the documented header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructField

from gangway.functions.missing import get_required_fields
from gangway.operators.partitioning import repartition_small_scan
from gangway.passengers import (
    CSV_HEADER,
    REQUIRED_COLUMNS,
    PASSENGER_SCHEMA,
    TEXT_COLUMNS,
)
from gangway.sources.csv_files import read_csv, overwrite_csv
from gangway.sources.scratch import make_scratch_path
from gangway.sources.tables import read_table


def write_passenger_csv(
    passengers: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> str:
    """Overwrite the CSV output in ``folder`` and return the path of the new files.

    The files contain only the passenger columns; ID and ticket are optional. The output is
    partitioned by the ``partition_by`` columns.
    """
    columns = [
        name for name in CSV_HEADER if name in (*REQUIRED_COLUMNS, *passengers.columns)
    ]
    csv_df = passengers.select(*columns, *partition_by).withColumnsRenamed(CSV_HEADER)
    return overwrite_csv(csv_df, folder, partition_by)


def read_passenger_csv(
    spark: SparkSession, path: str, infer_types: bool = False, line_breaks: bool = True
) -> DataFrame:
    """Read passengers from CSV files, matching columns by header name.

    Schema inference costs an extra pass but accepts counts written as ``1.0``. Inferred columns
    are cast to the passenger schema; an invalid value, such as a class of 2.9, raises an error
    naming the column. Text columns are always read as strings, so ticket ``007`` keeps its leading
    zeros. The ID and ticket columns are optional.
    """
    types = {CSV_HEADER[field.name]: field.dataType for field in PASSENGER_SCHEMA}
    text_types = {CSV_HEADER[name]: StringType() for name in TEXT_COLUMNS}
    df = read_csv(
        spark, path, text_types if infer_types else types, infer_types, line_breaks
    )
    get_required_fields(df, [CSV_HEADER[name] for name in REQUIRED_COLUMNS])
    cast_exprs = {
        field.name: _cast_or_raise(field, types[field.name])
        for field in df.schema
        if field.dataType != types.get(field.name, field.dataType)
    }
    header_to_column = {header: name for name, header in CSV_HEADER.items()}
    return df.withColumns(cast_exprs).withColumnsRenamed(header_to_column)


def csv_export(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write the passenger table as CSV and return the rows read back.

    The round trip is lossless except for empty strings, which CSV cannot distinguish from null
    and which are read back as null.
    """
    passengers = repartition_small_scan(
        read_table(spark, data_dir, "passengers"), "passenger_id"
    )
    path = write_passenger_csv(
        passengers, folder or make_scratch_path(spark, "passenger-csv")
    )
    return read_passenger_csv(spark, path)


def _cast_or_raise(field: StructField, target_type: DataType) -> Column:
    value = F.col(field.name)
    cast_value = value.try_cast(target_type)
    is_valid = cast_value.isNotNull()
    if isinstance(target_type, IntegralType):
        is_valid &= cast_value.cast("double") == value.try_cast("double")
    prefix = F.lit(
        f"the column {field.name} must hold {target_type.simpleString()} values, not "
    )
    cast_error = F.raise_error(F.concat(prefix, value.cast("string")))
    return F.when(value.isNull() | is_valid, cast_value).otherwise(cast_error)
