"""Read and write RFC 4180-style CSV files with a header, preserving text on a round trip."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from gangway.sources.outputs import VersionedFolder, resolve_current_path

# Multiline CSV is not splittable, so one task reads each file. This limit keeps those tasks short.
ROWS_PER_FILE = 1_000_000

# A doubled quote is the only escape. By default, backslash and NUL within quotes are special too.
_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

_WRITE_OPTIONS = {
    **_DIALECT,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": ROWS_PER_FILE,
}

_READ_OPTIONS = {**_DIALECT, "mode": "FAILFAST", "enforceSchema": False}


def overwrite_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as CSV to a new version in ``folder``, superseding earlier output.

    Returns the path of the new files. Nulls and empty strings are both written as empty fields.
    """
    with VersionedFolder(df.sparkSession, folder).commit() as path:
        df.write.options(**_WRITE_OPTIONS).partitionBy(*partition_by).csv(path)
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, DataType],
    infer: bool = False,
    line_breaks: bool = True,
) -> DataFrame:
    """Read the CSV files at ``path``, taking column names from the header.

    If ``path`` is a folder written by ``overwrite_csv``, its current version is read. Columns not
    in ``column_types`` are read as strings or, with ``infer``, have their types inferred in an
    extra pass over the data. A malformed record or mismatched header fails the read.
    Disable ``line_breaks`` if there are no multiline values, so large files can be split.
    """
    options = {**_READ_OPTIONS, "multiLine": line_breaks}
    path = resolve_current_path(spark, path)
    detected_schema = spark.read.options(**options, inferSchema=infer).csv(path).schema
    schema = StructType(
        [
            StructField(f.name, column_types.get(f.name, f.dataType))
            for f in detected_schema
        ]
    )
    return spark.read.options(**options).schema(schema).csv(path)


def schema_to_type_map(schema: StructType) -> dict[str, DataType]:
    """Convert a schema to the name-to-type mapping that ``read_csv`` expects."""
    return {field.name: field.dataType for field in schema}
