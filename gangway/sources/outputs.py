"""Versioned outputs with atomic commits.

Spark's overwrite mode deletes the old output before it writes the new one: a failure in between
loses both, concurrent readers break, and a mistyped path is wiped. Instead, each write goes to its
own version subfolder and becomes visible once it has a commit marker. An overwrite commits the
next version; an append-only output is read as the union of all versions. Nothing is deleted.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gangway.functions.constants import create_local_df

_COMMIT_MARKER = "_COMMITTED"


class VersionedFolder:
    """A versioned output folder on any Hadoop file system. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self._path).getFileSystem(hadoop_conf)

    def versions(self) -> dict[int, str]:
        """Map each committed version to its path, in ascending version order."""
        return self._committed("*")

    def has(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return bool(self._committed(f"{version:08d}"))

    def latest(self) -> str:
        """Return the path of the highest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"{self._path} holds no finished output")
        return versions[max(versions)]

    def newest_parts(self) -> dict[str, str]:
        """Map each partition name to its path in the latest committed version that contains it."""
        version_by_dir = {
            path.rpartition("/")[2]: version
            for version, path in self.versions().items()
        }
        statuses = (
            self._files.globStatus(self._hadoop_path(f"{self._path}/v*-*/*=*")) or ()
        )
        partitions = [
            status.getPath().toString().split("/")[-2:] for status in statuses
        ]
        committed = sorted(
            (version_by_dir[subdir], subdir, name)
            for subdir, name in partitions
            if subdir in version_by_dir
        )
        return {name: f"{self._path}/{subdir}/{name}" for _, subdir, name in committed}

    @contextmanager
    def commit(self, version: int | None = None) -> Iterator[str]:
        """Yield a new path to write to, and commit it if the block exits without an error.

        ``version`` defaults to the next version number, which supersedes all earlier versions.
        """
        if version is None:
            version = max(self.versions(), default=0) + 1
        path = f"{self._path}/v{version:08d}-{uuid.uuid4().hex[:12]}"
        yield path
        self._files.create(self._hadoop_path(f"{path}/{_COMMIT_MARKER}"), False).close()

    def read_all(self, schema: StructType | str, table: str = "") -> DataFrame:
        """Read Parquet data from all committed versions, or from each one's ``table`` subfolder."""
        paths = [f"{path}/{table}" for path in self.versions().values()]
        return read_parquet(self._spark, paths, schema)

    def _committed(self, version_glob: str) -> dict[int, str]:
        markers = self._files.globStatus(
            self._hadoop_path(f"{self._path}/v{version_glob}-*/{_COMMIT_MARKER}")
        )
        names = sorted(
            marker.getPath().getParent().getName() for marker in markers or ()
        )
        return {
            int(name[1:].partition("-")[0]): f"{self._path}/{name}" for name in names
        }


def read_parquet(
    spark: SparkSession, paths: Iterable[str], schema: StructType | str
) -> DataFrame:
    """Read the Parquet files under ``paths``; return an empty DataFrame if there are no paths."""
    paths = list(paths)
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_df(spark, [], schema)
    )


def overwrite_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically overwrite the Parquet table in ``folder`` with ``df`` and read it back."""
    with VersionedFolder(df.sparkSession, folder).commit() as path:
        df.write.partitionBy(*partition_by).parquet(path)
    return read_parquet(df.sparkSession, [path], df.schema)


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to its latest committed version, or return it unchanged if it has none."""
    versions = VersionedFolder(spark, path).versions()
    return versions[max(versions)] if versions else path


def read_current_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version that ``overwrite_table`` wrote to ``folder``."""
    return spark.read.parquet(VersionedFolder(spark, folder).latest())


def make_run_name(prefix: str) -> str:
    """Append the current UTC timestamp to ``prefix``, with microseconds to avoid collisions."""
    return f"{prefix}_{datetime.now(UTC):%Y%m%dT%H%M%S.%f}Z"


def save_report(report: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``report`` to ``folder``, creating the folder if needed, and read it back.

    Existing reports are left unchanged; reusing a name raises an error.
    """
    path = f"{folder}/{name}"
    report.write.mode("errorifexists").parquet(path)
    return read_parquet(report.sparkSession, [path], report.schema)
