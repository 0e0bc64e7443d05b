"""Tables that are brought up to date by writing their next version.

A version is a folder ``version=<n>`` of Parquet tables. It counts once its
mark is there, which is written last, so readers never see half a version and a
failed run leaves the tables as they were. No version is ever changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARK = "_COMPLETE"


def _numbers(spark: SparkSession, pattern: str) -> list[int]:
    """The version numbers in the paths that match ``pattern``, in order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(int(status.getPath().toString().rpartition("version=")[2].partition("/")[0]) for status in found)


def complete_versions(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of all versions that count; none if the folder doesn't exist."""
    return _numbers(spark, f"{folder}/version=*/{MARK}")


def write_version(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> int:
    """Write ``tables`` as the next version of ``folder`` and return its number."""
    number = max(_numbers(spark, f"{folder}/version=*"), default=-1) + 1
    for name, table in tables.items():
        table.write.parquet(f"{folder}/version={number}/{name}")
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/version={number}/{MARK}")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(mark)
    return number
