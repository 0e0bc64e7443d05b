"""Readers for the landing tables.

An export lands as CSV files; the line tables hold those files as read line
by line (``line_id, file_name, line_no, line, arrived_at``), and
``export_files`` is the sender's delivery manifest. All readers go through
Parquet so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string, arrived_at timestamp"
MANIFEST_SCHEMA = ("file_name string, dataset string, snapshot_date date, sent_at timestamp, "
                   "status string, replaces string")

HOUSING_LINES = "housing_lines"
SHOOTING_LINES = "shooting_lines"
EXPORT_FILES = "export_files"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def housing_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, HOUSING_LINES)


def shooting_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SHOOTING_LINES)


def export_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EXPORT_FILES)


def text_line_table(spark: SparkSession, path: str, arrived_at: str | None = None) -> DataFrame:
    """Read raw CSV files as a line table: ``line_id, file_name, line_no, line, arrived_at``.

    Lines end at ``\n`` only, so a trailing ``\r`` stays in the line. Every
    file split is read by one task in order, so rows are numbered within
    their split by ``monotonically_increasing_id``. A table of one row per
    split then gives each split two offsets: the lines before it in its
    file (for ``line_no``) and the lines before it in (file name, position)
    order (for ``line_id``, numbering all lines from 1). The scanned lines
    are written to the scratch folder first, so both uses of the scan see
    the same numbering.
    """
    from civiclean.session import materialize

    scanned = (spark.read.option("lineSep", "\n").text(path)
               .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name"),
                       F.col("_metadata.file_block_start").alias("_start"),
                       F.col("_metadata.file_modification_time").alias("_modified"),
                       F.monotonically_increasing_id().alias("_seq")))
    scanned = materialize(scanned, "text-lines")
    splits = scanned.groupBy("file_name", "_start").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    in_file = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    # One row per split, so a single ordered window over all of them is small.
    overall = Window.orderBy("file_name", "_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = (splits.withColumn("_in_file", F.coalesce(F.sum("_n").over(in_file), F.lit(0)))
              .withColumn("_overall", F.coalesce(F.sum("_n").over(overall), F.lit(0))).drop("_n"))
    local = F.col("_seq") - F.col("_first")
    when = F.lit(arrived_at).cast("timestamp") if arrived_at else F.col("_modified")
    return (scanned.join(splits, ["file_name", "_start"])
            .select((F.col("_overall") + local + 1).alias("line_id"), "file_name",
                    (F.col("_in_file") + local + 1).cast("int").alias("line_no"), "line", when.alias("arrived_at")))


def both_line_tables(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Both line tables stacked, with a ``dataset`` column naming the export."""
    h = housing_lines(spark, root).select(F.lit("housing").alias("dataset"), *columns)
    s = shooting_lines(spark, root).select(F.lit("shooting").alias("dataset"), *columns)
    return h.unionByName(s)
