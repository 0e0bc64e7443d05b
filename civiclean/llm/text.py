"""Small column helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_key(seed: int = 0) -> Column:
    """A 64-bit key of a document; rows that agree in ``doc_id`` and ``text`` share it."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def with_position(docs: DataFrame) -> DataFrame:
    """``docs`` with ``position``, a number for each row in the order in which the rows were written.

    Spark reads large files first and in parts, so the order of a written table shows only in its files' names and rows.
    Other tables are numbered as they come.
    """
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("_part"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        number = F.monotonically_increasing_id()
        placed = docs.select("*", F.shiftright(number, 33).alias("_part"), number.bitwiseAND(F.lit((1 << 33) - 1)).alias("_row"))
    parts = placed.groupBy("_part").agg((F.max("_row") + 1).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    return placed.join(F.broadcast(starts), "_part").withColumn("position", F.col("_start") + F.col("_row")).drop("_part", "_row", "_start")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where lambdas inside ``body`` use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
