"""Turning indexed lines into field arrays.

An indexed line is its row number, a comma, then the line. Jobs that only
test fields for presence, or read fields after the first, do not need the
real number: any non-empty digits give the same fields from position 1 on,
so those jobs split ``0,<line>`` and skip the numbering shuffle entirely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclean.functions.text import evaluated_once, fields_without_trailing_empty, plain_split, quoted_split

# Stands in for the row number when a job never reads position 0.
PLACEHOLDER_INDEX = "0"


def indexed_text(line_col: str = "line", index_col: str | None = "INDEX") -> Column:
    prefix = F.col(index_col).cast("string") if index_col else F.lit(PLACEHOLDER_INDEX)
    return F.concat(prefix, F.lit(","), F.col(line_col))


def split_fields(text: Column, quoted: bool) -> Column:
    return quoted_split(text) if quoted else plain_split(text)


def with_fields(df: DataFrame, quoted: bool, line_col: str = "line", index_col: str | None = "INDEX",
                keep_line: bool = True) -> DataFrame:
    """Add ``fields`` (kept trailing empties), ``n_fields`` and ``n_trimmed``."""
    out = with_text_fields(df, indexed_text(line_col, index_col), quoted)
    return out if keep_line else out.drop(line_col)


def with_text_fields(df: DataFrame, text: Column, quoted: bool) -> DataFrame:
    """``with_fields`` for a text that holds the row number already."""
    return (df.withColumn("_text", text)
            .select("*", evaluated_once(split_fields(F.col("_text"), quoted), "fields"))
            .withColumn("n_fields", F.size("fields"))
            .withColumn("n_trimmed", fields_without_trailing_empty(F.col("_text"), F.col("n_fields")).cast("int"))
            .drop("_text"))


def with_raw_fields(df: DataFrame, quoted: bool, line_col: str = "line") -> DataFrame:
    """Fields of the line itself, numbered from 0 with no row number before them."""
    return (df.select("*", evaluated_once(split_fields(F.col(line_col), quoted), "fields"))
            .withColumn("n_fields", F.size("fields")))
