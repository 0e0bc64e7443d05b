"""Profiles of split export lines.

Each profile is one scan with map-side partial aggregation: per-position
work is expressed as an ``explode`` feeding a grouped count, so only one
row per group and map task crosses the shuffle, however hot a value is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclean.functions.dates import lenient_date
from civiclean.functions.text import field, is_missing, normal_text


def column_name(pos: Column) -> Column:
    return F.concat(F.lit("Column"), pos.cast("string"))


def padded(fields: Column, width: int) -> Column:
    """``fields`` with nulls up to ``width``, so that short rows have all positions."""
    size = F.size(fields)
    return F.when(size < width, F.concat(fields, F.array_repeat(F.lit(None).cast("string"), F.lit(width) - size))).otherwise(fields)


def null_counts(df: DataFrame, width: int, fields_col: str = "fields", by: tuple[str, ...] = (),
                include_zero: bool = False) -> DataFrame:
    """Missing values per position; short rows count as missing up to ``width``.

    Positions past ``width`` count when present and missing. Positions with
    no missing value are omitted unless ``include_zero``, which lists every
    position below ``width`` (and any seen beyond it). ``by`` adds grouping
    columns.
    """
    cells = df.select(*by, F.posexplode(padded(F.col(fields_col), width)).alias("pos", "value"))
    if include_zero:
        counts = cells.groupBy(*by, "pos").agg(F.count_if(is_missing("value")).alias("n_missing"))
    else:
        counts = cells.where(is_missing("value")).groupBy(*by, "pos").agg(F.count(F.lit(1)).alias("n_missing"))
    return counts.select(*by, column_name(F.col("pos")).alias("column_name"), "n_missing")


def date_range(df: DataFrame, date_text: Column) -> DataFrame:
    """Earliest and latest lenient date; both NULL when no value reads."""
    d = lenient_date(date_text)
    return df.agg(F.min(d).alias("FirstDate"), F.max(d).alias("LastDate"))


def lacks_coordinates(lat_pos: int, lon_pos: int, max_fields: int, tokens: tuple[str, ...]) -> Column:
    """Whether a split line ends too soon or lacks a coordinate.

    ``max_fields`` is compared with the field count after trailing empty
    fields are dropped.
    """
    lat = field(F.col("fields"), lat_pos)
    lon = field(F.col("fields"), lon_pos)
    return (F.col("n_trimmed") <= max_fields) | is_missing(lat, tokens) | is_missing(lon, tokens)


def missing_coordinates(df: DataFrame, lat_pos: int, lon_pos: int, max_fields: int,
                        tokens: tuple[str, ...], keep: tuple[str, ...] = ("INDEX",)) -> DataFrame:
    """Row numbers of the lines for which ``lacks_coordinates`` holds."""
    return df.where(lacks_coordinates(lat_pos, lon_pos, max_fields, tokens)).select(*keep)


def distinct_values(df: DataFrame, pos: int, min_fields: int) -> DataFrame:
    """Distinct lowercased, untrimmed values at ``pos`` of rows wide enough."""
    return (df.where(F.col("n_fields") >= min_fields)
            .select(F.lower(field(F.col("fields"), pos)).alias("value")).distinct())


def cells(df: DataFrame, positions: range, fields_col: str = "fields") -> DataFrame:
    """One row per line and position: ``pos`` and the present value or NULL."""
    every = df.select(F.posexplode(padded(F.col(fields_col), positions.stop)).alias("pos", "value"))
    return every.where(F.col("pos").between(positions.start, positions.stop - 1)).select(
        "pos", F.when(~is_missing("value"), F.col("value")).alias("value"))


def value_counts(df: DataFrame, positions: range, fields_col: str = "fields") -> DataFrame:
    """Lines per position and present value (NULL value: missing or absent)."""
    return cells(df, positions, fields_col).groupBy("pos", "value").agg(F.count(F.lit(1)).alias("n"))


def column_profile(df: DataFrame, width: int, fields_col: str = "fields") -> DataFrame:
    """Present and missing counts, distinct values and lengths per position, also of a table without lines."""
    counts = value_counts(df, range(width), fields_col)
    length = F.length("value")
    found = (counts.groupBy("pos").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("n_present"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_missing"),
        F.count("value").alias("n_distinct"),
        F.min(length).cast("int").alias("min_len"),
        F.max(length).cast("int").alias("max_len"))
        .select(F.col("pos").cast("int").alias("position"), "n_present", "n_missing", "n_distinct",
                "min_len", "max_len"))
    positions = df.sparkSession.range(width).select(F.col("id").cast("int").alias("position"))
    return positions.join(found, "position", "left").fillna(0, ["n_present", "n_missing", "n_distinct"])


def top_values(counts: DataFrame, group_cols: list[str], k: int = 5, salts: int | None = None) -> DataFrame:
    """The ``k`` most frequent values per group, ties to the smaller value.

    ``counts`` has the group columns, ``value`` and ``n``. A group may hold
    millions of distinct values, so ranking runs in two rounds: first within
    hash slices of each group, then over the at most ``k`` survivors of
    every slice. No task ever sorts a whole large group.
    """
    spark = counts.sparkSession
    salts = salts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("n").desc(), F.col("value").asc()]
    sliced = counts.withColumn("_slice", F.pmod(F.xxhash64("value"), F.lit(salts)))
    first = (sliced.withColumn("_r", F.row_number().over(Window.partitionBy(*group_cols, "_slice").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_r", "_slice"))
    ranked = first.withColumn("value_rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
    return ranked.where(F.col("value_rank") <= k)


def case_variants(df: DataFrame, positions: range, fields_col: str = "fields") -> DataFrame:
    """Normal forms (trimmed, lowercased) spelled more than one way."""
    counts = value_counts(df, positions, fields_col).where(F.col("value").isNotNull())
    return (counts.groupBy("pos", normal_text(F.col("value")).alias("normal"))
            .agg(F.count(F.lit(1)).alias("n_spellings"),
                 F.array_sort(F.collect_list("value")).alias("spellings"),
                 F.sum("n").alias("n_lines"))
            .where(F.col("n_spellings") > 1)
            .select(F.col("pos").cast("int").alias("position"), "normal", "spellings", "n_lines"))


def codebook(df: DataFrame, text: Column, encoder: Callable[[Column], Column], text_name: str) -> DataFrame:
    """Line count per distinct raw text, with the code the encoder gives it.

    Encoding after the grouped count evaluates the code once per distinct
    text instead of once per line.
    """
    return (df.select(text.alias(text_name))
            .groupBy(text_name).agg(F.count(F.lit(1)).alias("n_lines"))
            .select(text_name, encoder(F.col(text_name)).alias("code"), "n_lines"))
