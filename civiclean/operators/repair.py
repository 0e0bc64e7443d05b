"""Quote repair of raw housing lines.

Housing exports quote the one free-text column, which holds commas. The
repair keeps lines with no quote as they are, removes the quotes and the
commas inside them from lines with exactly one quoted section, and drops
every other line (those are returned by :func:`repair_rejects`). Kept lines
are lowercased. Everything is a narrow projection and filter: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclean.functions.text import before_first, col_of, count_char, evaluated_once, without_trailing

HOUSING_HEADER_TOKEN = "ViolationID"
SHOOTING_HEADER_TOKEN = "INCIDENT_KEY"


def is_housing_header(line: Column | str) -> Column:
    """Text before the first quote, cut at its first comma, is the header token."""
    return col_of(line).startswith(HOUSING_HEADER_TOKEN) & (before_first(before_first(line, '"'), ",") == F.lit(HOUSING_HEADER_TOKEN))


def is_shooting_header(line: Column | str) -> Column:
    """Text before the first comma is the header token."""
    return col_of(line).startswith(SHOOTING_HEADER_TOKEN) & (before_first(line, ",") == F.lit(SHOOTING_HEADER_TOKEN))


def without_trailing_quotes(line: Column | str) -> Column:
    return without_trailing(line, '"')


def quote_parts(line: Column | str) -> Column:
    """Pieces the line splits into at double quotes, after trailing quotes go.

    Splitting at every quote gives one piece more than there are quotes, so
    the count is the quotes before the trailing ones, plus one:
    character counts only, with no array and no regular expression.
    """
    line = col_of(line)
    return (count_char(without_trailing_quotes(line), '"') + 1).cast("int")


def repaired_text(line: Column | str, parts: Column) -> Column:
    """The repaired line for a 1- or 3-part line (NULL for any other count)."""
    line = col_of(line)
    core = without_trailing_quotes(line)
    head = F.substring_index(core, '"', 1)
    middle = F.substring_index(F.substring_index(core, '"', 2), '"', -1)
    tail = F.substring_index(core, '"', -1)
    joined = F.concat(head, F.replace(middle, F.lit(","), F.lit("")), tail)
    return F.lower(F.when(parts == 1, line).when(parts == 3, joined))


def with_quote_parts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Non-header lines tagged with ``parts``."""
    return (lines.where(~is_housing_header(line_col))
            .select("*", evaluated_once(quote_parts(line_col), "parts")))


def repair_quotes(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Repaired non-header lines; other columns pass through unchanged."""
    tagged = with_quote_parts(lines, line_col)
    return (tagged.where(F.col("parts").isin(1, 3))
            .withColumn(line_col, repaired_text(F.col(line_col), F.col("parts")))
            .drop("parts"))


def quote_histogram(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Number of non-header lines per quote part count."""
    return (with_quote_parts(lines, line_col)
            .groupBy("parts").agg(F.count(F.lit(1)).alias("n_lines")))


def quoted_lines(lines: DataFrame, line_col: str = "line", parts: int = 3) -> DataFrame:
    """Non-header lines with exactly ``parts`` pieces, unchanged."""
    return with_quote_parts(lines, line_col).where(F.col("parts") == parts).drop("parts")


def repair_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Non-header lines the repair drops, with their part count."""
    return with_quote_parts(lines, line_col).where(~F.col("parts").isin(1, 3))
