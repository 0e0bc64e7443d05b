"""Date readings of export text.

The exports write dates as ``MM/dd/yyyy`` but hold many damaged values. The
lenient reading follows a forgiving month/day/year parser: fields of up to
four digits, overflow rolling forward, trailing text ignored. The strict
reading accepts only real calendar dates written in full.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclean.functions.text import col_of

# Optional spaces or tabs, then month/day/year of 1-4 digits each, with no
# digit right after the year.
LENIENT_PATTERN = r"\A[ \t]*(\d{1,4})/(\d{1,4})/(\d{1,4})(?!\d)"

# The whole text: 1-2 digit month, 1-2 digit day, 4 digit year.
STRICT_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(\d{4})\z"

# A snapshot folder in a landing path.
SNAPSHOT_PATTERN = r"snapshot=(\d{4}-\d{2}-\d{2})"


def lenient_date(c: Column | str) -> Column:
    """January 1 of year y, plus m-1 months, plus d-1 days; NULL if unreadable or y = 0."""
    c = col_of(c)
    m = F.regexp_extract(c, LENIENT_PATTERN, 1).try_cast("int")
    d = F.regexp_extract(c, LENIENT_PATTERN, 2).try_cast("int")
    y = F.regexp_extract(c, LENIENT_PATTERN, 3).try_cast("int")
    months = y * 12 + m - 1
    first = F.make_date(F.floor(months / 12).cast("int"), (months % 12 + 1).cast("int"), F.lit(1))
    return F.when(y > 0, F.date_add(first, d - 1))


def strict_date(c: Column | str) -> Column:
    """The date written in full as M/d/yyyy when it exists on the calendar, else NULL."""
    c = col_of(c)
    m = F.regexp_extract(c, STRICT_PATTERN, 1).try_cast("int")
    d = F.regexp_extract(c, STRICT_PATTERN, 2).try_cast("int")
    y = F.regexp_extract(c, STRICT_PATTERN, 3).try_cast("int")
    plausible = (y >= 1) & m.between(1, 12) & (d >= 1)
    first = F.make_date(y, m, F.lit(1))
    return F.when(plausible & (d <= F.dayofmonth(F.last_day(first))), F.make_date(y, m, d))


def mdy_text(d: Column | str) -> Column:
    """Format a date as MM/dd/yyyy text."""
    return F.date_format(col_of(d), "MM/dd/yyyy")


def snapshot_date(path: Column | str) -> Column:
    """The yyyy-MM-dd date after ``snapshot=`` in a landing path, or NULL."""
    text = F.regexp_extract(col_of(path), SNAPSHOT_PATTERN, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(col_of(d), "month")
