"""The JVM compiles no method longer than 8,000 bytes, so longer generated code stays several times as slow."""

import contextlib
import io
import re

import pytest

from civiclean.plans import analysis, shooting
from tables import line_rows, write_lines_table

LONGEST_COMPILED = 8000


@pytest.fixture()
def root(spark, tmp_tables):
    for name in ("housing_lines", "shooting_lines"):
        write_lines_table(spark, tmp_tables, name, line_rows(["1,a,,(null)", "2,b"]))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans have no code before they run
    yield tmp_tables
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def longest_method(table) -> int:
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        table.explain("codegen")
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", shown.getvalue())))


def test_daily_violations_run_compiled(spark, root):
    assert longest_method(analysis.daily_violation_anomalies(spark, root)) < LONGEST_COMPILED


def test_shooting_rows_are_cleaned_compiled(spark, root):
    assert longest_method(shooting.clean_shooting(spark, root)) < LONGEST_COMPILED
