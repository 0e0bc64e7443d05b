"""Profiles look at every field of every line, so their plans must stay lean."""

import pytest

from civiclean.plans import analysis
from tables import line_rows, write_lines_table


@pytest.fixture()
def root(spark, tmp_tables):
    for name in ("housing_lines", "shooting_lines"):
        write_lines_table(spark, tmp_tables, name, line_rows(["1,a,,(null)", "2,b"]))
    return tmp_tables


def plan(table) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


def test_top_values_test_fields_in_generated_code(spark, root):
    assert "lambda" not in plan(analysis.top_values_per_column(spark, root))
    got = {(r.position, r.value) for r in analysis.top_values_per_column(spark, root).where("dataset = 'housing'").collect()}
    assert got == {(1, "1"), (1, "2"), (2, "a"), (2, "b")}


def test_column_profile_reads_the_lines_once(spark, root):
    table = analysis.housing_column_profile(spark, root)
    assert plan(table).count("FileScan") == 1
    got = {r.position: tuple(r)[1:] for r in table.collect()}
    assert got[0] == (2, 0, 2, 1, 1) and got[2] == (2, 0, 2, 1, 1) and got[4] == got[41] == (0, 2, 0, None, None)


def test_missing_shares_test_fields_in_generated_code(spark, root):
    table = analysis.null_rate_column_selection(spark, root)
    assert "lambda" not in plan(table)
    got = {r.column_name: r.n_missing for r in table.where("dataset = 'housing'").collect()}
    assert got["Column1"] == got["Column2"] == 0 and all(got[f"Column{i}"] == 2 for i in range(3, 42))
