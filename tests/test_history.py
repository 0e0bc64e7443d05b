"""Violation tables that grow export by export."""

from collections import defaultdict

import pytest

import brute
from civiclean.plans import history
from civiclean.plans.presets import HOUSING_HEADER
from civiclean.sinks.versions import complete_versions
from civiclean.sources.landing import LINE_SCHEMA, MANIFEST_SCHEMA
from tables import T0, line_rows
from test_views import ROOTS, root_of, violation_rows


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("name", ROOTS)
def test_history_matches_a_plain_loop(spark, data_root, name):
    root = root_of(data_root, name)
    states = defaultdict(dict)
    for line_id, _, f, violation, day in violation_rows(spark, root, skip_withdrawn=True):
        state = line_id, brute.SEVERITY.get(brute.jtrim(f[28]).lower(), -1), brute.status_flag(f[31])
        states[violation][day] = max(states[violation].get(day, state), state)
    want = []
    for violation, by_day in states.items():
        periods = []
        for day in sorted(by_day):
            state = by_day[day][1:]
            if periods and periods[-1][1] == state:
                periods[-1][2] += 1
            else:
                periods.append([day, state, 1])
        ends = [p[0] for p in periods[1:]] + [None]
        want += [(violation, day, end, *state, n) for (day, state, n), end in zip(periods, ends)]
    got = history.violation_history(spark, root)
    assert rows(got) == sorted(want, key=str)


def exported(day: str, name: str, start_id: int, states: dict[int, tuple[str, str]]):
    """A made-up export file with a line for each violation: its status label and whether it is open."""
    lines = [HOUSING_HEADER]
    for violation, (label, flag) in states.items():
        f = ["x"] * 41
        f[0], f[1], f[16], f[28], f[31] = str(violation), "7", "01/05/2020", label, flag
        lines.append(",".join(f))
    return line_rows(lines, f"landing/housing/snapshot={day}/{name}.csv", start_id)


SENT, CLOSED = ("NOV SENT OUT", "Open"), ("VIOLATION CLOSED", "Close")
FILES = [exported("2024-01-05", "a", 0, {1: SENT, 2: SENT}), exported("2024-02-05", "b", 10, {1: CLOSED}),
         exported("2024-03-05", "c", 20, {1: SENT, 2: CLOSED, 3: SENT}), exported("2024-03-05", "d", 30, {2: SENT})]


def manifest(spark, withdrawn=()):
    return spark.createDataFrame([(f[0][1], "housing", None, T0, "withdrawn" if i in withdrawn else "delivered", None) for i, f in enumerate(FILES)],
                                 MANIFEST_SCHEMA)


def tables(spark, folder):
    version = complete_versions(spark, folder)[-1]
    return {name: rows(spark.read.parquet(f"{folder}/version={version}/{name}")) for name in ("periods", "current")}


def update(spark, folder, files, withdrawn=()):
    lines = spark.createDataFrame([row for i in files for row in FILES[i]], LINE_SCHEMA)
    return history.update_violation_tables(spark, lines, manifest(spark, withdrawn), folder)


def test_order_of_arrival_reruns_and_withdrawals(spark, tmp_path):
    at_once, one_by_one = str(tmp_path / "a"), str(tmp_path / "b")
    assert complete_versions(spark, at_once) == []
    update(spark, at_once, [0, 1, 2, 3])
    # The second export arrives last and splits the first violation's period.
    for i in (2, 0):
        update(spark, one_by_one, [i])
    assert [r[5] for r in tables(spark, one_by_one)["periods"] if r[0] == 1] == [2]
    update(spark, one_by_one, [0, 2, 3])
    last = update(spark, one_by_one, [1])
    assert [r[5] for r in tables(spark, one_by_one)["periods"] if r[0] == 1] == [1, 1, 1]
    assert tables(spark, one_by_one) == tables(spark, at_once)
    assert update(spark, one_by_one, [0, 1, 2, 3]) == last == update(spark, one_by_one, [2])

    # Withdrawing files takes back what only they said, and restoring them brings it back.
    before = tables(spark, at_once)
    update(spark, at_once, [0], withdrawn=[1, 3])
    fresh = str(tmp_path / "c")
    update(spark, fresh, [0, 2])
    assert tables(spark, at_once) == tables(spark, fresh) != before
    update(spark, at_once, [0])
    assert tables(spark, at_once) == before
