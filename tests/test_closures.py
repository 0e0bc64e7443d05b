"""Closure curve, backlog and repeated violations against plain loops."""

from collections import Counter, defaultdict

import pytest

import brute
from civiclean.plans import closures
from test_views import ROOTS, root_of, vid, violation_rows


@pytest.fixture(scope="module", params=ROOTS)
def case(request, spark, data_root):
    """The folder of tables, and the latest line of every violation as a dict."""
    root = root_of(data_root, request.param)
    latest = {}
    for line_id, _, f, violation, day in violation_rows(spark, root, skip_withdrawn=True):
        if violation not in latest or (day, line_id) > latest[violation][0]:
            latest[violation] = (day, line_id), f
    rows = []
    for violation, ((day, _), f) in latest.items():
        status = brute.status_flag(f[31])
        rows.append({"id": violation, "snapshot": day, "status": status, "inspected": brute.lenient(f[16]), "building": vid(f[1]),
                     "class": {"a": 1, "b": 2, "c": 3}.get(brute.jtrim(f[15]).lower(), 0), "borough": brute.jtrim(f[4]),
                     "order": brute.jtrim(f[23]), "closed": brute.lenient(f[29]) if status == 0 else None})
    return root, rows


def test_closure_curve(spark, case):
    root, rows = case
    spans = defaultdict(list)
    for r in rows:
        end = r["snapshot"] if r["status"] == 1 else r["closed"]
        if r["inspected"] and end and end >= r["inspected"]:
            spans[r["class"]].append(((end - r["inspected"]).days, r["status"] == 0))
    want = {}
    for code, found in spans.items():
        share = 1.0
        for days in sorted({d for d, closed in found if closed}):
            at_risk, closed = sum(d >= days for d, _ in found), sum(d == days and c for d, c in found)
            share *= 1 - closed / at_risk
            want[code, days] = at_risk, closed, pytest.approx(share)
    got = {(r["class"], r.days): (r.n_at_risk, r.n_closed, r.open_share) for r in closures.violation_closure_curve(spark, root).collect()}
    assert got == want and got


def test_backlog(spark, case):
    root, rows = case
    opened, closed = Counter(), Counter()
    for r in rows:
        if r["inspected"] and (r["status"] == 1 or r["closed"] and r["closed"] >= r["inspected"]):
            opened[r["borough"], r["class"], r["inspected"]] += 1
            if r["closed"]:
                closed[r["borough"], r["class"], r["closed"]] += 1
    want, level = {}, Counter()
    for key in sorted(opened.keys() | closed.keys()):
        level[key[:2]] += opened[key] - closed[key]
        want[key] = opened[key], closed[key], level[key[:2]]
    got = {(r.borough, r["class"], r.day): (r.n_opened, r.n_closed, r.n_open) for r in closures.open_violation_backlog(spark, root).collect()}
    assert got == want and got


def repeats_of(rows):
    groups = defaultdict(list)
    for r in rows:
        if r["building"] is not None and r["inspected"] and r["order"] not in ("", "(null)"):
            groups[r["building"], r["order"]].append(r)
    want = {}
    for key, found in groups.items():
        for r in found:
            earlier = [o for o in found if o["inspected"] < r["inspected"] and o["closed"] and o["inspected"] <= o["closed"] <= r["inspected"]]
            if earlier:
                last = max(earlier, key=lambda o: (o["closed"], o["id"]))
                want[r["id"]] = (*key, len(earlier), last["id"], (r["inspected"] - last["closed"]).days)
    return want


def test_repeats(spark, case):
    root, rows = case
    got = {r.violation_id: tuple(r)[1:] for r in closures.repeat_violations(spark, root).collect()}
    assert got == repeats_of(rows)


def test_repeats_on_the_days_that_matter(spark):
    import datetime as dt
    day = lambda n: dt.date(2021, 1, n)
    # id, inspected, closed
    spans = [(1, 3, 3), (2, 3, 5), (3, 5, None), (4, 5, 5), (5, 4, 3), (6, 6, 9), (7, 9, None), (8, 3, None)]
    rows = [{"id": i, "building": 7, "order": "501", "inspected": day(a), "closed": day(b) if b else None} for i, a, b in spans]
    table = spark.createDataFrame([(r["id"], r["building"], r["order"], r["inspected"], r["closed"]) for r in rows],
                                  "violation_id long, building_id long, order_number string, inspection_date date, closed_on date")
    got = {r.violation_id: tuple(r)[1:] for r in closures.repeats(table).collect()}
    assert got == repeats_of(rows) and len(got) > 3
