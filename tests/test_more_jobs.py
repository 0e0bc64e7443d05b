import os
import re
from collections import Counter, defaultdict

import pytest

import brute
from civiclean.plans import analysis as A
from civiclean.plans import housing as H
from civiclean.plans import landing as L
from civiclean.plans import shooting as S
from tables import line_rows, read_pairs, write_lines_table
from test_views import housing_fields


def test_profiles_are_their_parts(spark, sf0001):
    root = sf0001
    got = Counter(tuple(r) for r in H.profile_housing(spark, root).collect())
    want = Counter()
    want.update(("nulls", r.column_name, str(r.n_missing)) for r in H.housing_null_counts(spark, root).collect())
    d = H.housing_date_range(spark, root).collect()[0]
    want.update([("dates", "FirstDate", d.FirstDate.strftime("%m/%d/%Y")), ("dates", "LastDate", d.LastDate.strftime("%m/%d/%Y"))])
    want.update(("missing_coords", "MissingCoordinatesRow", str(r.INDEX)) for r in H.housing_missing_coordinates(spark, root).collect())
    want.update(("statuses", r.value, None) for r in H.housing_status_values(spark, root).collect())
    assert got == want
    got = Counter(tuple(r) for r in S.profile_shooting(spark, root).collect())
    want = Counter()
    want.update(("nulls", r.column_name, str(r.n_missing)) for r in S.shooting_null_counts(spark, root).collect())
    d = S.shooting_date_range(spark, root).collect()[0]
    want.update([("dates", "FirstDate", d.FirstDate.strftime("%m/%d/%Y")), ("dates", "LastDate", d.LastDate.strftime("%m/%d/%Y"))])
    want.update(("missing_coords", "MissingCoordinatesRow", str(r.INDEX)) for r in S.shooting_missing_coordinates(spark, root).collect())
    assert got == want


def test_status_values_match_brute(spark, sf0001):
    want = {f[29].lower() for f in housing_fields(spark, sf0001) if len(f) >= 30}
    assert {r.value for r in H.housing_status_values(spark, sf0001).collect()} == want


def test_split_laws_and_histograms(spark, sf0001):
    root = sf0001
    for split, hist, n_rows in ((H.split_housing_fields, H.housing_width_histogram, H.prepare_housing),
                                (S.split_shooting_fields, S.shooting_width_histogram, S.index_shooting_lines)):
        lines = {r.INDEX: r.line for r in n_rows(spark, root).collect()}
        rows = split(spark, root).collect()
        assert len(rows) == len(lines)
        for r in rows:
            assert ",".join(r.fields) == f"{r.INDEX},{lines[r.INDEX]}"
            assert r.n_fields == len(r.fields) and r.n_fields_trimmed == len(brute.trimmed(r.fields))
        assert dict(hist(spark, root).collect()) == dict(Counter(r.n_fields for r in rows))
    rows = {r.INDEX: r.fields for r in S.split_shooting_fields(spark, root).collect()}
    assert all(f == brute.qsplit(",".join(f)) for f in rows.values())


def test_murder_flags_and_unparsable_dates(spark, sf0001):
    root = sf0001
    fields = [brute.qsplit(f"{i},{line}") for i, line in brute.shooting_indexed(read_pairs(spark, root, "shooting_lines"))]
    wide = Counter(f[10] for f in fields if len(f) >= 22)
    want = {t: ({"false": 0, "true": 1}.get(t.lower(), 2), n) for t, n in wide.items()}
    assert {r.flag_text: (r.code, r.n_lines) for r in S.shooting_murder_flag_codebook(spark, root).collect()} == want
    want = {int(f[0].split(",")[0]): f[2] for f in fields
            if len(brute.trimmed(f)) >= 3 and f[2] != "OCCUR_DATE" and brute.lenient(f[2]) is None}
    assert {r.INDEX: r.date_text for r in S.shooting_unparsable_dates(spark, root).collect()} == want


def test_null_counts_by_file_sum_to_totals(spark, sf0001):
    total = Counter()
    for r in L.null_counts_by_file(spark, sf0001).collect():
        total[r.column_name] += r.n_missing
    assert dict(total) == dict(H.housing_null_counts(spark, sf0001).collect())


def test_duplicate_groups_laws(spark, sf0001):
    groups = H.clean_housing_duplicate_groups(spark, sf0001).collect()
    cleaned = sorted(tuple(r) for r in H.clean_housing(spark, sf0001).collect())
    assert sorted(tuple(r)[:-1] for r in groups) == cleaned
    kept = [f for f in housing_fields(spark, sf0001) if len(f) >= 42]
    passing = [f for f in kept if not (brute.text_val(f[34]).lower() == "(null)" or brute.blank(brute.text_val(f[34]))
                                       or brute.text_val(f[35]).lower() == "(null)" or brute.blank(brute.text_val(f[35])))]
    assert sum(r.n_source_lines for r in groups) == len(passing)
    assert all(r.n_source_lines >= 1 for r in groups)


def test_postcode_and_coordinate_checks_match_brute(spark, sf0001):
    wide = [f for f in housing_fields(spark, sf0001) if len(f) >= 42]
    want = Counter(f[11] for f in wide if not brute.missing(f[11]) and not re.fullmatch(r"[0-9]{5}", brute.jtrim(f[11])))
    assert dict(A.housing_postcode_check(spark, sf0001).collect()) == dict(want)

    def num(t):
        t = brute.jtrim(t)
        return float(t) if re.fullmatch(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)", t) else None

    want = {}
    for f in wide:
        if brute.missing(f[34]) or brute.missing(f[35]):
            continue
        lat, lon = num(f[34]), num(f[35])
        if lat is None or lon is None:
            reason = "unparsable"
        elif lat == 0 and lon == 0:
            reason = "zero"
        elif not (40.4 <= lat <= 41.0 and -74.35 <= lon <= -73.6):
            reason = "out_of_box"
        else:
            continue
        want[int(f[0])] = (f[34], f[35], reason)
    got = {r.INDEX: (r.Latitude, r.Longitude, r.reason) for r in A.housing_coordinate_range_check(spark, sf0001).collect()}
    assert got == want


def test_point_consistency_rows(spark, tmp_tables):
    base = ["k", "01/01/2020"] + ["x"] * 16
    lines = [
        ",".join(base + ["40.5", "-73.9", "POINT (-73.9 40.5)"]),           # agrees
        ",".join(base + ["40.5", "-73.9", "point (-73.8 40.5)\r"]),         # lon differs, any case, CR removed
        ",".join(base + ["40.5", "-73.9", " POINT (-73.9 40.6) "]),         # lat differs, padded
        ",".join(base + ["40.5", "-73.9", "POINT (-73.9  40.6)"]),          # two spaces: not read
        ",".join(base + ["(null)", "-73.9", "POINT (-73.9 40.6)"]),         # lat unreadable
        ",".join(base + ["40.5", "-73.9", "POINT (-73.900001 40.500001)"]),  # within tolerance
    ]
    write_lines_table(spark, tmp_tables, "shooting_lines", line_rows(lines))
    got = {r.INDEX: (r.point_lon, r.point_lat) for r in A.shooting_point_consistency(spark, tmp_tables).collect()}
    assert got == {2: (-73.8, 40.5), 3: (-73.9, 40.6)}


def test_monthly_and_borough_summaries(spark, sf0001):
    def month(text):
        d = brute.lenient(text)
        return d.replace(day=1) if d else None

    rows = H.clean_housing(spark, sf0001).collect()
    agg = defaultdict(lambda: [0, 0, 0, []])
    for r in rows:
        a = agg[(r.Borough, month(r.InspectionDate))]
        a[0] += 1
        a[1] += r.ViolationStatus == 1
        a[2] += r.Class == 3
        if r.CurrentStatus >= 0:
            a[3].append(r.CurrentStatus)
    got = {(r.Borough, r.month): r for r in A.monthly_violation_summary(spark, sf0001).collect()}
    assert set(got) == set(agg)
    for k, (n, o, c, sev) in agg.items():
        g = got[k]
        assert (g.n_rows, g.n_open, g.n_class_c) == (n, o, c)
        assert g.mean_severity == (pytest.approx(sum(sev) / len(sev)) if sev else None)
    shares = defaultdict(float)
    for r in A.severity_by_borough(spark, sf0001).collect():
        shares[r.Borough] += r.share
    assert all(abs(s - 1) < 1e-9 for s in shares.values())
    srows = S.clean_shooting(spark, sf0001).collect()
    want = Counter()
    for r in srows:
        want[(r.BORO, month(r.OCCUR_DATE))] += 1
    got = {(r.BORO, r.month): r.n_rows for r in A.monthly_shooting_summary(spark, sf0001).collect()}
    assert got == dict(want)
    w = A.common_date_window(spark, sf0001).collect()[0]
    comp = Counter()
    for r in rows:
        d = brute.lenient(r.InspectionDate)
        if d and w.window_start <= d <= w.window_end:
            comp[(brute.jtrim(r.Borough).lower(), d.replace(day=1), "h")] += 1
    for r in srows:
        d = brute.lenient(r.OCCUR_DATE)
        if d and w.window_start <= d <= w.window_end:
            comp[(brute.jtrim(r.BORO).lower(), d.replace(day=1), "s")] += 1
    keys = {(b, m) for b, m, _ in comp}
    want = {(b, m): (comp[(b, m, "h")], comp[(b, m, "s")]) for b, m in keys}
    got = {(r.borough, r.month): (r.n_violations, r.n_shootings) for r in A.borough_month_comparison(spark, sf0001).collect()}
    assert got == want
    streets = defaultdict(set)
    for r in rows:
        streets[r.Borough].add(r.StreetName)
    got = {r.Borough: r.approx_streets for r in A.approx_distinct_streets(spark, sf0001).collect()}
    assert set(got) == set(streets)
    assert all(abs(got[b] - len(s)) <= 0.05 * len(s) for b, s in streets.items())


def test_null_rate_selection_and_shooting_window(spark, sf0001):
    rows = {(r.dataset, r.column_name): r for r in A.null_rate_column_selection(spark, sf0001).collect()}
    for dataset, nulls, n_lines, width in (
            ("housing", dict(H.housing_null_counts(spark, sf0001).collect()), H.prepare_housing(spark, sf0001).count(), 41),
            ("shooting", dict(S.shooting_null_counts(spark, sf0001).collect()), S.index_shooting_lines(spark, sf0001).count(), 21)):
        for pos in range(1, width + 1):
            r = rows.pop((dataset, f"Column{pos}"))
            n = nulls.get(f"Column{pos}", 0)
            assert (r.n_missing, r.n_lines) == (n, n_lines)
            assert r.share == pytest.approx(n / n_lines) and r.to_drop == (n / n_lines >= 0.4)
    assert rows == {}
    w = A.common_date_window(spark, sf0001).collect()[0]
    want = sorted(tuple(r) for r in S.clean_shooting(spark, sf0001).collect()
                  if brute.lenient(r.OCCUR_DATE) and w.window_start <= brute.lenient(r.OCCUR_DATE) <= w.window_end)
    assert sorted(tuple(r) for r in A.window_cleaned_shooting(spark, sf0001).collect()) == want


def test_record_readers_return_the_good_records(spark, sf0001):
    for read, pair in ((L.read_housing_records, L.housing_records), (L.read_shooting_records, L.shooting_records)):
        assert sorted(tuple(r) for r in read(spark, sf0001).collect()) == sorted(
            tuple(r) for r in pair(spark, sf0001)[0].collect())


def test_quarantine_views(spark, sf0001):
    for view, pair in ((L.housing_records_quarantine, L.housing_records), (L.shooting_records_quarantine, L.shooting_records)):
        assert sorted(tuple(r) for r in view(spark, sf0001).collect()) == sorted(
            tuple(r) for r in pair(spark, sf0001)[1].collect())
    q = L.line_quarantine(spark, sf0001).collect()
    want = [("housing",) + tuple(r) for r in L.quarantine(L.housing_line_validation(spark, sf0001)).collect()]
    want += [("shooting",) + tuple(r) for r in L.quarantine(L.shooting_line_validation(spark, sf0001)).collect()]
    assert sorted(tuple(r) for r in q) == sorted(want)


def test_record_null_counts_match_the_records(spark, sf0001):
    from civiclean.plans.presets import HOUSING

    good = L.read_housing_records(spark, sf0001).collect()
    want = {}
    for name in HOUSING.header_fields:
        n = sum(1 for r in good if brute.missing(r[name]))
        if n:
            want[name] = n
    assert dict(L.housing_record_null_counts(spark, sf0001).collect()) == want
