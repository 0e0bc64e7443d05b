import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import pytest

import brute
from civiclean.plans import analysis as A
from civiclean.plans import housing as H
from civiclean.plans import shooting as S
from tables import read_pairs

ROOTS = ["sf0.001", "odd"]


def root_of(data_root, name):
    path = os.path.join(data_root, name)
    if not os.path.exists(os.path.join(path, "housing_lines.parquet")):
        pytest.skip(f"no tables in {path}")
    return path


def housing_rows(spark, root):
    """(line_id, file_name, repaired line) of kept housing lines."""
    df = spark.read.parquet(os.path.join(root, "housing_lines.parquet")).select("line_id", "file_name", "line")
    out = []
    for r in df.collect():
        if brute.housing_header(r.line):
            continue
        rep = brute.repair(r.line)
        if rep is not None:
            out.append((r.line_id, r.file_name, rep))
    return sorted(out)


def housing_fields(spark, root):
    return [[str(i + 1)] + brute.psplit(line) for i, (_, _, line) in enumerate(housing_rows(spark, root))]


def shooting_data_lines(spark, root):
    return [line for _, line in sorted(read_pairs(spark, root, "shooting_lines")) if not brute.shooting_header(line)]


def snapshot(path):
    m = re.search(r"snapshot=(\d{4}-\d{2}-\d{2})", path)
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None


def withdrawn(spark, root):
    df = spark.read.parquet(os.path.join(root, "export_files.parquet"))
    return {r.file_name for r in df.collect() if r.status == "withdrawn"}


def vid(text, max_digits=None):
    t = brute.jtrim(text)
    if t and t.isascii() and t.isdigit() and (max_digits is None or len(t) <= max_digits):
        return int(t) if len(t) <= 18 else None
    return None


def violation_rows(spark, root, skip_withdrawn):
    gone = withdrawn(spark, root) if skip_withdrawn else set()
    out = []
    for lid, fname, line in housing_rows(spark, root):
        f = brute.psplit(line)
        if len(f) < 41 or fname in gone:
            continue
        v = vid(f[0], 18)
        if v is not None:
            out.append((lid, fname, f, v, snapshot(fname)))
    return out


@pytest.mark.parametrize("name", ROOTS)
def test_codebooks_match_brute(spark, data_root, name):
    root = root_of(data_root, name)
    wide = [f for f in housing_fields(spark, root) if len(f) >= 42]
    want = {t: ({"a": 1, "b": 2, "c": 3}.get(brute.jtrim(t).lower(), 0), n) for t, n in Counter(f[16] for f in wide).items()}
    got = {r.class_text: (r.code, r.n_lines) for r in A.housing_class_codebook(spark, root).collect()}
    assert got == want
    want = {}
    for col, pos in (("ViolationStatus", 32), ("RentImpairing", 33)):
        for t, n in Counter(f[pos] for f in wide).items():
            want[(col, t)] = (brute.status_flag(t), n)
    got = {(r.column_name, r.flag_text): (r.code, r.n_lines) for r in A.housing_flag_codebook(spark, root).collect()}
    assert got == want
    want = {t: (brute.SEVERITY.get(brute.jtrim(t).lower(), -1), n) for t, n in Counter(f[29] for f in wide).items()}
    got = {r.status_text: (r.severity, r.n_lines) for r in H.housing_status_severity(spark, root).collect()}
    assert got == want


def strict(text):
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
    if not m:
        return None
    mo, d, y = (int(g) for g in m.groups())
    try:
        return dt.date(y, mo, d) if y >= 1 else None
    except ValueError:
        return None


@pytest.mark.parametrize("name", ROOTS)
def test_date_parse_audit_matches_brute(spark, data_root, name):
    root = root_of(data_root, name)
    texts = Counter(brute.trimmed(f)[17] for f in housing_fields(spark, root) if len(brute.trimmed(f)) >= 18)
    want = {t: (brute.lenient(t), strict(t), n) for t, n in texts.items()}
    got = {r.date_text: (r.lenient, r.strict, r.n_lines) for r in A.housing_date_parse_audit(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("name", ROOTS)
def test_column_profile_and_top_values(spark, data_root, name):
    root = root_of(data_root, name)
    fields = housing_fields(spark, root)
    got = {r.position: r for r in A.housing_column_profile(spark, root).collect()}
    nulls = dict(H.housing_null_counts(spark, root).collect())
    tops = defaultdict(dict)
    for r in A.top_values_per_column(spark, root).collect():
        tops[(r.dataset, r.position)][r.value_rank] = (r.value, r.n_lines)
    for pos in range(42):
        present = [f[pos] for f in fields if pos < len(f) and not brute.missing(f[pos])]
        r = got[pos]
        assert (r.n_present, r.n_missing) == (len(present), len(fields) - len(present))
        assert r.n_missing == nulls.get(f"Column{pos}", 0)
        assert r.n_distinct == len(set(present))
        assert (r.min_len, r.max_len) == ((min(map(len, present)), max(map(len, present))) if present else (None, None))
        if pos >= 1:
            ranked = sorted(Counter(present).items(), key=lambda kv: (-kv[1], kv[0].encode()))[:5]
            assert tops[("housing", pos)] == {i + 1: kv for i, kv in enumerate(ranked)}


@pytest.mark.parametrize("name", ROOTS)
def test_shooting_case_variants_match_brute(spark, data_root, name):
    root = root_of(data_root, name)
    groups = defaultdict(Counter)
    for line in shooting_data_lines(spark, root):
        f = brute.qsplit("0," + line)
        for pos in range(1, 22):
            if pos < len(f) and not brute.missing(f[pos]):
                groups[(pos, brute.jtrim(f[pos]).lower())][f[pos]] += 1
    want = {k: (sorted(c, key=lambda s: s.encode()), sum(c.values())) for k, c in groups.items() if len(c) > 1}
    got = {(r.position, r.normal): (r.spellings, r.n_lines) for r in A.shooting_case_variants(spark, root).collect()}
    assert got == want


def incident_rows(spark, root):
    texts = {line[:-1] if line.endswith("\r") else line for line in shooting_data_lines(spark, root)}
    out = []
    for t in texts:
        f = brute.qsplit(t)
        if len(f) >= 21 and brute.jtrim(f[0]) != "":
            out.append((brute.jtrim(f[0]), f))
    return out


def components(nodes, keys_of):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for n in nodes:
        for k in keys_of[n]:
            if k in owner:
                a, b = find(n), find(owner[k])
                parent[max(a, b)] = min(a, b)
            else:
                owner[k] = n
    comp = {n: find(n) for n in nodes}
    sizes = Counter(comp.values())
    return {n: (comp[n], sizes[comp[n]]) for n in nodes}


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(a)))


def dec(text):
    t = brute.jtrim(text)
    return float(t) if re.fullmatch(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)", t) else None


def mode_pair(pairs):
    c = Counter(pairs)
    return sorted(c.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[0][0]


def test_regression_and_anomalies_match_brute(spark, sf0001):
    root = sf0001
    months = defaultdict(list)
    for r in A.borough_month_comparison(spark, root).collect():
        months[r.borough].append((r.n_violations, r.n_shootings))
    got = {r.borough: r for r in A.shooting_violation_regression(spark, root).collect()}
    assert set(got) == {b for b, m in months.items() if len(m) >= 3}
    for b, r in got.items():
        xs, ys = zip(*months[b])
        n = len(xs)
        mx, my = sum(xs) / n, sum(ys) / n
        sxx = sum((x - mx) ** 2 for x in xs)
        sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
        syy = sum((y - my) ** 2 for y in ys)
        assert r.n_months == n
        if len(set(xs)) == 1:
            assert r.slope is None and r.r2 is None
        else:
            assert r.slope == pytest.approx(sxy / sxx) and r.intercept == pytest.approx(my - sxy / sxx * mx)
            assert r.r2 == (None if len(set(ys)) == 1 else pytest.approx(sxy * sxy / (sxx * syy)))
    daily = defaultdict(Counter)
    for r in H.clean_housing(spark, root).collect():
        d = brute.lenient(r.InspectionDate)
        if d:
            daily[r.Borough][d] += 1
    want = {}
    for b, c in daily.items():
        first, last = min(c), max(c)
        n_days = (last - first).days + 1
        m = sum(c.values()) / n_days
        s = math.sqrt(sum(v * v for v in c.values()) / n_days - m * m)
        for d, v in c.items():
            if s > 0 and (v - m) / s > 3:
                want[(b, d)] = (v, (v - m) / s)
    got = {(r.Borough, r.day): (r.n_rows, r.z) for r in A.daily_violation_anomalies(spark, root).collect()}
    assert set(got) == set(want)
    for k, (n, z) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(z)


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("name", ROOTS)
def test_fuzzy_match_and_heavy_hitters(spark, data_root, name):
    root = root_of(data_root, name)
    wide = [f for f in housing_fields(spark, root) if len(f) >= 42]
    texts = {brute.jtrim(f[29]).lower() for f in wide}
    labels = sorted(brute.SEVERITY, key=lambda s: s.encode())
    want = {}
    for t in texts:
        if t and t not in brute.SEVERITY:
            d, lab = min((levenshtein(t, lab), lab.encode()) for lab in labels)
            lab = lab.decode()
            want[t] = (lab, d, brute.SEVERITY[lab] if d <= 3 else -1)
    got = {r.status_text: (r.matched_label, r.distance, r.severity) for r in A.status_label_fuzzy_match(spark, root).collect()}
    assert got == want
    counts = Counter(brute.jtrim(f[29]).lower() for f in wide)
    n = len(wide)
    got = {r.status: r.est_count for r in A.approx_status_heavy_hitters(spark, root).collect()}
    for s, c in counts.items():
        if c >= 0.01 * n:
            assert s in got
        if c < 0.005 * n:
            assert s not in got
    for s, est in got.items():
        assert abs(est - counts[s]) <= 0.001 * n


@pytest.mark.parametrize("name", ROOTS)
def test_coordinate_backfill_matches_brute(spark, data_root, name):
    root = root_of(data_root, name)
    rows = []
    for f in housing_fields(spark, root):
        if len(f) < 42:
            continue
        b = brute.jtrim(f[2])
        if not (b.isascii() and b.isdigit()):
            continue
        lat, lon = dec(f[34]), dec(f[35])
        rows.append((int(f[0]), int(b), f[34], f[35], lat is not None and lon is not None and lat != 0 and lon != 0))
    pairs = defaultdict(Counter)
    for _, b, lt, ln, ok in rows:
        if ok:
            pairs[b][(lt, ln)] += 1
    ref = {b: sorted(c.items(), key=lambda kv: (-kv[1], dec(kv[0][0]), dec(kv[0][1])))[0][0] for b, c in pairs.items()}
    want = {i: (b,) + ref[b] for i, b, _, _, ok in rows if not ok and b in ref}
    got = {r.INDEX: (r.building_id, r.Latitude, r.Longitude) for r in A.coordinate_backfill(spark, root).collect()}
    assert got == want


def test_quantiles_sample_and_window(spark, sf001):
    root = sf001
    dates = sorted(d for d in (brute.lenient(brute.trimmed(f)[17]) for f in housing_fields(spark, root)
                               if len(brute.trimmed(f)) >= 18) if d)
    n = len(dates)
    for r in A.approx_inspection_date_quantiles(spark, root).collect():
        before = sum(d < r.quantile_date for d in dates)
        at_or_before = sum(d <= r.quantile_date for d in dates)
        assert before <= (r.q + 0.01) * n and at_or_before >= (r.q - 0.01) * n
    a = sorted(r.line_id for r in A.sample_housing_for_review(spark, root).collect())
    b = sorted(r.line_id for r in A.sample_housing_for_review(spark.newSession(), root).collect())
    assert a == b
    m = len(housing_rows(spark, root))
    assert abs(len(a) - 0.01 * m) <= 4 * math.sqrt(m * 0.01 * 0.99)
    w = A.common_date_window(spark, root).collect()[0]
    h = H.housing_date_range(spark, root).collect()[0]
    s = S.shooting_date_range(spark, root).collect()[0]
    assert w.window_start == max(h.FirstDate, s.FirstDate) and w.window_end == min(h.LastDate, s.LastDate)
    kept = A.window_cleaned_housing(spark, root).collect()
    assert all(w.window_start <= brute.lenient(r.InspectionDate) <= w.window_end for r in kept)
    assert len(kept) == sum(1 for r in H.clean_housing(spark, root).collect()
                            if brute.lenient(r.InspectionDate) and w.window_start <= brute.lenient(r.InspectionDate) <= w.window_end)
