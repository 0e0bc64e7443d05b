import datetime as dt

from civiclean.plans import landing as L
from civiclean.plans.presets import HOUSING_HEADER, SHOOTING_HEADER
from tables import line_rows, write_lines_table, write_manifest

W41 = ",".join(["x"] * 41)
W21 = ",".join(["y"] * 21)


def _empty(spark, root, name):
    write_lines_table(spark, root, name, [])


def test_line_verdicts(spark, tmp_tables):
    lines = [
        HOUSING_HEADER + "\r",                 # header, even with CR
        "  violationid ,b",                     # header after trim and lowercasing
        "",                                     # blank
        " \t",                                  # blank
        '1,"a,b' + "," + W41[2:],               # quote never closes
        '1,"a"b,' + W41[4:],                    # closing quote followed by text
        'x"y,' + W41[2:],                       # quote inside an unquoted field
        ",".join(["1"] * 40),                   # short
        ",".join(["1"] * 42),                   # long
        W41 + "\r",                             # ok after one CR is removed
        '"a ""q"" b",' + ",".join(["1"] * 40),  # doubled quotes inside a quoted field
    ]
    write_lines_table(spark, tmp_tables, "housing_lines", line_rows(lines))
    got = {r.line_id: (r.verdict, r.n_fields) for r in L.housing_line_validation(spark, tmp_tables).collect()}
    assert got == {
        0: ("header", None), 1: ("header", None), 2: ("blank", None), 3: ("blank", None),
        4: ("bad_quotes", None), 5: ("bad_quotes", None), 6: ("bad_quotes", None),
        7: ("short", 40), 8: ("long", 42), 9: ("ok", 41), 10: ("ok", 41),
    }
    quarantined = {r.line_id for r in L.quarantine(L.housing_line_validation(spark, tmp_tables)).collect()}
    assert quarantined == {2, 3, 4, 5, 6, 7, 8}


def test_manifest_reconciliation(spark, tmp_tables):
    t = dt.datetime(2024, 3, 5)
    d = dt.date(2024, 3, 5)
    write_lines_table(spark, tmp_tables, "housing_lines",
                      line_rows(["a", "b"], "h/ok.csv") + line_rows(["c"], "h/unlisted.csv", 10)
                      + line_rows(["d"], "h/withdrawn.csv", 20) + line_rows(["e"], "h/old.csv", 30)
                      + line_rows(["f"], "h/new.csv", 40))
    write_lines_table(spark, tmp_tables, "shooting_lines", line_rows(["g"], "s/old2.csv", 50))
    write_manifest(spark, tmp_tables, [
        ("h/ok.csv", "housing", d, t, "delivered", None),
        ("h/missing.csv", "housing", d, t, "delivered", None),
        ("h/withdrawn.csv", "housing", d, t, "withdrawn", None),
        ("h/old.csv", "housing", d, t, "delivered", None),
        ("h/new.csv", "housing", d, t, "redelivered", "h/old.csv"),
        ("s/old2.csv", "shooting", d, t, "delivered", None),
        ("s/never.csv", "shooting", d, t, "redelivered", "s/old2.csv"),
    ])
    got = {r.file_name: (r.landed, r.listed, r.n_lines, r.verdict) for r in L.manifest_reconciliation(spark, tmp_tables).collect()}
    assert got == {
        "h/ok.csv": (True, True, 2, "ok"),
        "h/unlisted.csv": (True, False, 1, "unlisted"),
        "h/missing.csv": (False, True, 0, "missing"),
        "h/withdrawn.csv": (True, True, 1, "withdrawn"),
        "h/old.csv": (True, True, 1, "superseded"),
        "h/new.csv": (True, True, 1, "ok"),
        "s/old2.csv": (True, True, 1, "ok"),
        "s/never.csv": (False, True, 0, "missing"),
    }


def test_late_files(spark, tmp_tables):
    base = "landing/housing/snapshot=2024-03-05/"
    rows = (line_rows(["a"], base + "on-time.csv", 0, dt.datetime(2024, 3, 6, 1))
            + line_rows(["a"], base + "edge.csv", 10, dt.datetime(2024, 3, 12, 23, 59))
            + line_rows(["a", "b"], base + "late.csv", 20, dt.datetime(2024, 3, 13, 0, 0))
            + line_rows(["a"], "landing/housing/nodate.csv", 30, dt.datetime(2025, 1, 1)))
    write_lines_table(spark, tmp_tables, "housing_lines", rows)
    _empty(spark, tmp_tables, "shooting_lines")
    got = [(r.file_name, r.dataset, r.snapshot_date, r.days_late) for r in L.late_files(spark, tmp_tables).collect()]
    assert got == [(base + "late.csv", "housing", dt.date(2024, 3, 5), 8)]


def test_duplicate_files_and_lines(spark, tmp_tables):
    a = ["INCIDENT_KEY,x", "1,a", "1,a", "2,b\r", " "]
    write_lines_table(spark, tmp_tables, "shooting_lines",
                      line_rows(a, "s/a.csv") + line_rows(a, "s/a-resend.csv", 10) + line_rows(a, "s/0first.csv", 20)
                      + line_rows(a[:4], "s/short.csv", 30) + line_rows(["1,a", "1,A"], "s/other.csv", 40))
    _empty(spark, tmp_tables, "housing_lines")
    files = {r.file_name: (r.same_as, r.n_lines) for r in L.duplicate_files(spark, tmp_tables).collect()}
    assert files == {"s/a.csv": ("s/0first.csv", 5), "s/a-resend.csv": ("s/0first.csv", 5)}
    lines = {(r.dataset, r.line): (r.n_copies, r.n_files) for r in L.duplicate_lines(spark, tmp_tables).collect()}
    assert lines == {("shooting", "1,a"): (9, 5), ("shooting", "2,b"): (4, 4)}


def test_schema_drift(spark, tmp_tables):
    write_lines_table(spark, tmp_tables, "shooting_lines",
                      line_rows([SHOOTING_HEADER + "\r", W21 + "\r", "incident_key,z\r", "1,2\r"], "s/crlf.csv")
                      + line_rows(["1,2", SHOOTING_HEADER], "s/noheader.csv", 10))
    write_lines_table(spark, tmp_tables, "housing_lines", line_rows(['ViolationID,"x', W41], "h/bad.csv", 20))
    got = {r.file_name: (r.dataset, r.n_lines, r.header_ok, r.n_header_lines, r.crlf, r.min_fields, r.max_fields)
           for r in L.schema_drift_by_file(spark, tmp_tables).collect()}
    assert got == {
        "s/crlf.csv": ("shooting", 4, True, 2, True, 2, 21),
        "s/noheader.csv": ("shooting", 2, False, 1, False, 2, 2),
        "h/bad.csv": ("housing", 2, False, 1, False, 41, 41),
    }


def test_records_rejoin_broken_lines(spark, tmp_tables):
    cols = ",".join(["v"] * 19)
    lines = [
        SHOOTING_HEADER,
        '1,"two\r',                      # ends inside quotes: takes the next line
        'lines",' + cols + "\r",
        '2,"never closes',               # takes the next line, still open: bad
        '3, no quote here',
        '4,"x ""q"" y",' + cols,         # doubled quotes read as one
        "",
        "5," + cols,                     # one field short
        '6,"a"b,' + cols,                # bad quotes
    ]
    write_lines_table(spark, tmp_tables, "shooting_lines", line_rows(lines))
    good, bad = L.shooting_records(spark, tmp_tables)
    rows = {r.line_id: (r.n_lines, r.INCIDENT_KEY, r.OCCUR_DATE, r.Lon_Lat) for r in good.collect()}
    assert rows == {1: (2, "1", "two\nlines", "v"), 5: (1, "4", 'x "q" y', "v")}
    reasons = {r.line_id: (r.reason, r.n_lines) for r in bad.collect()}
    assert reasons == {3: ("open_quote", 2), 7: ("wrong_field_count", 1), 8: ("bad_quotes", 1)}


def test_unicode_and_long_fields(spark, tmp_tables):
    long_text = "é" * 256
    write_lines_table(spark, tmp_tables, "housing_lines",
                      line_rows([HOUSING_HEADER, f'a,"{long_text}",c\u00a0', 'x"bad,é', "b,\x01,c"]))
    _empty(spark, tmp_tables, "shooting_lines")
    audit = {(r.dataset, r.position): (r.n_non_ascii, r.n_control) for r in L.unicode_field_audit(spark, tmp_tables).collect()}
    assert audit == {("housing", 2): (1, 1), ("housing", 3): (1, 1)}
    longs = [(r.line_id, r.position, r.length) for r in L.long_field_report(spark, tmp_tables).collect()]
    assert longs == [(1, 2, 258)]
