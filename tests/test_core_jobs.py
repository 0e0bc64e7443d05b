import datetime as dt
import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from civiclean.functions.dates import lenient_date, strict_date
from civiclean.functions.text import quoted_split
from civiclean.operators.indexing import dense_index
from civiclean.plans import housing as H
from civiclean.plans import shooting as S
from tables import line_rows, read_pairs, write_lines_table

ROOTS = ["sf0.001", "odd"]


def root_of(data_root, name):
    path = os.path.join(data_root, name)
    if not os.path.exists(os.path.join(path, "housing_lines.parquet")):
        pytest.skip(f"no tables in {path}")
    return path


def housing_indexed_fields(spark, root):
    rep = brute.housing_repaired(read_pairs(spark, root, "housing_lines"))
    return [[str(i + 1)] + brute.psplit(line) for i, (_, line) in enumerate(rep)]


def shooting_indexed_fields(spark, root):
    idx = brute.shooting_indexed(read_pairs(spark, root, "shooting_lines"))
    return [brute.qsplit(f"{i},{line}") for i, line in idx]


# ---- hand-built edge rows -------------------------------------------------

REPAIR_CASES = [
    ("1,A,B", 1, "1,a,b"),
    ('1,"A, B",C', 3, "1,a b,c"),
    ('"A,B",C', 3, "ab,c"),
    ('1,"",C', 3, "1,,c"),
    ('1,A,""', 1, '1,a,""'),
    ('1,"A",C"', 3, "1,a,c"),
    ('1,"A,B"', 2, None),
    ('1,"A,B', 2, None),
    ('1,"A","B",C', 5, None),
    ('1,"A ""X"" B",C', 7, None),
    ("", 1, ""),
    ('"""', 1, '"""'),
    ('1,"A,B",C\r', 3, "1,ab,c\r"),
]


def test_repair_edge_rows(spark, tmp_tables):
    lines = [c[0] for c in REPAIR_CASES] + ["ViolationID,A", 'ViolationID,"x,y"']
    write_lines_table(spark, tmp_tables, "housing_lines", line_rows(lines))
    got = dict(H.repair_housing_quotes(spark, tmp_tables).select("line_id", "line").collect())
    want = {i: out for i, (_, _, out) in enumerate(REPAIR_CASES) if out is not None}
    assert got == want
    hist = dict(H.housing_quote_histogram(spark, tmp_tables).collect())
    assert hist == dict(Counter(p for _, p, _ in REPAIR_CASES))
    rejects = H.housing_repair_rejects(spark, tmp_tables).collect()
    assert sorted(r.line_id for r in rejects) == [i for i, c in enumerate(REPAIR_CASES) if c[2] is None]


def test_indexed_numbering_is_dense_and_ordered(spark, tmp_tables):
    # Line ids with gaps and in no particular order across two files.
    ids = [50, 3, 7, 1000, 8, 9, 400, 2, 1]
    rows = [(lid, f"f{lid % 2}", lid, f"INCIDENT_KEY,x" if lid == 7 else f"k{lid},a", dt.datetime(2024, 1, 1))
            for lid in ids]
    write_lines_table(spark, tmp_tables, "shooting_lines", rows)
    got = S.index_shooting_lines(spark, tmp_tables).orderBy("INDEX").collect()
    kept = sorted(i for i in ids if i != 7)
    assert [r.INDEX for r in got] == list(range(1, len(kept) + 1))
    assert [r.line for r in got] == [f"k{i},a" for i in kept]


def test_dense_index_many_blocks(spark):
    df = spark.range(0, 5000, 7).select((F.col("id") * 3).alias("k"))
    out = dense_index(df.repartition(13), "k").collect()
    pairs = sorted((r.k, r.INDEX) for r in out)
    assert [p[1] for p in pairs] == list(range(1, len(pairs) + 1))


def test_lenient_and_strict_dates(spark):
    cases = [
        ("01/05/2020", dt.date(2020, 1, 5), dt.date(2020, 1, 5)),
        ("1/5/2020", dt.date(2020, 1, 5), dt.date(2020, 1, 5)),
        ("02/30/2021", dt.date(2021, 3, 2), None),
        ("13/45/2020", dt.date(2021, 2, 14), None),
        ("01/05/2020 10:00", dt.date(2020, 1, 5), None),
        (" \t01/05/2020", dt.date(2020, 1, 5), None),
        ("2020-01-05", None, None),
        ("(null)", None, None),
        ("01/05/0", None, None),
        ("01/05/20201", None, None),
        ("02/29/2024", dt.date(2024, 2, 29), dt.date(2024, 2, 29)),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select("s", lenient_date("s").alias("l"), strict_date("s").alias("t")).collect()
    assert [(r.s, r.l, r.t) for r in got] == cases


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet='ab,"\r ', max_size=14), min_size=1, max_size=12))
def test_quoted_split_matches_lookahead_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.f for r in df.select(quoted_split(F.col("s")).alias("f")).collect()]
    assert got == [brute.qsplit(t) for t in texts]


# ---- whole tables against the brute-force rules ---------------------------

@pytest.mark.parametrize("name", ROOTS)
def test_repair_and_index_match_brute(spark, data_root, name):
    root = root_of(data_root, name)
    want = brute.housing_repaired(read_pairs(spark, root, "housing_lines"))
    got = sorted((r.line_id, r.line) for r in H.repair_housing_quotes(spark, root).collect())
    assert got == want
    indexed = sorted((r.INDEX, r.line) for r in H.prepare_housing(spark, root).collect())
    assert indexed == [(i + 1, line) for i, (_, line) in enumerate(want)]


@pytest.mark.parametrize("name", ROOTS)
def test_null_counts_match_brute(spark, data_root, name):
    root = root_of(data_root, name)
    h = dict(H.housing_null_counts(spark, root).collect())
    assert h == brute.null_counts(housing_indexed_fields(spark, root), 42)
    s = dict(S.shooting_null_counts(spark, root).collect())
    assert s == brute.null_counts(shooting_indexed_fields(spark, root), 22)


@pytest.mark.parametrize("name", ROOTS)
def test_date_ranges_match_brute(spark, data_root, name):
    root = root_of(data_root, name)
    hd = [brute.lenient(brute.trimmed(f)[17]) for f in housing_indexed_fields(spark, root)
          if len(brute.trimmed(f)) >= 18]
    hd = [d for d in hd if d]
    row = H.housing_date_range(spark, root).collect()[0]
    assert (row.FirstDate, row.LastDate) == (min(hd), max(hd))
    sd = [brute.lenient(f[2]) for f in shooting_indexed_fields(spark, root)
          if len(brute.trimmed(f)) >= 3 and f[2] != "OCCUR_DATE"]
    sd = [d for d in sd if d]
    row = S.shooting_date_range(spark, root).collect()[0]
    assert (row.FirstDate, row.LastDate) == (min(sd), max(sd))


@pytest.mark.parametrize("name", ROOTS)
def test_missing_coordinates_match_brute(spark, data_root, name):
    root = root_of(data_root, name)
    want = [int(f[0]) for f in housing_indexed_fields(spark, root)
            if len(brute.trimmed(f)) <= 36 or brute.missing(f[34]) or brute.missing(f[35])]
    got = sorted(r.INDEX for r in H.housing_missing_coordinates(spark, root).collect())
    assert got == sorted(want)
    want = []
    for f in shooting_indexed_fields(spark, root):
        if len(brute.trimmed(f)) <= 21 or brute.blank(f[19]) or brute.blank(f[20]):
            want.append(int(f[0].split(",")[0]))
    got = sorted(r.INDEX for r in S.shooting_missing_coordinates(spark, root).collect())
    assert got == sorted(want)


@pytest.mark.parametrize("name", ROOTS)
def test_cleaners_match_brute(spark, data_root, name):
    root = root_of(data_root, name)
    got = sorted(tuple(r) for r in H.clean_housing(spark, root).collect())
    assert got == brute.clean_housing(housing_indexed_fields(spark, root))
    got = sorted(tuple(r) for r in S.clean_shooting(spark, root).collect())
    assert got == brute.clean_shooting(shooting_indexed_fields(spark, root))


def test_cleaned_csv_lines_are_ordered(spark, sf0001):
    lines = H.write_cleaned_housing_csv(spark, sf0001).orderBy("line_no").collect()
    assert lines[0].text.startswith("Borough,StreetName,Postcode,Class")
    body = [r.text for r in lines[1:]]
    assert body == sorted(body, key=lambda t: t.encode("utf-8"))
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    s = S.write_cleaned_shooting_csv(spark, sf0001).orderBy("line_no").collect()
    assert s[0].text == "OCCUR_DATE,BORO,STATISTICAL_MURDER_FLAG,X_COORD_CD,Y_COORD_CD,Latitude,Longitude,Lon_Lat"
    assert len(s) - 1 == S.clean_shooting(spark, sf0001).count()


def test_header_only_inputs_give_empty_outputs(spark, tmp_tables):
    write_lines_table(spark, tmp_tables, "housing_lines", line_rows(["ViolationID,BuildingID"]))
    assert H.clean_housing(spark, tmp_tables).count() == 0
    row = H.housing_date_range(spark, tmp_tables).collect()[0]
    assert row.FirstDate is None and row.LastDate is None
    lines = H.write_cleaned_housing_csv(spark, tmp_tables).collect()
    assert [r.line_no for r in lines] == [1]


def test_text_files_become_a_line_table(spark, tmp_path):
    from civiclean.sources.landing import text_line_table

    folder = tmp_path / "landing"
    folder.mkdir()
    # Made-up export files: CRLF endings, a blank line and a long file split into many blocks.
    (folder / "a.csv").write_bytes(b"h1,h2\r\n1,a\r\n\r\n2,b\r\n")
    long_lines = [f"{i},{'x' * (i % 50)}" for i in range(3000)]
    (folder / "b.csv").write_bytes(("\n".join(long_lines) + "\n").encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        rows = text_line_table(spark, str(folder), arrived_at="2024-03-05 00:00:00").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name.rsplit("/", 1)[-1], []).append((r.line_no, r.line, r.line_id))
    a = sorted(by_file["a.csv"])
    assert [(n, t) for n, t, _ in a] == [(1, "h1,h2\r"), (2, "1,a\r"), (3, "\r"), (4, "2,b\r")]
    b = sorted(by_file["b.csv"])
    assert [(n, t) for n, t, _ in b] == [(i + 1, t) for i, t in enumerate(long_lines)]
    ids = [i for _, _, i in a + b]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    by_id = sorted((r.line_id, r.file_name, r.line_no) for r in rows)
    assert [(f, n) for _, f, n in by_id] == sorted((f, n) for _, f, n in by_id)


def test_null_counts_can_list_every_position(spark):
    from civiclean.operators.fields import with_fields
    from civiclean.operators.profile import null_counts

    # Made-up short rows: a full one, a short one, one with (null) and one with an extra field.
    df = spark.createDataFrame([("a,b,c",), ("a",), ("(null),b, ",), ("a,b,c,",)], "line string")
    fields = with_fields(df, quoted=False, index_col=None)
    got = dict(null_counts(fields, 4, include_zero=True).collect())
    assert got == {"Column0": 0, "Column1": 1, "Column2": 1, "Column3": 2, "Column4": 1}
    assert dict(null_counts(fields, 4).collect()) == {k: v for k, v in got.items() if v}
