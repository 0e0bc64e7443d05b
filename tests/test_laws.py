"""Laws that tie jobs to each other, checked on whole tables."""

import os

import pytest
from pyspark.sql import functions as F

from civiclean.functions.text import is_blank
from civiclean.plans import analysis as A
from civiclean.plans import housing as H
from civiclean.plans import landing as L
from civiclean.plans import shooting as S


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(os.path.join(path, "housing_lines.parquet")):
        pytest.skip(f"no tables in {path}")
    return path


def test_repair_partitions_the_lines(spark, root):
    raw = spark.read.parquet(os.path.join(root, "housing_lines.parquet"))
    headers = raw.where(F.substring_index(F.substring_index("line", '"', 1), ",", 1) == "ViolationID").count()
    repaired = H.repair_housing_quotes(spark, root).count()
    rejects = H.housing_repair_rejects(spark, root).count()
    assert repaired + rejects + headers == raw.count()
    hist = dict(H.housing_quote_histogram(spark, root).collect())
    assert sum(hist.values()) == raw.count() - headers
    assert hist.get(1, 0) + hist.get(3, 0) == repaired
    assert hist.get(3, 0) == H.housing_quoted_lines(spark, root).count()


def test_numbering_is_dense(spark, root):
    for job, base in ((H.prepare_housing, H.repair_housing_quotes), (S.index_shooting_lines, None)):
        idx = job(spark, root)
        stats = idx.agg(F.min("INDEX"), F.max("INDEX"), F.count_distinct("INDEX"), F.count(F.lit(1))).first()
        assert stats[0] == 1 and stats[1] == stats[2] == stats[3]
        if base is not None:
            assert stats[3] == base(spark, root).count()


def test_histograms_sum_to_line_counts(spark, root):
    assert H.housing_width_histogram(spark, root).agg(F.sum("n_lines")).first()[0] == H.prepare_housing(spark, root).count()
    assert S.shooting_width_histogram(spark, root).agg(F.sum("n_lines")).first()[0] == S.index_shooting_lines(spark, root).count()


def test_column_profile_agrees_with_null_counts(spark, root):
    n = S.index_shooting_lines(spark, root).count()
    nulls = dict(S.shooting_null_counts(spark, root).collect())
    for r in A.shooting_column_profile(spark, root).collect():
        assert r.n_present + r.n_missing == n
        assert r.n_missing == nulls.get(f"Column{r.position}", 0)


def test_unparsable_dates_are_what_the_range_ignores(spark, root):
    bad = {r.INDEX for r in S.shooting_unparsable_dates(spark, root).collect()}
    from civiclean.functions.dates import lenient_date
    from civiclean.functions.text import field
    from civiclean.operators.fields import with_fields
    fields = S.dated_rows(with_fields(S.index_shooting_lines(spark, root), quoted=True))
    good = fields.where(lenient_date(field(F.col("fields"), 2)).isNotNull()).select("INDEX")
    assert bad.isdisjoint({r.INDEX for r in good.collect()})
    assert len(bad) + good.count() == fields.count()


def test_verdicts_partition_the_lines(spark, root):
    for job, table in ((L.housing_line_validation, "housing_lines"), (L.shooting_line_validation, "shooting_lines")):
        v = job(spark, root)
        assert v.count() == spark.read.parquet(os.path.join(root, f"{table}.parquet")).count()
        assert {r.verdict for r in v.select("verdict").distinct().collect()} <= {
            "header", "blank", "bad_quotes", "short", "long", "ok"}


def test_blank_text_has_no_character_after_the_space(spark):
    texts = ["", " ", "\t\x1f ", " a", "a ", "!", "\x7f", "é", "\r", "\x00x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_blank("t").alias("blank")).collect()
    assert {r.t: r.blank for r in rows} == {t: all(c <= " " for c in t) for t in texts}
