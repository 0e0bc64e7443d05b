"""Analyses over the profiles and the cleaned tables.

Everything here starts from the jobs in ``housing`` and ``shooting`` and
adds grouped aggregates, so each result is a small table whatever the
input size. Sketches (HyperLogLog++, the quantile summary) keep the
approximate jobs in bounded memory per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclean.functions import codes
from civiclean.functions.dates import lenient_date, month_start, strict_date
from civiclean.functions.text import field, is_decimal_text, is_missing, java_trim, normal_text, strip_one_cr
from civiclean.operators.skew import join_in_slices
from civiclean.operators import profile as prof
from civiclean.operators.fields import with_fields
from civiclean.plans import housing as H
from civiclean.plans import shooting as S
from civiclean.plans.presets import HOUSING, SHOOTING
from civiclean.sources.landing import housing_lines, shooting_lines


def f(i: int) -> Column:
    return field(F.col("fields"), i)


def _housing_wide(spark: SparkSession, root: str) -> DataFrame:
    return H.fields_unindexed(housing_lines(spark, root)).where(F.col("n_fields") >= HOUSING.clean.min_fields)


# ---- codebooks and parse audits --------------------------------------------

def housing_class_codebook(spark: SparkSession, root: str) -> DataFrame:
    """Each raw class text, its code and line count."""
    return prof.codebook(_housing_wide(spark, root), f(16), codes.housing_class, "class_text")


def housing_flag_codebook(spark: SparkSession, root: str) -> DataFrame:
    """Each raw ViolationStatus and RentImpairing text, its code and line count."""
    wide = _housing_wide(spark, root)
    pairs = F.array(F.struct(F.lit("ViolationStatus").alias("column_name"), f(32).alias("flag_text")),
                    F.struct(F.lit("RentImpairing").alias("column_name"), f(33).alias("flag_text")))
    cells = wide.select(F.inline(pairs))
    return (cells.groupBy("column_name", "flag_text").agg(F.count(F.lit(1)).alias("n_lines"))
            .select("column_name", "flag_text", codes.status_flag(F.col("flag_text")).alias("code"), "n_lines"))


def housing_date_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct inspection-date text with its lenient and strict reading."""
    fields = H.fields_unindexed(housing_lines(spark, root)).where(F.col("n_trimmed") >= HOUSING.date_min_fields)
    counts = fields.groupBy(f(17).alias("date_text")).agg(F.count(F.lit(1)).alias("n_lines"))
    return counts.select("date_text", lenient_date("date_text").alias("lenient"), strict_date("date_text").alias("strict"),
                         "n_lines")


def housing_postcode_check(spark: SparkSession, root: str) -> DataFrame:
    """Malformed present postcode texts with their line counts."""
    wide = _housing_wide(spark, root)
    pc = f(11)
    bad = ~is_missing(pc) & ~java_trim(pc).rlike(r"\A[0-9]{5}\z")
    return wide.where(bad).groupBy(pc.alias("postcode_text")).agg(F.count(F.lit(1)).alias("n_lines"))


def housing_coordinate_range_check(spark: SparkSession, root: str,
                                   lat_box: tuple[float, float] = (40.4, 41.0),
                                   lon_box: tuple[float, float] = (-74.35, -73.6)) -> DataFrame:
    """Present coordinates that are unreadable, zero, or outside the city's bounding box."""
    fields = with_fields(H.prepare_housing(spark, root), quoted=False).where(F.col("n_fields") >= 42)
    lat_t, lon_t = f(34), f(35)
    present = fields.where(~is_missing(lat_t) & ~is_missing(lon_t))
    lat, lon = java_trim(lat_t), java_trim(lon_t)
    lat_v, lon_v = lat.try_cast("double"), lon.try_cast("double")
    reason = (F.when(~is_decimal_text(lat) | ~is_decimal_text(lon), F.lit("unparsable"))
              .when((lat_v == 0) & (lon_v == 0), F.lit("zero"))
              .when(~lat_v.between(*lat_box) | ~lon_v.between(*lon_box), F.lit("out_of_box")))
    return (present.select("INDEX", lat_t.alias("Latitude"), lon_t.alias("Longitude"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


POINT_PATTERN = r"(?i)\Apoint \(([^ ]+) ([^ ]+)\)\z"


def shooting_point_consistency(spark: SparkSession, root: str, tolerance: float = 1e-5) -> DataFrame:
    """Lines whose point text disagrees with their latitude and longitude fields."""
    fields = with_fields(S.index_shooting_lines(spark, root), quoted=True).where(F.col("n_fields") >= 22)

    def dec(c: Column) -> Column:
        return F.when(is_decimal_text(c), c.try_cast("double"))

    point = java_trim(strip_one_cr(f(21)))
    x, y = F.regexp_extract(point, POINT_PATTERN, 1), F.regexp_extract(point, POINT_PATTERN, 2)
    rows = fields.select("INDEX", dec(java_trim(f(19))).alias("lat"), dec(java_trim(f(20))).alias("lon"),
                         dec(x).alias("point_lon"), dec(y).alias("point_lat"))
    readable = F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("point_lon").isNotNull() & F.col("point_lat").isNotNull()
    off = (F.abs(F.col("point_lon") - F.col("lon")) > tolerance) | (F.abs(F.col("point_lat") - F.col("lat")) > tolerance)
    return rows.where(readable & off)


# ---- column profiles ---------------------------------------------------------

def housing_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Present/missing counts, distinct values and lengths per housing position.

    Position 0 of a housing line is its row number, 1..N (the split ignores
    quotes, so it is always a field of its own): never missing, all
    distinct, from 1 to len(str(N)) characters long. Its row follows from
    the count of the placeholders there, so the lines need no numbering here.
    """
    found = prof.column_profile(H.fields_unindexed(housing_lines(spark, root)), HOUSING.width)
    n = F.col("n_present")
    numbered = F.col("position") == 0
    return found.withColumn("n_distinct", F.when(numbered, n).otherwise(F.col("n_distinct"))).withColumn(
        "max_len", F.when(numbered & (n > 0), F.length(n.cast("string"))).otherwise(F.col("max_len")))


def shooting_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Present/missing counts, distinct values and lengths per shooting position."""
    fields = with_fields(S.index_shooting_lines(spark, root), quoted=True)
    return prof.column_profile(fields, SHOOTING.width)


def top_values_per_column(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent present values of every position of both exports."""
    h = prof.value_counts(H.fields_unindexed(housing_lines(spark, root)), range(1, HOUSING.width)) \
        .withColumn("dataset", F.lit("housing"))
    s = prof.value_counts(S.fields_unindexed(shooting_lines(spark, root)), range(1, SHOOTING.width)) \
        .withColumn("dataset", F.lit("shooting"))
    counts = h.unionByName(s).where(F.col("value").isNotNull())
    top = prof.top_values(counts, ["dataset", "pos"], k)
    return top.select("dataset", F.col("pos").cast("int").alias("position"), F.col("value_rank").cast("int"),
                      "value", F.col("n").alias("n_lines"))


def shooting_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Shooting values spelled several ways that differ only in case or padding."""
    return prof.case_variants(S.fields_unindexed(shooting_lines(spark, root)), range(1, SHOOTING.width))


def null_rate_column_selection(spark: SparkSession, root: str, threshold: float = 0.4) -> DataFrame:
    """Raw columns to drop for a missing share of at least ``threshold``."""
    parts = []
    for name, fields, width in (
            ("housing", H.fields_unindexed(housing_lines(spark, root)), HOUSING.width),
            ("shooting", S.fields_unindexed(shooting_lines(spark, root)), SHOOTING.width)):
        # Every line also counts once at position -1, which gives the line count.
        marked = fields.withColumn("fields", F.concat(F.array(F.lit("")), F.col("fields")))
        counts = prof.null_counts(marked, width + 1).select(
            (F.substring("column_name", 7, 10).cast("int") - 1).alias("pos"), "n_missing")
        positions = spark.range(-1, width).select(F.col("id").cast("int").alias("pos"))
        full = positions.join(counts, "pos", "left").select("pos", F.coalesce("n_missing", F.lit(0)).alias("n_missing"))
        n_lines = F.max(F.when(F.col("pos") == -1, F.col("n_missing"))).over(Window.partitionBy(F.lit(name)))
        parts.append(full.withColumn("n_lines", n_lines).where(F.col("pos") >= 1)
                     .select(F.lit(name).alias("dataset"), F.concat(F.lit("Column"), F.col("pos").cast("string")).alias("column_name"),
                             "n_missing", "n_lines"))
    out = parts[0].unionByName(parts[1])
    share = F.when(F.col("n_lines") > 0, F.col("n_missing") / F.col("n_lines"))
    return out.withColumn("share", share).withColumn("to_drop", F.col("share") >= threshold)


# ---- date window -----------------------------------------------------------

def window_of(h_range: DataFrame, s_range: DataFrame) -> DataFrame:
    """The overlap of two one-row date ranges, in one aggregate over both rows."""
    both = h_range.select("FirstDate", "LastDate").unionByName(s_range.select("FirstDate", "LastDate"))
    agg = both.agg(F.count("FirstDate").alias("n1"), F.count("LastDate").alias("n2"),
                   F.max("FirstDate").alias("s"), F.min("LastDate").alias("e"))
    known = (F.col("n1") == 2) & (F.col("n2") == 2)
    return agg.select(F.when(known, F.col("s")).alias("window_start"), F.when(known, F.col("e")).alias("window_end"),
                      F.when(known, F.col("s") > F.col("e")).alias("is_empty"))


def common_date_window(spark: SparkSession, root: str) -> DataFrame:
    """The date window both exports cover."""
    return window_of(H.housing_date_range(spark, root), S.shooting_date_range(spark, root))


def _in_window(rows: DataFrame, date_col: str, window: DataFrame) -> DataFrame:
    """Rows whose lenient date lies in the one-row window, ends included.

    The window's bounds enter as scalar subqueries: computed once, then used
    as constants by every task. A NULL or empty window keeps no row.
    """
    d = lenient_date(date_col)
    start = window.select("window_start").scalar()
    end = window.select("window_end").scalar()
    return rows.where(d.between(start, end))


def window_cleaned_housing(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned housing rows whose inspection date lies in the common window."""
    return _in_window(H.clean_housing(spark, root), "InspectionDate", common_date_window(spark, root))


def window_cleaned_shooting(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned shooting rows whose occurrence date lies in the common window."""
    return _in_window(S.clean_shooting(spark, root), "OCCUR_DATE", common_date_window(spark, root))


# ---- summaries of the cleaned tables ----------------------------------------

def monthly_violation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned violations per borough and inspection month."""
    rows = H.clean_housing(spark, root)
    return (rows.groupBy("Borough", month_start(lenient_date("InspectionDate")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("ViolationStatus") == 1).alias("n_open"),
        F.count_if(F.col("Class") == 3).alias("n_class_c"),
        F.avg(F.when(F.col("CurrentStatus") >= 0, F.col("CurrentStatus"))).alias("mean_severity")))


def monthly_shooting_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned shooting victim rows per borough and occurrence month."""
    rows = S.clean_shooting(spark, root)
    return (rows.groupBy("BORO", month_start(lenient_date("OCCUR_DATE")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("STATISTICAL_MURDER_FLAG") == 1).alias("n_murder"),
        F.count_if(F.col("STATISTICAL_MURDER_FLAG") == 2).alias("n_unknown_flag")))


def severity_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned violations per borough and severity code, with each code's share."""
    counts = H.clean_housing(spark, root).groupBy("Borough", F.col("CurrentStatus").alias("severity")) \
        .agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("Borough"))
    return counts.withColumn("share", F.col("n_rows") / total)


def borough_month_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned violations beside shooting victims per borough and month, in the common window."""
    window = common_date_window(spark, root)
    h = _in_window(H.clean_housing(spark, root).select(F.col("Borough").alias("b"), F.col("InspectionDate").alias("d")), "d", window)
    s = _in_window(S.clean_shooting(spark, root).select(F.col("BORO").alias("b"), F.col("OCCUR_DATE").alias("d")), "d", window)

    def per_month(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(normal_text("b").alias("borough"), month_start(lenient_date("d")).alias("month")) \
            .agg(F.count(F.lit(1)).alias(name))

    both = per_month(h, "n_violations").join(per_month(s, "n_shootings"), ["borough", "month"], "full_outer")
    return both.select("borough", "month", F.coalesce("n_violations", F.lit(0)).alias("n_violations"),
                       F.coalesce("n_shootings", F.lit(0)).alias("n_shootings"))


def shooting_violation_regression(spark: SparkSession, root: str) -> DataFrame:
    """Per borough, the least-squares line of monthly shootings on monthly violations."""
    rows = borough_month_comparison(spark, root).select(
        "borough", F.col("n_violations").cast("double").alias("x"), F.col("n_shootings").cast("double").alias("y"))
    agg = rows.groupBy("borough").agg(
        F.count(F.lit(1)).alias("n_months"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        (F.min("x") == F.max("x")).alias("x_const"), (F.min("y") == F.max("y")).alias("y_const"))
    slope = F.when(~F.col("x_const"), F.col("cxy") / F.col("vx"))
    r2 = F.when(~F.col("x_const") & ~F.col("y_const"), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return (agg.where(F.col("n_months") >= 3)
            .select("borough", slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"),
                    r2.alias("r2"), "n_months"))


def daily_violation_anomalies(spark: SparkSession, root: str, z_min: float = 3.0) -> DataFrame:
    """Days on which a borough's cleaned violations exceed its mean by more than ``z_min`` deviations.

    Days without rows count as 0 between a borough's first and last day;
    their contribution to the mean and variance is added in closed form, so
    no calendar of empty days is built.
    """
    rows = H.clean_housing(spark, root).select("Borough", lenient_date("InspectionDate").alias("day")) \
        .where(F.col("day").isNotNull())
    daily = rows.groupBy("Borough", "day").agg(F.count(F.lit(1)).alias("n_rows"))
    stats = daily.groupBy("Borough").agg(
        (F.datediff(F.max("day"), F.min("day")) + 1).alias("n_days"),
        F.sum("n_rows").alias("total"), F.sum(F.col("n_rows") * F.col("n_rows")).alias("sumsq"))
    mean = F.col("total") / F.col("n_days")
    std = F.sqrt(F.greatest(F.col("sumsq") / F.col("n_days") - mean * mean, F.lit(0.0)))
    stats = stats.select("Borough", mean.alias("m"), std.alias("s"))
    z = (F.col("n_rows") - F.col("m")) / F.col("s")
    return (daily.join(stats, "Borough").where(F.col("s") > 0).withColumn("z", z)
            .where(F.col("z") > z_min).select("Borough", "day", "n_rows", "z"))


# ---- approximate answers -----------------------------------------------------

def approx_distinct_streets(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct street names per borough."""
    return (H.clean_housing(spark, root).groupBy("Borough")
            .agg(F.approx_count_distinct("StreetName", rsd).cast("double").alias("approx_streets")))


def approx_inspection_date_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Deciles of the lenient inspection dates from a mergeable quantile summary."""
    fields = H.fields_unindexed(housing_lines(spark, root)).where(F.col("n_trimmed") >= HOUSING.date_min_fields)
    days = fields.select(F.unix_date(lenient_date(f(17))).alias("d")).where(F.col("d").isNotNull())
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    est = days.agg(F.percentile_approx("d", qs, accuracy).alias("v"))
    return (est.where(F.col("v").isNotNull())
            .select(F.posexplode("v").alias("i", "d"))
            .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
                    F.date_from_unix_date("d").alias("quantile_date")))


LABEL_CELLS = 4096


def approx_status_heavy_hitters(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Status labels held by at least ``support`` of the lines, with their counts.

    Lines are first counted by a hash of their label, in a table of fixed
    size. A frequent label makes its cell heavy, so only labels of heavy
    cells are then counted one by one, and exactly.
    """
    labels = _housing_wide(spark, root).select(normal_text(f(29)).alias("status")).withColumn(
        "cell", F.pmod(F.xxhash64("status"), F.lit(LABEL_CELLS)))
    cells = labels.groupBy("cell").agg(F.count(F.lit(1)).alias("n_cell"))
    least = F.sum("n_cell").over(Window.partitionBy()) * support * 0.75
    heavy = cells.withColumn("least", least).where("n_cell >= least").select("cell", "least")
    # At most LABEL_CELLS rows.
    counts = labels.join(F.broadcast(heavy), "cell").groupBy("status", "least").agg(F.count(F.lit(1)).alias("n"))
    return counts.where("n >= least").select("status", F.col("n").cast("double").alias("est_count"))


# ---- fuzzy matching of status labels ---------------------------------------

def status_label_fuzzy_match(spark: SparkSession, root: str, max_distance: int = 3) -> DataFrame:
    """Unknown status labels matched to the nearest severity-table label by edit distance."""
    wide = _housing_wide(spark, root)
    texts = wide.select(normal_text(f(29)).alias("status_text")).distinct()
    labels = sorted(codes.SEVERITY)
    unknown = texts.where((F.col("status_text") != "") & ~F.col("status_text").isin(*labels))
    candidates = F.array(*[F.struct(F.levenshtein("status_text", F.lit(lab)).alias("distance"), F.lit(lab).alias("label"))
                           for lab in labels])
    best = F.array_min(candidates)
    return unknown.select("status_text", best["label"].alias("matched_label"), best["distance"].alias("distance"),
                          F.when(best["distance"] <= max_distance, codes.severity(best["label"])).otherwise(F.lit(-1))
                          .alias("severity"))


# ---- coordinate backfill ---------------------------------------------------

def coordinate_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Missing or invalid housing coordinates filled from the building's most common valid pair."""
    fields = with_fields(H.prepare_housing(spark, root), quoted=False).where(F.col("n_fields") >= 42)
    b = java_trim(f(2))
    rows = fields.select("INDEX", F.when(b.rlike(r"\A\d+\z"), b.try_cast("long")).alias("building_id"),
                         f(34).alias("lat_t"), f(35).alias("lon_t")).where(F.col("building_id").isNotNull())

    def dec(c: str) -> Column:
        t = java_trim(c)
        return F.when(is_decimal_text(t), t.try_cast("double"))

    rows = rows.withColumn("lat", dec("lat_t")).withColumn("lon", dec("lon_t"))
    valid = F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("lat") != 0) & (F.col("lon") != 0)
    pairs = (rows.where(valid).groupBy("building_id", "lat_t", "lon_t")
             .agg(F.count(F.lit(1)).alias("n"), F.first("lat").alias("lat"), F.first("lon").alias("lon")))
    ref = (pairs.groupBy("building_id")
           .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "lat", "lon", "lat_t", "lon_t")).alias("r"))
           .select("building_id", F.col("r.lat_t").alias("Latitude"), F.col("r.lon_t").alias("Longitude")))
    return join_in_slices(rows.where(~valid), ref, "building_id", ["INDEX"]).select("INDEX", "building_id", "Latitude", "Longitude")


# ---- sampling ----------------------------------------------------------------

SAMPLE_SEED = 20240305


def sample_housing_for_review(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable Bernoulli sample of repaired lines, decided by the seed and line_id alone.

    Each line's draw is a hash of (seed, line_id) mapped to [0, 1), so the
    sample does not depend on partitioning, task order or cluster size.
    """
    rows = H.repaired(housing_lines(spark, root))
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("line_id")), F.lit(1 << 53)).cast("double") / float(1 << 53))
    return rows.where(u < fraction).select("line_id", "file_name", "line")


# ---- SQL restatements (DuckDB dialect) of some jobs, used to test them ------

_TRIM = r"regexp_replace({v}, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')"

CLASS_CODEBOOK_SQL = H.FIELDS_SQL_PREFIX + """
select a[17] as class_text,
       cast(coalesce(case lower(""" + _TRIM.format(v="a[17]") + """) when 'a' then 1 when 'b' then 2 when 'c' then 3 end, 0)
            as integer) as code,
       count(*) as n_lines
from fields where len(a) >= 42 group by a[17]"""

FLAG_CODEBOOK_SQL = H.FIELDS_SQL_PREFIX + """
, cells as (
  select 'ViolationStatus' as column_name, a[33] as flag_text from fields where len(a) >= 42
  union all
  select 'RentImpairing', a[34] from fields where len(a) >= 42)
select column_name, flag_text,
       cast(coalesce(case lower(""" + _TRIM.format(v="flag_text") + """)
                       when 'open' then 1 when 'y' then 1 when 'close' then 0 when 'n' then 0 end, -1) as integer) as code,
       count(*) as n_lines
from cells group by column_name, flag_text"""

POSTCODE_CHECK_SQL = H.FIELDS_SQL_PREFIX + r"""
select a[12] as postcode_text, count(*) as n_lines
from fields
where len(a) >= 42
  and not (a[12] is null or regexp_matches(a[12], '\A[\x00-\x20]*\z') or a[12] = '(null)')
  and not regexp_matches(""" + _TRIM.format(v="a[12]") + r""", '\A[0-9]{5}\z')
group by a[12]"""

COMMON_DATE_WINDOW_SQL = ("with h as (" + H.DATE_RANGE_SQL + "), s as (" + S.DATE_RANGE_SQL + """),
both_ranges as (
  select h.FirstDate as h1, h.LastDate as h2, s.FirstDate as s1, s.LastDate as s2,
         h.FirstDate is not null and h.LastDate is not null and s.FirstDate is not null and s.LastDate is not null
           as known
  from h, s)
select case when known then greatest(h1, s1) end as window_start,
       case when known then least(h2, s2) end as window_end,
       case when known then greatest(h1, s1) > least(h2, s2) end as is_empty
from both_ranges""")

SEVERITY_BY_BOROUGH_SQL = ("with cleaned as (" + H.CLEAN_HOUSING_SQL + """)
select Borough, CurrentStatus as severity, count(*) as n_rows,
       count(*) / sum(count(*)) over (partition by Borough) as share
from cleaned group by Borough, CurrentStatus""")
