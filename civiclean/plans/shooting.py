"""Shooting-incident jobs: index, profile and clean.

Functions named after a job take ``(spark, root)``, where ``root`` is a
folder of Parquet tables holding ``shooting_lines``. Shooting lines are
split at commas outside quotes (see :func:`civiclean.functions.text.quoted_split`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.codes import murder_flag
from civiclean.functions.dates import lenient_date
from civiclean.functions.text import field
from civiclean.operators import profile as prof
from civiclean.operators.clean import clean_rows
from civiclean.operators.fields import with_fields
from civiclean.operators.indexing import dense_index, indexes_where
from civiclean.operators.repair import is_shooting_header
from civiclean.plans import reports as rep
from civiclean.plans.presets import CLEAN_SHOOTING_COLUMNS, SHOOTING
from civiclean.sinks.files import csv_line
from civiclean.sources.landing import shooting_lines

P = SHOOTING
REPORTS = ("dates", "nulls", "missing_coords")
DATE_HEADER = "OCCUR_DATE"


# ---- composable steps -------------------------------------------------------

def data_lines(lines: DataFrame) -> DataFrame:
    """Lines other than headers, wherever the header repeats."""
    return lines.where(~is_shooting_header("line"))


def indexed(lines: DataFrame) -> DataFrame:
    """Non-header lines numbered 1..N in line_id order: ``INDEX, line``."""
    return dense_index(data_lines(lines).select("line_id", "line"), "line_id").select("INDEX", "line")


def fields_unindexed(lines: DataFrame) -> DataFrame:
    """Split non-header lines, for jobs that never read the row number."""
    return with_fields(data_lines(lines), quoted=True, index_col=None)


def null_counts_of(fields: DataFrame) -> DataFrame:
    return prof.null_counts(fields, P.width)


def is_dated() -> Column:
    """Whether a row's date field exists (trailing empties dropped) and is not a header."""
    return (F.col("n_trimmed") >= P.date_min_fields) & (field(F.col("fields"), P.date_pos) != F.lit(DATE_HEADER))


def dated_rows(fields: DataFrame) -> DataFrame:
    return fields.where(is_dated())


def date_range_of(fields: DataFrame) -> DataFrame:
    return prof.date_range(dated_rows(fields), field(F.col("fields"), P.date_pos))


def missing_coordinates_of(fields: DataFrame) -> DataFrame:
    return prof.missing_coordinates(fields, P.lat_pos, P.lon_pos, P.coords_max_fields, P.coords_tokens)


def profile_of(fields: DataFrame) -> DataFrame:
    """The shooting ``REPORTS`` from split, indexed lines, as one long table."""
    return rep.profile_reports(fields, P, is_dated())


def cleaned_of(fields: DataFrame, with_order_text: bool = False) -> DataFrame:
    out = clean_rows(fields, P.clean, with_order_text=with_order_text)
    return out.select(*CLEAN_SHOOTING_COLUMNS, *(["_order_text"] if with_order_text else []))


def csv_lines_of(cleaned_with_order: DataFrame) -> DataFrame:
    """The cleaned file's lines: the header, then rows ordered by their text before lowercasing."""
    spark = cleaned_with_order.sparkSession
    body = cleaned_with_order.select("_order_text", csv_line(CLEAN_SHOOTING_COLUMNS).alias("text"))
    numbered = (dense_index(body, "_order_text", index_col="line_no")
                .select((F.col("line_no") + 1).alias("line_no"), "text"))
    header = spark.range(1).select(F.lit(1).cast("long").alias("line_no"), F.lit(",".join(CLEAN_SHOOTING_COLUMNS)).alias("text"))
    return header.unionByName(numbered)


# ---- jobs over a folder of tables -------------------------------------------

def index_shooting_lines(spark: SparkSession, root: str) -> DataFrame:
    """Non-header lines, unchanged, numbered densely from 1 in source order."""
    return indexed(shooting_lines(spark, root))


def shooting_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per position of the indexed lines, short lines padded to 22."""
    return null_counts_of(fields_unindexed(shooting_lines(spark, root)))


def shooting_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest lenient occurrence date."""
    return date_range_of(fields_unindexed(shooting_lines(spark, root)))


def shooting_missing_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Row numbers of lines with a blank or absent latitude or longitude."""
    test = prof.lacks_coordinates(P.lat_pos, P.lon_pos, P.coords_max_fields, P.coords_tokens)
    return indexes_where(fields_unindexed(shooting_lines(spark, root)), test, "line_id")


def profile_shooting(spark: SparkSession, root: str) -> DataFrame:
    """All three shooting reports as one long table."""
    fields = with_fields(index_shooting_lines(spark, root), quoted=True)
    return profile_of(fields)


def clean_shooting(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned shooting table: deduplicated, lowercased, longitude and point required."""
    return cleaned_of(fields_unindexed(shooting_lines(spark, root)))


def write_cleaned_shooting_csv(spark: SparkSession, root: str) -> DataFrame:
    """The lines of the cleaned shooting CSV file, numbered from 1."""
    return csv_lines_of(cleaned_of(fields_unindexed(shooting_lines(spark, root)), with_order_text=True))


def split_shooting_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every indexed line split at commas outside quotes, with field counts."""
    fields = with_fields(index_shooting_lines(spark, root), quoted=True)
    return fields.select("INDEX", "fields", "n_fields", F.col("n_trimmed").alias("n_fields_trimmed"))


def shooting_width_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Indexed lines per field count under the quote-aware split."""
    fields = fields_unindexed(shooting_lines(spark, root))
    return fields.groupBy("n_fields").agg(F.count(F.lit(1)).alias("n_lines"))


def shooting_murder_flag_codebook(spark: SparkSession, root: str) -> DataFrame:
    """Each raw murder-flag text of wide enough lines, its code and line count."""
    wide = fields_unindexed(shooting_lines(spark, root)).where(F.col("n_fields") >= P.clean.min_fields)
    return prof.codebook(wide, field(F.col("fields"), 10), murder_flag, "flag_text")


def shooting_unparsable_dates(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose occurrence date cannot be read even leniently."""
    fields = with_fields(index_shooting_lines(spark, root), quoted=True)
    date = field(F.col("fields"), P.date_pos)
    return dated_rows(fields).where(lenient_date(date).isNull()).select("INDEX", date.alias("date_text"))


# ---- SQL restatements (DuckDB dialect) of some jobs, used to test them ------

INDEXED_LINES_SQL = """
select row_number() over (order by line_id) as INDEX, line
from shooting_lines
where split_part(line, ',', 1) <> 'INCIDENT_KEY'"""

# Fields of the indexed non-header lines (placeholder row number) under the
# quote-aware split: a leading quote is added to lines with an odd quote
# count and removed again from the first field.
_FIELDS_CTE = r"""
with texts as (
  select '0,' || line as t from shooting_lines where split_part(line, ',', 1) <> 'INCIDENT_KEY'
), parity as (
  select t, (length(t) - length(replace(t, '"', ''))) % 2 = 0 as even from texts
), raw as (
  select even, regexp_extract_all(case when even then t else '"' || t end || ',', '((?:[^,"]|"[^"]*")*),', 1) as r
  from parity
), fields as (
  select case when even then r else list_concat([substr(r[1], 2)], r[2:]) end as a from raw
)"""


def _missing_sql(v: str) -> str:
    return rf"({v} is null or regexp_matches({v}, '\A[\x00-\x20]*\z') or {v} = '(null)')"


def _text_sql(v: str) -> str:
    return f"case when {_missing_sql(v)} then '(null)' else regexp_replace({v}, '\\A\"|\"\\z|,', '', 'g') end"


NULL_COUNTS_SQL = _FIELDS_CTE + """
, cells as (select a, unnest(range(0, greatest(len(a), 22))) as i from fields)
select 'Column' || i as column_name, count(*) as n_missing from cells
where i >= len(a) or """ + _missing_sql("a[i + 1]") + """
group by i"""

CLEAN_SHOOTING_SQL = _FIELDS_CTE + """
, encoded as (
  select distinct
    """ + _text_sql("a[3]") + """ as OCCUR_DATE,
    """ + _text_sql("a[5]") + """ as BORO,
    cast(coalesce(case lower(a[11]) when 'false' then 0 when 'true' then 1 end, 2) as integer) as STATISTICAL_MURDER_FLAG,
    """ + _text_sql("a[18]") + """ as X_COORD_CD,
    """ + _text_sql("a[19]") + """ as Y_COORD_CD,
    """ + _text_sql("a[20]") + """ as Latitude,
    """ + _text_sql("a[21]") + """ as Longitude,
    """ + _text_sql("a[22]") + """ as Lon_Lat
  from fields where len(a) >= 22)
select lower(OCCUR_DATE) as OCCUR_DATE, lower(BORO) as BORO, STATISTICAL_MURDER_FLAG, lower(X_COORD_CD) as X_COORD_CD,
       lower(Y_COORD_CD) as Y_COORD_CD, lower(Latitude) as Latitude, lower(Longitude) as Longitude,
       lower(Lon_Lat) as Lon_Lat
from encoded
where lower(Longitude) <> '(null)' and not regexp_matches(Longitude, '\\A[\\x00-\\x20]*\\z')
  and lower(Lon_Lat) <> '(null)' and not regexp_matches(Lon_Lat, '\\A[\\x00-\\x20]*\\z')"""

FIELDS_SQL_PREFIX = _FIELDS_CTE

MURDER_FLAG_CODEBOOK_SQL = _FIELDS_CTE + """
select a[11] as flag_text,
       cast(coalesce(case lower(a[11]) when 'false' then 0 when 'true' then 1 end, 2) as integer) as code,
       count(*) as n_lines
from fields where len(a) >= 22 group by a[11]"""

# The lenient date of a field, as DuckDB SQL (no lookahead: a non-digit or the end follows the year).
_LENIENT = r"""(select case when y > 0 then
      make_date(cast((y * 12 + m - 1) // 12 as bigint), cast((y * 12 + m - 1) % 12 + 1 as bigint), 1) + (d - 1) end
    from (select try_cast(regexp_extract({v}, '\A[ \t]*(\d{{1,4}})/(\d{{1,4}})/(\d{{1,4}})(\D|\z)', 1) as integer) as m,
                 try_cast(regexp_extract({v}, '\A[ \t]*(\d{{1,4}})/(\d{{1,4}})/(\d{{1,4}})(\D|\z)', 2) as integer) as d,
                 try_cast(regexp_extract({v}, '\A[ \t]*(\d{{1,4}})/(\d{{1,4}})/(\d{{1,4}})(\D|\z)', 3) as integer) as y))"""

DATE_RANGE_SQL = _FIELDS_CTE + r"""
, dated as (
  select """ + _LENIENT.format(v="a[3]") + r""" as dt
  from fields
  where len(a) - length(regexp_extract(array_to_string(a, ','), ',*\z')) >= 3 and a[3] <> 'OCCUR_DATE')
select min(dt) as FirstDate, max(dt) as LastDate from dated"""

MISSING_COORDINATES_SQL = r"""
with indexed as (""" + INDEXED_LINES_SQL + r"""),
texts as (select INDEX, INDEX || ',' || line as t from indexed),
parity as (select INDEX, t, (length(t) - length(replace(t, '"', ''))) % 2 = 0 as even from texts),
raw as (
  select INDEX, t, even,
         regexp_extract_all(case when even then t else '"' || t end || ',', '((?:[^,"]|"[^"]*")*),', 1) as r
  from parity),
split as (
  select INDEX, case when even then r else list_concat([substr(r[1], 2)], r[2:]) end as a,
         length(regexp_extract(t, ',*\z')) as n_trailing
  from raw)
select INDEX from split
where len(a) - n_trailing <= 21
   or a[20] is null or regexp_matches(a[20], '\A[\x00-\x20]*\z')
   or a[21] is null or regexp_matches(a[21], '\A[\x00-\x20]*\z')"""

PROFILE_SQL = ("with nulls as (" + NULL_COUNTS_SQL + "), dates as (" + DATE_RANGE_SQL + "), coords as ("
               + MISSING_COORDINATES_SQL + """)
select 'dates' as report, 'FirstDate' as item,
       lpad(cast(month(FirstDate) as varchar), 2, '0') || '/' || lpad(cast(day(FirstDate) as varchar), 2, '0') || '/'
       || lpad(cast(year(FirstDate) as varchar), 4, '0') as value from dates
union all select 'dates', 'LastDate',
       lpad(cast(month(LastDate) as varchar), 2, '0') || '/' || lpad(cast(day(LastDate) as varchar), 2, '0') || '/'
       || lpad(cast(year(LastDate) as varchar), 4, '0') from dates
union all select 'nulls', column_name, cast(n_missing as varchar) from nulls
union all select 'missing_coords', 'MissingCoordinatesRow', cast(INDEX as varchar) from coords""")
