"""Housing-violation jobs: repair, index, profile and clean.

Functions named after a job take ``(spark, root)``, where ``root`` is a
folder of Parquet tables holding ``housing_lines``; the others take and
return DataFrames so they compose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.codes import (HOUSING_CLASS, HOUSING_CLASS_DEFAULT, SEVERITY, STATUS_FLAG,
                                       STATUS_FLAG_DEFAULT, severity)
from civiclean.functions.text import field
from civiclean.operators import profile as prof
from civiclean.operators.clean import clean_rows, duplicate_groups
from civiclean.operators.fields import with_fields
from civiclean.operators.indexing import dense_index, indexes_where
from civiclean.operators.repair import quote_histogram, quoted_lines, repair_quotes, repair_rejects
from civiclean.plans import reports as rep
from civiclean.plans.presets import CLEAN_HOUSING_COLUMNS, HOUSING
from civiclean.sinks.files import csv_line
from civiclean.sources.landing import housing_lines

P = HOUSING
REPORTS = ("nulls", "dates", "missing_coords", "statuses")


# ---- composable steps -------------------------------------------------------

def repaired(lines: DataFrame) -> DataFrame:
    """Repaired lines with ``line_id`` and ``file_name``."""
    return repair_quotes(lines.select("line_id", "file_name", "line"))


def data_lines(lines: DataFrame) -> DataFrame:
    """The lines that get a number: ``line_id, line``, repaired."""
    return repaired(lines).select("line_id", "line")


def indexed(lines: DataFrame) -> DataFrame:
    """Repaired lines numbered 1..N in line_id order: ``INDEX, line``."""
    return dense_index(data_lines(lines), "line_id").select("INDEX", "line")


def fields_unindexed(lines: DataFrame) -> DataFrame:
    """Split repaired lines, for jobs that never read the row number."""
    return with_fields(repaired(lines), quoted=False, index_col=None)


def null_counts_of(fields: DataFrame) -> DataFrame:
    return prof.null_counts(fields, P.width)


def date_range_of(fields: DataFrame) -> DataFrame:
    wide = fields.where(F.col("n_trimmed") >= P.date_min_fields)
    return prof.date_range(wide, field(F.col("fields"), P.date_pos))


def missing_coordinates_of(fields: DataFrame) -> DataFrame:
    return prof.missing_coordinates(fields, P.lat_pos, P.lon_pos, P.coords_max_fields, P.coords_tokens)


def status_values_of(fields: DataFrame) -> DataFrame:
    return prof.distinct_values(fields, 29, 30)


def profile_of(fields: DataFrame) -> DataFrame:
    """The housing ``REPORTS`` from split, indexed lines, as one long table."""
    return rep.profile_reports(fields, P, F.col("n_trimmed") >= P.date_min_fields, status_pos=29)


def cleaned_of(fields: DataFrame) -> DataFrame:
    return clean_rows(fields, P.clean).select(*CLEAN_HOUSING_COLUMNS)


def csv_lines_of(cleaned: DataFrame) -> DataFrame:
    """The cleaned file's lines: the header, then rows in UTF-8 byte order."""
    spark = cleaned.sparkSession
    body = cleaned.select(csv_line(CLEAN_HOUSING_COLUMNS).alias("text"))
    numbered = dense_index(body, "text", index_col="line_no").select((F.col("line_no") + 1).alias("line_no"), "text")
    header = spark.range(1).select(F.lit(1).cast("long").alias("line_no"), F.lit(",".join(CLEAN_HOUSING_COLUMNS)).alias("text"))
    return header.unionByName(numbered)


# ---- jobs over a folder of tables -------------------------------------------

def repair_housing_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines with quoting repaired and lowercased; headers and unusable lines dropped."""
    return repaired(housing_lines(spark, root)).select("line_id", "line")


def prepare_housing(spark: SparkSession, root: str) -> DataFrame:
    """Repaired lines numbered densely from 1 in source order."""
    return indexed(housing_lines(spark, root))


def housing_quote_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Non-header lines per number of quote-separated pieces."""
    return quote_histogram(housing_lines(spark, root).select("line"))


def housing_quoted_lines(spark: SparkSession, root: str) -> DataFrame:
    """Non-header lines holding exactly one quoted section, unchanged."""
    return quoted_lines(housing_lines(spark, root).select("line_id", "line"))


def housing_repair_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines the repair drops, with their source and part count."""
    return (repair_rejects(housing_lines(spark, root).select("line_id", "file_name", "line_no", "line"))
            .select("line_id", "file_name", "line_no", "parts", "line"))


def housing_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per position of the indexed lines, short lines padded to 42."""
    return null_counts_of(fields_unindexed(housing_lines(spark, root)))


def housing_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest lenient inspection date."""
    return date_range_of(fields_unindexed(housing_lines(spark, root)))


def housing_missing_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Row numbers of lines lacking a coordinate or ending before the fields after them."""
    test = prof.lacks_coordinates(P.lat_pos, P.lon_pos, P.coords_max_fields, P.coords_tokens)
    return indexes_where(fields_unindexed(housing_lines(spark, root)), test, "line_id")


def housing_status_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lowercased, untrimmed current-status texts."""
    return status_values_of(fields_unindexed(housing_lines(spark, root)))


def profile_housing(spark: SparkSession, root: str) -> DataFrame:
    """All four housing reports as one long table."""
    fields = with_fields(prepare_housing(spark, root), quoted=False)
    return profile_of(fields)


def housing_status_severity(spark: SparkSession, root: str) -> DataFrame:
    """Each raw current-status text the cleaner meets, its severity and line count."""
    wide = fields_unindexed(housing_lines(spark, root)).where(F.col("n_fields") >= P.clean.min_fields)
    return (prof.codebook(wide, field(F.col("fields"), 29), severity, "status_text")
            .select("status_text", F.col("code").alias("severity"), "n_lines"))


def clean_housing(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned, deduplicated housing table with encoded codes and a point column."""
    return cleaned_of(fields_unindexed(housing_lines(spark, root)))


def clean_housing_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows with the number of input lines merged into each."""
    return duplicate_groups(fields_unindexed(housing_lines(spark, root)), P.clean)


def write_cleaned_housing_csv(spark: SparkSession, root: str) -> DataFrame:
    """The lines of the cleaned housing CSV file, numbered from 1."""
    return csv_lines_of(clean_housing(spark, root))


def split_housing_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every indexed line split at each comma, with field counts."""
    fields = with_fields(prepare_housing(spark, root), quoted=False)
    return fields.select("INDEX", "fields", "n_fields", F.col("n_trimmed").alias("n_fields_trimmed"))


def housing_width_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Indexed lines per field count."""
    fields = fields_unindexed(housing_lines(spark, root))
    return fields.groupBy("n_fields").agg(F.count(F.lit(1)).alias("n_lines"))


# ---- SQL restatements (DuckDB dialect) of some jobs, used to test them ------

# Non-header housing lines with their quote part count.
_QUOTE_PARTS_CTE = r"""
with tagged as (
  select line_id, file_name, line_no, line,
         length(regexp_replace(line, '"+\z', '')) - length(replace(regexp_replace(line, '"+\z', ''), '"', '')) + 1 as parts,
         regexp_replace(line, '"+\z', '') as core
  from housing_lines
  where split_part(split_part(line, '"', 1), ',', 1) <> 'ViolationID'
)"""

QUOTE_HISTOGRAM_SQL = _QUOTE_PARTS_CTE + """
select cast(parts as integer) as parts, count(*) as n_lines from tagged group by parts"""

QUOTED_LINES_SQL = _QUOTE_PARTS_CTE + """
select line_id, line from tagged where parts = 3"""

REPAIR_REJECTS_SQL = _QUOTE_PARTS_CTE + """
select line_id, file_name, line_no, cast(parts as integer) as parts, line from tagged where parts not in (1, 3)"""

_REPAIRED_SELECT = """
select line_id,
       lower(case when parts = 1 then line
                  else split_part(core, '"', 1) || replace(split_part(core, '"', 2), ',', '') || split_part(core, '"', 3)
             end) as line
from tagged where parts in (1, 3)"""

REPAIRED_LINES_SQL = _QUOTE_PARTS_CTE + _REPAIRED_SELECT

INDEXED_LINES_SQL = "select row_number() over (order by line_id) as INDEX, line from (" + REPAIRED_LINES_SQL + ")"

WIDTH_HISTOGRAM_SQL = ("select cast(len(string_split(line, ',')) + 1 as integer) as n_fields, count(*) as n_lines from ("
                       + REPAIRED_LINES_SQL + ") group by 1")

# Fields of the indexed repaired lines (placeholder row number), 1-based list.
_FIELDS_CTE = ", fields as (select string_split('0,' || line, ',') as a from (" + _REPAIRED_SELECT + "))"


def _missing_sql(v: str) -> str:
    return rf"({v} is null or regexp_matches({v}, '\A[\x00-\x20]*\z') or {v} = '(null)')"


def _trim_sql(v: str) -> str:
    return r"regexp_replace(" + v + r", '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')"


NULL_COUNTS_SQL = _QUOTE_PARTS_CTE + _FIELDS_CTE + """
, cells as (select a, unnest(range(0, greatest(len(a), 42))) as i from fields)
select 'Column' || i as column_name, count(*) as n_missing from cells
where i >= len(a) or """ + _missing_sql("a[i + 1]") + """
group by i"""

DATE_RANGE_SQL = _QUOTE_PARTS_CTE + _FIELDS_CTE + r"""
, trimmed as (select a, len(a) - length(regexp_extract(array_to_string(a, ','), ',*\z')) as n from fields)
, parts as (
  select try_cast(regexp_extract(a[18], '\A[ \t]*(\d{1,4})/(\d{1,4})/(\d{1,4})(\D|\z)', 1) as integer) as m,
         try_cast(regexp_extract(a[18], '\A[ \t]*(\d{1,4})/(\d{1,4})/(\d{1,4})(\D|\z)', 2) as integer) as d,
         try_cast(regexp_extract(a[18], '\A[ \t]*(\d{1,4})/(\d{1,4})/(\d{1,4})(\D|\z)', 3) as integer) as y
  from trimmed where n >= 18)
, dates as (
  select make_date(cast((y * 12 + m - 1) // 12 as bigint), cast((y * 12 + m - 1) % 12 + 1 as bigint), 1) + (d - 1) as dt
  from parts where y > 0)
select min(dt) as FirstDate, max(dt) as LastDate from dates"""

def _severity_sql(v: str) -> str:
    key = f"lower({_trim_sql(v)})"
    arms = " ".join(f"when '{label}' then {code}" for label, code in SEVERITY.items())
    return f"coalesce(case {key} {arms} end, -1)"


def _code_sql(v: str, table: dict[str, int], default: int, trim: bool = True) -> str:
    key = f"lower({_trim_sql(v)})" if trim else f"lower({v})"
    arms = " ".join(f"when '{k}' then {c}" for k, c in table.items())
    return f"coalesce(case {key} {arms} end, {default})"


STATUS_SEVERITY_SQL = _QUOTE_PARTS_CTE + _FIELDS_CTE + """
select a[30] as status_text, cast(""" + _severity_sql("a[30]") + """ as integer) as severity, count(*) as n_lines
from fields where len(a) >= 42 group by a[30]"""


def _text_sql(v: str) -> str:
    return f"case when {_missing_sql(v)} then '(null)' else regexp_replace({v}, '\\A\"|\"\\z|,', '', 'g') end"


_ENCODED_SELECT = """
  select
    """ + _text_sql("a[6]") + """ as Borough,
    """ + _text_sql("a[10]") + """ as StreetName,
    """ + _text_sql("a[12]") + """ as Postcode,
    cast(""" + _code_sql("a[17]", HOUSING_CLASS, HOUSING_CLASS_DEFAULT) + """ as integer) as Class,
    """ + _text_sql("a[18]") + """ as InspectionDate,
    cast(""" + _severity_sql("a[30]") + """ as integer) as CurrentStatus,
    cast(""" + _code_sql("a[33]", STATUS_FLAG, STATUS_FLAG_DEFAULT) + """ as integer) as ViolationStatus,
    cast(""" + _code_sql("a[34]", STATUS_FLAG, STATUS_FLAG_DEFAULT) + """ as integer) as RentImpairing,
    """ + _text_sql("a[35]") + """ as Latitude,
    """ + _text_sql("a[36]") + """ as Longitude
  from fields where len(a) >= 42"""

_CLEAN_TAIL = """
, lowered as (
  select lower(Borough) as Borough, lower(StreetName) as StreetName, lower(Postcode) as Postcode, Class,
         lower(InspectionDate) as InspectionDate, CurrentStatus, ViolationStatus, RentImpairing,
         lower(Latitude) as Latitude, lower(Longitude) as Longitude{extra}
  from encoded)
select Borough, StreetName, Postcode, Class, InspectionDate, CurrentStatus, ViolationStatus, RentImpairing,
       Latitude, Longitude, 'POINT (' || Latitude || ' ' || Longitude || ')' as POINT{extra}
from lowered
where Latitude <> '(null)' and not regexp_matches(Latitude, '\\A[\\x00-\\x20]*\\z')
  and Longitude <> '(null)' and not regexp_matches(Longitude, '\\A[\\x00-\\x20]*\\z')"""

CLEAN_HOUSING_SQL = (_QUOTE_PARTS_CTE + _FIELDS_CTE + ", encoded as (select distinct * from (" + _ENCODED_SELECT + "))"
                     + _CLEAN_TAIL.format(extra=""))

DUPLICATE_GROUPS_SQL = (_QUOTE_PARTS_CTE + _FIELDS_CTE + ", encoded as (select *, count(*) as n_source_lines from ("
                        + _ENCODED_SELECT + ") group by all)" + _CLEAN_TAIL.format(extra=", n_source_lines"))

# The split fields ``a`` (1-based, placeholder row number) of every repaired line.
FIELDS_SQL_PREFIX = _QUOTE_PARTS_CTE + _FIELDS_CTE

STATUS_VALUES_SQL = FIELDS_SQL_PREFIX + """
select distinct lower(a[30]) as value from fields where len(a) >= 30"""

MISSING_COORDINATES_SQL = """
with indexed as (""" + INDEXED_LINES_SQL + r"""),
split as (
  select INDEX, string_split(INDEX || ',' || line, ',') as a,
         length(regexp_extract(INDEX || ',' || line, ',*\z')) as n_trailing
  from indexed)
select INDEX from split
where len(a) - n_trailing <= 36 or """ + _missing_sql("a[35]") + " or " + _missing_sql("a[36]")


def _mdy_sql(d: str) -> str:
    return (f"lpad(cast(month({d}) as varchar), 2, '0') || '/' || lpad(cast(day({d}) as varchar), 2, '0') || '/' "
            f"|| lpad(cast(year({d}) as varchar), 4, '0')")


PROFILE_SQL = ("with nulls as (" + NULL_COUNTS_SQL + "), dates as (" + DATE_RANGE_SQL + "), coords as ("
               + MISSING_COORDINATES_SQL + "), statuses as (" + STATUS_VALUES_SQL + """)
select 'nulls' as report, column_name as item, cast(n_missing as varchar) as value from nulls
union all select 'dates', 'FirstDate', """ + _mdy_sql("FirstDate") + """ from dates
union all select 'dates', 'LastDate', """ + _mdy_sql("LastDate") + """ from dates
union all select 'missing_coords', 'MissingCoordinatesRow', cast(INDEX as varchar) from coords
union all select 'statuses', value, null from statuses""")

CSV_LINES_SQL = ("with cleaned as (" + CLEAN_HOUSING_SQL + """)
select 1 as line_no, '""" + ",".join(CLEAN_HOUSING_COLUMNS) + """' as text
union all
select row_number() over (order by text) + 1, text from (
  select concat_ws(',', Borough, StreetName, Postcode, Class, InspectionDate, CurrentStatus, ViolationStatus,
                   RentImpairing, Latitude, Longitude, POINT) as text
  from cleaned)""")

SPLIT_FIELDS_SQL = """
with indexed as (""" + INDEXED_LINES_SQL + r""")
select INDEX, string_split(INDEX || ',' || line, ',') as fields,
       cast(len(string_split(INDEX || ',' || line, ',')) as integer) as n_fields,
       cast(len(string_split(INDEX || ',' || line, ',')) - length(regexp_extract(INDEX || ',' || line, ',*\z'))
            as integer) as n_fields_trimmed
from indexed"""
