"""Landing-zone checks: what arrived, when, in what shape, and how often.

These jobs read the raw line tables of both exports and the delivery
manifest. Per-file results come from one grouped aggregate over the lines
(partial aggregation before the shuffle); line-level results are narrow
filters, so nothing funnels a large file into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions import csvline
from civiclean.functions.dates import snapshot_date
from civiclean.functions.text import NULL_TOKEN, is_blank, is_missing, strip_one_cr
from civiclean.operators import profile as prof
from civiclean.operators.clean import CleanSpec, clean_encoded, encoded_rows, finish
from civiclean.operators.fields import with_fields
from civiclean.plans import housing as H
from civiclean.plans import shooting as S
from civiclean.operators.repair import is_housing_header, is_shooting_header, quote_parts
from civiclean.plans.presets import CLEAN_SHOOTING_COLUMNS, HOUSING, SHOOTING
from civiclean.sources.landing import both_line_tables, export_files, housing_lines, shooting_lines
from civiclean.sources.records import read_records

HEADER_WORDS = {"housing": "violationid", "shooting": "incident_key"}
LATE_AFTER_DAYS = 7


def _header_word_for(dataset: F.Column) -> F.Column:
    return F.when(dataset == "housing", F.lit(HEADER_WORDS["housing"])).otherwise(F.lit(HEADER_WORDS["shooting"]))


def _width_for(dataset: F.Column) -> F.Column:
    return F.when(dataset == "housing", F.lit(HOUSING.raw_width)).otherwise(F.lit(SHOOTING.raw_width))


def _verdict(line: F.Column, dataset: F.Column) -> F.Column:
    n = csvline.csv_field_count(line)
    width = _width_for(dataset)
    return (F.when(csvline.header_word(line) == _header_word_for(dataset), F.lit("header"))
            .when(is_blank(line), F.lit("blank"))
            .when(~csvline.well_formed(line), F.lit("bad_quotes"))
            .when(n < width, F.lit("short"))
            .when(n > width, F.lit("long"))
            .otherwise(F.lit("ok")))


def validated(lines: DataFrame, header_word: str, width: int) -> DataFrame:
    """Each line with its verdict and, for short/long/ok, its field count."""
    text = strip_one_cr(F.col("line"))
    v = csvline.verdict(text, header_word, width)
    return (lines.select("line_id", "file_name", "line_no", v.alias("verdict"), csvline.csv_field_count(text).alias("_n"))
            .withColumn("n_fields", F.when(F.col("verdict").isin("short", "long", "ok"), F.col("_n")))
            .drop("_n"))


def quarantine(validated_lines: DataFrame) -> DataFrame:
    """Lines to set aside: every verdict but ok and header."""
    return validated_lines.where(~F.col("verdict").isin("ok", "header"))


def housing_line_validation(spark: SparkSession, root: str) -> DataFrame:
    """A CSV verdict for every raw housing line (41 fields expected)."""
    return validated(housing_lines(spark, root), HEADER_WORDS["housing"], HOUSING.raw_width)


def shooting_line_validation(spark: SparkSession, root: str) -> DataFrame:
    """A CSV verdict for every raw shooting line (21 fields expected)."""
    return validated(shooting_lines(spark, root), HEADER_WORDS["shooting"], SHOOTING.raw_width)


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed file: dataset, file_name, n_lines, arrived_at."""
    lines = both_line_tables(spark, root, ["file_name", "arrived_at"])
    return lines.groupBy("dataset", "file_name").agg(F.count(F.lit(1)).alias("n_lines"),
                                                    F.min("arrived_at").alias("arrived_at"))


def manifest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Landed files against the manifest: missing, unlisted, withdrawn, superseded or ok."""
    landed = landed_files(spark, root).groupBy("file_name").agg(F.sum("n_lines").alias("n_lines"))
    manifest = export_files(spark, root).select("file_name", "status", "replaces")
    replacing = (manifest.where(F.col("replaces").isNotNull())
                 .join(landed.select("file_name"), "file_name", "left_semi")
                 .select(F.col("replaces").alias("file_name")).distinct()
                 .withColumn("superseded", F.lit(True)))
    both = (landed.withColumn("landed", F.lit(True))
            .join(manifest.withColumn("listed", F.lit(True)), "file_name", "full_outer")
            .join(replacing, "file_name", "left"))
    landed_c = F.coalesce(F.col("landed"), F.lit(False))
    listed_c = F.coalesce(F.col("listed"), F.lit(False))
    verdict = (F.when(listed_c & ~landed_c, F.lit("missing"))
               .when(landed_c & ~listed_c, F.lit("unlisted"))
               .when(F.col("status") == "withdrawn", F.lit("withdrawn"))
               .when(F.coalesce(F.col("superseded"), F.lit(False)), F.lit("superseded"))
               .otherwise(F.lit("ok")))
    return both.select("file_name", landed_c.alias("landed"), listed_c.alias("listed"),
                       F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"), verdict.alias("verdict"))


def late_files(spark: SparkSession, root: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Files that landed more than ``late_after_days`` whole days after their snapshot date."""
    files = landed_files(spark, root).withColumn("snapshot_date", snapshot_date("file_name"))
    seconds = F.unix_timestamp("arrived_at") - F.unix_date("snapshot_date").cast("long") * 86400
    days_late = F.floor(seconds / 86400).cast("int")
    return (files.where(F.col("snapshot_date").isNotNull())
            .select("file_name", "dataset", "snapshot_date", "arrived_at", days_late.alias("days_late"))
            .where(F.col("days_late") > late_after_days))


def duplicate_files(spark: SparkSession, root: str) -> DataFrame:
    """Files whose lines equal another file's line for line.

    Files are grouped by a content fingerprint (line count and exact sums
    of two independent hashes of ``(line_no, line)``), then every member is
    checked line by line against its group's least name; only confirmed
    copies are reported. Each copy is joined to one file, never to all
    others in its group.
    """
    lines = both_line_tables(spark, root, ["file_name", "line_no", "line"])
    prints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("line_no", "line").cast("decimal(38,0)")).alias("h2"))
    first = prints.groupBy("n_lines", "h1", "h2").agg(F.min("file_name").alias("same_as"),
                                                       F.count(F.lit(1)).alias("_members"))
    candidates = (prints.join(first.where(F.col("_members") > 1), ["n_lines", "h1", "h2"])
                  .where(F.col("file_name") != F.col("same_as"))
                  .select("file_name", "same_as", "n_lines"))
    member_lines = lines.join(candidates.select("file_name", "same_as"), "file_name")
    # Only the files that copies point to are read for the comparison.
    targets = candidates.select(F.col("same_as").alias("file_name")).distinct()
    target_lines = (lines.join(targets, "file_name", "left_semi")
                    .select(F.col("file_name").alias("same_as"), "line_no", F.col("line").alias("target_line")))
    matched = (member_lines.join(target_lines, ["same_as", "line_no"])
               .where(F.col("line") == F.col("target_line"))
               .groupBy("file_name").agg(F.count(F.lit(1)).alias("_matched")))
    return (candidates.join(matched, "file_name")
            .where(F.col("_matched") == F.col("n_lines"))
            .select("file_name", "same_as", "n_lines"))


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines occurring more than once per export, with copies and files."""
    lines = both_line_tables(spark, root, ["file_name", "line"])
    text = strip_one_cr(F.col("line"))
    data = (lines.select("dataset", "file_name", text.alias("line"))
            .where(~is_blank("line") & ~csvline.header_word(F.col("line")).isin(*HEADER_WORDS.values())))
    per_file = data.groupBy("dataset", "line", "file_name").agg(F.count(F.lit(1)).alias("n"))
    return (per_file.groupBy("dataset", "line")
            .agg(F.sum("n").alias("n_copies"), F.count(F.lit(1)).alias("n_files"))
            .where(F.col("n_copies") > 1))


def schema_drift_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per file: header in place, repeated headers, line endings and field-count range."""
    lines = both_line_tables(spark, root, ["file_name", "line_no", "line"])
    text = strip_one_cr(F.col("line"))
    header = F.when(F.col("dataset") == "housing", F.lit(HOUSING.header)).otherwise(F.lit(SHOOTING.header))
    v = _verdict(text, F.col("dataset"))
    counted = F.when(v.isin("short", "long", "ok"), csvline.csv_field_count(text))
    rows = lines.select(
        "dataset", "file_name",
        ((F.col("line_no") == 1) & (text == header)).alias("_header_ok"),
        csvline.header_word(text).isin(*HEADER_WORDS.values()).alias("_is_header"),
        F.col("line").endswith("\r").alias("_cr"),
        counted.alias("_n"))
    return (rows.groupBy("file_name", "dataset").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.bool_or("_header_ok"), F.lit(False)).alias("header_ok"),
        F.count_if("_is_header").alias("n_header_lines"),
        F.bool_and("_cr").alias("crlf"),
        F.min("_n").alias("min_fields"),
        F.max("_n").alias("max_fields")))


def _audited_fields(spark: SparkSession, root: str) -> DataFrame:
    """Fields (1-based ``position``) of well-formed data lines of both exports."""
    lines = both_line_tables(spark, root, ["line_id", "line"])
    text = strip_one_cr(F.col("line"))
    good = (lines.select("dataset", "line_id", text.alias("line"))
            .where(~is_blank("line")
                   & ~(csvline.header_word(F.col("line")) == _header_word_for(F.col("dataset")))
                   & csvline.well_formed(F.col("line"))))
    return good.select("dataset", "line_id", F.posexplode(csvline.csv_fields(F.col("line"))).alias("position", "value")) \
               .withColumn("position", (F.col("position") + 1).cast("int"))


def unicode_field_audit(spark: SparkSession, root: str) -> DataFrame:
    """Fields per export and position holding non-ASCII or control characters."""
    cells = _audited_fields(spark, root)
    non_ascii = F.col("value").rlike(r"[^\x00-\x7F]")
    control = F.col("value").rlike(r"[\x00-\x1F\xA0]")
    return (cells.where(non_ascii | control)
            .groupBy("dataset", "position")
            .agg(F.count_if(non_ascii).alias("n_non_ascii"), F.count_if(control).alias("n_control")))


def long_field_report(spark: SparkSession, root: str, max_length: int = 255) -> DataFrame:
    """Raw fields longer than ``max_length`` characters."""
    cells = _audited_fields(spark, root)
    length = F.length("value")
    return (cells.where(length > max_length)
            .select("dataset", "line_id", "position", length.cast("int").alias("length")))


def null_counts_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per housing file and position, as in the housing null counts."""
    fields = with_fields(H.repaired(housing_lines(spark, root)), quoted=False, index_col=None)
    return prof.null_counts(fields, HOUSING.width, by=("file_name",))


def housing_records(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Good and quarantined housing CSV records."""
    return read_records(housing_lines(spark, root), HOUSING.header_fields, HEADER_WORDS["housing"])


def shooting_records(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Good and quarantined shooting CSV records."""
    return read_records(shooting_lines(spark, root), SHOOTING.header_fields, HEADER_WORDS["shooting"])


def read_housing_records(spark: SparkSession, root: str) -> DataFrame:
    """The raw housing export as 41-column records, broken records rejoined, bad ones left out."""
    return housing_records(spark, root)[0]


def read_shooting_records(spark: SparkSession, root: str) -> DataFrame:
    """The raw shooting export as 21-column records, broken records rejoined, bad ones left out."""
    return shooting_records(spark, root)[0]


# ---- SQL restatements (DuckDB dialect) of some jobs, used to test them ------

LATE_FILES_SQL = r"""
with files as (
  select file_name, 'housing' as dataset, min(arrived_at) as arrived_at from housing_lines group by file_name
  union all
  select file_name, 'shooting', min(arrived_at) from shooting_lines group by file_name
), dated as (
  select *, try_cast(regexp_extract(file_name, 'snapshot=(\d{4}-\d{2}-\d{2})', 1) as date) as snapshot_date from files
)
select file_name, dataset, snapshot_date, arrived_at,
       cast(floor((epoch(arrived_at) - epoch(cast(snapshot_date as timestamp))) / 86400) as integer) as days_late
from dated
where snapshot_date is not null
  and floor((epoch(arrived_at) - epoch(cast(snapshot_date as timestamp))) / 86400) > 7"""

MANIFEST_RECONCILIATION_SQL = """
with landed as (
  select file_name, count(*) as n_lines from (
    select file_name from housing_lines union all select file_name from shooting_lines) group by file_name
), superseded as (
  select distinct e.replaces as file_name from export_files e join landed l on l.file_name = e.file_name
  where e.replaces is not null
)
select coalesce(l.file_name, e.file_name) as file_name,
       l.file_name is not null as landed,
       e.file_name is not null as listed,
       coalesce(l.n_lines, 0) as n_lines,
       case when e.file_name is not null and l.file_name is null then 'missing'
            when l.file_name is not null and e.file_name is null then 'unlisted'
            when e.status = 'withdrawn' then 'withdrawn'
            when s.file_name is not null then 'superseded'
            else 'ok' end as verdict
from landed l
full outer join export_files e on e.file_name = l.file_name
left join superseded s on s.file_name = coalesce(l.file_name, e.file_name)"""

DUPLICATE_LINES_SQL = r"""
with lines as (
  select 'housing' as dataset, file_name, line from housing_lines
  union all
  select 'shooting', file_name, line from shooting_lines
), stripped as (
  select dataset, file_name, case when suffix(line, chr(13)) then left(line, length(line) - 1) else line end as line
  from lines
)
select dataset, line, count(*) as n_copies, count(distinct file_name) as n_files
from stripped
where not regexp_matches(line, '\A[\x00-\x20]*\z')
  and lower(regexp_replace(split_part(line, ',', 1), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'))
      not in ('violationid', 'incident_key')
group by dataset, line
having count(*) > 1"""


def housing_records_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Housing records set aside by the record reader, with their first line and reason."""
    return housing_records(spark, root)[1]


def shooting_records_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Shooting records set aside by the record reader, with their first line and reason."""
    return shooting_records(spark, root)[1]


def line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of both exports that fail the CSV line checks, with their verdict."""
    h = quarantine(housing_line_validation(spark, root)).select(F.lit("housing").alias("dataset"), "*")
    s = quarantine(shooting_line_validation(spark, root)).select(F.lit("shooting").alias("dataset"), "*")
    return h.unionByName(s)


def housing_record_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per named column of the good housing CSV records.

    Unlike the line profile, fields here follow CSV rules (quoted commas and
    doubled quotes read as CSV, broken records rejoined), so a quoted
    description never shifts the columns after it. Columns with no missing
    value are omitted.
    """
    from civiclean.functions.text import is_missing

    good = read_housing_records(spark, root)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), is_missing(F.col(c)).alias("m"))
                      for c in HOUSING.header_fields])
    return (good.select(F.inline(cells)).where("m")
            .groupBy("column_name").agg(F.count(F.lit(1)).alias("n_missing")))


def cleaned_shooting_records(spark: SparkSession, root: str, with_order_text: bool = False) -> DataFrame:
    """The shooting table cleaned by the rules of ``clean_shooting``, but from CSV records instead of split lines."""
    text = lambda c: F.when(is_missing(c), F.lit(NULL_TOKEN)).otherwise(F.replace(c, F.lit(","), F.lit("")))
    rows = read_shooting_records(spark, root).select(
        *[(c.encoder or text)(F.col(c.name)).alias(c.name) for c in SHOOTING.clean.columns])
    cleaned = clean_encoded(rows, SHOOTING.clean, with_order_text)
    return cleaned.select(*CLEAN_SHOOTING_COLUMNS, *(["_order_text"] if with_order_text else []))


def clean_shooting_records(spark: SparkSession, root: str) -> DataFrame:
    """The shooting table cleaned from CSV records, whose quotes and broken lines can't shift columns."""
    return cleaned_shooting_records(spark, root)


def line_fates(lines: DataFrame, dropped: DataFrame, fields: DataFrame, spec: CleanSpec) -> DataFrame:
    """``file_name, fate, n_lines``: where the lines of each file end on their way to a cleaned table.

    ``dropped`` has ``file_name, fate`` of lines that are dropped before they are split, and ``fields`` the split lines.
    Every step takes its lines from the fate that they would have had without it. A row's first line stands for all
    its copies; it is the least of a grouping, so a row that very many lines share is never gathered.
    """
    def moves(rows: DataFrame, n: F.Column, taken: str, given: str) -> DataFrame:
        counts = rows.groupBy("file_name").agg(n.alias("n"))
        return counts.select("file_name", F.inline(F.array(*[
            F.struct(F.lit(fate).alias("fate"), (sign * F.col("n")).alias("n")) for fate, sign in ((taken, -1), (given, 1))])))

    every = F.count(F.lit(1))
    names = [c.name for c in spec.columns]
    encoded = encoded_rows(fields, spec, keep=("file_name", "line_id"))
    firsts = (encoded.groupBy(*names).agg(F.min(F.struct("line_id", "file_name")).alias("first"))
              .select("first.file_name", *names))
    steps = [lines.groupBy("file_name").agg(every.alias("n")).select("file_name", F.lit("short").alias("fate"), "n"),
             dropped.groupBy("file_name", "fate").agg(every.alias("n")),
             dropped.groupBy("file_name").agg((-every).alias("n")).select("file_name", F.lit("short").alias("fate"), "n"),
             moves(encoded, every, "short", "duplicate"), moves(firsts, every, "duplicate", "no_coordinates"),
             moves(finish(firsts, spec), every, "no_coordinates", "kept")]
    out = steps[0]
    for step in steps[1:]:
        out = out.unionByName(step)
    return out.groupBy("file_name", "fate").agg(F.sum("n").alias("n_lines")).where("n_lines > 0")


def cleaning_loss_by_file(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of each file the cleaners keep, and which step loses the others."""
    housing, shooting = housing_lines(spark, root), shooting_lines(spark, root)
    fate = F.when(is_housing_header("line"), F.lit("header")).when(~quote_parts("line").isin(1, 3), F.lit("bad_quotes"))
    losses = [
        ("housing", housing, housing.select("file_name", fate.alias("fate")).where("fate is not null"), H.fields_unindexed(housing), HOUSING),
        ("shooting", shooting, shooting.where(is_shooting_header("line")).select("file_name", F.lit("header").alias("fate")),
         S.fields_unindexed(shooting), SHOOTING)]
    found = [line_fates(lines, dropped, fields, preset.clean).select(F.lit(name).alias("dataset"), "file_name", "fate", "n_lines")
             for name, lines, dropped, fields, preset in losses]
    return found[0].unionByName(found[1])
