"""Structured Streaming versions of the repair, profile and clean jobs.

Export files land in a folder as they arrive; each job reads the folder
as a file stream of line rows (``line_id, file_name, line_no, line,
arrived_at``) and keeps its progress and state in a checkpoint folder, so
a stopped job resumes where it left off with no row lost or counted
twice. Row outputs go to Parquet file sinks (exactly once through the
sink's commit log); running totals are stateful aggregations published
after every micro-batch by overwriting a small result table.

Every ``start_*`` function returns the started queries. The default
trigger processes everything available and stops, which suits scheduled
runs; pass ``trigger={"processingTime": "1 minute"}`` to keep running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civiclean.functions.dates import lenient_date, snapshot_date
from civiclean.functions.text import field
from civiclean.operators import profile as prof
from civiclean.operators.clean import encoded_rows, finish
from civiclean.operators.fields import with_fields
from civiclean.operators.repair import is_shooting_header, repair_quotes, with_quote_parts
from civiclean.plans import housing as H
from civiclean.plans import shooting as S
from civiclean.plans.presets import CLEAN_HOUSING_COLUMNS, CLEAN_SHOOTING_COLUMNS, HOUSING, SHOOTING
from civiclean.sources.landing import LINE_SCHEMA

DEFAULT_TRIGGER = {"availableNow": True}
LATE_AFTER_DAYS = 7


def read_landing(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Line rows of the files landing in ``folder``, oldest files first."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _append(df: DataFrame, path: str, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    return (df.writeStream.format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint)
            .queryName(name).trigger(**trigger).start())


def _publish(df: DataFrame, path: str, checkpoint: str, trigger: dict, name: str,
             reshape=None) -> StreamingQuery:
    """Run a stateful aggregation and overwrite ``path`` with its full result after each batch.

    Rewriting the same batch after a restart writes the same table, so the
    published result is exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = reshape(batch) if reshape else batch
        out.write.mode("overwrite").parquet(path)

    return (df.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint).queryName(name).trigger(**trigger).start())


# ---- housing ---------------------------------------------------------------

def start_prepare_housing(lines: DataFrame, out: str, rejects: str, checkpoint: str,
                          trigger: dict = DEFAULT_TRIGGER) -> list[StreamingQuery]:
    """Append repaired lines (``line_id, line``) to ``out`` and rejected lines with parts to ``rejects``."""
    repaired = repair_quotes(lines.select("line_id", "line"))
    rejected = (with_quote_parts(lines.select("line_id", "file_name", "line_no", "line"))
                .where(~F.col("parts").isin(1, 3)).select("line_id", "file_name", "line_no", "parts", "line"))
    return [_append(repaired, out, f"{checkpoint}/repaired", trigger, "prepare_housing"),
            _append(rejected, rejects, f"{checkpoint}/rejects", trigger, "housing_rejects")]


def start_housing_null_counts(lines: DataFrame, out: str, checkpoint: str,
                              trigger: dict = DEFAULT_TRIGGER) -> list[StreamingQuery]:
    """Running missing-value counts per position of the repaired housing lines."""
    fields = H.fields_unindexed(lines.select("line_id", "file_name", "line"))
    counts = prof.null_counts(fields, HOUSING.width)
    return [_publish(counts, out, checkpoint, trigger, "housing_null_counts")]


def start_clean_housing(lines: DataFrame, out: str, checkpoint: str,
                        trigger: dict = DEFAULT_TRIGGER) -> list[StreamingQuery]:
    """Append cleaned housing rows not seen before; deduplication state spans the whole stream."""
    fields = H.fields_unindexed(lines.select("line_id", "file_name", "line"))
    rows = encoded_rows(fields, HOUSING.clean).dropDuplicates()
    cleaned = finish(rows, HOUSING.clean).select(*CLEAN_HOUSING_COLUMNS)
    return [_append(cleaned, out, checkpoint, trigger, "clean_housing")]


# ---- shooting --------------------------------------------------------------

def _shooting_fields(lines: DataFrame) -> DataFrame:
    return with_fields(lines.where(~is_shooting_header("line")), quoted=True, index_col=None)


def start_shooting_date_range(lines: DataFrame, out: str, checkpoint: str,
                              trigger: dict = DEFAULT_TRIGGER) -> list[StreamingQuery]:
    """Running earliest and latest lenient occurrence date."""
    dated = S.dated_rows(_shooting_fields(lines))
    d = lenient_date(field(F.col("fields"), SHOOTING.date_pos))
    agg = dated.agg(F.min(d).alias("FirstDate"), F.max(d).alias("LastDate"))
    return [_publish(agg, out, checkpoint, trigger, "shooting_date_range")]


def start_clean_shooting(lines: DataFrame, out: str, checkpoint: str,
                         trigger: dict = DEFAULT_TRIGGER) -> list[StreamingQuery]:
    """Append cleaned shooting rows; duplicates are dropped before lowercasing, across all batches."""
    rows = encoded_rows(_shooting_fields(lines), SHOOTING.clean).dropDuplicates()
    cleaned = finish(rows, SHOOTING.clean).select(*CLEAN_SHOOTING_COLUMNS)
    return [_append(cleaned, out, checkpoint, trigger, "clean_shooting")]


def start_shooting_missing_coordinates(lines: DataFrame, out: str, checkpoint: str,
                                       trigger: dict = DEFAULT_TRIGGER) -> list[StreamingQuery]:
    """Append ``line_id, file_name`` of every line without usable coordinates."""
    fields = _shooting_fields(lines.select("line_id", "file_name", "line"))
    flagged = prof.missing_coordinates(fields, SHOOTING.lat_pos, SHOOTING.lon_pos, SHOOTING.coords_max_fields,
                                       SHOOTING.coords_tokens, keep=("line_id", "file_name"))
    return [_append(flagged, out, checkpoint, trigger, "shooting_missing_coordinates")]


# ---- both exports ----------------------------------------------------------

def _tagged(housing: DataFrame, shooting: DataFrame, cols: list[str]) -> DataFrame:
    return (housing.select(F.lit("housing").alias("dataset"), *cols)
            .unionByName(shooting.select(F.lit("shooting").alias("dataset"), *cols)))


def start_daily_arrivals(housing: DataFrame, shooting: DataFrame, out: str, checkpoint: str,
                         trigger: dict = DEFAULT_TRIGGER) -> list[StreamingQuery]:
    """Running files and lines per dataset and UTC arrival day; no line is dropped as late.

    State is kept per file (a file lands whole), and each publication
    rolls the per-file counts up to days.
    """
    lines = _tagged(housing, shooting, ["file_name", "arrived_at"])
    utc_day = F.date_from_unix_date(F.floor(F.unix_timestamp("arrived_at") / 86400).cast("int"))
    per_file = lines.groupBy("dataset", utc_day.alias("day"), "file_name").agg(F.count(F.lit(1)).alias("n"))

    def per_day(batch: DataFrame) -> DataFrame:
        return batch.groupBy("dataset", "day").agg(F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n_lines"))

    return [_publish(per_file, out, checkpoint, trigger, "daily_arrivals", reshape=per_day)]


def start_snapshot_lateness(housing: DataFrame, shooting: DataFrame, out: str, late_lines: str, checkpoint: str,
                            trigger: dict = DEFAULT_TRIGGER, late_after_days: int = LATE_AFTER_DAYS) -> list[StreamingQuery]:
    """Running on-time and late line counts per dataset and snapshot; late lines appended aside."""
    lines = _tagged(housing, shooting, ["line_id", "file_name", "line_no", "line", "arrived_at"])
    lines = lines.withColumn("snapshot_date", snapshot_date("file_name")).where(F.col("snapshot_date").isNotNull())
    day = 86_400_000_000
    waited = F.unix_micros("arrived_at") - F.unix_date("snapshot_date").cast("long") * day
    lines = lines.withColumn("late", waited > late_after_days * day)
    counts = lines.groupBy("dataset", "snapshot_date").agg(
        F.count_if(~F.col("late")).alias("n_on_time"), F.count_if("late").alias("n_late"))
    late = lines.where("late").drop("late")
    return [_publish(counts, out, f"{checkpoint}/counts", trigger, "snapshot_lateness"),
            _append(late, late_lines, f"{checkpoint}/late", trigger, "late_lines")]


def start_line_quarantine(housing: DataFrame, shooting: DataFrame, out: str, checkpoint: str,
                          trigger: dict = DEFAULT_TRIGGER) -> list[StreamingQuery]:
    """Append every landed line that fails the CSV line checks, with dataset and verdict."""
    from civiclean.plans.landing import HEADER_WORDS, quarantine, validated
    from civiclean.plans.presets import HOUSING as HP, SHOOTING as SP

    h = quarantine(validated(housing, HEADER_WORDS["housing"], HP.raw_width)).select(F.lit("housing").alias("dataset"), "*")
    s = quarantine(validated(shooting, HEADER_WORDS["shooting"], SP.raw_width)).select(F.lit("shooting").alias("dataset"), "*")
    return [_append(h.unionByName(s), out, checkpoint, trigger, "line_quarantine")]


def wait_all(queries: list[StreamingQuery]) -> None:
    """Block until every query stops; raise if any failed."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")

