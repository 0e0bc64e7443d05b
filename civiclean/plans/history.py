"""Tables of housing violations that grow with every monthly export.

The exports repeat each violation with its state of the day. Three tables are
kept together, in versions of one folder:

- ``sightings``: the state of each violation in each export file. A version
  holds those of the files that were new to it;
- ``periods``: how long each violation had which state;
- ``current``: the latest record of each violation.

An update reads only files that are new, and then works out anew the violations
that appear in them or in a file that was withdrawn or restored since. All others
keep their rows. So exports may arrive late, twice or in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclean.plans import housing as H
from civiclean.plans import violations as V
from civiclean.session import fresh_folder, materialize
from civiclean.sinks.versions import complete_versions, write_version
from civiclean.sources.landing import export_files, housing_lines


def sightings_in(lines: DataFrame) -> DataFrame:
    """The last line of each violation in each file: ``violation_id``, ``file_name`` and its state."""
    rows = V.violations_in(H.repaired(lines)).select(
        "violation_id", "file_name", F.struct("line_id", "snapshot_date", *V.state_columns()).alias("s"))
    return rows.groupBy("violation_id", "file_name").agg(F.max("s").alias("s")).select("violation_id", "file_name", "s.*")


def periods_of(sightings: DataFrame) -> DataFrame:
    """Runs of snapshots in which a violation keeps its severity and status.

    ``valid_to`` is the start of the next period, null for the last. Snapshots that lack the violation don't end a
    period. Sightings without a snapshot date come before all others.
    """
    state = F.struct("severity", "violation_status")
    daily = (sightings.groupBy("violation_id", "snapshot_date").agg(F.max(F.struct("line_id", state.alias("state"))).alias("s"))
             .select("violation_id", "snapshot_date", "s.state"))
    in_time = Window.partitionBy("violation_id").orderBy("snapshot_date")
    changes = (~F.col("state").eqNullSafe(F.lag("state").over(in_time))).cast("int")
    runs = daily.withColumn("changes", changes).withColumn("run", F.sum("changes").over(in_time))
    periods = runs.groupBy("violation_id", "run").agg(
        F.min(F.struct("snapshot_date", "state")).alias("first"), F.count(F.lit(1)).alias("n_snapshots"))
    start = F.col("first.snapshot_date")
    return periods.select(
        "violation_id", start.alias("valid_from"), F.lead(start).over(Window.partitionBy("violation_id").orderBy("run")).alias("valid_to"),
        "first.state.severity", "first.state.violation_status", "n_snapshots")


def current_of(sightings: DataFrame) -> DataFrame:
    """The latest record of each violation, ties to the greatest line_id."""
    latest = F.max(F.struct("snapshot_date", "line_id", *[c for c in V.STATE_COLUMNS if c not in ("snapshot_date", "line_id")]))
    return sightings.groupBy("violation_id").agg(latest.alias("s")).select("violation_id", *[f"s.{c}" for c in V.STATE_COLUMNS])


def update_violation_tables(spark: SparkSession, lines: DataFrame, manifest: DataFrame, folder: str) -> int:
    """Bring the tables in ``folder`` up to date with the landed ``lines``; return the version that counts now.

    ``lines`` may hold all files or only new ones, each of them whole. ``manifest`` tells which files are withdrawn.
    Nothing is written if no file is new and none was withdrawn or restored.
    """
    versions = complete_versions(spark, folder)
    table = lambda name, version: spark.read.parquet(f"{folder}/version={version}/{name}")
    landed = lines.select("file_name").distinct()
    known = table("files", versions[-1]) if versions else landed.limit(0).withColumn("withdrawn", F.lit(False))
    withdrawn = manifest.where("status = 'withdrawn'").select("file_name", F.lit(True).alias("withdrawn")).distinct()
    files = (known.select("file_name").union(landed).distinct().join(withdrawn, "file_name", "left")
             .select("file_name", F.coalesce("withdrawn", F.lit(False)).alias("withdrawn")))
    changed = materialize(files.join(known, ["file_name", "withdrawn"], "left_anti"), "changed-files")
    if versions and changed.isEmpty():
        return versions[-1]

    new_files = changed.join(known, "file_name", "left_anti").select("file_name")
    new = materialize(sightings_in(lines.join(new_files, "file_name", "left_semi")), "new-sightings")
    every = new
    for version in versions:
        every = every.unionByName(table("sightings", version))
    affected = materialize(every.join(changed, "file_name", "left_semi").select("violation_id").distinct(), "affected-violations")
    usable = every.join(affected, "violation_id", "left_semi").join(files.where("withdrawn"), "file_name", "left_anti")
    tables = {"sightings": new, "periods": periods_of(usable), "current": current_of(usable), "files": files}
    if versions:
        for name in ("periods", "current"):
            tables[name] = tables[name].unionByName(table(name, versions[-1]).join(affected, "violation_id", "left_anti"))
    return write_version(spark, folder, tables)


def violation_history(spark: SparkSession, root: str) -> DataFrame:
    """The dated periods in which each violation kept its severity and status, withdrawn files skipped."""
    folder = fresh_folder(spark, "violation-tables")
    version = update_violation_tables(spark, housing_lines(spark, root), export_files(spark, root), folder)
    return spark.read.parquet(f"{folder}/version={version}/periods")
