"""Writers that persist the jobs' results where a data team keeps them.

Each function runs a job and writes its result: text folders for line
outputs, Parquet tables for quarantines and records, key/value report
folders for profiles. Every writer refuses an existing target (Spark's
default save mode), except the violation tables, which are merged into by
adding a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.operators.fields import with_fields
from civiclean.plans import housing as H
from civiclean.plans import landing as L
from civiclean.plans import shooting as S
from civiclean.plans.history import update_violation_tables
from civiclean.plans.reports import write_reports
from civiclean.session import materialize
from civiclean.sinks.files import write_lines, write_single_file
from civiclean.sources.landing import export_files, housing_lines


def _indexed_text() -> F.Column:
    return F.concat(F.col("INDEX").cast("string"), F.lit(","), F.col("line"))


def write_repaired_housing(spark: SparkSession, root: str, out_dir: str) -> None:
    """Repaired housing lines as a text folder, and the rejected lines as a quarantine table."""
    lines = housing_lines(spark, root)
    write_lines(H.repaired(lines), F.col("line"), f"{out_dir}/repaired")
    H.housing_repair_rejects(spark, root).write.parquet(f"{out_dir}/rejects")


def write_indexed_housing(spark: SparkSession, root: str, out_dir: str) -> None:
    """``INDEX,line`` text lines of the repaired housing export."""
    write_lines(H.prepare_housing(spark, root), _indexed_text(), out_dir)


def write_indexed_shooting(spark: SparkSession, root: str, out_dir: str) -> None:
    """``INDEX,line`` text lines of the shooting export."""
    write_lines(S.index_shooting_lines(spark, root), _indexed_text(), out_dir)


def write_housing_profile(spark: SparkSession, root: str, out_dir: str) -> None:
    """The four housing reports as key/value folders ``<out_dir>/report=<name>``."""
    fields = with_fields(H.prepare_housing(spark, root), quoted=False)
    write_reports(materialize(H.profile_of(fields), "housing-reports"), out_dir, H.REPORTS)


def write_shooting_profile(spark: SparkSession, root: str, out_dir: str) -> None:
    """The three shooting reports as key/value folders ``<out_dir>/report=<name>``."""
    fields = with_fields(S.index_shooting_lines(spark, root), quoted=True)
    write_reports(materialize(S.profile_of(fields), "shooting-reports"), out_dir, S.REPORTS)


def write_cleaned_housing(spark: SparkSession, root: str, out_dir: str) -> None:
    """The cleaned housing table as exactly one CSV file with one header line."""
    write_single_file(H.write_cleaned_housing_csv(spark, root), out_dir)


def write_cleaned_shooting(spark: SparkSession, root: str, out_dir: str) -> None:
    """The cleaned shooting table as exactly one CSV file with one header line."""
    write_single_file(S.write_cleaned_shooting_csv(spark, root), out_dir)


def write_cleaned_shooting_records(spark: SparkSession, root: str, out_dir: str) -> None:
    """The shooting table cleaned from CSV records as exactly one CSV file with one header line."""
    write_single_file(S.csv_lines_of(L.cleaned_shooting_records(spark, root, with_order_text=True)), out_dir)


def write_line_quarantine(spark: SparkSession, root: str, out_dir: str) -> None:
    """Lines of both exports whose CSV verdict is neither ok nor header, with the verdict."""
    L.quarantine(L.housing_line_validation(spark, root)).write.parquet(f"{out_dir}/housing")
    L.quarantine(L.shooting_line_validation(spark, root)).write.parquet(f"{out_dir}/shooting")


def write_records(spark: SparkSession, root: str, out_dir: str) -> None:
    """Good CSV records of both exports as tables, and bad ones with file, line and reason."""
    for name, pair in (("housing", L.housing_records(spark, root)), ("shooting", L.shooting_records(spark, root))):
        good, bad = pair
        good.write.parquet(f"{out_dir}/{name}_records")
        bad.write.parquet(f"{out_dir}/{name}_quarantine")


def merge_violation_state(spark: SparkSession, root: str, table_dir: str) -> DataFrame:
    """Merge this input's violations into the tables of ``table_dir`` and return the current record of each.

    See ``civiclean.plans.history``: newer snapshots replace older ones, files withdrawn since are taken back, and a
    rerun on the same input writes nothing.
    """
    version = update_violation_tables(spark, housing_lines(spark, root), export_files(spark, root), table_dir)
    return spark.read.parquet(f"{table_dir}/version={version}/current")
