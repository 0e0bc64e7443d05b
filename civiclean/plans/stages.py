"""Single stages of the batch, each run on a file path.

A stage profiles or cleans one export. Its input is either raw CSV files or
indexed text files that an earlier run wrote: ``INDEX,line`` on every line, with
``INDEX`` and the export's column names as a header. Indexed lines keep their
numbers, so results don't depend on how lines are spread over files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.text import before_first
from civiclean.operators.fields import with_fields, with_text_fields
from civiclean.plans import housing as H
from civiclean.plans import shooting as S
from civiclean.plans.reports import union_reports, write_reports
from civiclean.session import materialize
from civiclean.sinks.files import write_single_file
from civiclean.sources.landing import text_line_table

PROFILES = {"shoot": S, "house": H}
CLEANERS = {"clean_shoot": S, "clean_house": H}
STAGES = [*PROFILES, *CLEANERS]


def read_indexed(spark: SparkSession, path: str, quoted: bool) -> DataFrame:
    """The split lines of indexed text files, with ``INDEX`` as written; headers are skipped wherever they stand."""
    lines = spark.read.option("lineSep", "\n").text(path).withColumn("INDEX", before_first("value", ","))
    return with_text_fields(lines.where("INDEX != 'INDEX'"), F.col("value"), quoted).drop("value")


def run_stage(spark: SparkSession, stage: str, path: str, out_dir: str, indexed: bool = True) -> DataFrame:
    """Run one of ``STAGES`` on the files at ``path`` and write its output to ``out_dir``, which must not exist yet.

    Profiles write a folder for each report and return their rows: ``report, item, value``. Cleaners write one CSV file
    with a header and return one row, ``cleaned, n_rows`` and the number of rows.
    """
    if stage not in STAGES:
        raise ValueError(f"no stage {stage}; there are {', '.join(STAGES)}")
    export = (PROFILES | CLEANERS)[stage]
    quoted = export.P.quoted
    fields = read_indexed(spark, path, quoted) if indexed else with_fields(export.indexed(text_line_table(spark, path)), quoted)
    if stage in PROFILES:
        reports = materialize(export.profile_of(fields), f"{stage}-reports")
        write_reports(reports, out_dir, export.REPORTS)
        return reports
    cleaned = S.cleaned_of(fields, with_order_text=True) if export is S else H.cleaned_of(fields)
    lines = materialize(export.csv_lines_of(cleaned), f"{stage}-lines")
    write_single_file(lines, out_dir)
    return lines.agg(F.lit("cleaned").alias("report"), F.lit("n_rows").alias("item"), (F.count(F.lit(1)) - 1).cast("string").alias("value"))


def run_stages(spark: SparkSession, paths: dict[str, str], out_dir: str, indexed: bool = True) -> DataFrame:
    """Run the stages named in ``paths``, each on its path, and return all their rows with a column ``stage``."""
    results = [run_stage(spark, stage, path, f"{out_dir}/{stage}", indexed).select(F.lit(stage).alias("stage"), "report", "item", "value")
               for stage, path in paths.items()]
    return union_reports(*results)
