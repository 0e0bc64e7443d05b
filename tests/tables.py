"""Small line tables that tests build from their own rows."""

from __future__ import annotations

import datetime as dt
import os

from civiclean.sources.landing import LINE_SCHEMA, MANIFEST_SCHEMA

T0 = dt.datetime(2024, 3, 5, 12, 0, 0)


def line_rows(lines: list[str], file_name: str = "landing/x/snapshot=2024-03-05/f-1.csv", start_id: int = 0,
              arrived_at: dt.datetime = T0):
    return [(start_id + i, file_name, i + 1, line, arrived_at) for i, line in enumerate(lines)]


def write_lines_table(spark, root: str, name: str, rows) -> None:
    spark.createDataFrame(rows, LINE_SCHEMA).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))


def write_manifest(spark, root: str, rows) -> None:
    spark.createDataFrame(rows, MANIFEST_SCHEMA).write.mode("overwrite").parquet(os.path.join(root, "export_files.parquet"))


def read_pairs(spark, root: str, name: str):
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    return [(r.line_id, r.line) for r in df.select("line_id", "line").collect()]
