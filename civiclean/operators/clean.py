"""Cleaning split export lines into a narrow, deduplicated table.

The steps run in a fixed order because the order changes the answer:
keep wide enough rows, project and encode, drop duplicate rows, lowercase
the text columns, then require coordinates. Duplicates are dropped with a
hash aggregate whose partial step runs before the shuffle, so a row
repeated millions of times crosses the network once per map task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclean.functions.text import NULL_TOKEN, evaluated_once, field, is_blank, is_missing, strip_quotes_commas


@dataclass(frozen=True)
class OutputColumn:
    """One kept field: its output name, its position, and an optional encoder.

    Text columns (no encoder) become ``(null)`` when missing and lose one
    outer quote on each side and every comma otherwise.
    """
    name: str
    pos: int
    encoder: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class CleanSpec:
    min_fields: int
    columns: tuple[OutputColumn, ...]
    required: tuple[str, ...]
    point: tuple[str, str] | None = None
    dedup: bool = True

    def texts(self) -> list[str]:
        return [c.name for c in self.columns if c.encoder is None]


def text_value(v: Column) -> Column:
    return F.when(is_missing(v), F.lit(NULL_TOKEN)).otherwise(strip_quotes_commas(v))


def encoded_rows(df: DataFrame, spec: CleanSpec, fields_col: str = "fields", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows wide enough, projected to the kept fields and encoded, with the other columns named in ``keep``.

    All text fields are read by one expression, once per row. With one for each column, which filters on the cleaned
    columns would repeat, the generated code gets too long for the JVM to compile.
    """
    arr = F.col(fields_col)
    texts = F.transform(F.array(*[field(arr, c.pos) for c in spec.columns if c.encoder is None]), text_value)
    codes = [c.encoder(field(arr, c.pos)).alias(c.name) for c in spec.columns if c.encoder]
    rows = df.where(F.size(arr) >= spec.min_fields).select(*keep, evaluated_once(texts, "_texts"), *codes)
    names = spec.texts()
    return rows.select(*keep, *[field(F.col("_texts"), names.index(c.name)).alias(c.name) if c.name in names else c.name for c in spec.columns])


def order_text(spec: CleanSpec) -> Column:
    """The row as one comma-joined line, the order the cleaned file is written in."""
    return F.concat_ws(",", *[F.col(c.name).cast("string") for c in spec.columns])


def finish(rows: DataFrame, spec: CleanSpec) -> DataFrame:
    """Lowercase text columns, require the required columns, add the point."""
    out = rows.select(*[F.lower(F.col(c)).alias(c) if c in spec.texts() else F.col(c) for c in rows.columns])
    for name in spec.required:
        out = out.where(~((F.col(name) == F.lit(NULL_TOKEN)) | is_blank(F.col(name))))
    if spec.point:
        a, b = spec.point
        out = out.withColumn("POINT", F.concat(F.lit("POINT ("), F.col(a), F.lit(" "), F.col(b), F.lit(")")))
    return out


def clean_rows(df: DataFrame, spec: CleanSpec, fields_col: str = "fields", with_order_text: bool = False) -> DataFrame:
    """The cleaned table.

    With ``with_order_text`` each row also carries ``_order_text``, the row
    as written before lowercasing, which orders the cleaned file.
    """
    return clean_encoded(encoded_rows(df, spec, fields_col), spec, with_order_text)


def clean_encoded(rows: DataFrame, spec: CleanSpec, with_order_text: bool = False) -> DataFrame:
    """``clean_rows`` for rows that are encoded already."""
    if spec.dedup:
        rows = rows.distinct()
    if with_order_text:
        rows = rows.withColumn("_order_text", order_text(spec))
    return finish(rows, spec)


def duplicate_groups(df: DataFrame, spec: CleanSpec, fields_col: str = "fields") -> DataFrame:
    """Cleaned rows with ``n_source_lines``, the input lines that collapsed into each."""
    rows = encoded_rows(df, spec, fields_col)
    counted = rows.groupBy(*[c.name for c in spec.columns]).agg(F.count(F.lit(1)).alias("n_source_lines"))
    out = finish(counted, spec)
    names = [c.name for c in spec.columns] + (["POINT"] if spec.point else []) + ["n_source_lines"]
    return out.select(*names)
