"""From raw documents to packed training windows.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last returns the windows. Results are written
between stages, so a lost executor never sets the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.llm.line_dedup import drop_repeated_lines
from civiclean.llm.line_quality import score_documents
from civiclean.llm.mixing import mix_documents
from civiclean.llm.ngram_join import keep_one_of_each_group
from civiclean.llm.packing import pack_documents
from civiclean.llm.subwords import read_tokenizer
from civiclean.llm.text import read
from civiclean.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the line classifier, fitted on the labels in ``root``, takes for good."""
    return score_documents(docs, read(spark, root, "labels")).where("predicted = 1").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those with nothing of their own go."""
    cut = drop_repeated_lines(docs).where(r"lines_cut = 0 or text rlike '\\S'")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mixture: documents in training order, some left out and some repeated as their source's weight asks."""
    return mix_documents(docs, weights=[3.0, 1.0, 2.0], drifts=[-0.5, 0.0, 0.5])


def pack_windows(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents in their training windows, with their token ids."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_repeated_passages),
    ("n-gram Jaccard join", keep_one_near_copy),
    ("source mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
