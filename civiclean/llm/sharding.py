"""A global random shuffle of documents into shards of equal row counts.

The shuffle takes two passes. The first scatters the documents over buckets
that fit in memory, by a seeded hash. The second shuffles each bucket with
Fisher-Yates, which is what Spark's ``shuffle`` does to an array, and writes
it. Bucket after bucket, the written rows are one random order of the corpus.
Position p of that order goes to shard p mod n, slot p div n, so shard sizes
differ by one row at most and slots have no gaps.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclean.llm.text import document_key, read
from civiclean.session import materialize

BUCKET_BYTES = 32 << 20
# What a row counts besides its text, so that null and empty texts fill buckets too.
ROW_BYTES = 64


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows of ``docs`` with ``shard`` (int, from 0) and ``slot`` (long, from 0 in each shard).

    ``docs`` needs ``doc_id`` and ``text``; columns named ``shard`` or ``slot`` are replaced, others are kept.
    A task holds one bucket of about ``bucket_bytes`` of text and ``ROW_BYTES`` a row. The order depends only on the
    rows, the seed and the bucket size. Null ids and texts count as values. An empty table gives an empty table.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    n_buckets = ceil((docs.agg(F.sum(size)).first()[0] or 1) / bucket_bytes)
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    row = F.struct(document_key(seed).alias("key"), F.struct(*kept).alias("doc"))
    buckets = (docs.select(F.pmod(document_key(seed + 1), F.lit(n_buckets)).cast("int").alias("bucket"), row.alias("row"))
               .repartitionById(n_buckets, "bucket").groupBy("bucket").agg(F.sort_array(F.collect_list("row")).alias("rows"))
               .sortWithinPartitions("bucket"))
    shuffled = materialize(buckets.select("bucket", F.posexplode(F.shuffle("rows", seed)).alias("place", "row"))
                           .select("bucket", "place", "row.doc"), "shuffled-documents")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each bucket, so both the window and the broadcast stay small.
    starts = shuffled.groupBy("bucket").count().select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    position = F.col("start") + F.col("place")
    return shuffled.join(F.broadcast(starts), "bucket").select(
        "doc.*", F.pmod(position, F.lit(n_shards)).cast("int").alias("shard"),
        F.floor(position / n_shards).alias("slot"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a folder ``shard=N`` for each shard, its files in slot order; ``path`` must not exist."""
    part = F.floor(F.col("slot") / rows_per_file)
    (sharded.withColumn("_part", part).repartition("shard", "_part").sortWithinPartitions("shard", "slot")
     .drop("_part").write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document in a random order over 8 shards, with its size and text checksum."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(read(spark, root, "documents"), 8, seed=17).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
