"""Groups of documents whose word n-grams overlap, as a blocked sparse matrix product.

Documents are rows and n-grams columns of an incidence matrix. The product of
the matrix with its transpose holds the overlap of every pair of documents, and
a pair is linked if its overlap reaches the share of the union that the
threshold asks for. Three steps keep the product small without losing a link:

1. Documents with equal n-gram sets become one row.
2. Two linked rows differ in a bounded number of columns, which follows from
   their sizes. The columns are dealt into a quarter more groups than that, so
   linked rows agree in many whole groups. Rows that agree in so many meet in
   families, and rows of different families can't be linked. Documents that only
   share a passage agree in fewer, so families don't run together as tables grow.
3. The product is computed within families, in blocks of bounded size. Columns
   are taken in strips, and overlap counts accumulate. A block returns its links
   as a forest, one link fewer than it has rows, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclean.llm.shingles import shingle_set
from civiclean.llm.text import document_key, read
from civiclean.operators.components import components_of_links
from civiclean.operators.skew import join_in_slices
from civiclean.session import discard, materialize

# Sizes in one band are within this factor, so one number of column groups suits them all.
BAND = 1.5
BLOCK_ROWS = 2048
BLOCK_COLUMNS = 4_000_000
STRIP = 2048
# Signatures of at most so many rows are compared pair by pair.
FEW_ROWS = 16
# Places in the bitmap that keeps texts without a family out of the shuffle; its size, 2 MB, doesn't depend on the tables.
KEY_PLACES = 1 << 24


def _signatures(grams: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Hashes of the column groups of a set, and how many of them it has in common with any linked set, at least.

    A set signs for its own size band, and for the next if a linked set can be that large. Linked sets of at most
    ``top`` grams differ in at most 2 * top * (1 - t) / (1 + t) columns.
    """
    size = len(grams)
    band = int(np.log(size) / np.log(BAND) + 1e-9)
    found, needed = [], []
    for b in (band, band + 1):
        lowest = ceil(BAND**b - 1e-6)
        if b > band and 100 * size < percent * lowest:
            break
        top = int(BAND ** (b + 1)) + 1
        differing = 2 * top * (100 - percent) // (100 + percent)
        spare = 2 + differing // 4
        n_groups = differing + spare
        group = (grams % np.uint64(n_groups)).astype(np.int64)
        seed = np.uint64(b * 2654435761 + 97)
        sums = np.zeros(n_groups, np.uint64)
        np.add.at(sums, group, (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9))
        filled = np.bincount(group, minlength=n_groups) > 0
        # Groups without columns say nothing, unless a set has so many that linked sets might agree in no others.
        # A linked set need not sign for its own empty groups, so these never count as shared.
        empty = n_groups - int(filled.sum())
        if empty >= spare:
            filled[:] = True
        needed.append(max(1, spare - empty))
        names = sums + np.arange(1, n_groups + 1, dtype=np.uint64) * np.uint64(0x94D049BB133111EB) + seed
        found.append(((names ^ (names >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93))[filled])
    return np.concatenate(found), min(needed)


def _set_key(grams: np.ndarray) -> int:
    """A hash of a whole set; 0 for the empty one."""
    if not len(grams):
        return 0
    mixed = (grams ^ (grams >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return int(np.bitwise_xor.reduce(mixed ^ (mixed >> np.uint64(30))).astype(np.int64)) or 1


def _row_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links among ``sets``, as pairs of places."""
    sizes = np.array([len(s) for s in sets])
    columns, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, column, held = np.unique(columns, return_inverse=True, return_counts=True)
    shared = held[column] > 1
    column = np.unique(column[shared], return_inverse=True)[1]
    owners = owners[shared]
    order = np.argsort(column, kind="stable")
    column, owners = column[order], owners[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, STRIP):
        low, high = np.searchsorted(column, [first, first + STRIP])
        strip = np.zeros((len(sets), min(STRIP, int(column[-1]) + 1 - first)), np.float32)
        strip[owners[low:high], column[low:high] - first] = 1
        overlap += strip @ strip.T
    union = sizes[:, None] + sizes[None, :] - overlap.astype(np.int64)
    linked = 100 * overlap.astype(np.int64) >= percent * union
    left = np.ones(len(sets), bool)
    while left.any():
        reached = [int(np.argmax(left))]
        left[reached[0]] = False
        for row in reached:
            new = np.flatnonzero(linked[row] & left)
            left[new] = False
            reached.extend(new.tolist())
            yield from ((row, int(other)) for other in new)


def _rows(batches: Iterator[pd.DataFrame], n: int, percent: int) -> Iterator[pd.DataFrame]:
    """Set size, set key and signatures of each text."""
    for batch in batches:
        sets = [shingle_set(text, n) for text in batch.text]
        signed = [_signatures(s, percent) if len(s) else (s, 0) for s in sets]
        yield batch.drop(columns="text").assign(n_shingles=[len(s) for s in sets], set_key=[_set_key(s) for s in sets],
                                                signatures=[names.view(np.int64) for names, _ in signed], needed=[n for _, n in signed])


def _sets(batches: Iterator[pd.DataFrame], n: int) -> Iterator[pd.DataFrame]:
    """The n-gram set of each text, as bytes."""
    for batch in batches:
        yield batch.drop(columns="text").assign(grams=[shingle_set(text, n).tobytes() for text in batch.text])


def _block_links(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The links in one block of the product, which holds small families whole or two parts of a large one."""
    found = []
    block = block.drop_duplicates("set_key").sort_values("family")
    families, keys = block.family.to_numpy(), block.set_key.to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], families[1:] != families[:-1], [True]]))
    for low, high in pairwise(starts):
        sets = [np.frombuffer(grams, np.uint64) for grams in block.grams.iloc[low:high]]
        found += [(keys[low + i], keys[low + j]) for i, j in _row_links(sets, percent)]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _families(rows: DataFrame) -> DataFrame:
    """``set_key, family`` of rows that can have links.

    Two rows join if they have as many signatures in common as linked rows must. Pairs are counted for signatures of few
    rows only. A frequent one counts as common to all its rows, and ties them together if they have enough frequent ones.
    A set has many signatures, so even one that every set has is a small part of all and no task gets too many rows.
    """
    same = Window.partitionBy("signature")
    signed = rows.select("set_key", "needed", F.explode("signatures").alias("signature")).withColumns(
        {"least": F.min("set_key").over(same), "most": F.max("set_key").over(same)})
    shared = materialize(signed.where("least != most").select("set_key", "needed", "signature").distinct(), "shared-signatures")
    able = shared.groupBy("set_key").agg(F.count(F.lit(1)).alias("n"), F.first("needed").alias("needed")).where("n >= needed").select("set_key")
    held = materialize(shared.join(able, "set_key").withColumn("frequent", F.count(F.lit(1)).over(same) > FEW_ROWS), "held-signatures")
    discard(shared)
    frequent = held.where("frequent")
    n_frequent = materialize(frequent.groupBy("set_key").agg(F.count(F.lit(1)).alias("n_frequent"), F.first("needed").alias("needed")), "frequent-signatures")

    members = held.where("not frequent").groupBy("signature").agg(F.collect_list(F.struct("set_key", "needed")).alias("members"))
    pairs = (members.select(F.explode("members").alias("a"), "members").select("a", F.explode("members").alias("b")).where("a.set_key < b.set_key")
             .groupBy(F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b"))
             .agg(F.count(F.lit(1)).alias("n"), F.first(F.greatest("a.needed", "b.needed")).alias("needed")))
    for name in ("a", "b"):
        pairs = pairs.join(n_frequent.select(F.col("set_key").alias(name), F.col("n_frequent").alias(f"{name}_more")), name, "left")
    close = pairs.where("n + least(coalesce(a_more, 0), coalesce(b_more, 0)) >= needed").select("a", "b")
    tied = frequent.join(n_frequent.where("n_frequent >= needed").select("set_key"), "set_key").select(
        F.col("set_key").alias("a"), F.lag("set_key").over(same.orderBy("set_key")).alias("b")).where("b is not null")
    families = components_of_links(close.union(tied))
    discard(held, n_frequent)
    return families.select(F.col("node").alias("set_key"), F.col("component").alias("family"))


def _with_parts(members: DataFrame) -> DataFrame:
    """``members`` with the number of ``parts`` into which their family must be cut: 1 if it fits into a block."""
    sizes = members.groupBy("family").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("n_shingles").alias("n_columns"))
    parts = sizes.select("family", F.when((F.col("n_rows") <= BLOCK_ROWS) & (F.col("n_columns") <= BLOCK_COLUMNS), 1).otherwise(
        F.ceil(2 * F.greatest(F.col("n_rows") / BLOCK_ROWS, F.col("n_columns") / BLOCK_COLUMNS))).cast("int").alias("parts"))
    return join_in_slices(members, parts, "family", ["set_key"])


def _likely_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose document key may be a ``key`` of ``members``: all that are, and few others.

    Few documents have near copies, so this leaves most texts where they are instead of sending them to a join.
    """
    place = lambda key: F.pmod(key, F.lit(KEY_PLACES))
    bitmaps = members.select(place(F.col("key")).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bits"))
    at = F.bitmap_bit_position(place(document_key()))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = docs.withColumn("_bucket", F.bitmap_bucket_number(place(document_key()))).join(F.broadcast(bitmaps), "_bucket")
    return marked.where(F.getbit(byte, at.bitwiseAND(F.lit(7)).cast("int")) == 1).select(docs.columns)


def _links(docs: DataFrame, rows: DataFrame, families: DataFrame, n: int, percent: int) -> DataFrame:
    """``a, b``: links between the set keys of each family, enough to connect all that are connected."""
    members = _with_parts(materialize(rows.groupBy("set_key").agg(F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"))
                                      .join(families, "set_key"), "family-members"))
    # Linked sets are of one level of size or of two next to each other, so large families are cut into such pairs of levels.
    level = F.floor(F.log("n_shingles") / log(100.01 / percent))
    large = F.col("parts") > 1
    cut = members.select("set_key", "key", "n_shingles", F.explode(F.when(large, F.array(F.xxhash64("family", level), F.xxhash64("family", level + 1)))
                                                                    .otherwise(F.array("family"))).alias("family"))
    members = materialize(_with_parts(materialize(cut, "family-levels")), "family-parts")
    n_bins = ceil((members.agg(F.sum("n_shingles")).first()[0] or 1) / BLOCK_COLUMNS) * 8
    members = members.drop("n_shingles")
    texts = _likely_members(docs.select("doc_id", "text"), members).select(document_key().alias("key"), "text").join(members, "key").drop("key")
    sets = texts.mapInPandas(lambda batches: _sets(batches, n), "set_key long, family long, parts int, grams binary")
    part = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    placed = sets.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    block = [F.when(F.col("parts") == 1, F.pmod(F.xxhash64("family"), F.lit(n_bins))).otherwise(F.col("family")).alias("block"),
             F.col("parts") == 1, F.least("part", "other"), F.greatest("part", "other")]
    return placed.select("set_key", "family", "grams", F.struct(*block).alias("block")).groupBy("block").applyInPandas(
        lambda block: _block_links(block, percent), "a long, b long")


def similar_groups(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id, key, set_key, n_shingles, component_id`` for every row of ``docs``.

    Documents are linked if their sets of distinct ``n``-word shingles have a Jaccard similarity of ``percent`` / 100 or
    more, compared in whole numbers. ``component_id`` is the smallest ``doc_id`` that links lead to. Texts of fewer than
    ``n`` words count as one shingle; texts without words, and null ones, have none and are linked with nothing.
    Documents of equal sets share a ``set_key``. Rows without an id take part, but give no component its name.
    """
    signed = materialize(docs.select("doc_id", document_key().alias("key"), "text").mapInPandas(
        lambda batches: _rows(batches, n, percent), "doc_id long, key long, n_shingles long, set_key long, signatures array<long>, needed int"), "ngram-rows")
    rows = materialize(signed.drop("signatures", "needed"), "ngram-sizes")
    families = materialize(_families(signed), "ngram-families")
    discard(signed)
    links = materialize(_links(docs, rows, families, n, percent), "ngram-links")
    members = rows.join(components_of_links(links).withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    names = members.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("name"))
    return join_in_slices(members, names, "component", ["key"], "left").select(
        "doc_id", "key", "set_key", "n_shingles", F.coalesce("name", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group of linked documents the one with the smallest id stays.

    Texts without words all stay. Of rows that agree in id and text, one stays.
    """
    groups = similar_groups(docs, n, percent)
    best = groups.where("n_shingles > 0").groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("best"))
    kept = best.select("best.key").union(groups.where("n_shingles = 0").select("key")).distinct()
    rows = docs.select(document_key().alias("key"), F.struct(*docs.columns).alias("doc"))
    return rows.join(kept, "key").dropDuplicates(["key"]).select("doc.*")


def ngram_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group under links of 85% similarity over its 4-word shingles."""
    return similar_groups(read(spark, root, "documents"), 4, 85).select("doc_id", "n_shingles", "component_id")
