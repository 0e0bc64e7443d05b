"""Removal of passages that an earlier document, or the same one, already has.

Lines are compared by hash. A gram is the shortest run of lines from a given
line on that has ``GRAM_WORDS`` words or reaches over them, and a window holds
the grams that start within as many words. Winnowing keeps the smallest gram of
every window as a fingerprint. Two equal passages of ``2 * GRAM_WORDS`` words
have a whole window in common, so they share a fingerprint for certain.

Each fingerprint is matched with one other place, however many copies there are:
the last place before it in its own document or, without any, the first in the
corpus. So in a text of equal lines all matches are one line apart. From there the match grows line by
line in both directions, and the later of the two runs goes. A line only goes
if an earlier place keeps or kept the same line, so every line survives once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclean.llm.text import document_key, let, read, word_count
from civiclean.operators.skew import join_in_slices
from civiclean.session import materialize

GRAM_WORDS = 25


def _line_table(docs: DataFrame) -> DataFrame:
    """``key, doc_id, seq, line_no, hash, before, words`` of every line that has a word."""
    split = docs.select(document_key().alias("key"), "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = (split.select("key", "doc_id", "line_no", F.xxhash64("line").alias("hash"), word_count(F.col("line")).alias("words"))
             .where("words > 0").repartition("key").dropDuplicates(["key", "line_no"]))
    in_order = Window.partitionBy("key").orderBy("line_no")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return lines.withColumns({"seq": F.row_number().over(in_order),
                              "before": F.coalesce(F.sum("words").over(earlier), F.lit(0))})


def _fingerprints(lines: DataFrame, gram_words: int) -> DataFrame:
    """``gram, place, previous`` of the smallest gram of every window.

    A place sorts by document, then by line. ``previous`` is the line of the place before it in its document.
    """
    near = Window.partitionBy("key").orderBy("before").rangeBetween(0, gram_words - 1)
    gram = F.when(F.sum("words").over(near) >= gram_words, F.xxhash64(F.collect_list("hash").over(near)))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "seq")
    grams = lines.select("key", "before", gram.alias("gram"), place.alias("place"))
    least = F.min(F.when(F.col("gram").isNotNull(), F.struct("gram", "place"))).over(near)
    found = grams.select(least.alias("least")).where("least is not null").select("least.*").distinct()
    return found.withColumn("previous", F.lag("place.seq").over(Window.partitionBy("place.key", "gram").orderBy("place.seq")))


def _equal_runs(mine: Column, theirs: Column, shift: Column, seeds: Column) -> Column:
    """The runs of equal lines around ``seeds``, as ``first, last`` in my line order; my line i faces their i - shift."""
    low, high = F.greatest(F.lit(1), shift + 1), F.least(F.size(mine), F.size(theirs) + shift)
    differing = F.filter(F.sequence(low, high), lambda i: F.get(mine, i - 1) != F.get(theirs, i - shift - 1))
    return let(differing, lambda gaps: F.array_distinct(F.transform(seeds, lambda seed: F.struct(
        F.coalesce(F.array_max(F.filter(gaps, lambda gap: gap < seed)) + 1, low).alias("first"),
        F.coalesce(F.array_min(F.filter(gaps, lambda gap: gap > seed)) - 1, high).alias("last")))))


def repeated_lines(docs: DataFrame, gram_words: int = GRAM_WORDS) -> DataFrame:
    """``key, repeated``: for each document that repeats an earlier passage, the numbers of those lines, from 0."""
    lines = materialize(_line_table(docs), "document-lines")
    found = materialize(_fingerprints(lines, gram_words), "line-fingerprints")
    firsts = found.where("previous is null")
    origins = (firsts.groupBy("gram").agg(F.min("place").alias("origin"), F.max("place").alias("last"))
               .where("origin != last").drop("last"))
    match = lambda origin_key, origin_seq: ["place.key", F.col(origin_key).alias("origin_key"), F.col("place.seq").alias("seed"),
                                            (F.col("place.seq") - F.col(origin_seq)).alias("shift")]
    later = (join_in_slices(firsts, origins, "gram", ["place"]).where("place != origin").select(match("origin.key", "origin.seq"))
             .unionByName(found.where("previous is not null").select(match("place.key", "previous"))))
    matches = later.groupBy("key", "origin_key", "shift").agg(F.collect_set("seed").alias("seeds"))
    texts = lines.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("seq", "hash", "line_no"))).alias("lines"))
    theirs = texts.select(F.col("key").alias("origin_key"), F.col("lines.hash").alias("theirs"))
    facing = join_in_slices(matches.join(texts, "key"), theirs, "origin_key", ["key", "shift"])
    runs = facing.select("key", F.col("lines.line_no").alias("line_no"), F.explode(
        _equal_runs(F.col("lines.hash"), F.col("theirs"), F.col("shift"), F.col("seeds"))).alias("run"))
    gone = runs.select("key", F.sequence(F.get("line_no", F.col("run.first") - 1), F.get("line_no", F.col("run.last") - 1)).alias("run"))
    return gone.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_set("run"))).alias("repeated"))


def drop_repeated_lines(docs: DataFrame, gram_words: int = GRAM_WORDS) -> DataFrame:
    """All rows of ``docs`` with later copies of repeated passages cut from ``text``, and ``lines_cut`` (long).

    Documents count as earlier by ``doc_id``, rows without one last. No passage of ``2 * gram_words`` words in whole
    lines is left in two places; repeated passages under ``gram_words`` words stay. A text that is a copy throughout
    becomes empty. Null and empty texts stay as they are. Rows that agree in ``doc_id`` and ``text`` are one document
    and keep the same lines.
    """
    lines = F.split("doc.text", "\n")
    kept = lambda every: F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col("repeated"))
    text = let(lines, lambda every: F.array_join(F.transform(kept(every), lambda i: F.get(every, i)), "\n"))
    columns = [F.when(F.col("repeated").isNull(), F.col("doc.text")).otherwise(text).alias("text") if c == "text" else F.col(f"doc.`{c}`")
               for c in docs.columns if c != "lines_cut"]
    rows = docs.select(document_key().alias("key"), F.struct(*docs.columns).alias("doc"))
    return rows.join(repeated_lines(docs, gram_words), "key", "left").select(
        *columns, F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("lines_cut"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one has."""
    return drop_repeated_lines(read(spark, root, "documents"))
