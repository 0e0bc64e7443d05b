"""A training order that mixes sources to target weights which change over time.

Each source has a weight at the start and at the end of training, with a
straight line between. The integral of that line over the whole training,
against the other sources', is the source's budget of words. A source can be
repeated, but only ``max_repeats`` times; what it can't use goes to the others
by weight.

The documents of a source form a stream in a seeded random order, all of them
once for each whole repeat, then a random part for the rest. A document's place
in the stream is the number of words the training must have taken from the
source before it. Inverting the integral of the weight gives the moment when
that happens, its training position between 0 and 1, and sorting all documents
by position gives the mixture.
"""

from __future__ import annotations

from itertools import chain
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclean.llm.text import document_key, read, word_count
from civiclean.operators.skew import join_in_slices
from civiclean.session import materialize

ROWS_PER_SLICE = 200_000
# Documents above this share of their source are chosen first; shorter ones then settle what is left of the budget.
LONG_SHARE = 0.02


def cyclic_weights(sources: DataFrame, weights: list[float], drifts: list[float]) -> DataFrame:
    """``source_key, start_weight, end_weight``: the lists repeat over the sources in code point order, null last.

    A drift of 0.5 lets a weight rise from half of its mean to one and a half.
    """
    # One row for each source.
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    pick = lambda values: F.get(F.array(*map(F.lit, values)), F.pmod(place, F.lit(len(values))))
    mean, drift = pick(weights), pick(drifts)
    return sources.select("source_key", (mean * (1 - drift)).alias("start_weight"), (mean * (1 + drift)).alias("end_weight"))


def word_budgets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target``: the words to take from each source, ``share`` of all words in total.

    Without limits a source gets words in proportion to its mean weight. Sources are looked at by how soon they reach
    their limit, so one pass finds the level at which the rest share what the limited ones leave.
    """
    limit, weight = F.col("source_size") * float(max_repeats), (F.col("start_weight") + F.col("end_weight")) / 2
    everything = Window.partitionBy()
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    total = F.least(F.sum("source_size").over(everything) * share, F.sum("limit").over(everything))
    earlier = soonest.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing)))
    free = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    return (sources.withColumns({"limit": limit, "weight": weight}).withColumn("total", total).withColumn("level", level)
            .withColumn("free", free)
            .withColumn("target", F.least("limit", F.coalesce(F.col("free") * F.col("weight"), "limit")))
            .drop("limit", "weight", "total", "level", "free"))


def running_totals(rows: DataFrame, group: list[str], values: dict[str, Column], n_rows: int) -> DataFrame:
    """Add for each value ``name`` its sum over the group's earlier rows by ``key``, and ``all_name``, over the group.

    ``key`` is a 64-bit hash. Its leading bits cut every group into slices of bounded size, so that a group with a
    third of all rows is summed by many tasks.
    """
    bits = max(1, ceil(log2(max(2, n_rows / ROWS_PER_SLICE))))
    rows = rows.withColumns(values | {"slice": F.shiftrightunsigned("key", 64 - bits)})
    by = [*group, "slice"]
    sums = rows.groupBy(*by).agg(*(F.sum(v).alias(f"slice_{v}") for v in values))
    slices = Window.partitionBy(*group)
    earlier = slices.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*by, *chain.from_iterable(
        (F.coalesce(F.sum(f"slice_{v}").over(earlier), F.lit(0)).alias(f"start_{v}"),
         F.sum(f"slice_{v}").over(slices).alias(f"all_{v}")) for v in values))
    within = Window.partitionBy(*by).orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.join(offsets, by).withColumns(
        {v: F.col(f"start_{v}") + F.coalesce(F.sum(v).over(within), F.lit(0)) for v in values})
    return summed.drop("slice", *(f"start_{v}" for v in values))


def training_position(share: Column, start: Column, end: Column) -> Column:
    """When a weight that goes straight from ``start`` to ``end`` has spent ``share`` of its integral."""
    slope, mean = end - start, (start + end) / 2
    return 2 * mean * share / (start + F.sqrt(start * start + 2 * slope * mean * share))


def plan_mixture(docs: DataFrame, weights: list[float], drifts: list[float], share: float = 1.5, max_repeats: int = 2,
                 seed: int = 0) -> DataFrame:
    """One row for each document: ``doc_id, key, size, source_size, target, copies, taken, positions``.

    ``size`` is the document's number of words (0 for a null text), ``positions`` the training position of each of its
    copies. A source without words has no budget, and its documents get no copy. Sources that are null form one source.
    Documents are taken whole, so a source can miss its target by half of a short document. The same rows and seed give
    the same plan.
    """
    rows = materialize(docs.select("doc_id", document_key(seed).alias("key"), "source", word_count(F.col("text")).alias("size"),
                                   F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")), "document-sizes")
    n_rows = rows.count()
    sources = rows.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    sources = materialize(word_budgets(sources.join(cyclic_weights(sources, weights, drifts), "source_key"), share,
                                       max_repeats).drop("source"), "source-budgets")
    rows = join_in_slices(rows.drop("source"), sources, "source_key", ["key"])
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rows = rows.withColumns({"whole": whole, "long": F.col("size") > LONG_SHARE * F.col("source_size")})
    rest = F.col("target") - F.col("whole") * F.col("source_size")

    fits = lambda budget: F.col("before") + F.col("size") / 2 <= budget
    staged = running_totals(rows, ["source_key", "long"], {"before": F.col("size")}, n_rows)
    staged = materialize(staged.withColumn("extra", F.col("long") & fits(rest * F.col("all_before") / F.col("source_size"))),
                         "mixture-long")
    long_words = staged.where("extra").groupBy("source_key").agg(F.sum("size").alias("long_words"))
    chosen = join_in_slices(staged, long_words, "source_key", ["key"], "left").withColumn(
        "extra", F.when(F.col("long"), F.col("extra")).otherwise(
            (F.col("source_size") > 0) & (rest > 0) & fits(rest - F.coalesce("long_words", F.lit(0)))))

    placed = running_totals(chosen.drop("before", "all_before", "long_words"), ["source_key"],
                            {"before": F.col("size"), "extra_before": F.when(F.col("extra"), F.col("size")).otherwise(0)}, n_rows)
    copies = F.col("whole") + F.col("extra").cast("int")
    taken = F.col("whole") * F.col("source_size") + F.col("all_extra_before")
    start = lambda copy: copy * F.col("source_size") + F.when(copy < F.col("whole"), F.col("before")).otherwise(F.col("extra_before"))
    positions = F.transform(F.slice(F.sequence(F.lit(0), F.lit(max_repeats)), F.lit(1), F.col("copies")), lambda copy: F.coalesce(
        training_position(F.try_divide(start(copy) + F.col("size") / 2, taken), F.col("start_weight"), F.col("end_weight")),
        F.lit(0.0)))
    return placed.withColumn("copies", copies.cast("int")).select(
        "doc_id", "key", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"),
        positions.alias("positions"))


def mix_documents(docs: DataFrame, weights: list[float], drifts: list[float], share: float = 1.5, max_repeats: int = 2,
                  seed: int = 0) -> DataFrame:
    """The mixture itself: the columns of ``docs``, a row for each copy, sorted by training position.

    Rows that agree in ``doc_id`` and ``text`` get the same number of copies each.
    """
    plan = plan_mixture(docs, weights, drifts, share, max_repeats, seed).where("copies > 0")
    plan = plan.groupBy("key").agg(F.max("positions").alias("positions"))
    rows = docs.select(document_key(seed).alias("key"), F.struct(*docs.columns).alias("doc"))
    placed = rows.join(plan, "key").select("doc", F.explode("positions").alias("position"))
    return placed.repartitionByRange("position").sortWithinPartitions("position").select("doc.*")


def mixture_plan(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mixture takes in which the sources weigh 3, 1, 2, and so on.

    The mixture has 150% of all words and uses no document more than twice. The first, fourth, ... source fades, the
    third, sixth, ... grows.
    """
    return plan_mixture(read(spark, root, "documents"), [3.0, 1.0, 2.0], [-0.5, 0.0, 0.5])
