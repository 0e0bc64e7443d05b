"""Resampling of documents towards a target distribution.

Word runs are hashed into buckets. A bucket's gain is the log of how much more
often the target texts have it than the documents do, and a document's weight
is the mean gain of its runs. Adding Gumbel noise to the weights and keeping
the highest scores draws documents without replacement, each in proportion to
the exponential of its weight.

The gains form one array of fixed length, in which every word run looks up its
own. The scores are written once. The lowest score drawn is then found by
bisection, each step an exact count over the written table, and ties are
settled in the same way by ``doc_id`` and by row. Only the drawn rows are
sorted, by ranges, to get their ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.llm.text import read
from civiclean.operators.indexing import dense_index
from civiclean.session import materialize

BUCKETS = 10_000
GAIN_UNIT = 1000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Runs of letters A-Z, digits and any character outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """The words of a text, A-Z taken as a-z and other letters as they are; none for a null text."""
    plain = lambda word: F.length(word) == F.octet_length(word)
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lowered = F.transform(words, lambda word: F.when(plain(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER)))
    return F.coalesce(lowered, F.array().cast("array<string>"))


def _buckets(text: Column, longest_run: int, buckets: int) -> Column:
    """The bucket of every run of 1 to ``longest_run`` words, repeats included."""
    words = _words(text)

    def runs_of(n: int) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda start: F.array_join(F.slice(words, start, n), " "))

    runs = [words] + [runs_of(n) for n in range(2, longest_run + 1)]
    return F.transform(F.concat(*runs), lambda run: F.pmod(F.crc32(run), F.lit(buckets)).cast("int"))


def _bucket_counts(texts: DataFrame, longest_run: int, buckets: int) -> DataFrame:
    return (texts.select(F.explode(_buckets(F.col("text"), longest_run, buckets)).alias("bucket"))
            .groupBy("bucket").agg(F.count(F.lit(1)).cast("double").alias("n")))


def bucket_gains(docs: DataFrame, target: DataFrame, longest_run: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """One row with ``gains``, the gain of every bucket in thousandths, as an array of ``buckets`` numbers."""
    ours = _bucket_counts(docs, longest_run, buckets).withColumnRenamed("n", "s")
    theirs = _bucket_counts(target, longest_run, buckets).withColumnRenamed("n", "t")
    counts = materialize(docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
                         .join(ours, "bucket", "left").join(theirs, "bucket", "left").na.fill(0.0), "bucket-counts")
    all_ours, all_theirs = counts.agg(F.sum("s"), F.sum("t")).first()
    odds = (F.col("t") + 1) * F.lit(all_ours + buckets) / ((F.col("s") + 1) * F.lit(all_theirs + buckets))
    gain = F.floor(GAIN_UNIT * F.log(odds))
    return counts.agg(F.transform(F.array_sort(F.collect_list(F.struct("bucket", gain.alias("gain")))), lambda b: b.gain).alias("gains"))


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths that the seed and ``doc_id`` alone decide; rows without an id share theirs."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-GAIN_UNIT * F.log(-F.log(uniform)))


def _nth_lowest(rows: DataFrame, column: str, n: int) -> int:
    """The ``n``-th lowest value (from 1) of a whole-number column, by bisection with exact counts."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        middle = (low + high) // 2
        if rows.where(F.col(column) <= middle).count() >= n:
            high = middle
        else:
            low = middle + 1
    return low


def _lowest(rows: DataFrame, keys: list[str], n: int) -> Column:
    """A test that exactly the ``n`` lowest rows by ``keys`` pass; the last key has no value twice."""
    key, *others = keys
    bound = _nth_lowest(rows, key, n)
    below = rows.where(F.col(key) < bound).count()
    tied = rows.where(F.col(key) == bound)
    if not others or tied.count() == n - below:
        return F.col(key) <= bound
    return (F.col(key) < bound) | ((F.col(key) == bound) & _lowest(tied, others, n - below))


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int, min_words: int = 20, longest_run: int = 1,
             buckets: int = BUCKETS) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``; ``rank`` is null for those not drawn.

    Of the rows with ``min_words`` words or more, ``percent`` in a hundred are drawn, rounded down. Equal scores go by
    ``doc_id``, rows without one last, and repeated rows count one by one. Null and empty texts have no word runs and
    weigh 0. Other columns of ``docs`` and ``target`` don't matter.
    """
    docs, target = docs.select("doc_id", "text"), target.select("text")
    gains = bucket_gains(docs, target, longest_run, buckets).scalar()
    found = docs.select("doc_id", F.regexp_count("text", F.lit(WORD)).alias("n_words"), _buckets(F.col("text"), longest_run, buckets).alias("found"))
    total = F.aggregate("found", F.lit(0).cast("long"), lambda sum_, bucket: sum_ + F.get(F.col("gains"), bucket))
    scored = (found.withColumn("gains", gains)
              .select("doc_id", "n_words", F.size("found").cast("long").alias("n_features"), total.alias("total"))
              .withColumn("weight", F.when(F.col("n_features") > 0, F.floor(F.col("total") / F.col("n_features"))).otherwise(F.lit(0)).cast("long")))
    scored = materialize(scored.select(
        "doc_id", "n_features", "weight", (F.col("weight") + _noise(seed)).alias("score"),
        (F.coalesce("n_words", F.lit(0)) >= min_words).alias("eligible"), F.monotonically_increasing_id().alias("row")), "resampling-scores")

    ordered = scored.withColumns({"descending": -F.col("score"), "no_id": F.col("doc_id").isNull().cast("int"), "id": F.coalesce("doc_id", F.lit(0))})
    eligible = ordered.where("eligible")
    keys = ["descending", "no_id", "id", "row"]
    n_drawn = eligible.count() * percent // 100
    drawn = F.col("eligible") & (_lowest(eligible, keys, n_drawn) if n_drawn else F.lit(False))
    ranked = dense_index(ordered.where(drawn), keys, "rank")
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(ordered.where(~drawn).withColumn("rank", F.lit(None).cast("long")).select(columns))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of all documents, drawn so that their words resemble those of the benchmark texts."""
    return resample(read(spark, root, "documents"), read(spark, root, "benchmark"), percent=10, seed=2024)
