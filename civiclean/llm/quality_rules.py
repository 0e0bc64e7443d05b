"""Document quality by weak supervision: rules vote, and their votes are weighed by how right they tend to be.

Each rule looks at one trait of a text and votes good, bad, or abstains in the
range where the trait says little. No rule is trusted as such. Expectation
maximisation finds, from the votes alone, how often each rule votes good on
good documents and bad on bad ones. A document's probability of being good
follows from all its votes together, so one doubtful trait doesn't reject it
and a telling one does.

Only the number of documents for each combination of votes matters to the
estimate. That table has at most 3^n rows for n rules, whatever the corpus.
"""

from __future__ import annotations

from functools import reduce
from math import log
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.llm.text import SPACE, WORD, let, read
from civiclean.session import materialize

SYMBOLS = r"[#*$%&|<>]"
# Letters up to the end of a word, with at most a stop or comma after them.
PLAIN_ENDING = r"\p{L}[.,]?(?![^\x20\x09-\x0D])"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def repeated_window_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of words inside windows of ``window`` words that occur at least twice among ``words``."""
    starts = F.when(F.size(words) > window, F.sequence(F.lit(1), F.size(words) - window + 1))
    hashes = F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, window)))

    def covered(all_hashes: Column) -> Column:
        in_order = F.sort_array(F.transform(all_hashes, lambda value, place: F.struct(value.alias("value"), place.alias("place"))))
        value = lambda rows, i: F.get(rows, i).getField("value")
        again = let(in_order, lambda rows: F.sort_array(F.transform(F.filter(
            rows, lambda row, i: row.value.eqNullSafe(value(rows, i - 1)) | row.value.eqNullSafe(value(rows, i + 1))),
            lambda row: row.place)))
        # Each repeated window adds the words up to the next one, the last adds all of its own.
        return let(again, lambda places: F.aggregate(
            F.transform(places, lambda place, i: F.least(F.lit(window), F.coalesce(F.get(places, i + 1) - place, F.lit(window)))),
            F.lit(0), add))

    counted = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)))
    return F.coalesce(counted, F.lit(0)).cast("long")


def text_traits(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the traits of ``text`` that the rules look at; all zero for a null text."""
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    traits = {
        "n_words": F.size("words"), "n_distinct": F.size(F.array_distinct("words")),
        "n_symbols": F.length(text) - without(SYMBOLS), "word_chars": without(SPACE),
        "n_plain": F.regexp_count(text, F.lit(PLAIN_ENDING)),
        "n_capitals": F.length(text) - without(r"\p{Lu}+"), "n_marks": F.length(text) - without("[!?]+"),
        "n_lines": F.size("lines"), "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    split = docs.select(*keep, "text", words.alias("words"), lines.alias("lines"))
    return split.select(*keep, *(value.cast("long").alias(name) for name, value in traits.items()),
                        repeated_window_words(F.col("words")).alias("n_repeat_words"))


def rule_votes() -> dict[str, Column]:
    """For each rule its vote on a row of traits: true for good, false for bad, null to abstain."""
    words = F.greatest("n_words", F.lit(1))

    def low_is_good(share: Column, good: float, bad: float) -> Column:
        return F.when(share <= good, True).when(share >= bad, False)

    length = F.col("word_chars") / words
    return {
        "few_symbols": low_is_good(F.col("n_symbols") / words, 0.02, 0.2),
        "plain_words": low_is_good(1 - F.col("n_plain") / words, 0.1, 0.3),
        "few_capitals": low_is_good(F.col("n_capitals") / F.greatest("word_chars", F.lit(1)), 0.1, 0.4),
        "few_marks": low_is_good(F.col("n_marks") / words, 0.05, 0.3),
        "own_lines": low_is_good(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.05, 0.3),
        "own_passages": low_is_good(F.col("n_repeat_words") / words, 0.05, 0.3),
        "usual_word_length": F.when(length.between(3.5, 9), True).when((length < 2.5) | (length > 13), False),
        # Long texts repeat words by nature, so the share is judged only where a text is short.
        "varied_words": F.when(F.col("n_words").between(8, 500), low_is_good(1 - F.col("n_distinct") / words, 0.5, 0.7)),
    }


def estimate_accuracies(votes: DataFrame, rules: list[str], tolerance: float = 1e-4) -> tuple[float, dict[str, tuple[float, float]]]:
    """The share of good documents and, by rule, how often it votes good on good ones and bad on bad ones.

    ``votes`` has a column for each rule and ``n``, the number of documents with these votes. Every round of
    expectation maximisation is one aggregation; only its sums reach the driver. It ends when the share of good
    documents moves by less than ``tolerance``. A rule that never votes keeps its first estimate. The first estimates say
    what the rules are made for: they hardly ever fault good documents, and each finds one kind of bad ones in several.
    """
    prior, rates = 0.85, dict.fromkeys(rules, (0.999, 0.25))
    while True:
        good = F.col("n") * good_probability(prior, rates)
        bad = F.col("n") - good
        sums = [F.sum("n").alias("n"), F.sum(good).alias("good")]
        for rule in rules:
            sums += [F.sum(F.when(F.col(rule), good).otherwise(0)).alias(f"{rule}_right_good"),
                     F.sum(F.when(~F.col(rule), bad).otherwise(0)).alias(f"{rule}_right_bad"),
                     F.sum(F.when(F.col(rule).isNotNull(), good).otherwise(0)).alias(f"{rule}_good"),
                     F.sum(F.when(F.col(rule).isNotNull(), bad).otherwise(0)).alias(f"{rule}_bad")]
        found = votes.agg(*sums).first()
        if not found.n:
            return prior, rates
        # One imagined vote of each kind keeps every rate off 0 and 1.
        rates = {r: ((found[f"{r}_right_good"] + 1) / (found[f"{r}_good"] + 2), (found[f"{r}_right_bad"] + 1) / (found[f"{r}_bad"] + 2))
                 if found[f"{r}_good"] + found[f"{r}_bad"] else rates[r] for r in rules}
        before, prior = prior, (found.good + 1) / (found.n + 2)
        if abs(prior - before) < tolerance:
            return prior, rates


def good_probability(prior: float, rates: dict[str, tuple[float, float]]) -> Column:
    """The probability that a document is good, given its votes."""
    odds = [F.when(F.col(rule), log(good / (1 - bad))).when(~F.col(rule), log((1 - good) / bad)).otherwise(0.0)
            for rule, (good, bad) in rates.items()]
    return 1 / (1 + F.exp(-reduce(add, odds, F.lit(log(prior / (1 - prior))))))


def judge_documents(docs: DataFrame, keep: list[str], threshold: float = 0.5) -> DataFrame:
    """The columns ``keep``, the traits, ``base_failed``, ``good_probability`` and ``kept`` for every row of ``docs``.

    ``base_failed`` marks texts under 20 words and texts of which over 30% lies in repeated passages; null and empty
    texts are among them. The others are kept if they are good with probability ``threshold`` or more.
    """
    votes = rule_votes()
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    traits = materialize(text_traits(docs, keep).withColumns(votes).withColumn("base_failed", failed), "document-traits")
    # The votes decide only about texts that pass the base limits, so only those count in the estimate.
    tally = traits.where("not base_failed").groupBy(*votes).agg(F.count(F.lit(1)).alias("n"))
    prior, rates = estimate_accuracies(materialize(tally, "rule-votes"), [*votes])
    return traits.withColumn("good_probability", good_probability(prior, rates)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("good_probability") >= threshold))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each document passes, with the measures behind it."""
    return judge_documents(read(spark, root, "documents"), ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "good_probability")
