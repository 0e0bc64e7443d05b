"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. How likely each is depends on traits of the line and
of the lines before and after it, and on the labels next to it, as good and bad
lines come in runs. The forward-backward pass gives each line's probability of
being good with the whole text in view. The score of a document is the mean of
these probabilities, weighted by line length.

The field is fitted on a bounded sample of labelled documents, whose lines all
carry the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.llm.shingles import word_hashes
from civiclean.llm.text import read

# Texts scored at a time, which bounds memory.
SCORED_TEXTS = 1000
SAMPLE_DOCS = 6000
# Fitting cuts long texts into stretches of this many lines; scoring never does.
STRETCH = 64
LIMIT = 1e12

_KINDS = 5
# The kind of each character: white space, capital, other letter, usual punctuation, anything else.
_KIND = np.array([0 if c.isspace() else 1 if c.isupper() else 2 if c.isalpha() else 3 if c in ".,;:'\"-()" else 4
                  for c in map(chr, range(0x10000))], np.int8)


@dataclass(frozen=True)
class LineField:
    """Weights of the line traits, and the potentials of label pairs (row: this line, column: the next; 1 is good)."""

    weights: np.ndarray
    pairs: np.ndarray


def line_traits(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The traits of each line of a text, those of its neighbours beside them, and the line lengths.

    A null text is taken as empty, and an empty text as one empty line.
    """
    lines = (text or "").split("\n")
    lengths = np.array([len(line) for line in lines])
    codes = np.frombuffer("\n".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum(lengths + 1) - lengths - 1
    kinds = _KIND[np.minimum(codes, 0xFFFF)]
    owner = np.repeat(np.arange(len(lines)), lengths + 1)[:len(codes)]
    counts = np.bincount(owner * _KINDS + kinds, minlength=len(lines) * _KINDS).reshape(-1, _KINDS)
    inside = kinds != 0
    opens = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]])) if len(codes) else np.empty(0, np.int64)
    words = np.bincount(owner[opens], minlength=len(lines)) if len(opens) else np.zeros(len(lines), int)
    hashes = word_hashes(text)
    again = np.zeros(len(lines))
    if len(hashes) == len(opens) and len(hashes) > 1:
        again = np.bincount(owner[opens[1:]], weights=hashes[1:] == hashes[:-1], minlength=len(lines))
    chars = np.maximum(counts[:, 1:].sum(1), 1)
    n = np.maximum(words, 1)
    seen = pd.Series(lines).duplicated().to_numpy() & (words > 0)
    own = np.column_stack([
        counts[:, 1] / chars, np.minimum(counts[:, 4] / n, 2), np.minimum(counts[:, 3] / n, 2), again / n, seen,
        np.minimum(chars / n / 10, 2), np.log1p(words) / 5, words == 0])
    edge = np.zeros((1, own.shape[1]))
    return np.hstack([np.ones((len(lines), 1)), own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])]), lengths


def _steps(lengths: np.ndarray) -> list[np.ndarray]:
    """For each place in a text the rows of the lines there, longest text first, with all texts' lines in one table."""
    starts, order = np.cumsum(lengths) - lengths, np.argsort(-lengths, kind="stable")
    starts, falling = starts[order], -lengths[order]
    return [starts[:np.searchsorted(falling, -place)] + place for place in range(int(lengths.max()))]


def _messages(field: LineField, traits: np.ndarray, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line's odds of being good: from itself, from all up to it, and from all after it."""
    own = np.exp(np.clip(traits @ field.weights, -25, 25))
    (bad_bad, bad_good), (good_bad, good_good) = np.exp(field.pairs)
    forward, backward = own.copy(), np.ones(len(own))
    for before, now in zip(steps, steps[1:], strict=False):
        odds = forward[before[:len(now)]]
        forward[now] = np.clip(own[now] * (odds * good_good + bad_good) / (odds * good_bad + bad_bad), 1 / LIMIT, LIMIT)
    for now, after in zip(steps[-2::-1], steps[:0:-1], strict=False):
        odds = backward[after] * own[after]
        backward[now[:len(after)]] = np.clip((odds * good_good + good_bad) / (odds * bad_good + bad_bad), 1 / LIMIT, LIMIT)
    return own, forward, backward


def fit(traits: np.ndarray, lengths: np.ndarray, good: np.ndarray, rounds: int = 250, rate: float = 0.1,
        decay: float = 1e-3) -> LineField:
    """The field that makes the labels of the given texts likeliest; ``good`` has a label for each line."""
    steps = _steps(lengths)
    before = np.concatenate([a[:len(b)] for a, b in zip(steps, steps[1:], strict=False)] or [np.empty(0, np.int64)])
    after = before + 1
    observed = np.array([[(~good[before] & ~good[after]).sum(), (~good[before] & good[after]).sum()],
                         [(good[before] & ~good[after]).sum(), (good[before] & good[after]).sum()]])
    values = np.zeros(traits.shape[1] + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for turn in range(1, rounds + 1):
        field = LineField(values[:-4], values[-4:].reshape(2, 2))
        own, forward, backward = _messages(field, traits, steps)
        odds = forward * backward
        joint = np.exp(field.pairs)[:, :, None] * np.stack([np.ones(len(before)), forward[before]])[:, None] * (
            np.stack([np.ones(len(after)), own[after] * backward[after]])[None])
        expected = (joint / joint.sum((0, 1))).sum(2)
        slope = np.concatenate([traits.T @ (good - odds / (1 + odds)), (observed - expected).ravel()]) / len(traits) - decay * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return LineField(values[:-4], values[-4:].reshape(2, 2))


def document_scores(field: LineField, texts: list[str | None]) -> np.ndarray:
    """The length-weighted mean probability of a good line, for each text."""
    if not len(texts):
        return np.empty(0)
    found = [line_traits(text) for text in texts]
    lengths = np.array([len(traits) for traits, _ in found])
    _, forward, backward = _messages(field, np.concatenate([traits for traits, _ in found]), _steps(lengths))
    odds, weights = forward * backward, np.concatenate([chars for _, chars in found]) + 1.0
    starts = np.cumsum(lengths) - lengths
    return np.add.reduceat(weights * odds / (1 + odds), starts) / np.add.reduceat(weights, starts)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning: the checksum of its id, as text, leaves ``fold``. Null ids never are."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold, F.lit(False))


def learn_line_field(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LineField:
    """Fit a field on at most about ``sample_docs`` labelled documents outside the held-out fold, drawn by hash.

    Labels other than 0 and 1 are left out. Without any label, the field gives every text the score 0.5.
    """
    usable = labels.where("quality in (0, 1) and doc_id is not null").where(~held_out(4, 2)).groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    share = min(1.0, sample_docs / max(1, usable.count()))
    # Bounded by sample_docs, so it can be sent to every task.
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def traits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch.quality, "traits": [line_traits(text)[0].astype(np.float32).tobytes() for text in batch.text]})

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text").mapInPandas(
        traits, "quality int, traits binary").toPandas()
    width = line_traits("")[0].shape[1]
    if sample.empty:
        return LineField(np.zeros(width), np.zeros((2, 2)))
    tables = [np.frombuffer(t, np.float32).reshape(-1, width) for t in sample.traits]
    lengths = np.array([len(part) for table in tables for part in np.array_split(table, -(-len(table) // STRETCH))])
    good = np.repeat(sample.quality.to_numpy() == 1, [len(table) for table in tables])
    return fit(np.concatenate(tables).astype(float), lengths, good)


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """All rows of ``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    Only the text decides. Null and empty texts are scored as one empty line. Columns of ``docs`` with these two names
    are replaced.
    """
    field = learn_line_field(docs, labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [document_scores(field, texts[i:i + SCORED_TEXTS].tolist()) for i in range(0, len(texts), SCORED_TEXTS)]
        return pd.Series(np.concatenate([*parts, np.empty(0)]))

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document."""
    scored = score_documents(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "labels"))
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", "predicted")
