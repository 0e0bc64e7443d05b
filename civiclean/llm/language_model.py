"""Log probabilities of texts under a language model learned from the whole corpus.

The model knows how often every word and every pair of neighbouring words occurs in
all training texts. A word's probability comes from the pairs that begin with the word
before it, as far as there are any, and for the rest from the frequencies of words.

Texts are dealt into blocks of bounded size. A block asks for its distinct words and
pairs, each of them once, so a frequent one is no burden. They are added up by ranges of
their hashes, and the sums go back to the blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.llm.line_quality import held_out
from civiclean.llm.shingles import mixed, word_hashes
from civiclean.llm.text import document_key, read

# The frequencies of words count as much as this many occurrences of the word before.
WORD_WEIGHT = 1000
BLOCK_BYTES = 8 << 20
BLOCKS_A_RANGE = 2
ROW_BYTES = 100
# The end of a text counts as a word of its own, with this in place of a hash.
END_WORD = np.uint64(0)
START = np.uint64(1)


def _words(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words and ends, and where each text starts."""
    words = [np.append(word_hashes(text), END_WORD) for text in texts]
    return np.concatenate(words), np.cumsum([0, *map(len, words[:-1])])


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            words, counts = np.unique(_words(batch.text)[0], return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "n": counts})


def _words_and_pairs(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the words, then of the pairs that end with them. The last bit tells both apart.

    Pairs keep 48 bits, which is enough to tell billions apart and takes half the space once they are sorted and packed.
    """
    before = np.roll(words, 1)
    before[starts] = START
    pairs = mixed(mixed(before) + words)
    return np.concatenate([words & ~np.uint64(1), (pairs >> np.uint64(16) << np.uint64(16)) | np.uint64(1)])


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones and so on, so that bytes of zero compress well."""
    return np.ascontiguousarray(numbers, np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _block_counts(part: pd.DataFrame, ranges: int) -> pd.DataFrame:
    """A block's distinct words and pairs by ranges of their hashes, with their number in its training texts."""
    words, starts = _words(part.text)
    learned = np.repeat(part.training.to_numpy(bool), np.diff(starts, append=len(words)))
    found, place = np.unique(_words_and_pairs(words, starts), return_inverse=True)
    counts = np.bincount(place, np.tile(learned, 2), len(found)).astype(np.uint64)
    cuts = np.searchsorted(found, np.array([i * 2**64 // ranges for i in range(1, ranges)], np.uint64))
    return pd.DataFrame({"range": np.arange(ranges), "block": part.block.iloc[0],
                         "hashes": [_packed(np.diff(piece, prepend=np.uint64(0))) for piece in np.split(found, cuts)],
                         "counts": [_packed(piece) for piece in np.split(counts, cuts)]})


def _range_totals(part: pd.DataFrame) -> pd.DataFrame:
    """For the words and pairs that each block has in a range, their number in all blocks."""
    pieces = [np.cumsum(_unpacked(data), dtype=np.uint64) for data in part.hashes]
    found, place = np.unique(np.concatenate(pieces), return_inverse=True)
    totals = np.bincount(place, np.concatenate([_unpacked(data) for data in part.counts]), len(found)).astype(np.uint64)
    ends = np.cumsum([len(piece) for piece in pieces])[:-1]
    return pd.DataFrame({"range": part.range, "block": part.block, "totals": [_packed(totals[i]) for i in np.split(place, ends)]})


def _block_scores(part: pd.DataFrame, found: pd.DataFrame, n_tokens: int, n_words: int) -> pd.DataFrame:
    words, starts = _words(part.text)
    totals = np.concatenate([_unpacked(data) for data in found.sort_values("range").totals]).astype(float)
    n_word, n_pair = np.split(totals[np.unique(_words_and_pairs(words, starts), return_inverse=True)[1]], 2)
    n_before = np.roll(n_word, 1)
    n_before[starts] = n_word[-1]  # as many starts as ends
    frequency = (n_word + 1) / (n_tokens + n_words + 1)
    odds = (n_pair + WORD_WEIGHT * frequency) / (n_before + WORD_WEIGHT)
    return pd.DataFrame({
        "doc_id": part.doc_id, "training": part.training, "n_tokens": np.diff(starts, append=len(words)),
        "n_known": np.add.reduceat((n_word > 0).astype(int), starts), "train_tokens": n_tokens,
        "base_score": np.add.reduceat(np.log10(frequency), starts), "score": np.add.reduceat(np.log10(odds), starts)})


def score_texts(docs: DataFrame, training: Column, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, training, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Rows for which ``training`` holds are all learned from. A text's tokens are its words, A-Z taken as a-z, and an end;
    null and empty texts have the end alone. ``score`` is the base-10 log of the model's probability of the text,
    ``base_score`` that of word frequencies alone with one added to each, and ``n_known`` the number of tokens that the
    training texts have. The model reads whole words, so a ``tokenizer`` makes no difference.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    ranges = 1 + blocks // BLOCKS_A_RANGE
    counted = docs.where(training).select("text").mapInPandas(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    n_tokens, n_words = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()

    # Ids travel as text, since pandas would round large ones beside a null.
    dealt = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", training.alias("training"),
                        F.pmod(document_key(), F.lit(blocks)).alias("block")).groupBy("block")
    totals = (dealt.applyInPandas(lambda part: _block_counts(part, ranges), "range long, block long, hashes binary, counts binary")
              .groupBy("range").applyInPandas(_range_totals, "range long, block long, totals binary"))
    scored = dealt.cogroup(totals.groupBy("block")).applyInPandas(
        lambda part, found: _block_scores(part, found, n_tokens, n_words),
        "doc_id string, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumn("doc_id", F.col("doc_id").cast("long"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log probability of every document, learned from six sevenths of them."""
    scored = score_texts(read(spark, root, "documents"), ~held_out(7, 2))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
