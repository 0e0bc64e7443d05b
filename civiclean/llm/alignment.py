"""Alignment of two tokenizers over the same texts.

Tokenizer A is a byte-level BPE, tokenizer B a sentencepiece model with byte
fallback. Both cut a text's bytes into tokens. Places where a token of each
ends are shared cuts, and the tokens between two neighbouring cuts form a group.

Cuts are found by divide and conquer. The end of A's token near the middle of an
interval is looked up among B's ends by bisection; if it isn't there, its
neighbours are tried, ever farther out. A cut that is found divides the interval
and both halves are searched in turn; an interval without one stays a group. All
intervals of a slice of texts are searched at a time.

Tokens are linked where their bytes overlap. Every document's links are counted
by pair of ids and written. Summed over all documents, they tell how well each
pair goes together. The commonest pairs, up to ``COMMON_PAIRS``, travel to every
task; the others are few in each document and meet their sums in a join.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from civiclean.llm.subwords import byte_letters
from civiclean.llm.text import read
from civiclean.session import materialize

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
COMMON_PAIRS = 1 << 18
# Texts are aligned in slices of about as many characters, which bounds memory.
SLICE_CHARS = 1 << 19
# How the byte-level tokenizer cuts a text before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FIELDS = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
          "a array<int>, b array<int>, links array<int>")


@dataclass
class TokenizerPair:
    """Both tokenizers with the bytes of every token, its length, and its id as text followed by either separator."""

    encoding: tiktoken.Encoding
    pieces: SentencePieceProcessor
    bytes_a: list[bytes]
    bytes_b: list[bytes]

    def __post_init__(self):
        self.sizes_a, self.sizes_b = (np.array([len(token) for token in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        self.names_a, self.names_b = (np.array([f"{i}{mark}" for mark in marks for i in range(len(tokens))], object)
                                      for tokens, marks in ((self.bytes_a, ",|"), (self.bytes_b, ",;")))

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of both tokenizers for a space and the text; none unless both give back its bytes."""
        if not text:
            return [], []
        a, b = self.encoding.encode_ordinary(" " + text), self.pieces.encode(text, num_threads=1)
        wanted = (" " + text).encode()
        same = b"".join([self.bytes_a[i] for i in a]) == wanted and b"".join([self.bytes_b[i] for i in b]) == wanted
        return (a, b) if same else ([], [])


@lru_cache(1)
def read_tokenizers(vocabulary: str, model: bytes) -> TokenizerPair:
    """The tokenizers of a byte-level vocabulary, whose ids must follow the order of its merges, and a sentencepiece model."""
    definition, letters = json.loads(vocabulary), byte_letters()
    special = {token["id"] for token in definition["added_tokens"]}
    tokens = sorted((i, token) for token, i in definition["model"]["vocab"].items() if i not in special)
    merged = ["".join(merge if isinstance(merge, list) else merge.split(" ")) for merge in definition["model"]["merges"]]
    if [token for _, token in tokens[256:]] != merged:
        raise ValueError("the ids of the vocabulary don't follow its merges")
    bytes_a = [bytes(letters[letter] for letter in token) for _, token in tokens]
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks={token: i for i, token in enumerate(bytes_a)}, special_tokens={})
    pieces = SentencePieceProcessor(model_proto=model)
    bytes_b = [bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
               for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]
    return TokenizerPair(encoding, pieces, bytes_a, bytes_b)


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The places in ``a`` of all values that ``b`` has too. Both ascend and have the same last value."""
    found = [np.array([len(a) - 1])]
    low, high, tried = np.array([0]), np.array([len(a) - 1]), np.array([0])
    while len(low):
        open_ = tried < high - low
        low, high, tried = low[open_], high[open_], tried[open_]
        middle = (low + high) // 2
        # Places in turn: the middle, one before it, one after it, two before it and so on.
        place = middle + np.where(tried % 2, -(tried + 1) // 2, tried // 2)
        cut = b[np.searchsorted(b, a[place])] == a[place]
        found.append(place[cut])
        # The halves leave out all places that were tried.
        left_end = np.minimum(place, middle - tried // 2)[cut]
        right_start = np.maximum(place, middle + (tried - 1) // 2)[cut] + 1
        low, high, tried = (np.concatenate(parts) for parts in (
            (low[~cut], low[cut], right_start), (high[~cut], left_end, high[cut]), (tried[~cut] + 1, np.zeros(2 * cut.sum(), int))))
    return np.sort(np.concatenate(found))


def _align(texts: list[str | None], pair: TokenizerPair) -> pd.DataFrame:
    """The columns of ``FIELDS`` after the first for some texts, which are laid end to end."""
    encoded = [pair.encode(text or "") for text in texts]
    n_a, n_b = (np.array([len(ids[side]) for ids in encoded]) for side in (0, 1))
    a, b = (np.concatenate([np.array(ids[side], int) for ids in encoded]) for side in (0, 1))
    out = pd.DataFrame({"n_a": n_a, "n_b": n_b, "n_groups": 0, "n_links": 0, "groups_sha256": ""})
    none = np.empty(0, np.int32)
    out["a"] = out["b"] = out["links"] = [none] * len(texts)
    if not len(a):
        return out
    ends_a, ends_b = np.cumsum(pair.sizes_a[a]), np.cumsum(pair.sizes_b[b])
    text_a = np.repeat(np.arange(len(texts)), n_a)
    cuts_a = shared_cuts(ends_a, ends_b)
    cuts_b = np.searchsorted(ends_b, ends_a[cuts_a])
    out["n_groups"] = np.bincount(text_a[cuts_a], minlength=len(texts))

    # Ids as text in the order of their groups, first those of A, then those of B.
    sizes = np.diff(cuts_a, prepend=-1), np.diff(cuts_b, prepend=-1)
    names = np.empty(len(a) + len(b), object)
    last_a, last_b = np.zeros(len(a), int), np.zeros(len(b), int)
    last_a[cuts_a] = last_b[cuts_b] = 1
    names[np.arange(len(a)) + np.repeat(np.cumsum(sizes[1]) - sizes[1], sizes[0])] = pair.names_a[a + last_a * len(pair.bytes_a)]
    names[np.arange(len(b)) + np.repeat(np.cumsum(sizes[0]), sizes[1])] = pair.names_b[b + last_b * len(pair.bytes_b)]
    stops = np.cumsum(n_a + n_b)
    out["groups_sha256"] = [hashlib.sha256("".join(names[stop - n:stop].tolist())[:-1].encode()).hexdigest() if n else ""
                            for stop, n in zip(stops, n_a + n_b)]

    # Between two neighbouring ends of any kind lies one token of each side, and every linked pair meets between just two.
    ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    ends = ends[np.append(np.diff(ends) > 0, True)]
    link_a, link_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
    link_text = text_a[link_a]
    out["n_links"] = np.bincount(link_text, minlength=len(texts))
    width = len(pair.bytes_b)
    keys, counts = np.unique((link_text * len(pair.bytes_a) + a[link_a]) * width + b[link_b], return_counts=True)
    splits = np.searchsorted(keys, np.arange(1, len(texts)) * len(pair.bytes_a) * width)
    for name, values in (("a", keys // width % len(pair.bytes_a)), ("b", keys % width), ("links", counts)):
        out[name] = np.split(values.astype(np.int32), splits)
    return out


def aligned_documents(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """``FIELDS`` for every row of ``docs``; ``a``, ``b`` and ``links`` count its links by pair of ids."""
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = read_tokenizers(vocabulary, model)
        for batch in batches:
            size = batch.text.str.len().fillna(0).cumsum()
            for _, part in batch.groupby(size // SLICE_CHARS):
                out = _align(part.text.tolist(), pair)
                out.insert(0, "doc_id", part.doc_id.to_numpy())
                yield out

    return docs.select("doc_id", "text").mapInPandas(align, FIELDS)


def _common_pairs(pairs: DataFrame) -> DataFrame:
    """The pairs of the highest counts, as many whole counts as give no more than ``COMMON_PAIRS`` pairs."""
    total, least = 0, None
    for row in pairs.groupBy("count").agg(F.count(F.lit(1)).alias("pairs")).orderBy(F.desc("count")).toLocalIterator():
        total += row.pairs
        if total > COMMON_PAIRS:
            break
        least = row["count"]
    return pairs.where(F.col("count") >= least) if least is not None else pairs.limit(0)


def align_tokenizers(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """How two tokenizers' tokens of each text go together; one row for every row of ``docs``.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count its tokens, groups and linked pairs of tokens. A pair of ids
    counts as often as all documents link it: ``count_sum`` sums that over the links, and ``n_best`` is the number of
    links whose pair counts highest for its id of B. ``groups_sha256`` is the hash of the groups' ids. Null and empty
    texts, and those that a tokenizer can't give back, have zeros and an empty hash. Repeated rows count one by one.
    """
    aligned = materialize(aligned_documents(docs, vocabulary, model).withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    links = aligned.select("row", F.explode(F.arrays_zip("a", "b", "links")).alias("link")).select("row", "link.*")
    # An id of B goes with at most as many ids as A has.
    highest = F.max("count").over(Window.partitionBy("b"))
    pairs = materialize(links.groupBy("a", "b").agg(F.sum("links").alias("count")).withColumn("best", F.col("count") == highest), "token-pairs")
    common = F.broadcast(_common_pairs(pairs))
    rare = links.join(common, ["a", "b"], "left_anti")

    def sums(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                                        F.sum(F.col("links") * F.col("count")).alias("count_sum"))

    totals = (sums(links.join(common, ["a", "b"])).unionByName(sums(rare.join(pairs, ["a", "b"])))
              .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return aligned.drop("a", "b", "links").join(totals, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def tokenizer_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every document's tokens under both tokenizers of ``folder``, by default ``$TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as vocabulary, open(os.path.join(folder, PIECE_TOKENIZER), "rb") as model:
        return align_tokenizers(read(spark, root, "documents"), vocabulary.read(), model.read())
