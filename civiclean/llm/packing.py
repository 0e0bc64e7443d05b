"""Packing of documents into training windows next to documents on the same topic.

A window starts with a seed document and goes on with its best BM25 matches
among the documents not used yet. Whatever a window can't hold opens the next
one, so windows are full. Windows are numbered by the place of their seed in the
table, which keeps the order of training, and hold no document twice. The inverted index is sharded: a task indexes the
documents of one shard and packs them. Document frequencies and the mean length
come from the whole corpus. They are counted by word hash in a table of fixed
size, so a word's frequency can only be overrated by a word that shares its cell.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Set
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.llm.shingles import word_hashes_of
from civiclean.llm.subwords import SubwordEncoder, read_tokenizer, shared_encoder
from civiclean.llm.text import read, with_position

WINDOW = 2048
END_ID = 1
SHARD_BYTES = 8 << 20
# What a row counts besides its text, so that a shard can't hold too many short texts.
ROW_BYTES = 256
CELLS = 1 << 17
# Bits of a window's number that count the windows of one seed; a text can't fill more.
SEED_BITS = 20
# A seed is looked up by its most telling words.
QUERY_WORDS = 24
SATURATION, LENGTH_PART = 1.2, 0.75

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _cells(words: np.ndarray) -> np.ndarray:
    """The cell of each word hash, its lowest bits."""
    return (words & np.uint64(CELLS - 1)).astype(np.int64)


def _cell_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts each cell of the hash table occurs; the cell ``CELLS`` has the number of words."""
    counts, last = np.zeros(CELLS + 1, np.int64), np.zeros(CELLS, np.int64)
    for batch in batches:
        for words in word_hashes_of(batch.text):
            held, places = _cells(words), np.arange(len(words))
            last[held] = places
            counts[held[last[held] == places]] += 1  # each cell once
            counts[CELLS] += len(words)
    cells = np.flatnonzero(counts)
    yield pd.DataFrame({"cell": cells, "n": counts[cells]})


class ShardIndex:
    """An inverted index of the texts of one shard that hands out each document once."""

    def __init__(self, texts: list[str | None], doc_ids: list[int | None], rarity: np.ndarray, mean_words: float):
        found = [np.unique(words, return_counts=True) for words in word_hashes_of(texts)]
        sizes = np.array([counts.sum() for _, counts in found])
        words = np.concatenate([words for words, _ in found])
        docs = np.repeat(np.arange(len(texts)), [len(words) for words, _ in found])
        counts = np.concatenate([counts for _, counts in found])
        norm = SATURATION * (1 - LENGTH_PART + LENGTH_PART * sizes[docs] / mean_words)
        scores = rarity[_cells(words)] * counts * (SATURATION + 1) / (counts + norm)
        _, terms, held = np.unique(words, return_inverse=True, return_counts=True)
        shared = held[terms] > 1  # other words lead nowhere
        terms, docs, scores = terms[shared], docs[shared], scores[shared]
        by_doc = np.lexsort((-scores, docs))
        ends = np.searchsorted(docs[by_doc], np.arange(len(texts) + 1))
        self.queries = [terms[by_doc[low:min(high, low + QUERY_WORDS)]] for low, high in zip(ends, ends[1:], strict=False)]
        by_term = np.argsort(terms, kind="stable")
        self.docs, self.scores = docs[by_term], scores[by_term]
        self.ends = np.searchsorted(terms[by_term], np.arange(len(held) + 1))
        # Texts without words, and those of no known document, aren't copies of each other.
        same = defaultdict(list)
        names = [(doc_id, text) if size and doc_id is not None else place for place, (doc_id, text, size) in enumerate(zip(doc_ids, texts, sizes, strict=True))]
        for place, name in enumerate(names):
            same[name].append(place)
        self.copies = [same[name] if len(same[name]) > 1 else [] for name in names]
        self.unused = np.ones(len(texts))
        self.next = 0

    def take_like(self, seed: int, barred: Set[int]) -> int | None:
        """The best unused match of ``seed``, else the first unused document, else None; never one of ``barred``."""
        spans = [slice(self.ends[term], self.ends[term + 1]) for term in self.queries[seed]]
        if spans:
            found = np.bincount(np.concatenate([self.docs[s] for s in spans]), np.concatenate([self.scores[s] for s in spans]),
                                len(self.unused)) * self.unused
            found[np.fromiter(barred, np.int64, len(barred))] = 0
            best = int(np.argmax(found))
            if found[best] > 0:
                self.unused[best] = 0
                return best
        return self.take_first(barred)

    def take_first(self, barred: Set[int] = frozenset()) -> int | None:
        while self.next < len(self.unused) and not self.unused[self.next]:
            self.next += 1
        for document in range(self.next, len(self.unused)):
            if self.unused[document] and document not in barred:
                self.unused[document] = 0
                return document
        return None


def _in_powers_of_two(pieces: list[tuple[int, int, np.ndarray]], total: int) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """Pieces ``(document, start, ids)`` of ``total`` ids cut into windows that need no padding."""
    while total:
        size = 1 << (total.bit_length() - 1)
        total -= size
        window = []
        while size:
            document, start, ids = pieces.pop(0)
            window.append((document, start, ids[:size]))
            if len(ids) > size:
                pieces.insert(0, (document, start + size, ids[size:]))
            size -= len(window[-1][2])
        yield window


def pack_shard(texts: list[str | None], encoder: SubwordEncoder, index: ShardIndex, window: int) -> Iterator[tuple]:
    """Pieces ``(document, start, ids, document length, seed, window number, offset)`` of all texts of a shard.

    ``seed`` is the document that a window starts with. Windows of one seed are numbered from 0.
    """
    ids = [np.append(ids, np.uint32(END_ID)) for ids, _ in encoder.encode_words(texts)]
    numbers = Counter()
    document, start = index.take_first(), 0
    while document is not None:
        seed, filled, pieces, barred = document, 0, [], set()
        while document is not None and filled < window:
            piece = ids[document][start:start + window - filled]
            pieces.append((document, start, piece))
            barred.update(index.copies[document])
            filled, start = filled + len(piece), start + len(piece)
            if start == len(ids[document]):
                document, start = index.take_like(seed, barred), 0
        if document is None:
            document = index.take_first()
        for part in _in_powers_of_two(pieces, filled):
            first, offset = part[0][0], 0
            for held, at, piece in part:
                yield held, at, piece, len(ids[held]), first, numbers[first], offset
                offset += len(piece)
            numbers[first] += 1


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Every token of every row of ``docs`` in windows of ``window`` tokens, as one row for each piece of a document.

    ``tokenizer`` is a definition as ``read_tokenizer`` gives it. A document's tokens are its subword ids and an end
    token; null and empty texts have the end token alone. ``ids`` holds a piece's ids as little-endian 32-bit numbers,
    ``start`` its place in the document, ``offset`` its place in the window ``sequence_id``. Windows in the order of their
    numbers start with documents in the order in which ``docs`` was written. A shard, of about ``shard_bytes`` of text and ``ROW_BYTES`` a row, ends
    with shorter windows whose sizes are powers of two, as do copies that nothing else is left to go with. The window size
    must be a power of two as well.
    """
    size = docs.agg(F.count(F.lit(1)), F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)).first()
    n_docs, n_shards = size[0], ceil((size[1] or 1) / shard_bytes)
    cells = docs.select("text").mapInPandas(_cell_counts, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(CELLS + 1)
    held[cells.cell] = cells.n
    rarity = np.log1p((n_docs - held[:-1] + 0.5) / (held[:-1] + 0.5)).astype(np.float32)
    mean_words = max(1.0, held[-1] / max(1, n_docs))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("position")
        texts, positions = shard.text.tolist(), shard.position.tolist()
        doc_ids = [None if pd.isna(doc_id) else int(doc_id) for doc_id in shard.doc_id]
        pieces = pack_shard(texts, shared_encoder(tokenizer), ShardIndex(texts, doc_ids, rarity, mean_words), window)
        return pd.DataFrame([(doc_ids[d], start, len(ids), ids.tobytes(), total, (positions[seed] << SEED_BITS) + number, offset)
                             for d, start, ids, total, seed, number, offset in pieces],
                            columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]).astype({"doc_id": "Int64"})

    placed = with_position(docs).select("doc_id", "text", "position", F.pmod(F.xxhash64("position"), F.lit(n_shards)).alias("shard"))
    return placed.groupBy("shard").applyInPandas(pack, PIECES)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the training windows, with a checksum of its ids."""
    pieces = pack_documents(read(spark, root, "documents"), read_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
