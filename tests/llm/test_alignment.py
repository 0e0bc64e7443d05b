"""Tokenizer alignment against a plain walk along the bytes, with the tokenizers used directly."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from civiclean.llm import alignment
from civiclean.llm.subwords import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY = open(os.path.join(FOLDER, alignment.BYTE_TOKENIZER), encoding="utf-8").read()
MODEL = open(os.path.join(FOLDER, alignment.PIECE_TOKENIZER), "rb").read()
# Made up for the test: accents, emoji, other scripts, marks of special tokens, the piece for a space, control characters.
TEXTS = [(1, "The unlikeliest tokenizers disagree, déjà vu!"), (2, None), (3, ""), (4, "🙂🙃 漢字かな العربية ﬁ"), (5, "<|endoftext|> <s> </s> <unk> <0x41>"),
         (6, "a▁b"), (7, "  two  spaces \n\n\ttab\r\n"), (8, "\x00\x07 12345678901234567890"), (9, "word " * 3000), (9, "word " * 3000), (None, "The the")]


def test_shared_cuts_match_a_set():
    rng = np.random.default_rng(2)
    for size in (1, 2, 3, 10, 500):
        for _ in range(30):
            a, b = (np.append(np.sort(rng.choice(3 * size, rng.integers(0, size), replace=False)), 3 * size) for _ in range(2))
            assert alignment.shared_cuts(a, b).tolist() == np.flatnonzero(np.isin(a, b)).tolist()


def plain(text, byte_level, pieces):
    """Token counts, groups as text and linked id pairs; None for texts without tokens."""
    if not text:
        return None
    letters = byte_letters()
    a = byte_level.encode(" " + text, add_special_tokens=False)
    b = pieces.encode(text)
    names = [pieces.id_to_piece(i) for i in b]
    sides = [(i, bytes(letters[c] for c in token)) for i, token in zip(a.ids, a.tokens)], [
        (i, bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()) for i, name in zip(b, names)]
    if any(b"".join(token for _, token in side) != (" " + text).encode() for side in sides):
        return None
    owners, ends = [], []
    for side in sides:
        owners.append([(place, i) for place, (i, token) in enumerate(side) for _ in token])
        ends.append(np.cumsum([len(token) for _, token in side]).tolist())
    links = [(x[1], y[1]) for x, y in sorted(set(zip(*owners)))]
    groups, start = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append("|".join(",".join(str(i) for (i, _), end in zip(side, stops) if start < end <= cut) for side, stops in zip(sides, ends)))
        start = cut
    return len(sides[0]), len(sides[1]), groups, links


@pytest.mark.parametrize("common", [alignment.COMMON_PAIRS, 12])
def test_alignment_matches_a_plain_walk(spark, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    byte_level = Tokenizer.from_str(VOCABULARY)
    byte_level.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_proto=MODEL)
    found = [(i, plain(text[:600] if text else text, byte_level, pieces)) for i, text in TEXTS]
    counts = Counter(link for _, one in found if one for link in one[3])
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = Counter()
    for i, one in found:
        row = (0, 0, 0, 0, 0, 0, "")
        if one:
            n_a, n_b, groups, links = one
            row = (n_a, n_b, len(groups), len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
                   hashlib.sha256(";".join(groups).encode()).hexdigest())
        want[i, *row] += 1
    docs = spark.createDataFrame([(i, text[:600] if text else text, 1) for i, text in TEXTS], "doc_id long, text string, row int")
    assert Counter(map(tuple, alignment.align_tokenizers(docs, VOCABULARY, MODEL).collect())) == want
    assert sum(one is None for _, one in found) >= 3


def test_no_documents(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY, MODEL).count() == 0
