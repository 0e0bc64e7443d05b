"""Subword ids of whole texts, looked up word by word."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_WORDS = 400_000
MAX_PIECES = 1 << 17
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
# The tokenizer cuts words of these characters between letters, digits and the rest. Apostrophes and ``<`` have rules of their own.
PLAIN = re.compile("[!-&(-;=-~À-ÖØ-öø-ÿ]*")
# Ends a word where the vocabulary marks ends; letters never hold this character.
WORD_END, END_MARK = "\x01", "</w>"
PIECE = re.compile(f"[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+")
# The kinds of bytes: white space, letters, digits, signs, and those of words that need more than merges.
SPACE, LETTER, DIGIT, SIGN, OTHER = range(5)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[0x21:0x7F] = SIGN
KINDS[[0x20, *range(0x09, 0x0E)]] = SPACE
KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
KINDS[0x30:0x3A] = DIGIT
KINDS[[ord("'"), ord("<")]] = OTHER


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: bytes that can be seen stand for themselves, others for U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in seen]
    return {chr(byte): byte for byte in seen} | {chr(0x100 + i): byte for i, byte in enumerate(hidden)}


def read_tokenizer(path: str | None = None) -> str:
    """The definition of a tokenizer, to send to tasks; by default that of ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _letter_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """The tokenizer's merges for pieces of words, each followed by ``WORD_END``, which is several times as fast.

    Ids must follow the order of the merges, with single bytes and single bytes that end a word before them.
    """
    byte_of = byte_letters()
    tokens = {}
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        body = token.removesuffix(END_MARK)
        if all(letter in byte_of for letter in body):
            tokens[bytes(byte_of[letter] for letter in body) + (WORD_END.encode() if body != token else b"")] = i
    return tiktoken.Encoding("letters", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks=tokens, special_tokens={})


class SubwordEncoder(dict):
    """Encodes texts with a tokenizer that never joins words across white space.

    The ids of a word are kept, as words repeat far more often than they are new. The store maps a word's bytes to its
    place in tables of starts and lengths, and starts anew after ``MAX_WORDS`` words, which bounds its memory. New words of
    several texts are merged together, so it pays to encode many texts at once.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = _letter_encoding(self.tokenizer)
        self.ends_piece = np.zeros(self.letters.n_vocab, bool)
        self.ends_piece[[i for i in range(self.letters.n_vocab) if self._token(i).endswith(WORD_END.encode())]] = True
        self.encode_piece = lru_cache(MAX_PIECES)(self._encode_piece)
        self._clear()

    def _token(self, i: int) -> bytes:
        try:
            return self.letters.decode_single_token_bytes(i)
        except KeyError:  # an id outside the merges
            return b""

    def _clear(self) -> None:
        self.clear()
        self.new, self.ids, self.starts, self.lengths = [], array("I"), array("q"), array("q")

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        self.new.append(word)
        return place

    def _merge_new(self) -> None:
        """Find the ids of the words met since the last time."""
        if not self.new:
            return
        data = np.frombuffer(b" ".join([*self.new, b""]), np.uint8)
        kinds = KINDS[data]
        ends = np.flatnonzero(kinds == SPACE)
        other = np.maximum.reduceat(kinds, np.append(0, ends[:-1] + 1)) == OTHER
        plain = np.repeat(~other, np.diff(ends, prepend=-1))
        data, kinds = data[plain], kinds[plain]
        filled = kinds != SPACE
        cuts = filled & ((kinds != np.append(kinds[1:], np.uint8(SPACE))) | (kinds == DIGIT))
        # Every piece is followed by an end mark, and the space after a word falls away.
        marked = np.full(np.count_nonzero(filled) + np.count_nonzero(cuts), ord(WORD_END), np.uint8)
        marked[(np.cumsum(filled) - 1 + np.cumsum(cuts) - cuts)[filled]] = data[filled]
        ids = np.array(self.letters.encode_ordinary(marked.tobytes().decode("ascii").lower()), np.uint32)
        piece_ends = np.append(0, np.flatnonzero(self.ends_piece[ids]) + 1)
        word_ends = piece_ends[np.cumsum(cuts)[~filled]]
        starts, lengths = np.empty(len(self.new), np.int64), np.empty(len(self.new), np.int64)
        lengths[~other] = np.diff(word_ends, prepend=0)
        starts[~other] = len(self.ids) + word_ends - lengths[~other]
        self.ids.frombytes(ids.tobytes())
        for i in np.flatnonzero(other):
            starts[i] = len(self.ids)
            self.ids.extend(self._encode_other(self.new[i].decode()))
            lengths[i] = len(self.ids) - starts[i]
        self.starts.frombytes(starts.tobytes())
        self.lengths.frombytes(lengths.tobytes())
        self.new = []

    def _encode_other(self, word: str) -> list[int]:
        if PLAIN.fullmatch(word):
            return [i for piece in PIECE.findall(word.lower()) for i in self.encode_piece(piece)]
        return self._encode_any(word)

    def _encode_piece(self, piece: str) -> list[int]:
        if piece.isalpha():  # nothing to split or normalise
            return self.letters.encode_ordinary(piece + WORD_END)
        return self._encode_any(piece)

    def _encode_any(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text without special tokens added; none for a null text."""
        return next(self.encode_words([text]))[0]

    def encode_words(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids, and how many each of its words has. Texts must not be encoded by others meanwhile."""
        if len(self) > MAX_WORDS:
            self._clear()
        found = [self._places(text) for text in texts]
        self._merge_new()
        all_ids, all_starts, all_lengths = (np.array(table) for table in (self.ids, self.starts, self.lengths))
        for places in found:
            lengths = all_lengths[places]
            reached = np.cumsum(lengths)
            total = reached[-1] if len(reached) else 0
            yield all_ids[np.arange(total) + np.repeat(all_starts[places] - reached + lengths, lengths)], lengths

    def _places(self, text: str | None) -> np.ndarray:
        data = (text or "").encode()
        # Case makes no difference but in the marks of special tokens, such as ``<|endoftext|>``.
        words = (data if b"<|" in data else data.lower()).split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


@lru_cache(1)
def shared_encoder(definition: str) -> SubwordEncoder:
    """The encoder of this process, so that the words it knows serve all tasks that run here."""
    return SubwordEncoder(definition)
