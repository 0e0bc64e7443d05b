"""Word n-grams of a text as 64-bit hashes, computed in whole arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

_BYTE_VALUES = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_VALUES[_IS_SPACE] = 0
# Texts are hashed together up to about this many bytes.
_TOGETHER = 1 << 15


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes of 64-bit numbers."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word, in order. A-Z count as a-z; words are runs of anything but ASCII white space."""
    return _located_hashes(_folded(text))[1]


def word_hashes_of(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """``word_hashes`` of each text. Short texts are hashed together, which takes fewer steps."""
    parts, size = [], 0
    for text in texts:
        parts.append(_folded(text))
        size += len(parts[-1]) + 1
        if size >= _TOGETHER:
            yield from _hashes_apart(parts)
            parts, size = [], 0
    yield from _hashes_apart(parts)


def _hashes_apart(parts: list[bytes]) -> Iterator[np.ndarray]:
    starts, hashes = _located_hashes(b" ".join(parts))
    low = 0
    for high in np.searchsorted(starts, np.cumsum([len(part) + 1 for part in parts])).tolist():
        yield hashes[low:high]
        low = high


def _folded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").lower()


def _located_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its hash."""
    data = np.frombuffer(text, np.uint8)
    space = np.concatenate([[True], _IS_SPACE[data], [True]])
    starts = np.flatnonzero(space[:-1] > space[1:])
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    # Byte values times powers of the base by place in the text. Dividing by the power at its start frees a word from its place.
    powers, inverses = _powers(max(16, len(data).bit_length()))
    return starts, mixed(np.add.reduceat(_BYTE_VALUES[data] * powers[:len(data)], starts) * inverses[starts])


@lru_cache(4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** bits`` powers of the base, and those of its inverse."""
    first, second = (np.cumprod(np.concatenate([[np.uint64(1)], np.full((1 << bits) - 1, base)]), dtype=np.uint64)
                     for base in (_BASE, _BASE_INVERSE))
    return first, second


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """The distinct ``n``-word shingles, sorted; a text of fewer words has its whole sequence as one, no words give none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(n, len(words))
    total = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        total = total * _BASE + words[i:len(words) - width + 1 + i]
    return np.unique(mixed(total))
