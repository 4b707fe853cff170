"""Word shingles of whole texts as sets of 64-bit hashes."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import xxhash

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BLOCK = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """The sorted distinct values (for numbers, a sort beats the hashing in ``np.unique``)."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def pieces(data: bytes) -> Iterator[bytes]:
    """The text in pieces of about a megabyte, cut at white space."""
    start = 0
    while start < len(data):
        cut = _SPACE.search(data, start + _BLOCK)
        end = cut.start() if cut else len(data)
        yield data[start:end]
        start = end


def word_hashes(text: str) -> np.ndarray:
    """One hash per word; words are runs without ASCII white space, A-Z in lower case."""
    data = text.encode("utf-8", "surrogatepass").translate(_LOWER)
    return np.concatenate(
        [np.fromiter(map(xxhash.xxh3_64_intdigest, part.split()), np.uint64) for part in pieces(data)]
        or [np.empty(0, np.uint64)]
    )


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one
    shingle, and a text without words has none."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    span = min(width, len(words))
    total = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        total = total * _STEP + words[k : len(words) - span + 1 + k]
    return distinct(mix(total))
