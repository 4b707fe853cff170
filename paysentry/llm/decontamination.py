"""Benchmark decontamination: test items that occur word for word in training documents.

The documents form shards.  Each shard gets a suffix array over its words, and every suffix of
every test item is looked up in it by binary search.  What is found are all places at which a
document repeats ``window`` words of an item or more; neighbouring places join to the longest
verbatim matches.

A suffix is sorted by its first ``window`` words, which is all that a lookup compares.  Suffixes
whose first words never follow each other in any item cannot match, and are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.llm.shingles import pieces

#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Words per shard (a longer document is a shard of its own), and bytes of items searched at once.
SHARD_WORDS = 1 << 20
ITEM_BYTES = 1 << 24
_PAIRS = 1 << 20
FOUND = "struct<n_words:bigint,spans:array<struct<start:bigint,stop:bigint>>,items:array<struct<item_id:string,start:bigint,words:bigint>>>"


def words_of(text: str | None, known: dict[bytes, int], grow: bool = False) -> np.ndarray:
    """The text's words, A-Z in lower case, as their numbers in ``known``; 0 for other words
    unless they may be added."""
    out = [np.empty(0, np.int64)]
    for part in pieces((text or "").encode("utf-8", "surrogatepass").translate(_PLAIN)):
        words = part.split()
        if grow:
            for word in words:
                known.setdefault(word, len(known) + 1)
        out.append(np.fromiter(map(known.get, words, repeat(0)), np.int64, len(words)))
    return np.concatenate(out)


class _Items:
    """The suffixes of some test items, ready to be looked up in any shard."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.known: dict[bytes, int] = {}
        texts: dict[bytes, list[str]] = {}
        for item_id, text in items:  # items with the same words are looked up once
            names = texts.setdefault(words_of(text, self.known, grow=True).tobytes(), [])
            names += [item_id] if item_id is not None else []
        texts.pop(b"", None)
        words = [np.frombuffer(key, np.int64) for key in texts]
        self.names = [sorted(set(names)) for names in texts.values()]
        sizes = np.array([len(w) for w in words], np.int64)
        spans = np.minimum(sizes, window)
        self.shortest = int(spans.min(initial=window))
        self.window, self._bits = window, max(len(self.known).bit_length(), 1)
        self.item = np.repeat(np.arange(len(words)), sizes - spans + 1)
        self.span = spans[self.item]
        flat = np.concatenate([*words, np.zeros(window, np.int64)])
        first = np.cumsum(sizes) - sizes
        self.place = np.arange(len(self.item)) - np.repeat(np.cumsum(sizes - spans + 1) - (sizes - spans + 1), sizes - spans + 1)
        taken = flat[(first[self.item] + self.place)[:, None] + np.arange(window)]
        beyond = np.arange(window) >= self.span[:, None]
        self.low = self._keys(np.where(beyond, 0, taken))
        self.high = self._keys(np.where(beyond, (1 << self._bits) - 1, taken))
        self._follows = np.zeros(_PAIRS, bool)
        for w in words:
            self._follows[self._pair(w[:-1], w[1:])] = True

    def _pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * 0x9E3779B1 + b) % _PAIRS

    def _keys(self, words: np.ndarray) -> np.ndarray:
        """Each row of words as one string of bytes that sorts in the same way."""
        each = 63 // self._bits
        packed = np.zeros((len(words), -(-self.window // each)), np.int64)
        for k in range(self.window):
            packed[:, k // each] |= words[:, k] << (self._bits * (each - 1 - k % each))
        return np.ascontiguousarray(packed.astype(">i8")).view(f"S{8 * packed.shape[1]}").ravel()

    def lookup(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``text`` (numbers of words) at which a suffix of an item begins, and the
        suffix; a place has one row for every suffix."""
        text = np.concatenate([text, np.zeros(self.window, np.int64)])
        follows = self._follows[self._pair(text[:-1], text[1:])]
        at = np.flatnonzero(text)
        for k in range(self.shortest - 1):
            at = at[follows[at + k]]
        keys = self._keys(text[at[:, None] + np.arange(self.window)])
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], at[order]
        first, last = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        suffix = np.repeat(np.arange(len(first)), last - first)
        within = np.arange(len(suffix)) - np.repeat(np.cumsum(last - first) - (last - first), last - first)
        return suffixes[first[suffix] + within], suffix


def _runs(starts: np.ndarray, stops: np.ndarray) -> list[dict[str, int]]:
    """The union of spans, as few spans as possible."""
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    new = np.flatnonzero(np.r_[True, starts[1:] > stops[:-1]])
    return [{"start": int(a), "stop": int(b)} for a, b in zip(starts[new], stops[np.r_[new[1:] - 1, len(stops) - 1]], strict=True)]


def _search(items: _Items, texts: list[np.ndarray], before: list[dict | None]) -> Iterator[dict]:
    """What one shard holds of the items, per text, together with what was found ``before``."""
    ends = np.cumsum([len(t) + 1 for t in texts])  # a gap keeps matches within one text
    shard = np.concatenate([part for t in texts for part in (t, np.zeros(1, np.int64))])
    place, suffix = items.lookup(shard)
    # Suffixes of one item that match one after the other belong to one longer match.
    order = np.lexsort((place, place - items.place[suffix], items.item[suffix]))
    place, suffix = place[order], suffix[order]
    item, shift = items.item[suffix], place - items.place[suffix]
    new = np.flatnonzero(np.r_[True, (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (place[1:] != place[:-1] + 1)][: len(place)])
    last = np.r_[new[1:], len(place)][: len(new)] - 1
    start, stop, item = place[new], place[last] + items.span[suffix[last]], item[new]
    of = np.searchsorted(ends, start, "right")
    order = np.argsort(of, kind="stable")
    bounds = np.searchsorted(of[order], np.arange(len(texts) + 1))
    for i, (text, known) in enumerate(zip(texts, before, strict=True)):
        mine, zero = order[bounds[i] : bounds[i + 1]], ends[i] - len(text) - 1
        found = {(m["item_id"]): m for m in known["items"]} if known else {}
        for a, b, k in zip((start[mine] - zero).tolist(), (stop[mine] - zero).tolist(), item[mine].tolist(), strict=True):
            for name in items.names[k]:
                if name not in found or (b - a, -a) > (found[name]["words"], -found[name]["start"]):
                    found[name] = {"item_id": name, "start": a, "words": b - a}
        spans = known["spans"] if known else []
        if len(mine):
            old = np.array([(s["start"], s["stop"]) for s in spans], np.int64).reshape(-1, 2)
            spans = _runs(np.r_[start[mine] - zero, old[:, 0]], np.r_[stop[mine] - zero, old[:, 1]])
        yield {"n_words": len(text), "spans": spans, "items": [found[name] for name in sorted(found)]}


def match_finder(items: DataFrame, window: int = 10) -> Callable[[Column], Column]:
    """A function from a text column to what the text repeats of ``items`` (``item_id``,
    ``text``): ``n_words``, the ``spans`` of repeated words (from 0, the end excluded), and per
    item the longest match with its first word and number of words, by ``item_id`` as text.

    A match has ``window`` words of an item or more; of a shorter item it is the whole.  Texts
    that are null or have no words match nothing, as texts or as items.  Repeated items count
    once.  Items without an id count in ``spans`` only.  Items are searched ``ITEM_BYTES`` at a
    time, so that their number has no limit that a task's memory sets.
    """
    blocks: list[list[tuple[str | None, str]]] = [[]]
    size = 0
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").where("text is not null").distinct().toLocalIterator():
        if size > ITEM_BYTES:
            blocks.append([])
            size = 0
        blocks[-1].append((item_id, text))
        size += len(text)

    def finder(block: list[tuple[str | None, str]]) -> Callable[..., Column]:
        @F.arrow_udf(FOUND)
        def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            tests, kind = _Items(block, window), None
            for texts, before in batches:
                kind = before.type
                out, shard, known, size = [], [], [], 0
                for text, found in zip(texts, before, strict=True):
                    shard.append(words_of(text.as_py(), tests.known))
                    known.append(found.as_py())
                    size += len(shard[-1])
                    if size > SHARD_WORDS:
                        out += _search(tests, shard, known)
                        shard, known, size = [], [], 0
                yield pa.array(out + (list(_search(tests, shard, known)) if shard else []), kind)

        return find

    finders = [finder(block) for block in blocks]

    def found(text: Column) -> Column:
        result = F.lit(None).cast(FOUND)
        for find in finders:
            result = find(text, result)
        return result

    return found


def without_benchmarks(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` whose ``text`` repeats no item of a benchmark."""
    return docs.where(F.size(match_finder(items, window)(F.col("text"))["spans"]) == 0)


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside matches), ``n_items``
    and ``items_sha256`` (of the matching items' ids, sorted as text and joined by commas), and
    whether it is ``contaminated``."""
    found = docs.select("doc_id", match_finder(items, window)(F.col("text")).alias("found")).select("doc_id", "found.*")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items.item_id", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
