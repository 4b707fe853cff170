"""Toxic documents: a subsequence string-kernel support vector machine.

Two strings are similar by the letter triples that they share as subsequences; a triple
counts less the more it is stretched.  So an insult is still recognised with letters
inserted or gaps between them, and with endings never seen before.

Landmarks are the word fragments that best tell toxic from clean training documents.  A
document's features are the largest and the summed kernel values of its words for each
landmark, mapped by the landmarks' own kernel matrix (the Nystroem approximation), and the
share of its words that come close to any landmark.  The share carries over between
languages, so that one with few toxic examples learns from the others.  A linear hinge-loss
classifier is fitted on these features.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.llm.shingles import shingle_set
from paysentry.llm.svm import fit_scored, in_groups, labelled_sample, probability

DECAY = 0.7
#: A triple may skip up to two letters between neighbours.
_GAPS = (1, 2, 3)
_FRAGMENTS = range(4, 9)
_BITS = 12
_KNOWN_WORDS = 300_000
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_SPELLED = re.compile(r"(?:(?<!\w)\w[^\w\n]{1,3}){3,}\w(?!\w)")


def words_of(text: str) -> Counter[str]:
    """How often each word occurs, in lower case; letters spelled out one by one also make a
    word."""
    text = text.lower()
    words = Counter(text.split())
    if len([word for word in words if len(word) == 1]) > 2:
        words.update(_NOT_LETTERS.sub("", m[0]) for m in _SPELLED.finditer(text))
    return words


def _letters(words: list[str]) -> np.ndarray:
    """The words' letters as numbers, each word marked at its start and followed by zeros.
    Letters beyond the first 4,096 code points share a number."""
    plain = ("^" + (word if word.isalpha() else _NOT_LETTERS.sub("", word)) for word in words)
    codes = np.frombuffer("\0\0\0\0\0\0".join([*plain, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(codes, (1 << _BITS) - 1).astype(np.uint64)


def _packed(codes: np.ndarray, steps: tuple[int, ...]) -> np.ndarray:
    """Letters at the given offsets from every position as one number each."""
    size = max(len(codes) - steps[-1], 0)
    out = np.zeros(size, np.uint64)
    for step in steps:
        out = out << np.uint64(_BITS) | codes[step : step + size]
    return out


class SubsequenceKernel:
    """Kernel values between words and a fixed list of landmarks."""

    def __init__(self, landmarks: list[str]):
        self._triples, self._values = np.zeros(0, np.uint64), np.zeros((0, len(landmarks)), np.float32)
        code, column, weight = [], [], []
        for j, landmark in enumerate(landmarks):
            letters = np.array([min(ord(c), (1 << _BITS) - 1) for c in landmark], np.uint64)
            for triple, value in self._stretched(letters):
                code.append(triple)
                column.append(np.full(len(triple), j))
                weight.append(np.full(len(triple), value))
        if code:
            self._triples, row = np.unique(np.concatenate(code), return_inverse=True)
            self._values = np.zeros((len(self._triples), len(landmarks)), np.float32)
            np.add.at(self._values, (row, np.concatenate(column)), np.concatenate(weight))
        # A table of triple hashes tells at once that most triples are in no landmark.
        self._maybe = np.zeros(1 << 16, bool)
        self._maybe[self._slot(self._triples)] = True
        self._peak = np.ones(len(self._triples))
        own = self.values(landmarks, marked=False)
        self.size, self.own = len(landmarks), np.diag(own).copy() if landmarks else np.ones(0)
        self._peak = (self._values / self.own).max(axis=1, initial=0)
        spectrum, axes = np.linalg.eigh((own + own.T) / 2 + 1e-3 * np.eye(self.size))
        self.root = axes / np.sqrt(np.maximum(spectrum, 1e-3)) @ axes.T

    @staticmethod
    def _slot(triple: np.ndarray) -> np.ndarray:
        return (triple * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)

    @staticmethod
    def _stretched(letters: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        for a in _GAPS:
            for b in _GAPS:
                yield _packed(letters, (0, a, a + b)), DECAY ** (a + b + 1)

    def values(self, words: list[str], marked: bool = True, floor: float = 0.0) -> np.ndarray:
        """One row per word and one column per landmark.  Words that stay below ``floor`` times
        the landmark's own value for all landmarks may get zeros."""
        out = np.zeros((len(words), len(self._values.T)), np.float32)
        if not words or not len(self._triples):
            return out
        codes = _letters(words if marked else [w.lstrip("^") for w in words])
        word, hits = np.cumsum(codes == ord("^")) - 1, []
        for triple, weight in self._stretched(codes):
            at = np.flatnonzero(self._maybe[self._slot(triple)])
            row = np.minimum(np.searchsorted(self._triples, triple[at]), len(self._triples) - 1)
            real = self._triples[row] == triple[at]
            hits.append((word[at[real]], row[real], np.full(int(real.sum()), weight, np.float32)))
        holder, row, weight = map(np.concatenate, zip(*hits, strict=True))
        # Most words share too few triples to come near any landmark, and need no row of sums.
        most = np.bincount(holder, weight * self._peak[row], len(words))
        close = np.flatnonzero(most[holder] >= floor)
        close = close[np.argsort(holder[close], kind="stable")]
        if len(close):
            word = holder[close]
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            out[word[starts]] = np.add.reduceat(weight[close, None] * self._values[row[close]], starts)
        return out


def without_copies(texts: list[str], labels: np.ndarray, threshold: int = 80) -> list[int]:
    """The places of the texts that are no near copies of an earlier one with the same label.
    Near copies share ``threshold`` percent of their five-word shingles."""
    sets = [shingle_set(text) for text in texts]
    known, uses = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
    holders: dict[tuple[int, int], list[int]] = {}
    kept = []
    for i, (x, label) in enumerate(zip(sets, labels.tolist(), strict=True)):
        # Two near copies have one of their rarest shingles in common.
        count = uses[np.searchsorted(known, x)]
        rarest = np.lexsort((x, count))[: len(x) * (100 - threshold) // 100 + 1]
        keys = [(label, shingle) for shingle in x[rarest][count[rarest] > 1].tolist()]
        for j in set().union(*(holders.get(key, ()) for key in keys)):
            common = len(np.intersect1d(x, sets[j], assume_unique=True))
            if 100 * common >= threshold * (len(x) + len(sets[j]) - common):
                break
        else:
            kept.append(i)
            for key in keys:
                holders.setdefault(key, []).append(i)
    return kept


def choose_landmarks(texts: list[Mapping[str, int]], toxic: np.ndarray, limit: int = 64, least_gain: float = 15.0) -> list[str]:
    """Word fragments of four to eight marks that tell toxic documents from clean ones, by
    the log likelihood ratio of their mentions.  Words that hold a chosen fragment count no
    further, so that the next fragment comes from another insult.  ``least_gain`` keeps out
    what a few documents have in common by chance."""
    mentions: dict[str, list[int]] = {}
    for words, label in zip(texts, toxic, strict=True):
        for word in words:
            mentions.setdefault(word, [0, 0])[label] += 1
    documents = np.maximum(np.bincount(toxic, minlength=2), 1)
    rate = documents[1] / documents[0]
    counts, letters = np.array([*mentions.values()], float).reshape(-1, 2), _letters([*mentions])
    word = np.cumsum(letters == ord("^")) - 1

    def gain(held: np.ndarray) -> float:
        good, bad = counts[held].sum(axis=0)
        return bad * np.log(max(bad, 1) / ((good + 0.5) * rate)) if bad >= 4 * (good + 0.5) * rate else 0.0

    holders: dict[str, np.ndarray] = {}
    for size in _FRAGMENTS:
        places = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(letters, size).all(axis=1)) if len(letters) >= size else []
        code = np.zeros(len(places), np.uint64)
        for k in range(size):
            code = (code + letters[places + k]) * np.uint64(0x9E3779B97F4A7C15)
        _, first, group = np.unique(code, return_index=True, return_inverse=True)
        good, bad = (np.bincount(group, counts[word[places], k], len(first)) for k in (0, 1))
        expected = (good + 0.5) * rate
        strong = (bad >= 4 * expected) & (bad * np.log(np.maximum(bad, 1) / expected) >= least_gain)
        kept = np.flatnonzero(strong[group])
        kept = kept[np.argsort(group[kept], kind="stable")]
        for part in np.split(kept, np.flatnonzero(np.diff(group[kept])) + 1) if len(kept) else []:
            at = places[part[0]]
            holders["".join(map(chr, letters[at : at + size]))] = np.unique(word[places[part]])
    gains = {fragment: gain(held) for fragment, held in holders.items()}
    chosen: list[str] = []
    while gains and len(chosen) < limit:
        best = max(gains, key=lambda f: (gains[f], len(f), f))
        now = gain(holders[best])
        if now < least_gain:
            del gains[best]
        elif now < gains[best]:  # some of its words were taken meanwhile
            gains[best] = now
        else:
            chosen.append(best)
            counts[holders[best]] = 0
            del gains[best]
    return chosen


class _WordValues:
    """Kernel values of words, remembered; only words close to a landmark keep a row."""

    def __init__(self, kernel: SubsequenceKernel, floor: float = 0.3):
        self._kernel, self._floor = kernel, floor
        self._forget()

    def _forget(self) -> None:
        self._seen: set[str] = set()
        #: The places of close words in the two tables below.
        self._close: dict[str, int] = {}
        self._values = np.zeros((0, self._kernel.size), np.float32)
        self._likeness = np.zeros(0, np.float32)

    def features(self, texts: list[Mapping[str, int]]) -> np.ndarray:
        """For every document its largest value for each landmark, then its sum of values and
        its number of words close to any landmark, both in relation to its number of words;
        low values count as none."""
        new = list(set().union(*texts) - self._seen)
        for start in range(0, len(new), 4_000):
            part = new[start : start + 4_000]
            values = self._kernel.values(part, floor=self._floor)
            values[values < self._floor * self._kernel.own] = 0
            close = np.flatnonzero(values.any(axis=1))
            values = np.minimum(values[close], 2 * self._kernel.own)
            self._close.update((part[i], place) for place, i in enumerate(close, len(self._close)))
            self._values = np.concatenate([self._values, values])
            # The power makes half a likeness count for little, however often it occurs.
            likeness = np.minimum((values / self._kernel.own).max(axis=1, initial=0), 1.0) ** 8
            self._likeness = np.concatenate([self._likeness, likeness])
        self._seen.update(new)
        out, hits = np.zeros((len(texts), 2, self._kernel.size)), np.zeros(len(texts))
        found = [words.keys() & self._close.keys() for words in texts]
        holds = np.flatnonzero([len(close) for close in found])
        if len(holds):
            starts = np.cumsum([0, *(len(found[i]) for i in holds[:-1])])
            place = np.array([self._close[word] for close in found for word in close])
            times = np.array([words[word] for words, close in zip(texts, found, strict=True) for word in close], np.float32)
            share = np.array([50 / (50 + sum(texts[i].values())) for i in holds])
            values = self._values[place]
            out[holds, 0] = np.maximum.reduceat(values, starts)
            out[holds, 1] = np.add.reduceat(times[:, None] * values, starts, dtype=float) * share[:, None]
            hits[holds] = np.add.reduceat(times * self._likeness[place], starts, dtype=float) * 3 * share
        if len(self._seen) > _KNOWN_WORDS:
            self._forget()
        return np.c_[(out @ self._kernel.root).reshape(len(texts), -1), hits]


def toxicity_model(docs: DataFrame, labels: DataFrame, use: Column, per_class: int = 2000) -> Callable[[Column], Column]:
    """A function from a text column to the probability that the text is toxic.

    Learns from at most ``per_class`` labelled documents of either class that ``use`` (a
    condition on ``labels``) admits.  Null texts count as empty.  Without examples of both
    classes every text scores the share of toxic ones, or 0.5 if there are none at all.
    """
    sample = labelled_sample(docs, labels, "toxic", use, per_class)
    if not sample.usable:
        constant = float(sample.labels.mean()) if len(sample.labels) else 0.5
        return lambda text: F.lit(constant)
    kept = without_copies(sample.texts, sample.labels)
    texts = [{sys.intern(word): n for word, n in words_of(text).items()} for text in sample.texts]
    sample.texts.clear()
    kernel = SubsequenceKernel(choose_landmarks([texts[i] for i in kept], sample.labels[kept]))
    mapped = _WordValues(kernel).features(texts)
    every = np.arange(2 * kernel.size + 1)
    weights, a, b = fit_scored([(every, row) for row in mapped], sample, len(every), strength=1.0)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _WordValues(kernel)
        for column in batches:
            margin = [words.features([words_of(t) for t in group]) @ weights[:-1] + weights[-1] for group in in_groups(column)]
            yield pa.array(probability(a * np.concatenate([*margin, np.zeros(0)]) + b))

    return score
