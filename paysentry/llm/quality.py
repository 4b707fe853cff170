"""Text quality: naive Bayes support vectors over n-gram indicators.

A document is the set of its n-grams.  Each indicator is scaled by the log ratio of its
smoothed frequencies in good and in poor documents, and a linear hinge-loss classifier is
fitted on the scaled indicators by dual coordinate descent.

Two kinds of n-grams are used: runs of three bytes, and runs of one to three word shapes
(letter case, last character, length class, and whether the word repeats the one before),
which see shouting, tables, repetition and symbol noise in any language.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.llm.shingles import distinct
from paysentry.llm.svm import fit_scored, in_groups, labelled_sample, probability

#: Hashed n-gram indicators; the first half holds byte runs, the second word shapes.
DIMENSIONS = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)
_KNOWN_WORDS = 300_000


class _Shapes(dict):
    """Word to a code, remembered for the words seen so far: a checksum of the word's shape
    in the upper half and one of the word itself in the lower."""

    def __missing__(self, word: str) -> int:
        last = "a" if word[-1].isalpha() else word[-1]
        shape = (word.isupper(), word[0].isupper(), word[0].isalnum(), last, min(len(word), 16) // 4)
        code = self[word] = _checksum(repr(shape)) << 32 | _checksum(word)
        return code


def _checksum(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "surrogatepass"))


def _hashed(code: np.ndarray) -> np.ndarray:
    return code * _STEP >> np.uint64(65 - DIMENSIONS.bit_length() + 1)


def indicators(text: str, shapes: dict[str, int]) -> np.ndarray:
    """The sorted distinct n-gram numbers of a whole text."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    runs = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(0x9E3779B1)
    found = [runs >> np.uint32(33 - DIMENSIONS.bit_length() + 1)]
    words = text.split()
    code = np.fromiter(map(shapes.__getitem__, words), np.uint64, len(words))
    shape = code >> np.uint64(31)
    shape[1:] = shape[1:] & ~np.uint64(1) | (code[1:] == code[:-1])
    shape[:1] &= ~np.uint64(1)
    gram = np.zeros(len(words), np.uint64)
    for n in range(min(3, len(words))):
        gram = gram[: len(words) - n] * _STEP + shape[n:] + np.uint64(n + 1)
        found.append((_hashed(gram) + np.uint64(DIMENSIONS // 2)).astype(np.uint32))
    return distinct(np.concatenate(found))


def quality_model(docs: DataFrame, labels: DataFrame, use: Column, per_class: int = 3000) -> Callable[[Column], Column]:
    """A function from a text column to the probability of good quality.

    Learns from at most ``per_class`` labelled documents of either class that ``use`` (a
    condition on ``labels``) admits.  Null texts count as empty.  Without examples of both
    classes every text scores the share of good ones, or 0.5 if there are none at all.
    """
    sample = labelled_sample(docs, labels, "quality", use, per_class)
    if not sample.usable:
        constant = float(sample.labels.mean()) if len(sample.labels) else 0.5
        return lambda text: F.lit(constant)
    shapes = _Shapes()
    sets = [indicators(text, shapes) for text in sample.texts]
    counts = np.ones((2, DIMENSIONS))
    for index, label in zip(sets, sample.labels, strict=True):
        counts[label, index] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    def scaled(index: np.ndarray) -> np.ndarray:
        value = ratio[index]
        return value / max(float(np.sqrt(value @ value)), 1e-9)

    weights, a, b = fit_scored([(index, scaled(index)) for index in sets], sample, DIMENSIONS, strength=1.0)
    # A text's margin is a ratio of two sums over its indicators.
    first, second, bias = (weights[:-1] * ratio).astype(np.float32), (ratio * ratio).astype(np.float32), weights[-1]

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _Shapes()
        for texts in batches:
            out = []
            for group in in_groups(texts):
                for text in group:
                    index = indicators(text, known)
                    length = np.sqrt(second[index].sum(dtype=np.float64))
                    out.append(a * (first[index].sum(dtype=np.float64) / max(length, 1e-9) + bias) + b)
                if len(known) > _KNOWN_WORDS:
                    known.clear()
            yield pa.array(probability(np.array(out, float)))

    return score
