"""Hard negatives: rows of other labels that score close below an anchor's positives.

The search runs on an inverted multi-index.  Vectors are cut into halves, each half has a
codebook, and the rows with the same pair of codewords form a cell.  No row of a cell scores
higher against an anchor than the sum of two half-scores: the codeword's score, plus the
anchor's length times the codeword's radius.  A heap visits the cells from the highest sum
down.  The visit ends once the next sum certifies what was found: nothing unseen can enter the
list of positives, or any positive's window of negatives.  So the results are exact; the
codebooks only decide how soon a visit ends.

Anchors and rows are dealt out as blocks; a task indexes one block of rows for one block of
anchors, and windows over each anchor's few finds merge the blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.llm.vectors import matrix
from paysentry.scratch import Scratch

ANCHOR_BLOCK = 2048
ROW_BLOCK = 16_384
#: Codewords per half, and the most rows that they are fitted on.
CODEWORDS = 16
SAMPLE = 16_384
#: Rows scored at once, at least.
_STEP = 512


def codebook(points: np.ndarray, size: int = CODEWORDS, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """The means of ``size`` groups of close points; without points, the origin."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centres = points[np.random.default_rng(seed).permutation(len(points))[:size]]
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres * centres).sum(axis=1) - 2 * points @ centres.T, axis=1)


class MultiIndex:
    """Rows in cells of two half-space codebooks, and visits to them from the best cell down."""

    def __init__(self, terms: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray]):
        cut = codebooks[0].shape[1]
        halves = terms[:, :cut].astype(float), terms[:, cut:].astype(float)
        codes, self._books, self._radii = [], codebooks, []
        for half, centres in zip(halves, codebooks, strict=True):
            code = _nearest(half, centres)
            radius = np.zeros(len(centres))
            np.maximum.at(radius, code, np.sqrt(((half - centres[code]) ** 2).sum(axis=1)))
            codes.append(code)
            self._radii.append(radius)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        self.order = np.argsort(cell, kind="stable")
        self._ends = np.searchsorted(cell[self.order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))
        self._terms, self._cut = terms[self.order], cut

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Places in ``order`` with their scores, and a bound that no later row exceeds."""
        ranked = []
        for half, centres, radius in zip((anchor[: self._cut], anchor[self._cut :]), self._books, self._radii, strict=True):
            bound = centres @ half + np.sqrt(float(half @ half.astype(float))) * radius
            best = np.argsort(-bound)
            ranked.append((best.tolist(), bound[best].tolist()))
        (first, high), (second, low) = ranked
        heap, waiting, size = [(-high[0] - low[0], 0, 0)], [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < len(second):
                heapq.heappush(heap, (-high[i] - low[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-high[i + 1] - low[0], i + 1, 0))
            cell = first[i] * len(second) + second[j]
            start, end = self._ends[cell], self._ends[cell + 1]
            if start < end:
                waiting.append(np.arange(start, end))
                size += end - start
            if waiting and (size >= _STEP or not heap):
                at = np.concatenate(waiting)
                # A little slack covers the rounding of the bound; scores are whole numbers.
                bound = -heap[0][0] * (1 + 1e-9 * np.sign(-heap[0][0])) + 1e-6 if heap else -np.inf
                yield at, self._terms[at] @ anchor, bound
                waiting, size = [], 0


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, ties by the smaller id."""
    if len(scores) > 4 * count:
        close = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return close[np.lexsort((ids[close], -scores[close]))[:count]]
    return np.lexsort((ids, -scores))[:count]


class _Finds:
    """The best rows seen so far, with scores from ``low`` to ``high`` percent of ``base``."""

    def __init__(self, count: int, base: int | None = None, low: int = 0, high: int = 0):
        self._count, self._base, self._low, self._high = count, base, low, high
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if self._base is not None:
            inside = (self._low * self._base <= 100 * scores) & (100 * scores <= self._high * self._base)
            ids, scores = ids[inside], scores[inside]
        if len(ids):
            ids, scores = np.r_[self.ids, ids], np.r_[self.scores, scores]
            best = _best(ids, scores, self._count)
            self.ids, self.scores = ids[best], scores[best]

    def certified(self, bound: float) -> bool:
        """Whether rows that score ``bound`` at most cannot change the finds."""
        if self._base is not None and 100 * bound < self._low * self._base:
            return True
        return len(self.ids) == self._count and self.scores[-1] > bound


def hard_negatives(
    spark: SparkSession, rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``rows`` has a unique ``vec_id``, a ``label`` and ``terms`` (``array<long>``; missing ends
    count as zeros); rows with a null among these take no part.  An anchor's positives are its
    ``positives`` highest scores among the other rows of its label.  For each of them come the
    ``negatives`` highest scores among the rows of other labels that lie between ``low`` and
    ``high`` percent of the positive's score; fewer if there are fewer.  A score is the inner
    product as a 64-bit integer, and ties go to the smaller ``vec_id``.  A positive that scores
    below zero has no negatives, since its window is empty.

    The codebooks are fitted on ``SAMPLE`` rows, chosen by a hash of their id.
    """
    scratch = Scratch(spark)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "terms").dropna()
    rows = scratch.save(rows)
    anchors = rows.where(is_anchor)
    sample = matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("terms").toArrow()["terms"])
    width = rows.agg(F.max(F.size("terms"))).first()[0] or 0
    points = np.zeros((len(sample), max(width, 2)))
    points[:, : sample.shape[1]] = sample
    cut = points.shape[1] // 2
    books = codebook(points[:, :cut]), codebook(points[:, cut:])

    def widened(terms: pa.ChunkedArray) -> np.ndarray:
        found = matrix(terms)
        return np.pad(found, ((0, 0), (0, cut + books[1].shape[1] - found.shape[1])))

    a_blocks, r_blocks = anchors.count() // ANCHOR_BLOCK + 1, rows.count() // ROW_BLOCK + 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>")).alias
    no_goals = F.lit(None).cast("array<struct<score:bigint,id:bigint>>")
    dealt = rows.select("vec_id", "label", "terms", no_goals.alias("goals"), F.lit(False).alias("asks"), all_of(a_blocks)("a"), block(r_blocks)("r"))

    def searched(asked: DataFrame, run: Callable[[MultiIndex, np.ndarray, np.ndarray, dict], Iterator[tuple]], columns: list[str]) -> DataFrame:
        def search(tile: pa.Table) -> pa.Table:
            asks = tile["asks"].to_numpy()
            held = tile.filter(pa.array(~asks))
            found: list[tuple] = []
            if len(held):
                index = MultiIndex(widened(held["terms"]), books)
                ids, labels = held["vec_id"].to_numpy()[index.order], np.array(held["label"].to_pylist(), object)[index.order]
                questions = tile.filter(pa.array(asks))
                for anchor, terms in zip(questions.drop_columns("terms").to_pylist(), widened(questions["terms"]) if len(questions) else [], strict=True):
                    found += run(index, ids, labels, anchor | {"terms": terms})
            values = np.array(found, np.int64).reshape(-1, len(columns))
            return pa.table({name: values[:, k] for k, name in enumerate(columns)})

        asked = asked.select("vec_id", "label", "terms", "goals", F.lit(True).alias("asks"), block(a_blocks)("a"), all_of(r_blocks)("r"))
        return asked.unionByName(dealt).groupBy("a", "r").applyInArrow(search, ", ".join(f"{c} long" for c in columns))

    def closest(index: MultiIndex, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> Iterator[tuple]:
        finds = _Finds(positives)
        for at, scores, bound in index.visit(anchor["terms"]):
            same = (labels[at] == anchor["label"]) & (ids[at] != anchor["vec_id"])
            finds.add(ids[at[same]], scores[same])
            if finds.certified(bound):
                break
        return ((anchor["vec_id"], i, s) for i, s in zip(finds.ids.tolist(), finds.scores.tolist(), strict=True))

    def below(index: MultiIndex, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> Iterator[tuple]:
        windows = [(goal, _Finds(negatives, goal["score"], low, high)) for goal in anchor["goals"] if goal["score"] >= 0]
        open_to = windows
        for at, scores, bound in index.visit(anchor["terms"]) if windows else ():
            other = labels[at] != anchor["label"]
            for _, finds in open_to:
                finds.add(ids[at[other]], scores[other])
            open_to = [(goal, finds) for goal, finds in open_to if not finds.certified(bound)]
            if not open_to:
                break
        for goal, finds in windows:
            for i, s in zip(finds.ids.tolist(), finds.scores.tolist(), strict=True):
                yield anchor["vec_id"], goal["id"], goal["score"], i, s

    near = searched(anchors.withColumn("goals", no_goals), closest, ["anchor_id", "positive_id", "positive_score"])
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    near = near.withColumn("place", place).where(F.col("place") <= positives)
    goal = F.struct(F.col("positive_score").alias("score"), F.col("positive_id").alias("id"))
    goals = scratch.save(near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(goal).alias("goals")))
    found = searched(anchors.join(goals, "vec_id"), below, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return (
        found.withColumn("rank", rank)
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
