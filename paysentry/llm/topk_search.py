"""Exact top-k search by inner product, for many queries at once.

Queries and candidates are dealt out as blocks, and every pair of blocks is one unit of
work.  Within it the candidates are inverted: each term (vector component) has a posting
list of the candidates that hold it.  A query takes its terms one at a time and scatters the
weighted postings into a dense array with one score per candidate.  The highest scores are
selected by partition, and a window merges what the blocks have found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.llm.vectors import matrix

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 16_384


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest scores among all
    candidates but itself, ties to the smaller ``vec_id``; fewer if there are fewer.

    Both tables have a unique ``vec_id`` and ``terms`` (``array<long>``, zero where a vector
    lacks a term; missing ends count as zeros).  Scores are 64-bit integers.
    """
    q_blocks = queries.count() // QUERY_BLOCK + 1
    c_blocks = candidates.count() // CANDIDATE_BLOCK + 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    asked = queries.select(F.lit(True).alias("asks"), "vec_id", "terms", block(q_blocks).alias("q"), all_of(c_blocks).alias("c"))
    found = candidates.select(F.lit(False).alias("asks"), "vec_id", "terms", all_of(q_blocks).alias("q"), block(c_blocks).alias("c"))

    def search(tile: pa.Table) -> pa.Table:
        asks, ids, terms = tile["asks"].to_numpy(), tile["vec_id"].to_numpy(), matrix(tile["terms"])
        order = np.flatnonzero(~asks)[np.argsort(ids[~asks])]
        names = ids[order]
        postings = [(at, column[at]) for column in terms[order].T for at in [np.flatnonzero(column)]]
        out = []
        for query in np.flatnonzero(asks):
            scores = np.zeros(len(names), np.int64)
            for term in np.flatnonzero(terms[query]):
                at, value = postings[term]
                scores[at] += terms[query, term] * value
            open_to = names != ids[query]
            own, others = scores[open_to], names[open_to]
            if len(own) > k:
                best = np.flatnonzero(own >= np.partition(own, -k)[-k])
                own, others = own[best], others[best]
            first = np.lexsort((others, -own))[:k]
            out.append((np.full(len(first), ids[query]), others[first], own[first]))
        columns = map(np.concatenate, zip(*out, strict=True)) if out else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    parts = asked.unionByName(found).groupBy("q", "c").applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return parts.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
