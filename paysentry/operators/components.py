"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.scratch import Scratch

#: A node with more links than this is a hub.  The largest MAX_HUBS of them are sent to every
#: task; any other node then has at most one in MAX_HUBS of all links.
HUB_LINKS = 10_000
MAX_HUBS = 256


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (its first two columns, integers);
    a component is named by its smallest node.

    Alternates two steps until the edges no longer change: every node links its larger
    neighbours to the smallest node it knows (large star), then its smaller ones (small
    star).  The graph ends as one star per component after a number of rounds that grows
    with the logarithm of the longest chain, not with its length.  The links of a node with
    very many neighbours stay spread over tasks.  Null ends and self-links are ignored.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    scratch = Scratch(spark)
    links = scratch.save(
        edges.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    )
    state = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        may_have_hubs = 2 * state[0] > HUB_LINKS
        large = (
            with_nearest(both, may_have_hubs)
            .where("lo > hi")
            .select(F.col("lo").alias("hi"), F.least("hi", "near").alias("lo"))
            .distinct()
        )
        small = (
            with_nearest(large, may_have_hubs)
            .select(F.when(F.col("lo") == F.col("near"), F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("near").alias("lo"))
            .distinct()
        )
        after = scratch.save(small)
        previous, state = state, _fingerprint(after)
        scratch.drop(links)
        links = after
        if state == previous:
            break
    roots = links.select(F.col("lo").alias("node")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def with_nearest(links: DataFrame, may_have_hubs: bool = True) -> DataFrame:
    """``links`` with ``near``, the smallest ``lo`` of each ``hi``.

    Minima are aggregated before the shuffle.  Links of hubs get theirs from a broadcast list
    where they are; only the others are shuffled by node.  A caller that knows of fewer links
    than a hub has can save the search for hubs.
    """
    nearest = links.groupBy("hi").agg(F.min("lo").alias("near"), F.count(F.lit(1)).alias("links"))
    if not may_have_hubs:
        return links.join(nearest.drop("links"), "hi")
    hubs = nearest.where(F.col("links") > HUB_LINKS).orderBy(F.desc("links"), "hi").limit(MAX_HUBS)
    hubs = F.broadcast(hubs.drop("links"))
    others = links.join(hubs, "hi", "left_anti").join(nearest.drop("links"), "hi")
    return others.unionByName(links.join(hubs, "hi"))


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and an order-free sum over them: equal when nothing changed."""
    total = F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), total).first())
