"""Connected components and the jobs built on them, and streams over folder tables."""

from pyspark.sql import functions as F

from paysentry.operators.cards import card_user_components
from paysentry.operators.components import HUB_LINKS, connected_components, with_nearest


def test_long_chains_stars_and_odd_edges(spark):
    chain = [(i * 7 % 1009, (i + 1) * 7 % 1009) for i in range(1, 900)]
    star = [(5000, 5001 + i) for i in range(200)]
    edges = spark.createDataFrame([*chain, *chain[:5], *star, (9, None), (6000, 6000)], "a long, b long")
    got = {r.node: r.component for r in connected_components(spark, edges).collect()}
    nodes = {x for edge in chain for x in edge}
    assert {got.pop(i) for i in nodes} == {min(nodes)}
    assert got == {i: 5000 for i in range(5000, 5201)}
    assert connected_components(spark, edges.limit(0)).count() == 0


def test_links_of_a_hub_are_spread_over_tasks(spark):
    hub = spark.range(1, 4 * HUB_LINKS, numPartitions=4).select(F.lit(0).cast("long").alias("hi"), F.col("id").alias("lo"))
    few = spark.createDataFrame([(7, 3), (7, 5), (8, 5)], "hi long, lo long")
    rows = with_nearest(hub.unionByName(few))
    of_hub = rows.where("hi = 0").groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.max("near").alias("near")).collect()
    assert len(of_hub) >= 4 and max(r.n for r in of_hub) <= HUB_LINKS
    assert {r.near for r in of_hub} == {1} and sum(r.n for r in of_hub) == 4 * HUB_LINKS - 1
    assert sorted(map(tuple, rows.where("hi > 0").select("hi", "lo", "near").collect())) == [(7, 3, 3), (7, 5, 3), (8, 5, 5)]
    found = connected_components(spark, hub.unionByName(few.selectExpr("-hi AS hi", "-lo AS lo")))
    assert {tuple(r) for r in found.groupBy("component").count().collect()} == {(0, 4 * HUB_LINKS), (-8, 4)}


def test_a_ring_longer_than_any_round_limit(spark):
    rows = [(f"card{c}", user) for c in range(300) for user in (c, c + 1)] + [(None, 900)]
    attempts = spark.createDataFrame(rows, "card_mask_hash string, id_user long")
    got = {r.id_user: (r.component, r.component_size, r.cards) for r in card_user_components(spark, attempts).collect()}
    assert got.pop(900) == (900, 1, 0)
    assert set(got.values()) == {(0, 301, 300)} and len(got) == 301
