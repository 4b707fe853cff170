"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, connected components.

Every vector gets one short code per table: the signs of its products with random
hyperplanes.  Vectors that share a code in some table are compared exactly.  The code length
follows from the number of vectors, and the number of tables from the code length and the
recall wanted at the threshold itself; closer pairs are found more surely.

Equal vectors are searched as one that counts for all of them, so a group of copies costs no
more than a single vector.  Large groups of equal codes are compared in tiles.  A pair counts in the first table that
brings it together, so the links of a vector add up without listing pairs; a tile returns
one count and one link per vector.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.vectors import batches_of, matrix, tile_of, usable_vectors
from paysentry.operators.components import connected_components
from paysentry.operators.skew import salted_lookup
from paysentry.scratch import Scratch

#: Vectors that share a code, on average, and the most of them in one side of a tile.
GROUP = 256
TILE = 2048


def code_plan(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits per code, and tables needed to find a pair at the threshold with this probability."""
    bits = max(4, min(30, math.ceil(math.log2(max(vectors, 1) / GROUP + 1))))
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - together))


def near_duplicate_vectors(
    spark: SparkSession, embeddings: DataFrame, threshold: float = 0.9, recall: float = 0.98, seed: int = 5
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every ``vec_id`` of ``embeddings``.

    Two vectors link when their cosine in double precision is at least ``threshold``.
    ``component_id`` is the smallest id that links reach, and ``kept`` marks that vector.
    Vectors that are null, zero, or hold null or non-finite parts link with nothing, nor do
    vectors of different lengths.  Repeated ids appear once, with their smallest vector; rows
    without an id are left out.
    """
    scratch = Scratch(spark)
    vectors = usable_vectors(embeddings).where(F.exists("embedding", lambda x: x != 0))
    vectors = scratch.save(vectors)
    unique = vectors.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    unique = scratch.save(unique.select("vec_id", "embedding", "copies"))
    bits, tables = code_plan(unique.count(), threshold, recall)

    def codes(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = matrix(batch.column(1))
        sizes = np.diff(batch.column(1).offsets.to_numpy())
        # Row by row, so that every batch draws the same planes whatever its longest vector.
        planes = np.random.default_rng(seed).standard_normal((x.shape[1], tables * bits))
        signs = (x @ planes > 0).reshape(len(x), tables, bits)
        code = signs @ (1 << np.arange(bits, dtype=np.int64)) + (sizes[:, None].astype(np.int64) << 32)
        ends = pa.array(np.arange(len(x) + 1) * tables, pa.int32())
        lists = pa.ListArray.from_arrays(ends, pa.array(code.ravel()))
        return pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "embedding", "copies", "codes"])

    coded = scratch.save(unique.mapInArrow(batches_of(codes), "vec_id long, embedding array<double>, copies long, codes array<long>"))
    groups = coded.select(F.posexplode("codes").alias("table", "code")).groupBy("table", "code").count()
    large = scratch.save(groups.where(F.col("count") > TILE).select("table", "code", F.ceil(F.col("count") / TILE).alias("blocks")))
    placed = coded.select("vec_id", "embedding", "copies", "codes", F.posexplode("codes").alias("table", "code")).join(large, ["table", "code"], "left")
    placed = placed.withColumn("blocks", F.coalesce("blocks", F.lit(1)).cast("long"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    placed = placed.withColumn("tile", F.explode(tile_of(F.col("blocks"), F.col("block"))))

    def compare(tile: pa.Table) -> pa.Table:
        ids, code, table = tile["vec_id"].to_numpy(), matrix(tile["codes"]), tile["table"][0].as_py()
        block, blocks, number = tile["block"].to_numpy(), tile["blocks"][0].as_py(), tile["tile"][0].as_py()
        x = matrix(tile["embedding"])
        x = x / np.abs(x).max(axis=1, keepdims=True)
        x = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
        across = number // blocks != number % blocks
        ones, others = [], []
        for start in range(0, len(x), 256):
            part = slice(start, start + 256)
            near = x[part] @ x.T >= threshold
            if across:  # pairs within one block belong to that block's own tile
                near &= block[part, None] != block
            for earlier in range(table):
                near &= code[part, earlier, None] != code[:, earlier]
            a, b = np.nonzero(near)
            ones.append((a + start).astype(np.int32))
            others.append(b.astype(np.int32))
        a, b = np.concatenate(ones), np.concatenate(others)
        a, b = a[a != b], b[a != b]
        links = np.bincount(a, tile["copies"].to_numpy()[b], len(x)).astype(np.int64)
        by_id = np.argsort(np.argsort(ids))  # the smallest id names a group
        root = by_id.copy()
        while True:
            after = root.copy()
            np.minimum.at(after, a, root[b])
            if np.array_equal(after, root):
                break
            root = after
        linked = np.flatnonzero(links)
        return pa.table({"vec_id": ids[linked], "links": links[linked], "root": np.sort(ids)[root[linked]]})

    found = scratch.save(placed.groupBy("table", "code", "tile").applyInArrow(compare, "vec_id long, links long, root long"))
    components = connected_components(spark, found.select("vec_id", "root"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("others"))
    named = links.join(components.withColumnRenamed("node", "vec_id"), "vec_id")
    linked = unique.join(named, "vec_id", "left").select(
        "embedding",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component"),
    )
    of_vectors = salted_lookup(vectors, scratch.save(linked.where("n_links > 0")), "embedding").drop("embedding")
    ids = embeddings.select(F.col("vec_id").cast("long").alias("vec_id")).where("vec_id is not null").distinct()
    component = F.coalesce("component", "vec_id")
    return ids.join(of_vectors, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
