"""Near-duplicate documents: an exact self-join on the Jaccard similarity of word shingles.

The method partitions the universe of shingles.  Sets of a size band hash their shingles
into the same segments; two sets that differ in few shingles differ in few segments, so by
the pigeonhole principle they agree in some of them.

* A set of ``s`` shingles differs from a partner by at most ``d = (s + s/t) (1-t)/(1+t)``
  shingles at threshold ``t``.  The universe has two parts, shingles that are rare in the whole
  corpus and common ones, mostly from passages that many documents share.  A set is indexed
  under ``d + 1`` segments of its rare shingles; two partners have one of them in common.
* If it has only ``r <= d`` of them, a partner may have none in common.  But then it differs in
  all of these, which leaves ``d - r`` for the common shingles.  So those are cut into more than
  ``d - r`` large segments, one of which is the same in both.  Of the smallest sets the segment
  with all common shingles also has its one-deletion neighbours.

So a key for common shingles always joins many of them, and few documents have such keys.

Candidates are verified exactly on the whole sets.  Each group of sets under one key is
compared with one pivot first, so a group of copies costs one comparison a member.  Only members
that these links leave in different components are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.llm.shingles import mix, shingle_set
from paysentry.operators.components import connected_components
from paysentry.scratch import Scratch

#: Shingle counts are kept in so many hashed counters; the heaviest HEAVY_LIMIT of them are
#: sent to every task (2 MB) and stand for common shingles.  They never decide what links.
COUNTERS = 1 << 22
HEAVY_LIMIT = 1 << 18
#: Members of an key for common shingles are spread over so many sub-groups.
SALTS = 64
#: Keys of up to so many documents give pairs at once; those of up to so many compare them in
#: one task.  Beyond that, the documents are told apart by all their shingles.
FEW, CROWD = 8, 1024
_BAND = 4
_FINEST = 1 << 16
#: 64-bit words of a parity sketch.
_SKETCH = 16
#: Counters of the shingles of a set that fills its sketch.
_BINS = 512


def near_duplicates(spark: SparkSession, docs: DataFrame, threshold: int = 80, width: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for the documents of ``docs`` (``doc_id``, ``text``).

    Two documents link when ``100 * |A and B| >= threshold * |A or B|`` for their shingle
    sets; ``component_id`` is the smallest ``doc_id`` that links reach.  A null or blank text
    has no shingles and links with nothing.  Repeated rows appear once.  Different texts
    under one ``doc_id`` each give a row and count as one document for linking; rows without
    a ``doc_id`` link others with nothing and have a null component.  ``threshold`` is a
    percentage above 25, so that partners lie in neighbouring size bands.
    """
    if not 25 < threshold <= 100:
        raise ValueError("threshold must be over 25 and at most 100")
    scratch = Scratch(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    columns = "doc_id long, n_shingles long, k1 long, k2 long, sketch array<long>, counts array<tinyint>, bucket int, docs long"
    profile = scratch.save(texts.mapInArrow(_profiles(width), columns))
    rows = profile.where("bucket is null").select("doc_id", "n_shingles", "k1", "k2").distinct()
    # Equal sets share one representative, the smallest id; only it takes part in the join.
    same = ["n_shingles", "k1", "k2"]
    classes = scratch.save(
        rows.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("rep"))
    )
    heavy = (
        profile.where("bucket is not null")
        .groupBy("bucket")
        .agg(F.sum("docs").alias("docs"))
        .orderBy(F.desc("docs"), "bucket")
        .limit(HEAVY_LIMIT)
        .toPandas()
    )
    common = heavy["bucket"].to_numpy(np.int64)

    keys = texts.where("doc_id is not null").mapInArrow(_segment_keys(width, threshold, common), "doc_id long, keys array<long>")
    reps = classes.select(F.col("rep").alias("doc_id")).distinct()
    index = keys.join(reps, "doc_id", "left_semi").select(F.explode("keys").alias("key"), "doc_id")
    shared = scratch.save(_with_pivots(index))
    brief = profile.where("n_shingles > 0").join(reps, "doc_id", "left_semi").select("doc_id", F.col("n_shingles").alias("n"), "sketch", "counts")
    brief = scratch.save(brief.join(shared.select("doc_id").distinct(), "doc_id", "left_semi"))
    stars = scratch.save(_possible_pairs(_star_pairs(shared), brief, threshold))

    # First every document with its smallest pivot, then with those that this leaves apart from
    # it, then whatever else shares a key.  Each step compares only what is not yet connected.
    sets = _shingle_sets(scratch, texts, _members(stars), width)
    links = scratch.save(_verified(stars.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), sets, threshold))
    scratch.drop(sets)
    label = scratch.save(connected_components(spark, links))

    def joined(links: DataFrame, label: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The links and components with what ``pairs`` add."""
        pairs = scratch.save(_apart(pairs, label))
        if pairs.isEmpty():
            return links, label
        sets = _shingle_sets(scratch, texts, _members(pairs), width)
        more = scratch.save(_verified(pairs, sets, threshold))
        scratch.drop(sets)
        if more.isEmpty():
            return links, label
        links = links.unionByName(more)
        return links, scratch.save(connected_components(spark, links))

    links, label = joined(links, label, stars)
    pairs, crowded = _unsettled_pairs(scratch, shared, label, brief, threshold)
    links, label = joined(links, label, _possible_pairs(pairs, brief, threshold))
    if not crowded.isEmpty():
        sets = _shingle_sets(scratch, texts, crowded, width)
        pairs = scratch.save(_crowded_pairs(scratch, sets, label, brief, threshold))
        scratch.drop(sets)
        links, label = joined(links, label, _possible_pairs(pairs, brief, threshold))
    for table in (shared, brief, stars):
        scratch.drop(table)

    named = classes.join(label.withColumnRenamed("node", "rep"), "rep", "left").select(
        *same, F.coalesce("component", "rep").alias("component_id")
    )
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    return rows.join(named, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", alone)).alias("component_id")
    )


def _each_text(batch: pa.RecordBatch) -> Iterator[tuple[int | None, str | None]]:
    for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
        yield doc_id.as_py(), text.as_py()


def _longs(values: list[np.ndarray]) -> pa.ListArray:
    """One list of 64-bit numbers per row."""
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate([*values, np.empty(0, np.uint64)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def _profiles(width: int) -> Callable:
    """Rows with each set's size, a 128-bit fingerprint and a parity sketch; then the
    partition's heavy shingle counters (those far above the mean).  The sketches of two sets
    differ in no more bits than the sets do in shingles.  Sets that fill their sketch also
    count their shingles in 512 bins, whose differences have the same bound."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            out, sketch, spread = np.zeros((batch.num_rows, 3), np.uint64), [], []
            for i, (_, text) in enumerate(_each_text(batch)):
                x = shingle_set(text, width)
                np.add.at(counts, x % np.uint64(COUNTERS), 1)
                odd = np.bincount((x >> np.uint64(54)).astype(np.int64), minlength=64 * _SKETCH).astype(np.uint8) & 1
                sketch.append(np.packbits(odd).view(np.uint64))
                many = len(x) >= 64 * _SKETCH
                spread.append(np.bincount((x >> np.uint64(55)).astype(np.int64), minlength=_BINS).clip(max=127) if many else None)
                out[i] = len(x), x.sum(dtype=np.uint64), mix(x ^ np.uint64(width)).sum(dtype=np.uint64)
            columns = [pa.array(np.ascontiguousarray(out[:, k]).view(np.int64)) for k in range(3)]
            none = pa.nulls(batch.num_rows, pa.int32()), pa.nulls(batch.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, _longs(sketch), pa.array(spread, pa.list_(pa.int8())), *none], names)
        heavy = np.flatnonzero(counts > max(8, 8 * counts.mean()))
        none = [pa.nulls(len(heavy), kind) for kind in (*[pa.int64()] * 4, pa.list_(pa.int64()), pa.list_(pa.int8()))]
        yield pa.RecordBatch.from_arrays([*none, pa.array(heavy, pa.int32()), pa.array(counts[heavy], pa.int64())], names)

    names = ["doc_id", "n_shingles", "k1", "k2", "sketch", "counts", "bucket", "docs"]
    return run


def _largest_difference(size: int, threshold: int) -> int:
    """The most shingles in which a set of this size and a partner can differ."""
    partner = size * 100 // threshold
    return (size + partner) * (100 - threshold) // (100 + threshold)


def set_keys(x: np.ndarray, threshold: int, known: np.ndarray) -> np.ndarray:
    """The index keys of one set of shingle hashes; ``known`` marks the counters of
    common ones.  The lowest bit of a key says that it stands for common shingles."""
    size, found = len(x), []
    differ = _largest_difference(size, threshold)
    if differ == 0:  # it links with equal sets only
        return np.empty(0, np.uint64)
    low = _BAND
    while low * _BAND <= size:
        low *= _BAND
    bands = [low] if size * threshold // 100 >= low or low == _BAND else [low, low // _BAND]
    is_common = known[x % np.uint64(COUNTERS)]
    common, rare = x[is_common], x[~is_common]
    for low in bands:
        top = low * _BAND * 100 // threshold
        salt = mix(np.uint64([low]))[0]
        keys = _segments(rare, _FINEST if low == _BAND else top * 2 // 3, salt)
        found.append(keys[np.argsort(keys)[: differ + 1]] & ~np.uint64(1))
        # A partner without any of these segments differs in each of them, and so in at most
        # this many common shingles:
        left, parts = differ - len(keys), 1
        while left >= 0:
            keys = _segments(common, parts, salt ^ np.uint64(parts))
            if parts == 1 and low == _BAND:
                spread = mix(common + (salt ^ np.uint64(1)))
                keys = np.r_[keys, _named(spread.sum(dtype=np.uint64) - spread, np.zeros(1, np.uint64), salt ^ np.uint64(1))]
            found.append(keys | np.uint64(1))
            if len(keys) > left or parts >= _FINEST:
                break
            parts *= 2
    return np.unique(np.concatenate(found))


def _named(total: np.ndarray, segment: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Keys for the contents of segments, given as sums of their shingles' hashes."""
    return mix(total + mix(segment ^ salt))


def _segments(x: np.ndarray, parts: int, salt: np.uint64) -> np.ndarray:
    """Keys of the non-empty ones among ``parts`` segments of a set."""
    if not len(x):
        return x
    spread = mix(x + salt)
    of = (spread >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    order = np.argsort(of, kind="stable")
    of, spread = of[order], spread[order]
    starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
    return _named(np.add.reduceat(spread, starts), of[starts], salt)


def _segment_keys(width: int, threshold: int, common: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(COUNTERS, bool)
        known[common] = True
        for batch in batches:
            keys = [set_keys(shingle_set(text, width), threshold, known) for _, text in _each_text(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(0), _longs(keys)], ["doc_id", "keys"])

    return run


def _members(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()


def _shingle_sets(scratch: Scratch, texts: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """``(doc_id, shingles)``: the whole sets of the documents in ``members``."""
    members = scratch.save(members)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, width) for _, text in _each_text(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(0), _longs(sets)], ["doc_id", "shingles"])

    return scratch.save(texts.join(members, "doc_id", "left_semi").mapInArrow(run, "doc_id long, shingles array<long>"))


def _with_pivots(index: DataFrame) -> DataFrame:
    """The index rows whose key has two documents or more, each with its group's smallest.
    Groups of keys for common shingles are split by a salt, and kept even where one part has one row."""
    common = F.col("key").bitwiseAND(F.lit(1)) == 1
    salt = F.when(common, F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))).otherwise(0)
    group = Window.partitionBy("key", "salt")
    return (
        index.withColumn("salt", salt)
        .select("key", "doc_id", F.min("doc_id").over(group).alias("pivot"), F.max("doc_id").over(group).alias("last"))
        .where((F.col("pivot") < F.col("last")) | common)
        .drop("last")
    )


def _star_pairs(shared: DataFrame) -> DataFrame:
    """Each document with the pivot of its group, and each split group's pivots with the
    smallest of them."""
    parts = shared.where(F.col("key").bitwiseAND(F.lit(1)) == 1).select("key", "pivot").distinct()
    first = parts.select("pivot", F.min("pivot").over(Window.partitionBy("key")).alias("first"))
    pairs = shared.select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).unionByName(
        first.select(F.col("first").alias("a"), F.col("pivot").alias("b"))
    )
    return pairs.where("a < b").distinct()


def _similar(common: Column, n_a: Column, n_b: Column, threshold: int) -> Column:
    return 100 * common >= threshold * (n_a + n_b - common)


def _possible(a: str, b: str, threshold: int) -> Column:
    """What sizes and sketches say of two sets: false if they cannot be similar."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(_SKETCH)), F.lit(0))
    return _similar(F.least(n_a, n_b), n_a, n_b, threshold) & ((100 + threshold) * apart <= (100 - threshold) * (n_a + n_b))


def _possible_pairs(pairs: DataFrame, brief: DataFrame, threshold: int) -> DataFrame:
    sketched = F.struct("n", "sketch", "counts")
    of_a, of_b = (brief.select(F.col("doc_id").alias(c), sketched.alias(f"of_{c}")) for c in "ab")
    gaps = F.zip_with("of_a.counts", "of_b.counts", lambda x, y: F.abs(x.cast("int") - y.cast("int")))
    apart = F.coalesce(F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap), F.lit(0))
    near = (100 + threshold) * apart <= (100 - threshold) * (F.col("of_a.n") + F.col("of_b.n"))
    maybe = pairs.join(of_a, "a").join(of_b, "b").where(_possible("of_a", "of_b", threshold)).where(near)
    return maybe.select("a", "b").distinct()


def _verified(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs ``(a, b)`` that are similar on their whole sets."""
    common = F.size(F.array_intersect("x", "y")).cast("long")
    n_a, n_b = F.size("x").cast("long"), F.size("y").cast("long")
    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
        .where(_similar(common, n_a, n_b, threshold))
        .select("a", "b")
        .distinct()
    )


def _apart(pairs: DataFrame, label: DataFrame) -> DataFrame:
    """The pairs that no links connect so far."""
    of_a, of_b = (label.select(F.col("node").alias(c), F.col("component").alias(f"of_{c}")) for c in "ab")
    placed = pairs.join(of_a, "a", "left").join(of_b, "b", "left")
    return placed.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def _unsettled_pairs(scratch: Scratch, shared: DataFrame, label: DataFrame, brief: DataFrame, threshold: int) -> tuple[DataFrame, DataFrame]:
    """Pairs under a common key that the links so far leave in different components, and the
    documents under keys with too many for that.  A key of a few documents gives all such pairs;
    from a key of more only those that sizes, sketches and counts allow leave the task."""
    placed = scratch.save(_placed(shared.select("key", "doc_id"), label))
    groups = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count(F.lit(1)).alias("size"))
    mixed = scratch.save(placed.join(groups.where("x < y").select("key", "size"), "key"))
    a, b = (mixed.where(F.col("size") <= FEW).alias(side) for side in "ab")
    few = a.join(b, F.col("a.key") == F.col("b.key")).where(
        (F.col("a.doc_id") < F.col("b.doc_id")) & (F.col("a.component") != F.col("b.component"))
    )

    more = mixed.where((F.col("size") > FEW) & (F.col("size") <= CROWD)).join(brief, "doc_id")
    pairs = few.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).unionByName(
        more.groupBy("key").applyInArrow(_compared(threshold), "a long, b long")
    )
    return pairs.distinct(), mixed.where(F.col("size") > CROWD).select("doc_id").distinct()


def _compared(threshold: int) -> Callable:
    """All pairs of a group in different components that may be similar.  The sketches of large sets
    are full and tell little, so these are also compared by their counts."""

    def compare(group: pa.Table) -> pa.Table:
        ids, component, n = (group[c].to_numpy() for c in ("doc_id", "component", "n"))
        sketch = group["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
        large = group["counts"].is_valid().to_numpy()
        counts = group["counts"].combine_chunks().flatten().to_numpy().reshape(-1, _BINS)
        row = np.cumsum(large) - 1
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for i in range(len(ids) - 1):
            both = n[i] + n[i + 1 :]
            near = (component[i] != component[i + 1 :]) & (100 * np.minimum(n[i], n[i + 1 :]) >= threshold * np.maximum(n[i], n[i + 1 :]))
            other = i + 1 + np.flatnonzero(near)
            limit = (100 - threshold) * both[near]
            apart = np.bitwise_count(sketch[i] ^ sketch[other]).sum(axis=1, dtype=np.int64)
            if large[i]:
                counted = large[other]
                gaps = np.abs(counts[row[other[counted]]].astype(np.int16) - counts[row[i]]).sum(axis=1, dtype=np.int64)
                apart[counted] = np.maximum(apart[counted], gaps)
            other = ids[other[(100 + threshold) * apart <= limit]]
            found.append((np.minimum(ids[i], other), np.maximum(ids[i], other)))
        return pa.table({"a": np.concatenate([x for x, _ in found]), "b": np.concatenate([y for _, y in found])})

    return compare


def _placed(rows: DataFrame, label: DataFrame) -> DataFrame:
    """``rows`` with the component of each ``doc_id``."""
    known = rows.join(label.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return known.withColumn("component", F.coalesce("component", "doc_id"))


def _crowded_pairs(scratch: Scratch, sets: DataFrame, label: DataFrame, brief: DataFrame, threshold: int) -> DataFrame:
    """Pairs of ``sets`` in different components that may be similar, by single shingles.

    The shingles of a set are ordered by the exact number of sets that hold them, the rarest
    first.  Two similar sets have one of their first shingles in common; what comes before it in
    either set is not in the other, so its places in both add up to few.  A shingle of many sets
    is therefore joined by ranges of places: texts that share a template, and each add enough of
    their own, never meet.  Nor do the members of a shingle's largest component meet each other.
    """
    n = F.col("n")
    partner = F.floor(n * 100 / threshold)
    differ = F.floor((n + partner) * (100 - threshold) / (100 + threshold))
    held = sets.select("doc_id", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    uses = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    own = Window.partitionBy("doc_id")
    place = F.row_number().over(own.orderBy("uses", "shingle")) + n - F.count(F.lit(1)).over(own)
    first = held.join(uses, "shingle").withColumn("place", place).where(F.col("place") <= n - F.ceil(n * threshold / 100) + 1)
    many = F.col("uses") > FEW
    first = first.withColumn("range", F.when(many, F.floor(F.log2("place"))).otherwise(0)).withColumn("reach", differ + 2 - F.col("place"))
    first = scratch.save(_placed(first.where("reach > 0"), label))
    parts = first.groupBy("shingle", "component").count()
    largest = parts.groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count(F.lit(1)).alias("parts"))
    sketched = brief.select("doc_id", F.struct("n", "sketch").alias("brief"))
    mixed = scratch.save(first.join(largest.where("parts > 1"), "shingle").join(sketched, "doc_id"))
    ranges = F.when(many, F.sequence(F.lit(0).cast("long"), F.floor(F.log2("reach")))).otherwise(F.array(F.lit(0).cast("long")))
    named = lambda side: [F.col("doc_id").alias(side), F.col("component").alias(f"of_{side}"), F.col("brief").alias(f"{side}_brief")]
    asked = mixed.where("component <> largest").select("shingle", F.explode(ranges).alias("range"), *named("x"))
    found = mixed.select("shingle", "range", *named("y"))
    pairs = asked.join(found, ["shingle", "range"]).where("of_x <> of_y").where(_possible("x_brief", "y_brief", threshold))
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
