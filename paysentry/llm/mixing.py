"""Mixing the sources of a corpus to target weights.

A source with the token share ``p`` gets the weight ``p ** a``, normalised.  The exponent
``a`` is found by repeated section: the largest that reaches a target entropy, or the
smallest that repeats no source beyond a limit.  The weights are realised by whole copies of
each source and a part of one more.  Every copy is permuted by a hash, and each block takes the
next documents of each source up to the source's token budget there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.scratch import Scratch

_GRID = 32
#: Documents whose running totals one task adds up, about.
_RANGE = 1 << 16


def blank_separated(text: Column) -> Column:
    """The number of blank-separated tokens of a text, 1 at least."""
    return F.coalesce(F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))), F.lit(0)).cast("long") + 1


def exponent(totals: DataFrame, entropy: float | None = None, repeats: float | None = None) -> float:
    """The exponent for ``totals`` (``tokens`` per source): the largest in 0..1 whose weights
    have at least ``entropy`` (as a share of the highest possible), or the smallest for which
    no source is repeated more than ``repeats`` times as often as the least repeated one."""
    if (entropy is None) == (repeats is None):
        raise ValueError("give either an entropy or a limit of repeats")
    whole = totals.agg(F.sum("tokens").alias("all"), F.count(F.lit(1)).alias("n"), F.min("tokens").alias("low"), F.max("tokens").alias("high")).first()
    if whole["n"] < 2:
        return 1.0
    low, high, share = 0.0, 1.0, F.col("tokens") / F.lit(float(whole["all"]))
    for _ in range(4):
        grid = [low + (high - low) * i / _GRID for i in range(_GRID + 1)]
        if repeats is not None:
            fits = [(whole["high"] / whole["low"]) ** (1 - a) <= repeats for a in grid]
            at = fits.index(True) if True in fits else _GRID
            low, high = grid[max(at - 1, 0)], grid[at]
        else:
            sums = totals.agg(
                *(F.sum(F.pow(share, F.lit(a))) for a in grid), *(F.sum(F.pow(share, F.lit(a)) * F.log(share)) for a in grid)
            ).first()
            size, part = sums[: _GRID + 1], sums[_GRID + 1 :]
            fits = [math.log(s) - a * x / s >= entropy * math.log(whole["n"]) for a, s, x in zip(grid, size, part, strict=True)]
            at = max((i for i, fit in enumerate(fits) if fit), default=0)
            low, high = grid[at], grid[min(at + 1, _GRID)]
    return high if repeats is not None else low


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    entropy: float | None = None,
    repeats: float | None = None,
    block_tokens: int = 1 << 21,
    seed: int = 11,
) -> DataFrame:
    """The rows of ``docs`` (with ``doc_id``, ``source`` and ``text``) once for every copy in
    the mixture, with ``mix_copy`` (from 1), ``mix_block`` and ``mix_order``; sorted by the
    last two, they are the order of training.  Columns of these names are replaced.

    Every block has the target mixture: a source's tokens there differ from its budget by less
    than one document.  The budget is the smallest at which every document appears at least
    once.  Missing sources form one source, and an empty text counts as one token.  Rows that
    are equal in id, source and length always go to the same block.
    """
    scratch = Scratch(spark)
    names = [c for c in docs.columns if c not in ("mix_copy", "mix_block", "mix_order")]
    origin = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    tokens = blank_separated(F.col("text"))
    draw = F.xxhash64("doc_id", origin, tokens, F.lit(seed))
    sizes = scratch.save(docs.select(origin.alias("origin"), tokens.alias("tokens"), draw.alias("draw")))
    totals = scratch.save(sizes.groupBy("origin").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("docs")))
    power = exponent(totals, entropy, repeats)
    # Under weights p ** a the largest source is repeated least: once.
    high = float(totals.agg(F.max("tokens")).first()[0] or 1)
    times = F.pow(F.lit(high) / F.col("tokens"), F.lit(1 - power))
    plan = totals.select("origin", (times * F.col("tokens")).alias("budget"), F.col("tokens").alias("all"), F.ceil(times - 1e-9).alias("copies"), "docs")
    whole = plan.agg(F.sum("budget").alias("tokens"), F.max("docs").alias("docs")).first()
    blocks = int((whole["tokens"] or 0) // block_tokens) + 1

    # Each copy of a source is permuted by a hash.  Laid end to end, the copies are cut into one
    # piece per block, and what exceeds the budget is left out.  Running totals of tokens say
    # where; they add up within ranges of the hash, and over one row per range.
    ranges = max(blocks, (whole["docs"] or 0) // _RANGE + 1)

    def permuted(rows: DataFrame) -> DataFrame:
        every = rows.join(plan, "origin").withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        every = every.withColumn("order", F.xxhash64("draw", "mix_copy"))
        return every.withColumn("range", F.floor((F.col("order") / 2.0**64 + 0.5) * ranges))

    key = ["origin", "mix_copy", "range"]
    short = permuted(sizes)
    before = Window.partitionBy("origin").orderBy("mix_copy", "range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = short.groupBy(*key).agg(F.sum("tokens").alias("held")).select(*key, F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    upto = F.sum("tokens").over(Window.partitionBy(*key).orderBy("order"))
    middle = F.col("offset") + upto - F.col("tokens") / 2
    block = F.when(middle <= F.col("budget"), F.least(F.floor(middle / F.col("budget") * blocks), F.lit(blocks - 1))).otherwise(-1)
    starts = short.join(offsets, key).withColumn("block", block).groupBy(*key, "block").agg(F.min("order").alias("start"))
    cuts = scratch.save(starts.groupBy(*key).agg(F.collect_list(F.struct("start", "block")).alias("cuts")))

    # The cuts have one short row per range; the texts need not be shuffled for them.
    rows = permuted(docs.select(F.struct(*names).alias("row"), origin.alias("origin"), draw.alias("draw")))
    last = F.array_max(F.filter("cuts", lambda cut: cut["start"] <= F.col("order")))["block"]
    mixed = rows.join(cuts, key).withColumn("mix_block", last).where("mix_block >= 0")
    return mixed.select("row.*", "mix_copy", "mix_block", F.xxhash64("order").alias("mix_order"))
