"""Token totals for every context length, from an exact histogram of encoded lengths."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.scratch import Scratch

#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLOCK = 1024


def token_counter(rank_path: str) -> Callable[[Column], Column]:
    """A function from a text column to the number of byte-pair tokens of each whole text.
    ``rank_path`` names a file with one base64 token and its rank per line."""
    lines = Path(rank_path).read_bytes().splitlines()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        for texts in batches:
            yield texts.map(lambda text: len(encoding.encode_ordinary(text)) if text else 0).astype("int64")

    return count


def context_totals(lengths: DataFrame, limits: Sequence[int] = ()) -> DataFrame:
    """What every context limit keeps, for ``lengths`` with one ``length`` per document.

    One row for each length that occurs, taken as a limit, and for each of ``limits``: ``docs`` of just this length,
    ``docs_within`` the limit and ``docs_cut`` by it, their share ``quantile`` within it,
    ``tokens_kept`` when longer documents are truncated, ``tokens_lost``, and
    ``tokens_total``.  An empty table gives rows for ``limits`` only, with a null ``quantile``.
    Null lengths are left out.

    The documents are counted by length first, and the counts are saved, so that no text is
    encoded twice.  Sums over all longer ones then run within
    blocks of neighbouring lengths, and over one row per block.
    """
    spark = lengths.sparkSession
    counts = lengths.where("length is not null").groupBy(F.col("length").cast("long").alias("length")).agg(F.count(F.lit(1)).alias("docs"))
    asked = spark.createDataFrame([(limit, 0) for limit in limits], "length long, docs long")
    counts = Scratch(spark).save(counts.unionByName(asked).groupBy("length").agg(F.sum("docs").alias("docs")))
    counts = counts.withColumn("block", F.floor(F.col("length") / _BLOCK)).withColumn("tokens", F.col("length") * F.col("docs"))
    blocks = counts.groupBy("block").agg(F.sum("docs").alias("d"), F.sum("tokens").alias("t"))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    blocks = blocks.select(
        "block",
        *(F.coalesce(F.sum(c).over(after), F.lit(0)).alias(f"{c}_above") for c in ("d", "t")),
        *(F.sum(c).over(every).alias(f"{c}_all") for c in ("d", "t")),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    above = counts.join(blocks, "block").select(
        "length",
        "docs",
        (F.coalesce(F.sum("docs").over(longer), F.lit(0)) + F.col("d_above")).alias("docs_cut"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("t_above")).alias("tokens_cut"),
        "d_all",
        "t_all",
    )
    lost = F.col("tokens_cut") - F.col("length") * F.col("docs_cut")
    return above.select(
        F.col("length").alias("context_length"),
        "docs",
        (F.col("d_all") - F.col("docs_cut")).alias("docs_within"),
        "docs_cut",
        F.try_divide(F.col("d_all") - F.col("docs_cut"), F.col("d_all")).alias("quantile"),
        (F.col("t_all") - lost).alias("tokens_kept"),
        lost.alias("tokens_lost"),
        F.col("t_all").alias("tokens_total"),
    )
