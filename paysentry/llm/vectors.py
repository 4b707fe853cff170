"""Embedding tables as packed rows for work on matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and holds no null, NaN or infinite parts."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd


def whole_steps(vector: Column, steps: int) -> Column:
    """The vector's parts in steps of ``1 / steps``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` with one row per id (the smallest vector where an id repeats);
    without null ids and without vectors that are null or hold null, NaN or infinite parts."""
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return vectors.where(F.col("vec_id").isNotNull() & is_usable(F.col("embedding"))).groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )


def matrix(column: pa.Array) -> np.ndarray:
    """A column of number lists as a matrix; shorter lists are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), int(sizes.max(initial=0))), flat.dtype)
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def tile_of(blocks: Column, block: Column) -> Column:
    """Every unordered pair of blocks that a row of ``block`` takes part in, as
    ``first * blocks + second``; each two rows then meet in exactly one tile."""
    return F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.least(block, other) * blocks + F.greatest(block, other)
    )


def batches_of(run: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(run, batches)

    return each
