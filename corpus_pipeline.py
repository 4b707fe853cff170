"""From raw documents to training tokens, in stages that each work on what the one before kept.

``python corpus_pipeline.py DATA_DIR OUT_DIR`` runs all stages over ``DATA_DIR`` and writes
the tokens.  ``TOKENIZER_DIR`` names the folder with the piece model.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.jaccard_join import near_duplicates
from paysentry.llm.mixing import mix_sources
from paysentry.llm.piece_transducer import encode_documents
from paysentry.llm.quality import quality_model
from paysentry.llm.toxicity import toxicity_model
from paysentry.scratch import Scratch
from paysentry.sources.tables import table_path

#: A source is repeated at most this many times as often as the largest one.
MAX_REPEATS = 2.0


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not."""
    return docs.where(toxicity_model(docs, _labels(spark, data_dir), F.lit(True))(F.col("text")) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are at least as likely good as poor."""
    return docs.where(quality_model(docs, _labels(spark, data_dir), F.lit(True))(F.col("text")) >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies, with the smallest id.  Rows without an id stay.
    Different texts under one id are rows of their own; a row repeated with its id and text
    counts once."""
    known = docs.where("doc_id is not null")
    if known.groupBy("doc_id").count().where("count > 1").isEmpty():
        rows = docs.withColumn("row_key", F.col("doc_id").cast("long"))
    else:  # ids do not tell the rows apart, numbers in the order of the ids do
        numbered = known.dropDuplicates(["doc_id", "text"]).orderBy("doc_id", F.xxhash64("text"))
        numbered = numbered.withColumn("row_key", F.monotonically_increasing_id())
        without = docs.where("doc_id is null").withColumn("row_key", F.lit(None).cast("long"))
        rows = Scratch(spark).save(numbered.unionByName(without))
    groups = near_duplicates(spark, rows.select(F.col("row_key").alias("doc_id"), "text"))
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row_key"))
    return rows.join(copies, "row_key", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, those of small sources repeatedly."""
    return mix_sources(spark, docs, repeats=MAX_REPEATS).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("source mixture", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written and read back."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = scratch.save(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
