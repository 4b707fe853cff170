"""Corpus jobs over a data folder: each reads its whole table and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.decontamination import contamination
from paysentry.llm.embedding_dedup import near_duplicate_vectors
from paysentry.llm.hard_negatives import hard_negatives
from paysentry.llm.jaccard_join import near_duplicates
from paysentry.llm.licence_scan import scan_licences
from paysentry.llm.mixing import blank_separated, mix_sources
from paysentry.llm.piece_transducer import encode_documents
from paysentry.llm.quality import quality_model
from paysentry.llm.token_counts import context_totals, token_counter
from paysentry.llm.topk_search import top_k
from paysentry.llm.toxicity import toxicity_model
from paysentry.llm.vectors import is_usable, usable_vectors, whole_steps
from paysentry.llm.whitening import whiten
from paysentry.scratch import Scratch
from paysentry.sources.tables import table_path

#: Context lengths of common models, from 512 to 131,072 tokens.
USUAL_CONTEXTS = [1 << power for power in range(9, 18)]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors closest to every hundredth one, by inner product in 1/1024 steps."""
    terms = F.transform("embedding", lambda x: F.floor(x * 1024))
    vectors = Scratch(spark).save(usable_vectors(_table(spark, data_dir, "embeddings")).select("vec_id", terms.alias("terms")))
    return top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine is 0.9 or more."""
    return near_duplicate_vectors(spark, _table(spark, data_dir, "embeddings"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, what scores close below its nearest neighbours of the same
    label but has another one.  A seventh of the labels is moved on by one first, as labels that
    are wrong now and then are what hard negatives are mined with in practice."""
    rows = _table(spark, data_dir, "embeddings").where(is_usable(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    row = F.min(F.struct(label.alias("label"), whole_steps(F.col("embedding"), 256).alias("terms"))).alias("row")
    return hard_negatives(spark, rows.groupBy("vec_id").agg(row).select("vec_id", "row.*"), F.col("vec_id") % 100 == 0)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document repeats word for word of the benchmark's items."""
    return contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first sixteen whitened components of every embedding, in steps of 1/64."""
    rows = _table(spark, data_dir, "embeddings").where(is_usable(F.col("embedding")))
    terms = F.transform(whole_steps(F.col("embedding"), 64), lambda x: x + 1_000_000)
    return whiten(spark, rows.select("vec_id", terms.alias("terms"))).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order of training in which no source is repeated more than twice as often as the
    largest: one row per document and copy."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(spark, docs, repeats=2.0)
    return mixed.select("doc_id", "source", blank_separated(F.col("text")).alias("tokens"), "mix_copy", "mix_block", "mix_order")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece tokens, and whether they decode to its text."""
    return encode_documents(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def context_length_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each context length keeps of the corpus, in byte-pair tokens."""
    count = token_counter(_tokenizer("byte_bpe_50k.tiktoken"))
    return context_totals(_table(spark, data_dir, "documents").select(count(F.col("text")).alias("length")), USUAL_CONTEXTS)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the documents, with their families."""
    return scan_licences(spark, _table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return near_duplicates(spark, _table(spark, data_dir, "documents"))


def _scores(docs: DataFrame, score, held_out) -> DataFrame:
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _fold(folds: int):
    """A stable fold of each document: the checksum of its id, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of training."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold(5) == 0
    return _scores(docs, toxicity_model(docs, _table(spark, data_dir, "labels"), ~held_out), held_out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out of training."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold(3) == 1
    return _scores(docs, quality_model(docs, _table(spark, data_dir, "labels"), ~held_out), held_out)
