"""The corpus jobs: each reads the tables it needs from a folder and returns its result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import coder, jaccard, language, leaks, lines, packing, quality, repeats, shards, suffix_tree, vectors
from tarmac.llm.text import fold
from tarmac.session import checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = _table(spark, folder, "documents").withColumn("held_out", fold(F.col("doc_id"), 4) == 2)
    names, logs = language.learn_languages(docs.filter("NOT held_out"))
    found = language.identify_languages(docs.select("doc_id", "held_out", "text"), names, logs)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four of five folds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").filter(fold(F.col("doc_id"), 5) != 0)
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents: class, number of links and component of each."""
    return jaccard.join_similar(_table(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings, by cosine."""
    return vectors.link_vectors(_table(spark, folder, "embeddings"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document holds too."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    out = lines.drop_repeated_lines(docs, lines.index_lines(docs))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the long passages that occur more than once in the corpus."""
    out = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; the vocabulary is found through ``TOKENIZER_DIR``."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    length = (F.length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as coded token files and read back; the vocabulary is found through ``TOKENIZER_DIR``."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    coder.write_token_files(_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return coder.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from four of five folds."""
    docs = _table(spark, folder, "documents")
    return suffix_tree.score_texts(docs.select("doc_id", "text", (fold(F.col("doc_id"), 5) == 1).alias("held_out")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 24 shards whose numbers of rows differ by one at most."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = shards.assign_shards(docs, "doc_id", 24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
