"""From raw documents to packed training sequences, in five stages.

Every stage takes the session, the documents that the stage before it kept and
the folder of the input tables. All but the last return the columns of
``documents``; the last returns the pieces of documents in their sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import jaccard, language, leaks, lines, packing
from tarmac.llm.text import stored


# Five words, or five characters of a script that sets no spaces between words (Thai to Khmer, Chinese, Japanese).
TELLING = r"(\S+\s+){4}\S|([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]\s*){5}"


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus' own labels teach; a missing ``lang`` is filled in.

    Texts without a letter go. Where no document has a label, all others stay.
    """
    names, logs = language.learn_languages(docs)
    if not names:
        return docs.filter(F.col("text").rlike(language.LETTER))
    found = language.identify_languages(docs, names, logs).filter(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier one holds too; those with no line left go."""
    left = lines.drop_repeated_lines(docs, lines.index_lines(docs)).filter("n_dropped < n_lines")
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return docs.join(jaccard.join_similar(docs).filter("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark.

    Items too short to tell a leak from ordinary language, a single word say, cost no document its place.
    """
    items = spark.read.parquet(f"{folder}/benchmark.parquet").filter(F.col("text").rlike(TELLING))
    found = leaks.find_leaks(docs, items)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in full training sequences; the vocabulary is found through ``TOKENIZER_DIR``."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("repeated lines", new_lines),
    ("near copies", one_of_each),
    ("benchmark leaks", unleaked),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table, each starting from what the one before it wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
