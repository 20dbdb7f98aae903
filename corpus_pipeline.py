"""A training corpus in five steps, from raw documents to token ids.

Every step takes (spark, docs, tables_dir) and returns a DataFrame; :func:`run` writes each
result as Parquet to the shared checkpoint folder and hands it to the next step. All but
the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import jaccard_join, language_id, mixing, pieces, secrets
from reelstat.llm.jobs import DEFAULT_MODEL
from reelstat.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and those that fit none of the corpus's languages, if it names any."""
    return language_id.in_a_known_language(docs, language_id.fit(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the least doc_id of each group of near-duplicates.

    Texts without words and rows without a doc_id have no group and stay; rows that repeat a
    doc_id stay or go together.
    """
    found = jaccard_join.near_duplicates(docs)
    return docs.join(found.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and the like, wrapped ones too; no document is dropped."""
    return secrets.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents until every source has its share of the mix."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, source and token ids of each document of the mix."""
    vocabulary = pieces.PieceVocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    return pieces.encoded(docs.select("doc_id", "source", "text"), vocabulary, keep_text=False).select("doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("secret scans", redact_secrets),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all steps to the documents table and return the encoded mix."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, step) in enumerate(STAGES):
        path = f"{folder}/{number}"
        step(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
