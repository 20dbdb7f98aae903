"""Entry points: each reads its tables from a folder and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import (
    jaccard_join, language_id, lexical_search, metric_search, mixing, personal_data, phrases, pieces, projection_forest, secrets,
    substring_dedup, warc,
)
from reelstat.llm.pieces import PieceVocabulary
from reelstat.session import new_work_dir

DEFAULT_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document enter a mix of all sources."""
    mixed = mixing.mix(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their word shingles."""
    return jaccard_join.near_duplicates(_table(spark, tables_dir, "documents"))


def encode_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back.

    ``model_file`` defaults to the 32,000-piece model in the folder named by TOKENIZER_DIR.
    """
    vocabulary = PieceVocabulary.read(model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    return pieces.encoded(_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary, read_back=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that occur earlier in the corpus."""
    rest = substring_dedup.without_repeats(_table(spark, tables_dir, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def find_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold passwords, access keys and long hexadecimal strings."""
    found = secrets.scan_documents(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of one label that point in almost the same direction."""
    return projection_forest.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def archive_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write all pages to web archives and list what the archives hold.

    ``folder`` defaults to a new one in the session's shared checkpoint folder.
    """
    folder = folder or new_work_dir(spark, "archives")
    warc.write_pages(_table(spark, tables_dir, "pages"), folder)
    return warc.read_pages(spark, folder)


def most_similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches, among all vectors, of every hundredth one."""
    return metric_search.top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model trained on four fifths of them."""
    documents = _table(spark, tables_dir, "documents")
    found = language_id.identified(documents.select("doc_id", "text"), language_id.fit(documents))
    return found.select("doc_id", language_id.is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def search_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that say most of the words of each benchmark item."""
    return lexical_search.best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold addresses, numbers and names of people."""
    documents = _table(spark, tables_dir, "documents")
    found = personal_data.scan_documents(documents, personal_data.fit(documents))
    return found.select("doc_id", *(f"n_{kind}" for kind in personal_data.PLAIN_KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))
