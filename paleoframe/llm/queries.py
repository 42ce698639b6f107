"""The text operators applied to whole tables, each from a session and the folder of its tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paleoframe.llm import (
    decontamination,
    fingerprints,
    jaccard_join,
    language,
    nearest_vectors,
    packing,
    quality,
    resampling,
    sharding,
    token_counts,
    token_records,
)
from paleoframe.session import new_run_id, shared_dir
from paleoframe.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_record_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token records in doc_id order and reads them back by the index."""
    folder = f"{shared_dir(spark).rstrip('/')}/records/{new_run_id()}"
    index = token_records.write_records(_read(spark, data_dir, "documents"), folder, _tokenizer("byte_bpe_50k.json"))
    return token_records.read_records(index, folder, keep_ids=False)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packing.pack_documents(_read(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 2048 tokens."""
    return token_counts.count_tokens(_read(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similar_documents(_read(spark, data_dir, "documents"), k=3, percent=90).select(
        "doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return decontamination.find_items(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang", (language.fold("doc_id", 5) == 0).alias("held_out"))
    model = language.fit_languages(docs.where("not held_out"))
    return language.predict_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labels."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", (language.fold("doc_id", 4) == 2).alias("held_out"))
    learned = _read(spark, data_dir, "labels").where(language.fold("doc_id", 4) != 2)
    model = quality.fit_quality(docs.where("not held_out"), learned)
    return quality.score_quality(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equal counts, equal texts and texts that share passages together."""
    docs = _read(spark, data_dir, "documents")
    return sharding.balanced_shards(docs, links=sharding.shared_passages(docs))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors.nearest_vectors(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def target_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents and the twentieth of them drawn as most like the benchmark."""
    return resampling.resample(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and the groups of those that differ in at most three bits."""
    return fingerprints.similar_fingerprints(_read(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
