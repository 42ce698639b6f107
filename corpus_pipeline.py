"""From raw documents to packed training sequences, stage by stage.

Every stage takes what the one before it kept, written as Parquet and read again, so a stage can be
repeated by itself. All stages but the last return the columns of the documents they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paleoframe.llm import decontamination, jaccard_join, language, packing, quality
from paleoframe.operators.common import materialize
from paleoframe.sources.tables import table_path

#: A document below both is in no known language. Of 1,960 labelled documents held out from fitting, 9
#: score less than this, most of them a few letters long; texts in other languages and random letters
#: nearly all do. Texts that mix known languages score as low, but are more like known ones.
LEAST_LANGUAGE_SCORE = 0.6
LEAST_LANGUAGE_LIKENESS = 0.5
#: Below this score a document is rejected. Proper texts score far higher.
LEAST_QUALITY_SCORE = 0.5


def _with_whole_row(docs: DataFrame) -> DataFrame:
    """The text, and all columns in one, so that none is replaced by a column that an operator adds."""
    return docs.select("text", F.struct("*").alias("document"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters or in no language that the labelled documents have."""
    model = language.fit_languages(docs.select("doc_id", "text", "lang"))
    scored = language.predict_languages(_with_whole_row(docs), model, likeness="likeness")
    known = (F.col("score") >= LEAST_LANGUAGE_SCORE) | (F.col("likeness") >= LEAST_LANGUAGE_LIKENESS)
    return scored.where((F.col("lang_pred") != language.UNDETERMINED) & known).select("document.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents written unlike those that are marked as good."""
    model = quality.fit_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return quality.score_quality(_with_whole_row(docs), model).where(F.col("score") >= LEAST_QUALITY_SCORE).select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return jaccard_join.without_near_duplicates(docs, k=5, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the remaining documents into sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table `documents`."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
