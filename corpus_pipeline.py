"""Prepares a text corpus: each stage reads what the one before it kept.

Documents without a doc_id are kept by the first three stages, as no verdict can
name them. Null and empty texts pass all stages that keep them. An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm import decontaminate, jaccard, pieces, pii, quality
from matchframe.llm.jaccard import broadcast_if_small
from matchframe.llm.queries import surrogate_key
from matchframe.session import scratch_path, table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    rejected = quality.judge_texts(docs, labels).where("not kept").select("doc_id").checkpoint()
    return docs.join(broadcast_if_small(rejected), "doc_id", "left_anti")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each near-duplicate class."""
    copies = jaccard.similar_texts(docs).where("doc_id <> component_id").select("doc_id").checkpoint()
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    leaks = decontaminate.contained_items(docs, benchmark).select("doc_id").distinct().checkpoint()
    return docs.join(broadcast_if_small(leaks), "doc_id", "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data; ``n_chars`` follows the new text."""
    return pii.with_surrogates(docs, surrogate_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return pieces.encode(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("PII", replace_personal_data),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; every stage's output is written to the shared folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
