"""Text-corpus jobs over the landed tables, one function of (spark, base) each."""

from __future__ import annotations

import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm import chunks, circulant, decontaminate, jaccard, licences, lm, pieces, pii, quality, urls, warc
from matchframe.session import scratch_path, table_path

# The session's setting for the key that surrogates follow from.
SURROGATE_KEY_SETTING = "spark.matchframe.surrogateKey"


@cache
def _drawn_key(application: str) -> str:
    return secrets.token_hex(32)


def surrogate_key(spark: SparkSession) -> str:
    """The key named in the session's settings; without one, a secret drawn once for the application.

    Set it to get the same surrogates in every run.
    """
    return spark.conf.get(SURROGATE_KEY_SETTING, None) or _drawn_key(spark.sparkContext.applicationId)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of documents that an earlier document has as well."""
    return chunks.repeated_passages(_table(spark, base, "documents"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of every document, by single words and by the log-bilinear model."""
    return lm.score_texts(_table(spark, base, "documents"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Junk counts and verdict of every document."""
    return quality.judge_texts(_table(spark, base, "documents"), _table(spark, base, "labels"))


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on every page's URL: by the rules, else by a classifier that learned from the labelled URLs."""
    labelled = spark.createDataFrame(urls.labelled_urls(), "url string, blocked int")
    return urls.judge_urls(_table(spark, base, "pages"), labelled)


def licence_notices(spark: SparkSession, base: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licences.licence_paragraphs(_table(spark, base, "documents"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, read the archives back and describe every record."""
    folder = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, base, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error")


def documents_with_surrogates(spark: SparkSession, base: str) -> DataFrame:
    """All documents, with personal data replaced."""
    return pii.with_surrogates(_table(spark, base, "documents"), surrogate_key(spark))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return jaccard.similar_texts(_table(spark, base, "documents"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    return pieces.encode(_table(spark, base, "documents"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return decontaminate.contained_items(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate class of every document at 85 percent, and the document that stays."""
    return circulant.near_duplicates(_table(spark, base, "documents"))
