"""Finds benchmark items inside documents, however long the documents are.

An item counts as contained if a document has at least ``THRESHOLD`` percent of
its five-word shingles. A document that does has at least one of any quarter of
them, so the item's smallest hashes, a sketch whose length follows from the
item's size, find every such document. Documents are compared in full with those
items alone that the search found. All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.jaccard import broadcast_if_small
from matchframe.llm.words import SHINGLE_WORDS, once, words

THRESHOLD = 75


def _shingles() -> Column:
    """Distinct hashes of all five-word runs of the column ``words``; of fewer words, one of them all."""
    size = F.size("words")
    starts = F.slice("words", 1, F.greatest(size - (SHINGLE_WORDS - 1), F.least(size, F.lit(1))))
    return F.array_distinct(F.transform(starts, lambda w, i: F.xxhash64(
        w, *(F.get("words", i + k) for k in range(1, SHINGLE_WORDS)))))


def _with_words(rows: DataFrame, name: str) -> DataFrame:
    return rows.where(F.col(name).isNotNull()).select(
        F.col(name), once(words(F.lower(F.coalesce("text", F.lit(""))))).alias("words"))


def contained_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, n_shingles, n_shared`` for every item that a document contains.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; ``n_shingles``
    is the item's number of distinct shingles. Case is ignored. Items and
    documents without words match nothing; an item of one to four words is found
    only in a document of the same words. Repeated rows add nothing, and rows
    without an id are left out.
    """
    items = (_with_words(benchmark, "item_id").select("item_id", _shingles().alias("item_shingles"))
             .withColumn("n_shingles", F.size("item_shingles")).where("n_shingles > 0").distinct().checkpoint())
    length = F.col("n_shingles") - F.ceil(F.col("n_shingles") * THRESHOLD / 100).cast("int") + 1
    sketches = items.select("item_id", F.explode(
        F.slice(F.sort_array("item_shingles"), 1, length)).alias("shingle")).distinct()
    texts = _with_words(docs, "doc_id")
    found = (texts.select("doc_id", F.explode(_shingles()).alias("shingle"))
             .join(broadcast_if_small(sketches), "shingle").select("doc_id", "item_id").distinct().checkpoint())
    pairs = found.join(broadcast_if_small(items), "item_id")
    return (texts.join(broadcast_if_small(found.select("doc_id").distinct()), "doc_id", "left_semi")
            .select("doc_id", _shingles().alias("shingles")).join(pairs, "doc_id")
            .withColumn("n_shared", F.size(F.array_intersect("shingles", "item_shingles")))
            .where(100 * F.col("n_shared") >= THRESHOLD * F.col("n_shingles"))
            .select("doc_id", "item_id", "n_shingles", "n_shared").distinct())
