"""The corpus pipeline on a small made-up corpus: each stage's decisions take effect in the next."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, n_chars long"


VOCABULARY = ["".join(random.Random(k).choices("aeioulnrst", k=3 + k % 6)) for k in range(150)]


def words(rng, n):
    return " ".join(rng.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Document 1 copies 0, 2 is too short, 3 holds the benchmark item, 4 an address; the others are clean."""
    rng = random.Random(11)
    texts = [words(rng, 120) for _ in range(40)]
    item = words(rng, 20)
    texts[1] = texts[0] + " end"
    texts[2] = "too short"
    texts[3] += " " + item
    texts[4] += " Write to anna.schmidt@example.org today."
    rows = [(k, text, "en", len(text)) for k, text in enumerate(texts)]
    folder = corpus_pipeline.scratch_path(spark, "corpus")
    tables = {"documents": spark.createDataFrame(rows, COLUMNS),
              "labels": spark.createDataFrame([(k, 1, 0) for k in range(5, 40)], "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def ids(rows):
    return {r.doc_id for r in rows.select("doc_id").collect()}


def test_quality_stage_drops_short_texts_and_few_others(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = corpus_pipeline.keep_good_documents(spark, docs, corpus)
    assert kept.columns == docs.columns
    assert 2 not in ids(kept) and len(ids(kept)) >= 32


def test_later_stages_drop_and_change_what_they_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for (name, stage), expected in zip(corpus_pipeline.STAGES[1:], [{1}, {3}, set()]):
        kept = stage(spark, docs, corpus).checkpoint()
        assert kept.columns == docs.columns, name
        assert ids(docs) - ids(kept) == expected and ids(kept) <= ids(docs), name
        docs = kept
    changed = docs.where("doc_id = 4").first()
    assert "anna.schmidt" not in changed.text and changed.n_chars == len(changed.text)


def test_stages_take_empty_tables_and_null_texts(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs.limit(0), corpus).count() == 0, name
    blank = docs.where("doc_id < 3").withColumn("text", F.lit(None).cast("string"))
    for name, stage in corpus_pipeline.STAGES[1:4]:
        assert stage(spark, blank, corpus).count() == 3, name


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_whole_run(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    found = {r.doc_id for r in rows}
    assert len(found) == len(rows) >= 28 and not found & {2, 3} and not {0, 1} <= found
    assert all(r.ids and r.restored for r in rows)
