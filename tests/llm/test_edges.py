"""Empty tables, clashing column names and whole runs of the text-corpus operators. All texts are made up."""

import pytest
from pyspark.sql import functions as F

from matchframe.llm import (chunks, circulant, decontaminate, dialogue, jaccard, licences, lm, periodic, pii, quality,
                            queries, urls, warc)
from matchframe.session import scratch_path

# Names that operators use for columns of their own.
CLASHING = ["text_key", "own_key", "own_names", "names", "doc", "words", "node", "family", "token", "kind", "value"]
LINES = ["One plain sentence about rivers and the towns that stand beside them.",
         "Write to Anna Schmidt at anna.schmidt@example.org, or call +44 20 7946 0958.", "", None]


def documents(spark, texts):
    rows = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id long, text string")
    return rows.withColumns({name: F.lit("x") for name in CLASHING})


def operators(spark):
    labels = spark.createDataFrame([(0, 1, 0), (1, 0, 0)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, " ".join(LINES[0].split()[:8]))], "item_id long, text string")
    return {"passages": chunks.repeated_passages, "scores": lm.score_texts,
            "quality": lambda docs: quality.judge_texts(docs, labels), "licences": licences.licence_paragraphs,
            "surrogates": lambda docs: pii.with_surrogates(docs, "key"), "similar": jaccard.similar_texts,
            "leaks": lambda docs: decontaminate.contained_items(docs, items),
            "near copies": circulant.near_duplicates, "runs": periodic.periodic_runs}


@pytest.mark.parametrize("name", ["passages", "scores", "quality", "licences", "surrogates", "similar", "leaks",
                                  "near copies", "runs"])
def test_empty_tables_and_clashing_names(spark, name):
    operator = operators(spark)[name]
    assert operator(documents(spark, LINES).limit(0)).count() == 0
    operator(documents(spark, LINES * 3)).collect()


def test_surrogates_keep_clashing_columns(spark):
    docs = documents(spark, LINES)
    found = pii.with_surrogates(docs, "key")
    assert found.columns == docs.columns
    assert found.drop("text").distinct().count() == len(LINES)
    assert "Schmidt" not in found.where("doc_id = 1").first().text


def test_surrogate_key_is_secret_or_set(spark):
    drawn = queries.surrogate_key(spark)
    assert len(drawn) == 64 and drawn == queries.surrogate_key(spark)
    spark.conf.set(queries.SURROGATE_KEY_SETTING, "given")
    try:
        assert queries.surrogate_key(spark) == "given"
    finally:
        spark.conf.unset(queries.SURROGATE_KEY_SETTING)


def test_no_pages(spark):
    folder = scratch_path(spark, "archives")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.write_archives(pages, folder) == 0
    assert warc.read_archives(spark, folder).count() == 0
    labelled = spark.createDataFrame([("http://a.org/x", 0), ("http://b.net/y", 1)], "url string, blocked int")
    assert urls.judge_urls(pages, labelled).count() == 0
    assert dialogue.repair_conversations(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
