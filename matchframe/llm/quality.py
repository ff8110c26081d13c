"""Quality rules: counts of junk, and how much more a text is like trusted text than like the corpus.

Words and word pairs are hashed into a fixed number of cells. Two multinomials
over the cells, one of documents labelled as good and one of the whole corpus,
give each cell a log-likelihood ratio; a text's mean over its words and pairs is
compared with a threshold taken from all labelled documents. All of it is built-in
column functions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.jaccard import broadcast_if_small
from matchframe.llm.words import once, words
from matchframe.operators.quantiles import exact_quantiles
from matchframe.session import scratch_path

CELLS = 16_384
SMOOTHING = 1.0
# The threshold lies below all but this share of the good documents, and midway to the bad
# ones where these are apart.
LOST_SHARE = 0.001
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _cells() -> Column:
    """Cells of all words and all pairs of neighbours in the column ``words``."""
    cell = lambda *x: F.pmod(F.xxhash64(*x), F.lit(CELLS)).cast("int")
    return F.concat(
        F.transform("words", lambda w: cell(w)),
        F.transform(F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))),
                    lambda w, i: cell(F.get("words", i), w)))


def _ratio(weights: list[float]) -> Column:
    """Mean weight of the cells of a text; null without words."""
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
    total = F.aggregate("cells", F.lit(0.0), lambda a, cell: a + F.get(table, cell))
    return F.try_divide(total, F.size("cells"))


def _with_words(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", once(words(F.col("text"))))


def junk_counts(rows: DataFrame) -> DataFrame:
    """Add the counts of junk to rows with ``text`` and its ``words``.

    ``word_chars``: characters in words; ``n_symbols``: characters of
    ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words in runs of three that the text has more than once.
    """
    third = F.greatest(F.size("words") - 2, F.lit(0))
    runs = F.transform(F.slice("words", 1, third), lambda w, i: F.struct(
        F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("run"), i.alias("at")))
    repeated = F.filter("runs", lambda x, i: F.coalesce(x["run"] == F.get("runs", i - 1)["run"], F.lit(False))
                        | F.coalesce(x["run"] == F.get("runs", i + 1)["run"], F.lit(False)))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate("repeated", start, lambda a, at: F.struct(
        at.alias("last"), (a["n"] + F.least(F.lit(3), at - a["last"])).alias("n")))["n"]
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(r"[^ \t-\r]"))
    return (rows.withColumn("runs", once(F.sort_array(runs))).withColumn("lines", lines)
            .withColumn("repeated", F.sort_array(F.transform(repeated, lambda x: x["at"])))
            .withColumns({
                "n_words": F.size("words").cast("long"),
                "word_chars": F.length(F.array_join("words", "")).cast("long"),
                "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                "n_repeat_words": covered.cast("long"),
            }).drop("runs", "repeated", "lines"))


def cell_weights(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log-likelihood ratio of trusted text to the corpus for each cell.

    ``trusted`` holds the doc_ids of good documents.
    """
    marked = docs.join(broadcast_if_small(trusted.select("doc_id", F.lit(1).alias("good"))), "doc_id", "left")
    counts = (marked.select("good", F.explode(_cells()).alias("cell")).groupBy("cell")
              .agg(F.count("*").alias("n"), F.count("good").alias("n_good")))
    rows = {row["cell"]: (row["n"], row["n_good"]) for row in counts.collect()}
    seen = [rows.get(cell, (0, 0)) for cell in range(CELLS)]
    n, n_good = (sum(x[k] for x in seen) + SMOOTHING * CELLS for k in (0, 1))
    return [log((good + SMOOTHING) / n_good) - log((every + SMOOTHING) / n) for every, good in seen]


def judge_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every document of ``docs`` (doc_id, text), learning from ``labels`` (doc_id, quality 0 or 1).

    Returns ``doc_id``, ``n_words``, the counts of ``junk_counts``,
    ``base_failed`` (fewer than 50 words, or more than half of them in repeated
    runs), ``kept`` and ``ratio``, the mean log-likelihood ratio. A document is
    kept if it hasn't failed and its ratio is not below the threshold. Null and
    blank texts have no words, so they fail. Without labelled documents the
    ratio decides nothing. A document labelled both ways counts as bad.
    """
    labelled = (labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
                .withColumn("fit", (F.col("quality") == 1) & (F.pmod(F.hash("doc_id"), F.lit(2)) == 0)).checkpoint())
    read = _with_words(docs)
    weights = cell_weights(read, labelled.where("fit"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    path = scratch_path(docs.sparkSession, "quality")
    (junk_counts(read.withColumn("cells", _cells()).withColumn("ratio", _ratio(weights)).drop("cells"))
     .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             failed.alias("base_failed"), "ratio").write.parquet(path))
    judged = docs.sparkSession.read.parquet(path)
    # The threshold is set on the labelled documents that the weights don't know.
    rest = judged.where(F.col("n_words") >= MIN_WORDS).join(labelled.where("not fit"), "doc_id")
    of = lambda quality, share: exact_quantiles(rest.where(F.col("quality") == quality), "ratio", [share])[1][0]
    good, bad = of(1, LOST_SHARE), of(0, 1 - LOST_SHARE)
    threshold = good if good is None or bad is None or bad > good else (good + bad) / 2
    passed = F.lit(True) if threshold is None else F.coalesce(F.col("ratio") >= threshold, F.lit(False))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & passed).alias("kept"), "ratio")
