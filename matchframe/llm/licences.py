"""Licence notices in documents: a trained paragraph classifier, confirmed by templates.

A logistic regression on the notices' words and word pairs tells licence families
from ordinary paragraphs. It learns from the notices below and every different
ordinary paragraph of the corpus. How sure it must be is set on all of these as
well; anything less is unknown. A prediction stands if the paragraph has most of a notice of
that family.

A long paragraph is judged in overlapping stretches, so that the words around a
notice don't outvote it. Only paragraphs that can have most of a notice are judged.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.words import once
from matchframe.operators.quantiles import exact_quantiles

# Common short notices of each licence family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
               "in compliance with the License."],
    "mit": ["Released under the MIT License.", "This project is licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "bsd": ["Licensed under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1."],
    "agpl": ["This program is licensed under the GNU Affero General Public License, version 3."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright"],
    "isc": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "reserved": ["All rights reserved.", "No part of this publication may be reproduced without written permission."],
}
FAMILIES = sorted(NOTICES)
# At most this share of ordinary paragraphs may look as certain as a licence.
FALSE_SHARE = 0.001
MIN_SIMILARITY = 0.7
# The first or last word of a line is looked for among this many characters.
EDGE = 80
# Stretches of a long paragraph begin this many words apart.
STEP = 4


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+", -1), lambda w: w != "")


def _grams(rows: DataFrame) -> DataFrame:
    """Add ``grams``, the words and word pairs of ``paragraph``."""
    rows = rows.withColumn("terms", once(_terms(F.col("paragraph"))))
    return rows.withColumn("grams", F.concat("terms", _pairs())).drop("terms")


def _pairs() -> Column:
    return F.transform(F.slice("terms", 2, F.greatest(F.size("terms") - 1, F.lit(0))),
                       lambda w, i: F.concat_ws(" ", F.get("terms", i), w))


def _telling_pairs(notices: dict[str, list]) -> list[str]:
    """Word pairs of which every paragraph has one that has ``MIN_SIMILARITY`` of any notice.

    They are more of each notice's grams than such a paragraph may lack.
    """
    chosen = set()
    for grams in (x for texts in notices.values() for x in texts):
        pairs = sorted((x for x in grams if " " in x), key=lambda x: (-len(x), x))
        chosen.update(pairs[: int((1 - MIN_SIMILARITY) * len(grams) + 1e-9) + 1])
    return sorted(chosen)


def _paragraphs(docs: DataFrame, known: dict[str, list]) -> DataFrame:
    """``doc_id, paragraph_no, paragraph``: lines, joined where a break parts two words that follow each other in a notice.

    Marks of comments at either side of a break don't count.
    """
    pairs = sorted({gram for texts in known.values() for grams in texts for gram in grams if " " in gram})
    line = lambda at: F.get("lines", at)
    last = lambda at: F.try_element_at(_terms(F.substring(line(at), -EDGE, EDGE)), F.lit(-1))
    first = lambda at: F.get(_terms(F.substring(line(at), 1, EDGE)), F.lit(0))
    across = lambda at: F.concat_ws(" ", last(at - 1), first(at))
    starts = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda at: (at == 0) | ~across(at).isin(pairs))
    after = lambda k: F.coalesce(F.get("starts", k + 1), F.size("lines"))
    # slice() would copy all lines for each paragraph.
    joined = F.transform("starts", lambda at, k: F.struct(
        at.alias("paragraph_no"), F.array_join(
            F.transform(F.sequence(at, after(k) - 1), line), " ").alias("paragraph")))
    lines = docs.select("doc_id", once(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("lines"))
    return lines.select("doc_id", "lines", once(starts).alias("starts")).select("doc_id", F.inline(joined))


def _stretches(sizes: list[int]) -> Column:
    """The column ``terms`` whole and, for each size below its own, in overlapping stretches."""
    n = F.size("terms")
    parts = [F.when(n > size, F.transform(
        F.sequence(F.lit(0), n - size + STEP - 1, F.lit(STEP)),
        lambda at: F.slice("terms", F.least(at, n - size) + 1, size))).otherwise(F.array()) for size in sizes]
    return F.concat(F.array("terms"), *parts)


def _similarity(notices: dict[str, list]) -> Column:
    """Largest share of a notice's grams, of the row's family, that the paragraph has."""
    found = F.lit(0.0)
    for family, texts in notices.items():
        shares = [F.size(F.array_intersect("grams", F.array(*map(F.lit, grams)))) / len(grams) for grams in texts]
        found = F.when(F.col("family") == family, F.greatest(F.lit(0.0), *shares)).otherwise(found)
    return found


def _ordinary_paragraphs(docs: DataFrame) -> DataFrame:
    """All different paragraphs without words of licences."""
    lines = docs.select(F.explode(F.split("text", "\n", -1)).alias("paragraph"))
    return lines.where(F.col("paragraph").rlike(r"\S") & ~F.lower("paragraph").rlike(
        "licen[cs]e|rights reserved|copyright|permi(t|ssion)")).distinct()


def licence_paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph_no, family, probability, similarity`` for every licence notice in ``docs``.

    Paragraphs are lines, counted from 0; a notice that wraps over several has the
    number of its first. Null and blank texts have none.
    Repeated rows give repeated notices; columns besides doc_id and text are not
    read. Notices of no listed family are unknown and have no row. A paragraph has
    one row for each family, with its surest stretch.
    """
    spark = docs.sparkSession
    notices = _grams(spark.createDataFrame(
        [(family, text) for family in FAMILIES for text in NOTICES[family]], "family string, paragraph string"))
    known: dict[str, list] = {}
    for row in notices.collect():
        known.setdefault(row["family"], []).append(sorted(set(row["grams"])))
    lengths = [(len(row["grams"]) + 1) // 2 for row in notices.collect()]
    sizes = sorted({2 * STEP + min(lengths), STEP + max(lengths)})
    paragraphs = (_paragraphs(docs, known).where(r"paragraph rlike '\\S'")
                  .withColumn("terms", once(_terms(F.col("paragraph")))).drop("paragraph")
                  .where(F.arrays_overlap(_pairs(), F.array(*map(F.lit, _telling_pairs(known)))))
                  .withColumn("row", F.monotonically_increasing_id())
                  .withColumn("terms", F.explode(_stretches(sizes)))
                  .withColumn("grams", F.concat("terms", _pairs())).drop("terms"))

    # Paragraphs with the same of the notices' grams count as one row with their number as its weight.
    vocabulary = sorted({gram for texts in known.values() for grams in texts for gram in grams})
    ordinary = (_grams(_ordinary_paragraphs(docs))
                .select(F.array_sort(F.array_distinct(F.filter("grams", lambda g: g.isin(vocabulary)))).alias("grams"))
                .groupBy("grams").agg(F.count("*").cast("double").alias("weight")).checkpoint())
    label = F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")).cast("double")
    weight = (ordinary.agg(F.sum("weight")).first()[0] or 1.0) / notices.count()
    features = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="grams", outputCol="features").setBinary(True)
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=40, family="multinomial").fit(
        features.transform(notices.select("grams", label.alias("label"), F.lit(weight).alias("weight"))
                           .union(ordinary.select("grams", F.lit(0.0), "weight"))))

    chances = vector_to_array("probability")
    def judged(rows: DataFrame) -> DataFrame:
        best = F.array_max(F.slice(F.col("chances"), 2, len(FAMILIES)))
        return (model.transform(features.transform(rows)).withColumn("chances", chances).withColumn("certain", best)
                .drop("features", "rawPrediction", "probability"))

    needed = exact_quantiles(judged(ordinary), "certain", [1 - FALSE_SHARE], times="weight")[1][0]
    family = F.get(F.array(*map(F.lit, FAMILIES)), F.array_position("chances", F.col("certain")).cast("int") - 2)
    sure = F.when(F.col("certain") > max(needed or 0, 0.5), F.array(family))
    # explode() drops unsure rows; a filter would be pushed down and repeat the work above it.
    return (judged(paragraphs).withColumn("family", F.explode(sure))
            .withColumn("similarity", _similarity(known)).where(F.col("similarity") >= MIN_SIMILARITY)
            .groupBy("row", "doc_id", "paragraph_no", "family")
            .agg(F.max(F.struct("certain", "similarity")).alias("best"))
            .select("doc_id", "paragraph_no", "family", F.col("best.certain").alias("probability"), "best.similarity"))
