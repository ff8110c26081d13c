"""Repeated passages, found by stretches of text that start at content-defined places.

A gear hash over ``WINDOW`` bytes is taken at every byte of a text. A chunk starts
where the hash is the lowest of some ``2 * CHUNK_BYTES`` neighbours, so one starts
in every stretch of that length, and nothing but nearby bytes decides where. An
insertion moves no other start, and a passage is cut alike wherever it stands.
From each start ``PASSAGE_BYTES`` are compared by their digest, across the chunks
that follow. So every common text of ``PASSAGE_BYTES + 2 * CHUNK_BYTES - 1`` bytes
is found, and none below ``PASSAGE_BYTES``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 16
# Mean length of a chunk. Up to twice as much may be missing at either end of a passage.
CHUNK_BYTES = 32
# Equal texts count as a passage from this length on: above any stock phrase or
# licence line, and far enough below fifty words that a chunk starts in time.
PASSAGE_BYTES = 100

_GEAR = np.random.default_rng(11).integers(0, 2**32, 256).astype(np.uint32)


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


def chunk_ends(text: bytes, mean: int = CHUNK_BYTES) -> np.ndarray:
    """Ends of the chunks of a text, the last at its end; an empty text has none."""
    if not text:
        return np.empty(0, dtype=np.int64)
    width = 2 * mean
    if len(text) < width + WINDOW:
        return np.array([len(text)])
    rolled = _GEAR[np.frombuffer(text, dtype=np.uint8)]
    reach = 1
    while reach < WINDOW:  # doubling: the sum over 2n bytes from two sums over n
        older = np.zeros_like(rolled)
        older[reach:] = rolled[:-reach] << np.uint32(reach)
        rolled = rolled + older
        reach *= 2
    ahead = rolled[WINDOW - 1 :] * np.uint32(0x9E3779B1)  # of the bytes that follow each place
    lowest = np.pad(_sliding(np.minimum, ahead, width), width - 1)
    cuts = np.flatnonzero(ahead <= _sliding(np.maximum, lowest, width))
    return np.append(cuts[cuts > 0], len(text))


def _stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Starts, lengths and digests of the stretches of a text that are compared.

    The text's first and last bytes are among them, so copies of whole texts are
    found whole. Where a text repeats itself at once, as in a ruled line, equal
    stretches follow each other: all after the first are one longer stretch.
    """
    last = len(text) - PASSAGE_BYTES
    if last < 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), []
    starts = np.concatenate(([0], chunk_ends(text)[:-1]))
    starts = np.append(starts[starts < last], last)
    digests = [hashlib.blake2b(text[a : a + PASSAGE_BYTES], digest_size=16).digest() for a in starts.tolist()]
    halves = np.frombuffer(b"".join(digests), dtype=np.uint64).reshape(-1, 2)
    same = np.append([False], (halves[1:] == halves[:-1]).all(1))
    kept = np.flatnonzero(~(same & np.append([False], same[:-1])))
    ends = starts[np.append(kept[1:], len(starts)) - 1] + PASSAGE_BYTES
    return starts[kept], ends - starts[kept], [digests[k] for k in kept.tolist()]


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, starts, lengths, digests = [], [], [], []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            begins, sizes, found = _stretches(text or b"")
            ids.append(np.full(len(begins), doc_id))
            starts.append(begins)
            lengths.append(sizes)
            digests += found
        if digests:
            yield pd.DataFrame({"digest": digests, "doc_id": np.concatenate(ids),
                                "start": np.concatenate(starts), "length": np.concatenate(lengths)})


def chunks(docs: DataFrame) -> DataFrame:
    """``digest, doc_id, start, length`` for the stretch from every chunk's start, in bytes of UTF-8."""
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(_chunks, "digest binary, doc_id long, start int, length int")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages that stand in a document with a smaller doc_id as well.

    One row per passage: ``doc_id``, ``start`` and ``length`` in bytes of the
    UTF-8 text, ``n_chunks`` and ``first_doc_id``, the smallest doc_id that
    has its first chunk. That copy stays; all others are listed. A document
    without such a passage has no row, nor has a repeat inside one document.
    Texts below ``PASSAGE_BYTES`` have no passages, rows without a doc_id are left out, and
    a repeated doc_id counts as one document. Other columns are not read.

    A digest that stands in very many texts is summed up before the shuffle,
    and the join on it may be split, so no task gathers its rows.
    """
    copied = (chunks(docs).groupBy("digest")
              .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
              .where("first_doc_id < last_doc_id").select("digest", "first_doc_id"))
    found = chunks(docs).join(copied, "digest").where("doc_id > first_doc_id").drop("digest").distinct()
    in_order = Window.partitionBy("doc_id").orderBy("start")
    end = F.col("start") + F.col("length")
    before = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = (found.withColumn("new", F.coalesce(before < F.col("start"), F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(in_order)))
    return (runs.groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), (F.max(end) - F.min("start")).cast("long").alias("length"),
                 F.count("*").alias("n_chunks"), F.min_by("first_doc_id", "start").alias("first_doc_id"))
            .drop("run"))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch["text"], batch["spans"]):
            kept, at = [], 0
            for span in sorted(spans, key=lambda s: s["start"]):
                kept.append(text[at : span["start"]])
                at = span["start"] + span["length"]
            # A chunk may end inside a character; what is left of it goes too.
            texts.append(b"".join([*kept, text[at:]]).decode("utf-8", "ignore"))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts})


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``doc_id, text`` of the documents that hold ``passages``, with these cut out."""
    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(spans, "doc_id")
            .mapInPandas(_cut, "doc_id long, text string"))
