"""Near-duplicate classes of texts by circulant MinHash.

Every text is a set of word shingles in a universe of 2**32 places. A first
permutation scatters the set over the universe; a second one, shifted round by
k places, gives coordinate k of the signature as the smallest value over the
set. Texts that agree in all coordinates of some band share a bucket:

1. In every bucket one text, the hub, is compared with all others. Hubs are the
   texts that share buckets with most others: the middle of a group of copies, so
   that a large group falls into one class with one comparison each.
2. Only where a bucket's other texts belong to several classes are these
   compared with each other, in blocks of bounded size.

Texts are compared by sketches first; every link is confirmed on their full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.graph import components
from matchframe.llm.words import shingle_hashes
from matchframe.session import scratch_path

THRESHOLD = 85
# At the threshold two texts miss each other in all bands once in a hundred million times.
BANDS, BAND_ROWS = 32, 5
COORDINATES = BANDS * BAND_ROWS
# Signatures that agree less than this, 6.5 deviations below the threshold, aren't looked up in full.
_SHARE = THRESHOLD / 100
LIKELY = math.floor(COORDINATES * _SHARE - 6.5 * math.sqrt(COORDINATES * _SHARE * (1 - _SHARE)))
# A set's parity sketch has a bit per cell, turned over by each shingle there. Two sets differ in
# at least as many shingles as their sketches in bits, so no link is lost by it.
PARITY_CELLS = 1024

BLOCK_TEXTS = 4096
# A hub's comparisons are dealt over this many keys.
HUB_PARTS = 64

_SURVEY = "doc_id long, text_key long, n_shingles long, node long, sketch binary, buckets array<long>"
_CACHED_SHINGLES = 1 << 14
_PAIRS_AT_ONCE = 1 << 18
_FIRST = (np.uint32(0x7FEB352D), np.uint32(0x846CA68B))
_SECOND = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))


def _permute(x: np.ndarray, factors: tuple[np.uint32, np.uint32]) -> np.ndarray:
    """A permutation of the 32-bit numbers, applied in place."""
    shifted = x >> np.uint32(16)
    x ^= shifted
    x *= factors[0]
    np.right_shift(x, np.uint32(15), out=shifted)
    x ^= shifted
    x *= factors[1]
    np.right_shift(x, np.uint32(16), out=shifted)
    x ^= shifted
    return x


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of coordinates per non-empty set of 64-bit shingle hashes."""
    found = np.full((COORDINATES, len(sets)), np.uint32(0xFFFFFFFF))
    ends = np.cumsum([len(s) for s in sets])
    places = _permute((np.concatenate(sets) >> np.uint64(32)).astype(np.uint32), _FIRST)
    # Stretches that stay in the processor's cache; a set may span several.
    for begin in range(0, len(places), _CACHED_SHINGLES):
        part = places[begin : begin + _CACHED_SHINGLES]
        first = int(np.searchsorted(ends, begin, side="right"))
        last = int(np.searchsorted(ends, begin + len(part) - 1, side="right"))
        starts = np.append(0, ends[first:last] - begin)
        for k in range(COORDINATES):
            values = np.minimum.reduceat(_permute(part + np.uint32(k), _SECOND), starts)
            np.minimum(found[k, first : last + 1], values, out=found[k, first : last + 1])
    return found.T


def _buckets(signature: np.ndarray) -> np.ndarray:
    """One 64-bit bucket number per band."""
    bands = signature.reshape(len(signature), BANDS, BAND_ROWS).astype(np.uint64)
    total = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for k in range(BAND_ROWS):
        total = (total ^ bands[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
        total = total ^ (total >> np.uint64(29))
    return total.view(np.int64)


def _sketch(shingles: np.ndarray, signature: np.ndarray) -> bytes:
    """The last byte of each coordinate, the parity sketch and the set's size."""
    cells = (shingles % np.uint64(PARITY_CELLS)).astype(np.int64)
    parity = np.packbits(np.bincount(cells, minlength=PARITY_CELLS) % 2 == 1)
    return signature.astype(np.uint8).tobytes() + parity.tobytes() + np.int64(len(shingles)).tobytes()


def _survey(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Size and node of every text; sketch and buckets once per node of a batch."""
    for batch in batches:
        sizes, nodes, new, sets = [], [], {}, []
        for row, text in enumerate(batch["text"]):
            shingles = shingle_hashes(text)
            sizes.append(len(shingles))
            if not len(shingles):
                nodes.append(None)
                continue
            digest = hashlib.blake2b(shingles.tobytes(), digest_size=8).digest()
            nodes.append(int.from_bytes(digest, "big", signed=True))
            if nodes[-1] not in new:
                new[nodes[-1]] = row
                sets.append(shingles)
        sketch, buckets = [None] * len(batch), [None] * len(batch)
        if sets:
            found = signatures(sets)
            for row, own, signature, numbers in zip(new.values(), sets, found, _buckets(found)):
                sketch[row], buckets[row] = _sketch(own, signature), numbers
        yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text_key"], "n_shingles": sizes,
                            "node": pd.array(nodes, dtype="Int64"), "sketch": sketch, "buckets": buckets})


class _Sketches:
    """Sketches of many texts, compared row by row."""

    def __init__(self, sketches: pd.Series):
        rows = np.frombuffer(b"".join(sketches), dtype=np.uint8).reshape(len(sketches), -1)
        self.signature = rows[:, :COORDINATES]
        self.parity = np.ascontiguousarray(rows[:, COORDINATES:-8]).view(np.uint64)
        self.size = np.ascontiguousarray(rows[:, -8:]).view(np.int64)[:, 0]

    def likely(self, own: np.ndarray, other: _Sketches, others: np.ndarray) -> np.ndarray:
        """Which of the pairs of rows may be linked."""
        differ = np.bitwise_count(self.parity[own] ^ other.parity[others]).sum(axis=1, dtype=np.int64)
        total = self.size[own] + other.size[others]
        near = (100 + THRESHOLD) * differ <= (100 - THRESHOLD) * total
        rest = np.flatnonzero(near)
        agree = (self.signature[own[rest]] == other.signature[others[rest]]).sum(axis=1)
        near[rest] = agree >= LIKELY
        return near


def _likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = np.arange(len(batch))
        yield batch.loc[_Sketches(batch["first"]).likely(rows, _Sketches(batch["second"]), rows), ["a", "b"]]


def _compare_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Likely pairs of different classes, from rows in order of block; a block may span batches."""
    rest = None
    key = ["bucket", "block", "part"]

    def pairs(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        group = np.cumsum(np.append(True, (rows[key].to_numpy()[1:] != rows[key].to_numpy()[:-1]).any(axis=1)))
        asks = rows["asks"].to_numpy(bool)
        queries, others = np.flatnonzero(asks), np.flatnonzero(~asks)
        begin = np.searchsorted(group[others], group[queries])
        count = np.searchsorted(group[others], group[queries], side="right") - begin
        node, label, sketches = rows["node"].to_numpy(), rows["label"].to_numpy(), _Sketches(rows["sketch"])
        part = np.cumsum(count) // _PAIRS_AT_ONCE
        for chosen in np.split(np.arange(len(queries)), np.flatnonzero(np.diff(part)) + 1):
            n = count[chosen]
            a = np.repeat(queries[chosen], n)
            b = others[np.repeat(begin[chosen] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
            near = sketches.likely(a, sketches, b)
            a, b = node[a[near]], node[b[near]]
            yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()

    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(rows):
            continue
        same = (rows[key] == rows[key].iloc[-1]).all(axis=1).to_numpy()
        if not same.all():
            yield from pairs(rows[~same])
        rest = rows[same]
    if rest is not None:
        yield from pairs(rest)


def _confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs whose full sets are similar enough; a hub's set is kept from row to row."""
    known, hub = None, None
    for batch in batches:
        linked = []
        for a, first, second in zip(batch["a"], batch["first"], batch["second"]):
            if known is None or a != known:
                known, hub = a, shingle_hashes(first)
            other = shingle_hashes(second)
            shared = len(np.intersect1d(hub, other, assume_unique=True))
            linked.append(100 * shared >= THRESHOLD * (len(hub) + len(other) - shared))
        yield batch.loc[np.array(linked, dtype=bool), ["a", "b"]]


def _links(pairs: DataFrame, texts: DataFrame, survey: DataFrame) -> DataFrame:
    """The pairs of nodes (a, b) whose texts are linked."""
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    # A repeated doc_id may have several texts, so the text's own key counts as well.
    chosen = (survey.join(ends, "node").groupBy("node")
              .agg(F.min(F.struct("doc_id", "text_key")).alias("one")).select("node", "one.*"))
    text = texts.join(chosen, ["doc_id", "text_key"]).select("node", "text").dropDuplicates(["node"])
    dealt = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(HUB_PARTS)))
    hubs = dealt.select("a", "part").distinct().join(
        text.select(F.col("node").alias("a"), F.col("text").alias("first")), "a")
    both = (dealt.join(text.select(F.col("node").alias("b"), F.col("text").alias("second")), "b")
            .join(hubs, ["a", "part"]).select("a", "b", "first", "second"))
    return both.mapInPandas(_confirm, "a long, b long").checkpoint()


def _open_pairs(members: DataFrame, labels: DataFrame, sketches: DataFrame) -> DataFrame:
    """Likely pairs among texts of different classes that share a bucket, its hub aside."""
    label = F.coalesce("component", "node")
    classed = members.join(labels, "node", "left").select("bucket", "node", label.alias("label"))
    totals = (classed.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                            F.count("*").alias("texts"))
              .where("low <> high").select("bucket", "low", "high", "texts"))
    rows = classed.join(totals, "bucket")
    # The commoner of two classes only has to wait for the texts outside it.
    sizes = rows.groupBy("bucket").agg(F.sum((F.col("label") == F.col("low")).cast("long")).alias("lows"),
                                       F.sum((F.col("label") == F.col("high")).cast("long")).alias("highs"))
    main = F.when(F.col("lows") >= F.col("highs"), F.col("low")).otherwise(F.col("high"))
    outside = F.col("texts") - F.greatest("lows", "highs")
    rows = rows.join(sizes, "bucket").join(sketches, "node").select(
        "bucket", "node", "label", "sketch", (F.col("label") != main).alias("asking"),
        F.ceil(outside / BLOCK_TEXTS).alias("blocks"), F.ceil(F.col("texts") / BLOCK_TEXTS).alias("parts"))
    own_block = F.pmod(F.xxhash64("node"), "blocks")
    own_part = F.pmod(F.xxhash64("node", F.lit(1)), "parts")
    shared = ["bucket", "node", "label", "sketch"]
    asking = rows.where("asking").select(*shared, own_block.alias("block"), F.lit(True).alias("asks"),
                                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    asked = rows.select(*shared, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                        F.lit(False).alias("asks"), own_part.alias("part"))
    return (asking.unionByName(asked).repartition("bucket", "block", "part")
            .sortWithinPartitions("bucket", "block", "part")
            .mapInPandas(_compare_blocks, "a long, b long").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents link when the Jaccard similarity of their sets of distinct
    five-word shingles (A-Z in lower case) is at least ``THRESHOLD`` percent.
    ``n_shingles`` is the size of the set, ``component_id`` the smallest doc_id
    reachable by links, itself included, and ``kept`` marks that document. A text
    of one to four words has its word sequence as its only shingle; null and
    blank texts have none and link with nothing. Rows without a doc_id are left
    out. An empty table gives an empty result; other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
        F.xxhash64("text").alias("text_key"))
    path = scratch_path(spark, "signatures")
    texts.mapInPandas(_survey, _SURVEY).write.parquet(path)
    survey = spark.read.schema(_SURVEY).parquet(path)

    buckets = survey.where("buckets is not null").select("node", F.explode("buckets").alias("bucket"))
    shared = (buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"),
                                            F.count("*").alias("texts"))
              .where("low <> high").select("bucket", "texts"))
    members = buckets.join(shared, "bucket").distinct().checkpoint()
    company = members.groupBy("node").agg(F.sum("texts").alias("company"))
    hubs = (members.join(company, "node").groupBy("bucket")
            .agg(F.max(F.struct("company", "node")).alias("top")).select("bucket", F.col("top.node").alias("hub")))
    members = members.join(hubs, "bucket").where("node <> hub").select("bucket", "node", "hub").checkpoint()
    sketches = survey.where("sketch is not null").select("node", "sketch").dropDuplicates(["node"])
    pairs = members.select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    likely = (pairs.join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("second")), "b")
              .join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("first")), "a")
              .mapInPandas(_likely, "a long, b long").checkpoint())
    links = _links(likely, texts, survey)
    rest = _open_pairs(members, components(links), sketches).checkpoint()
    links = links.union(_links(rest, texts, survey))

    rooted = survey.join(components(links), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("root"))
    classes = (rooted.where("root is not null").groupBy("root")
               .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
               .where("first_id <> last_id").select("root", "first_id"))
    component = F.coalesce("first_id", "doc_id")
    return rooted.join(classes, "root", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
