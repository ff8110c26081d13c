"""Exact similarity join of texts on word shingles, by prefix tree.

Two texts link when the Jaccard similarity of their sets of five-word shingles
is at least ``THRESHOLD`` percent. The work is cut down in exact steps:

1. Texts with equal sets are one class, known by a digest of the set.
2. Shingles get one global order, rare ones first, from exact counts: the sets
   are dealt out by ranges of shingles, so no count table has to fit anywhere.
   Two similar sets share a shingle within their leading quarters; a text whose
   leading quarter no other text has a part of links with nothing.
3. Sets that share such a shingle and are of similar size form a family.
4. In each family, the sets are put into a prefix tree. One walk of the tree
   carries the overlaps of all sets with the path so far, so sets with a common
   beginning share that work, and leaves a subtree once what remains of its
   sets is too short for any link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.graph import components
from matchframe.llm.words import shingle_hashes
from matchframe.session import scratch_path

THRESHOLD = 75
# Families with more shingles than this are compared in parts.
BLOCK_SHINGLES = 4_000_000
# A table of at most this many rows of two numbers may be broadcast.
BROADCAST_ROWS = 1_000_000
_MATRIX_CELLS = 64_000_000
# Within its range a shingle is known by the last six bytes of its hash.
_TOKEN_BYTES = 6
# Sets are cut by ranges together until they have this many shingles.
_CUT_SHINGLES = 1_000_000


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _survey(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Size and digest of every text's set."""
    for batch in batches:
        sets = [shingle_hashes(text) for text in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                            "set_key": [_digest(s) if len(s) else None for s in sets]})


def _cut(sets: dict[int, np.ndarray], ranges: int) -> pd.DataFrame:
    nodes = np.array(list(sets), dtype=np.int64)
    sizes = np.array([len(x) for x in sets.values()], dtype=np.int32)
    shingles, owner = np.concatenate(list(sets.values())), np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    part = ((shingles >> np.uint64(48)) * np.uint64(ranges) >> np.uint64(16)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    shingles, owner, part = shingles[order], owner[order], part[order]
    tokens = shingles.view(np.uint8).reshape(-1, 8)[:, :_TOKEN_BYTES]
    edges = np.flatnonzero(np.diff(part.astype(np.int32), prepend=-1, append=-1))
    rows = []
    for low, high in zip(edges[:-1], edges[1:]):
        first = low + np.flatnonzero(np.diff(owner[low:high], prepend=-1))
        own = owner[first]
        rows.append((int(part[low]), nodes[own].tobytes(), sizes[own].tobytes(),
                     np.diff(first, append=high).astype(np.int32).tobytes(), tokens[low:high].tobytes()))
    return pd.DataFrame(rows, columns=["range", "nodes", "sizes", "counts", "tokens"])


def _dealt_sets(ranges: int):
    """Rows ``range, nodes, sizes, counts, tokens``: distinct sets of a batch, cut by ranges of shingles.

    Per range, the arrays hold each set that reaches into it, the size of the
    whole set, how many of its shingles lie in the range, and these shingles.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets, seen, total = {}, set(), 0
            for text in batch["text"]:
                shingles = shingle_hashes(text)
                node = int.from_bytes(_digest(shingles)[:8], "big", signed=True) if len(shingles) else None
                if node is None or node in seen:
                    continue
                seen.add(node)
                sets[node] = shingles
                total += len(shingles)
                if total >= _CUT_SHINGLES:
                    yield _cut(sets, ranges)
                    sets, total = {}, 0
            if sets:
                yield _cut(sets, ranges)

    return run


def _wide(tokens: bytes) -> np.ndarray:
    """Six-byte numbers as 64-bit ones."""
    wide = np.zeros((len(tokens) // _TOKEN_BYTES, 8), dtype=np.uint8)
    wide[:, :_TOKEN_BYTES] = np.frombuffer(tokens, dtype=np.uint8).reshape(-1, _TOKEN_BYTES)
    return wide.view(np.int64)[:, 0]


def _groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Frames of whole groups, from rows in order of ``key``; a group may span batches."""
    rest = []
    for batch in batches:
        if not len(batch):
            continue
        last = (batch[key] == batch[key].iloc[-1]).to_numpy()
        if rest and (not last.all() or rest[0][key].iloc[0] != batch[key].iloc[-1]):
            yield pd.concat([*rest, batch[~last]], ignore_index=True)
            rest = []
        elif not last.all():
            yield batch[~last]
        rest.append(batch[last])
    if rest:
        yield pd.concat(rest, ignore_index=True)


def _shared_tokens(buckets: int):
    """Per range and bucket of sets, the shingles that another set has too, with a level for their counts.

    The arrays of a row hold all sets of the bucket, as in ``_dealt_sets``, so the
    number of rows follows from ranges and buckets, not from the number of sets.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _groups(batches, "range"):
            for part, rows in frame.groupby("range"):
                nodes = np.frombuffer(b"".join(rows["nodes"]), dtype=np.int64)
                sizes, counts = (np.frombuffer(b"".join(rows[c]), dtype=np.int32) for c in ("sizes", "counts"))
                known, first, place = np.unique(nodes, return_index=True, return_inverse=True)
                token = _wide(b"".join(rows["tokens"]))
                order = np.argsort(token, kind="stable")
                token = token[order]
                # Most shingles stand alone and go first, so that little is left to sort by set.
                again = token[1:] == token[:-1]
                again = np.append(again, False) | np.append(False, again)
                token, owner = token[again], np.repeat(place.astype(np.int32), counts)[order[again]]
                if not len(token):
                    continue
                order = np.lexsort((owner, token))
                owner, token = owner[order], token[order]
                # A set that several batches hold counts once.
                new = np.append(True, (token[1:] != token[:-1]) | (owner[1:] != owner[:-1]))
                owner, token = owner[new], token[new]
                starts = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
                texts = np.diff(starts, append=len(token))
                texts = np.repeat(texts, texts)
                owner, token, texts = (x[texts > 1] for x in (owner, token, texts))
                bucket = known % buckets
                order = np.lexsort((owner, bucket[owner]))
                owner, token = owner[order], token[order]
                level = (2 * np.log2(texts[order])).astype(np.uint8)
                packed = token.view(np.uint8).reshape(-1, 8)[:, :_TOKEN_BYTES]
                edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
                own, counts = owner[edges[:-1]], np.diff(edges).astype(np.int32)
                cuts = np.flatnonzero(np.diff(bucket[own], prepend=-1, append=-1))
                yield pd.DataFrame([
                    (bucket[own[a]], part, known[own[a:b]].tobytes(), sizes[first[own[a:b]]].tobytes(), counts[a:b].tobytes(),
                     packed[edges[a]:edges[b]].tobytes(), level[edges[a]:edges[b]].tobytes())
                    for a, b in zip(cuts[:-1], cuts[1:])],
                    columns=["bucket", "range", "nodes", "sizes", "counts", "tokens", "levels"])

    return run


def _islands(token, low, high, node):
    """Chain rows, sorted by token and then size, whose sizes may belong to linked sets.

    Returns the first row of each chain and the position of its first row for
    every row. A chain breaks where a size is too large for all before it.
    """
    new = np.ones(len(token), dtype=bool)
    new[1:] = token[1:] != token[:-1]
    step = np.int64(1) << np.int64(32)
    group = np.cumsum(new) * step
    reach = np.maximum.accumulate(group + high) - group
    new[1:] |= 100 * reach[:-1] < THRESHOLD * low[1:]
    starts = np.flatnonzero(new)
    return starts, np.repeat(starts, np.diff(np.append(starts, len(token))))


def _family_links(token, low, high, node):
    """Links from nodes to the first node of their chain, each once, and the chains."""
    starts, head = _islands(token, low, high, node)
    pairs = np.column_stack((node, node[head]))[node != node[head]]
    tops = np.maximum.reduceat(high, starts)
    return (np.unique(pairs, axis=0) if len(pairs) else pairs), starts, tops


def _leading_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows ``token, low, high, node``: chains by leading shingle within some texts.

    Shingles of one text alone lead its order and link it with nothing, so only
    what is left of its leading quarter is sent. Links found here come as rows
    with sizes 0 and the other node as token, so a large group of copies sends
    few rows.
    """
    for frame in _groups(batches, "bucket"):
        part = np.repeat(frame["range"].to_numpy(np.int64) << 48, frame["levels"].str.len())
        token = _wide(b"".join(frame["tokens"])) | part
        level = np.frombuffer(b"".join(frame["levels"]), dtype=np.uint8)
        count = np.frombuffer(b"".join(frame["counts"]), dtype=np.int32)
        node = np.repeat(np.frombuffer(b"".join(frame["nodes"]), dtype=np.int64), count)
        size = np.repeat(np.frombuffer(b"".join(frame["sizes"]), dtype=np.int32).astype(np.int64), count)
        order = np.lexsort((token, level, node))
        token, node, size = token[order], node[order], size[order]
        starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        shared = np.diff(starts, append=len(node))
        n = size[starts]
        leading = n - -(-THRESHOLD * n // 100) + 1 - (n - shared)
        keep = np.arange(len(node)) - np.repeat(starts, shared) < np.repeat(leading, shared)
        if not keep.any():
            continue
        token, node, size = token[keep], node[keep], size[keep]
        order = np.lexsort((size, token))
        token, size, node = token[order], size[order], node[order]
        links, starts, tops = _family_links(token, size, size, node)
        yield pd.DataFrame({"token": token[starts], "low": size[starts], "high": tops, "node": node[starts]})
        yield pd.DataFrame({"token": links[:, 1], "low": 0, "high": 0, "node": links[:, 0]})


def _join_chains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between nodes, from rows sorted by token and size; a chain may span batches."""
    rest = None
    for batch in batches:
        token, low, high, node = (batch[c].to_numpy(np.int64) for c in ("token", "low", "high", "node"))
        inner = high == 0
        yield pd.DataFrame({"a": node[inner], "b": token[inner]})
        token, low, high, node = (x[~inner] for x in (token, low, high, node))
        if rest is not None:
            token, low, high, node = (np.append(a, b) for a, b in zip(rest, (token, low, high, node)))
        if not len(token):
            continue
        links, starts, tops = _family_links(token, low, high, node)
        last = starts[-1]
        rest = (token[last], low[last], tops[-1], node[last])
        yield pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})


def tree_links(sets: list[np.ndarray], weights: np.ndarray, sides: np.ndarray | None = None,
               lower: np.ndarray | None = None, threshold: int = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
    """Join a list of distinct sets with itself by prefix tree.

    Returns for each set the position of the first set of its component, and
    the summed weight of the sets it links with. With ``sides``, only sets of
    different sides are compared; two sets that are both ``lower`` never are.
    """
    n = len(sets)
    size = np.array([len(s) for s in sets], dtype=np.int64)
    label, links = np.arange(n), np.zeros(n, dtype=np.int64)
    tokens, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of one set alone cannot overlap; frequent ones come first, so paths are shared.
    rank = np.empty(len(tokens), dtype=np.int64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(tokens))
    shared = int((count > 1).sum())
    paths = [np.sort(r[r < shared]) for r in np.split(rank[place], np.cumsum(size)[:-1])]
    order = sorted(range(n), key=lambda k: paths[k].astype(">u4").tobytes())
    length = np.array([len(paths[k]) for k in order])
    ordered_size = size[order]
    width = max(1, _MATRIX_CELLS // max(shared, 1))
    for begin in range(0, n, width):
        queries = np.arange(begin, min(n, begin + width))
        member = np.zeros((shared, len(queries)), dtype=np.uint8)
        for column, query in enumerate(queries):
            member[paths[query], column] = 1
        # Each entry: a range of ordered sets with a common beginning of `depth` shingles,
        # the queries still in play, and their overlaps with that beginning.
        stack = [(0, n, 0, np.arange(len(queries)), np.zeros(len(queries), dtype=np.int64))]
        while stack:
            low, high, depth, active, overlap = stack.pop()
            first, last = paths[order[low]], paths[order[high - 1]]
            reach = min(len(first), len(last))
            differ = np.flatnonzero(first[depth:reach] != last[depth:reach])
            common = depth + int(differ[0]) if len(differ) else reach
            if common > depth:
                overlap = overlap + member[np.ix_(first[depth:common], active)].sum(0, dtype=np.int64)
            left = length[low:high].max() - common
            need = threshold * (size[queries[active]] + ordered_size[low:high].min())
            keep = (100 + threshold) * (overlap + left) >= need
            active, overlap = active[keep], overlap[keep]
            if not len(active):
                continue
            while low < high and length[low] == common:
                own = order[low]
                other = queries[active]
                hit = (100 + threshold) * overlap >= threshold * (size[other] + size[own])
                hit &= other != own if sides is None else sides[other] != sides[own]
                if lower is not None and lower[own]:
                    hit &= ~lower[other]
                found = other[hit]
                if len(found):
                    links[own] += weights[found].sum()
                    joined = np.unique(np.append(label[found], label[own]))
                    if len(joined) > 1:
                        label[np.isin(label, joined)] = joined[0]
                low += 1
            if low < high:
                branch = np.array([paths[k][common] for k in order[low:high]])
                edges = low + np.flatnonzero(np.diff(branch, prepend=-1, append=-1))
                stack += [(a, b, common, active, overlap) for a, b in zip(edges[:-1], edges[1:])]
    return label, links


def _join_family(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("doc_id", ignore_index=True)
    across = rows["first_block"].iloc[0] != rows["second_block"].iloc[0]
    label, links = tree_links([shingle_hashes(x) for x in rows["text"]], rows["copies"].to_numpy(),
                              rows["own_block"].to_numpy() if across else None, rows["lower"].to_numpy(bool))
    ids = rows["doc_id"].to_numpy()
    return pd.DataFrame({"a": ids, "b": ids[label], "links": links})


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` with a broadcast hint if its counted rows allow it, else as it is."""
    return F.broadcast(table) if table.count() <= rows else table


def _classes(sets: DataFrame) -> DataFrame:
    """One row per distinct set: the smallest doc_id that has it, copies and size."""
    return sets.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
        F.first("n_shingles").alias("size"))


def _families(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """``doc_id, size, family, family_size`` for first copies that may link with another text."""
    # Ranges follow the number of the input's parts, so none grows beyond what a part holds.
    ranges = min(max(2 * texts.rdd.getNumPartitions(), 8), 1 << 15)
    shared = (texts.select("text")
              .mapInPandas(_dealt_sets(ranges), "range int, nodes binary, sizes binary, counts binary, tokens binary")
              .repartition(ranges, "range").sortWithinPartitions("range")
              .mapInPandas(_shared_tokens(ranges), "bucket int, range int, nodes binary, sizes binary, counts binary, "
                                                   "tokens binary, levels binary"))
    leading = (shared.repartition(ranges, "bucket").sortWithinPartitions("bucket")
               .mapInPandas(_leading_shingles, "token long, low long, high long, node long"))
    links = (leading.repartition("token").sortWithinPartitions("token", "low")
             .mapInPandas(_join_chains, "a long, b long"))
    node = F.conv(F.hex(F.substring("set_key", 1, 8)), 16, -10).cast("long")
    members = _classes(sets).withColumn("node", node).join(components(links), "node").select(
        F.col("first_id").alias("doc_id"), "size", F.col("component").alias("family"))
    totals = members.groupBy("family").agg(F.sum("size").alias("family_size"))
    return members.join(totals, "family").checkpoint()


def _in_parts(placed: DataFrame) -> DataFrame:
    """Deal out families too large for one task by size, and what is still too large in blocks.

    Linked sets lie in the same or in neighbouring bands of size, so each text
    joins its own band and, as ``lower``, the next. Blocks are compared in pairs.
    """
    band = F.floor(F.log(F.col("size")) / F.log(F.lit(100 / THRESHOLD))).cast("int")
    banded = placed.withColumn("band", F.explode(
        F.when(F.col("family_size") > BLOCK_SHINGLES, F.array(band, band + 1)).otherwise(F.array(F.lit(-1)))))
    totals = banded.groupBy("family", "band").agg(
        F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    return (banded.withColumn("lower", F.col("band") > band).join(totals, ["family", "band"])
            .withColumn("own_block", F.pmod(F.xxhash64("doc_id"), "n_blocks").cast("int")))


def similar_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every document.

    ``n_shingles`` is the size of the document's set, ``component_id`` the
    smallest doc_id reachable by links, itself included, and ``n_links`` the
    number of documents it links with, copies included. A text with one to four
    words has its word sequence as its only shingle; null and blank texts have
    no shingles and link with nothing. Rows without a doc_id are left out. An
    empty table gives an empty result; other columns of ``docs`` are not read.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    path, columns = scratch_path(texts.sparkSession, "shingle-sets"), "doc_id long, n_shingles long, set_key binary"
    texts.mapInPandas(_survey, columns).write.parquet(path)
    sets = texts.sparkSession.read.schema(columns).parquet(path)
    classes = _classes(sets)
    placed = (_in_parts(_families(texts, sets))
              .join(classes.select(F.col("first_id").alias("doc_id"), "copies"), "doc_id")
              .select("doc_id", "copies", "family", "band", "lower", "n_blocks", "own_block").checkpoint())
    grouped = (texts.join(broadcast_if_small(placed), "doc_id")
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
               .select("doc_id", "text", "copies", "family", "band", "lower", "own_block",
                       F.least("own_block", "other").alias("first_block"),
                       F.greatest("own_block", "other").alias("second_block")))
    found = (grouped.groupBy("family", "band", "first_block", "second_block")
             .applyInPandas(_join_family, "a long, b long, links long").checkpoint())
    linked = (found.groupBy("a").agg(F.sum("links").alias("links"))
              .join(components(found), F.col("a") == F.col("node"), "left"))

    known = classes.join(linked, F.col("first_id") == F.col("a"), "left").where(
        "copies > 1 or links > 0").select(
        "set_key", F.coalesce("component", "first_id").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return sets.join(known, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
