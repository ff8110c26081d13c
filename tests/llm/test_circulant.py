"""Circulant MinHash classes against all pairs. All texts here are made up."""

import random

import numpy as np
import pytest

from matchframe.llm import circulant

SCHEMA = "doc_id long, text string, kept string, node string"


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}


def expected(texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    return {k: (len(sets[k]), root[k], root[k] == k) for k in range(len(texts))}


def corpus():
    """Copies with few and with many changes, so that similarities lie on both sides of the threshold."""
    rng = random.Random(3)
    texts = [None, "", " \n", "one two", "One TWO", "three", "y" * 9000]
    for size in (*range(15, 200, 15), 2500):
        base = [f"w{rng.randrange(4000)}" for _ in range(size)]
        for _ in range(14):
            other = list(base)
            for _ in range(rng.randint(0, max(1, size // 40))):
                other[rng.randrange(size)] = f"v{rng.randrange(4000)}"
            texts.append(" ".join(other))
    return texts


@pytest.mark.parametrize("block", [4096, 3])
def test_classes_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(circulant, "BLOCK_TEXTS", block)
    texts = corpus()
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], SCHEMA)
    rows = circulant.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected(texts)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 2**63, 40_000, dtype=np.int64).astype(np.uint64)
    a, b = np.sort(pool[:30_000]), np.sort(pool[10_000:])
    first, second = circulant.signatures([a, b])
    assert abs((first == second).mean() - 0.5) < 0.15
    alone = circulant.signatures([b])[0]
    assert (alone == second).all()


def test_no_link_is_lost_among_classes_that_share_buckets(spark):
    """A chain of texts, each linked with the next only, stays one class whatever the hubs."""
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(words[k * 6 : k * 6 + 120]) for k in range(40)]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.component_id for r in circulant.near_duplicates(docs).collect()}
    assert found == {k: root for k, (_, root, _) in expected(texts).items()}


def test_empty_table(spark):
    assert circulant.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
