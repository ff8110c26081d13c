"""Periodic runs against a plain scan of every lag. All texts here are made up."""

import hashlib
import random

import numpy as np

from matchframe.llm import periodic

SCHEMA = "doc_id long, text string, runs string"


def expected(words):
    """(start, length, period) of every run, by comparing the words at every lag."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        same = [words[k] == words[k + lag] for k in range(len(words) - lag)] + [False]
        start = 0
        for k, equal in enumerate(same):
            if not equal:
                if k > start and k - start + lag >= max(12, 2 * lag):
                    found.setdefault((start, k - start + lag), lag)
                start = k + 1
    return sorted(((start, length, lag) for (start, length), lag in found.items()), key=lambda r: (r[0], r[2]))


def sequences():
    rng = random.Random(8)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield from ("", "a", "a" * 11, "a" * 12, "a" * 301, fibonacci[-1],
                "".join("ab"[bin(k).count("1") % 2] for k in range(2100)))
    for _ in range(300):
        yield "".join(rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 90)))
        block = "".join(rng.choice("abcde") for _ in range(rng.randint(1, 50)))
        yield "xyz" + (block * 5)[: rng.randint(5, 200)] + "".join(rng.choice("abcde") for _ in range(9))


def test_runs_equal_a_plain_scan():
    for text in sequences():
        codes = np.array([*map(ord, text), 0], dtype=np.int64)
        start, end, period = periodic.find_runs(codes, len(text))
        assert list(zip(start.tolist(), (end - start).tolist(), period.tolist())) == expected(text)


def test_report_of_documents(spark, monkeypatch):
    monkeypatch.setattr(periodic, "_SLICE_BYTES", 300)
    texts = [None, "", " \n\t ", "x" * 9000, "A a " * 6, *(" ".join(t) + "\n" for t in list(sequences())[7:80])]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], SCHEMA)
    rows = periodic.run_report(periodic.periodic_runs(docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.doc_id] or "").split()
        runs = expected(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert tuple(row)[1:] == (
            len(runs), *longest, longest[2] and 1000 * longest[1] // longest[2],
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())


def test_empty_table(spark):
    assert periodic.periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
