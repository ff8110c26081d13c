"""Conversation repair against an exhaustive search. All turns here are made up for the tests."""

import hashlib
import random
from functools import cache

import pytest

from matchframe.llm import dialogue

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
BLANKS = " \t\n\x0b\x0c\r"


def expected(rows):
    """Counts and repair of one conversation by plain search over edits."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        left = text.rstrip(BLANKS)
        faults.append("blank" if not left else "duplicate" if (role, text) in seen
                      else "truncated" if left[-1] not in ".!?" else None)
        seen.add((role, text))
    follow = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}

    @cache
    def best(k, last, inserted):
        options = [(0, "", ())] if k == len(rows) and last in ("", "a") else []
        if inserted < 3:
            for letter, name in (("u", "user"), ("a", "assistant")):
                if (last, letter) in follow:
                    cost, audit, lines = best(k, letter, inserted + 1)
                    options.append((cost + 5, "I" + audit, (name + ":", *lines)))
        if k < len(rows):
            _, role, text = rows[k]
            cost, audit, lines = best(k + 1, last, 0)
            options.append((cost + 2, "D" + audit, lines))
            if faults[k] in (None, "truncated"):
                for edit, extra, name in (("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")):
                    if (last, name[:1]) in follow:
                        cost, audit, lines = best(k + 1, name[0], 0)
                        options.append((cost + extra + 5 * (faults[k] is not None), edit + audit,
                                        (f"{name}:{text}", *lines)))
        return min(options, default=(10**9, "", ()))

    turns = {turn for turn, _, _ in rows if turn is not None}
    initials = [role[:1] for _, role, _ in rows]
    cost, audit, lines = best(0, "", 0)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def conversation(rng, n):
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None, "uncle"]
    texts = ["Fine.", "Why?", "cut off", "", " \n", None, "Well! ", "Oh..."]
    rows = [(rng.choice([None, *range(n + 3)]), rng.choice(roles), rng.choice(texts)) for _ in range(n)]
    for k in range(1, n):
        if rng.random() < 0.7:
            rows[k] = (k, ("user", "assistant")[k % 2], f"Turn {rng.randrange(50)}" + rng.choice([".", ".", "!", ""]))
    return rows


@pytest.mark.parametrize("batch", [10_000, 7])
def test_repair_equals_search(spark, batch):
    """Small batches make conversations span several of them."""
    rng = random.Random(4)
    talks = {k: conversation(rng, rng.randint(1, 14)) for k in range(250)}
    data = [(k, *row, None) for k, rows in talks.items() for row in rows]
    rng.shuffle(data)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = dialogue.repair_conversations(spark.createDataFrame(data, SCHEMA)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.conv_id: tuple(r)[1:] for r in found} == {k: expected(rows) for k, rows in talks.items()}


def test_conversations_without_rows(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", None), (None, 0, "user", "Hi.", None)], SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    found = {r.conv_id: (r.cost, r.audit, r.repaired_sha256)
             for r in dialogue.repair_conversations(turns, ids).collect()}
    empty = hashlib.sha256().hexdigest()
    assert found == {1: (2, "D", empty), 2: (0, "", empty)}
    assert dialogue.repair_conversations(turns.limit(0)).count() == 0


def test_rules_spell_the_same_sequences():
    rng = random.Random(1)
    pieces = [[rng.choice([2, 3, 2, 3, 5]) for _ in range(rng.randint(0, 30))] for _ in range(200)] + [[3] * 41]
    coded, rules = dialogue.shared_rules(pieces)
    assert rules

    def spell(code):
        if code < dialogue._TERMINALS:
            return [code]
        left, right = rules[code - dialogue._TERMINALS]
        return spell(left) + spell(right)

    assert [[x for code in codes for x in spell(int(code))] for codes in coded] == pieces
