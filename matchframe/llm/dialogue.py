"""Finds the cheapest edits that turn damaged conversations into well-formed ones.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn. Each row becomes one of nine symbols, by
the first letter of its role and its fault. The cheapest edits follow from
products of transfer matrices over (cost, audit), one matrix per symbol. Pairs
of symbols that many conversations share are replaced by rules first (Re-Pair),
so the product behind a common stretch is computed once for all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
# Extra cost of a turn that stays although it breaks off.
TRUNCATED = 5

# What a conversation ends with so far: nothing, its system, a user or an assistant turn.
_STATES = range(4)
_AFTER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
_FINAL = (0, 3)
_ROLES = {2: "user", 3: "assistant"}
_LEGAL = {"su", "ua", "au"}
_BLANKS = " \t\n\x0b\x0c\r"

# Symbol 0 must go; the others are a role's letter, whole or truncated.
_LETTERS = "sua."
_TERMINALS = 1 + 2 * len(_LETTERS)
_SYMBOLS = 512
# A pair becomes a rule if it occurs at least this often among the conversations at hand.
_SHARED = 16

_LONG_MAX = 2**63 - 1


# A cell is (cost, rank, rope): the rank orders the audits within one matrix, so
# audits are compared without being written out; a rope is a string or a pair of ropes.
def _ranked(rows: list[list]) -> list[list]:
    """Cells with keys for ranks, given the keys' dense order instead."""
    order = {key: n for n, key in enumerate(sorted({c[1] for row in rows for c in row if c}))}
    return [[c and (c[0], order[c[1]], c[2]) for c in row] for row in rows]


def _product(left: list[list], right: list[list]) -> list[list]:
    """Min-plus product; among equal costs the ASCII-least audit wins."""
    rows = []
    for row in left:
        cells = []
        for end in _STATES:
            best = None
            for first, second in zip(row, right):
                second = second[end]
                if first and second:
                    key = (first[0] + second[0], (first[1], second[1]))
                    if best is None or key < best[:2]:
                        best = (*key, (first[2], second[2]))
            cells.append(best)
        rows.append(cells)
    return _ranked(rows)


def _spelled(rope) -> str:
    parts, stack = [], [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            parts.append(top)
        else:
            stack += (top[1], top[0])
    return "".join(parts)


def _inserts() -> list[list]:
    """Any number of inserted turns, up to the four after which states repeat."""
    rows = []
    for start in _STATES:
        cells = [None] * 4
        state = start
        for n in range(4):
            if cells[state] is None:
                cells[state] = (n * INSERT, "I" * n, "I" * n)
            state = 3 if state == 2 else 2
        rows.append(cells)
    return _ranked(rows)


def _edits(symbol: int) -> list[list]:
    """One row of the given symbol: deleted, kept or given another role."""
    rows = []
    for start in _STATES:
        cells = [None] * 4
        options = [(DELETE, "D", start)]
        if symbol:
            truncated, letter = divmod(symbol - 1, len(_LETTERS))
            extra = TRUNCATED * truncated
            options += [(KEEP + extra, "K", _AFTER.get(_LETTERS[letter], {}).get(start))]
            options += [(REROLE + extra, "R", _AFTER[role].get(start)) for role in "ua"]
        for cost, edit, end in options:
            if end is not None and (cells[end] is None or (cost, edit) < cells[end][:2]):
                cells[end] = (cost, edit, edit)
        rows.append(cells)
    return _ranked(rows)


_INSERTS = _inserts()
_TERMINAL_MATRICES = [_product(_INSERTS, _edits(s)) for s in range(_TERMINALS)]
_IDENTITY = [[(0, 0, "") if i == j else None for j in _STATES] for i in _STATES]


def shared_rules(pieces: list[list[int]]) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """Re-Pair: the pieces with frequent pairs of symbols replaced, and each new symbol's pair."""
    codes = np.concatenate([np.array([*piece, -1], dtype=np.int64) for piece in pieces])
    rules = []
    while _TERMINALS + len(rules) < _SYMBOLS:
        first, second = codes[:-1], codes[1:]
        inside = (first >= 0) & (second >= 0)
        pairs = np.where(inside, first * _SYMBOLS + second, _SYMBOLS * _SYMBOLS)
        counts = np.bincount(pairs, minlength=1)[: _SYMBOLS * _SYMBOLS]
        if not len(counts) or counts.max() < _SHARED:
            break
        top = int(counts.argmax())
        places = np.flatnonzero(pairs == top)
        if top // _SYMBOLS == top % _SYMBOLS:
            # In a row of one symbol every second pair is taken.
            new = np.diff(places, prepend=-2) > 1
            lead = np.maximum.accumulate(np.where(new, places, 0))
            places = places[(places - lead) % 2 == 0]
        codes[places] = _TERMINALS + len(rules)
        codes = np.delete(codes, places + 1)
        rules.append(divmod(top, _SYMBOLS))
    return np.split(codes[codes >= 0], np.cumsum(np.diff(np.flatnonzero(codes < 0), prepend=-1) - 1)[:-1]), rules


def transfer_matrices(rules: list[tuple[int, int]]) -> list[list[list]]:
    """One matrix per symbol, those of rules from the matrices of their parts."""
    matrices = list(_TERMINAL_MATRICES)
    for left, right in rules:
        matrices.append(_product(matrices[left], matrices[right]))
    return matrices


@dataclass
class _Conversation:
    """What is known of a conversation after its rows so far."""

    conv_id: object
    counts: dict = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0))
    seen: set = field(default_factory=set)
    letter: str | None = None
    turns: list = field(default_factory=lambda: [None, None, 0])
    ends: list = field(default_factory=lambda: [(0, 0, ""), None, None, None])
    digests: list = field(default_factory=lambda: [hashlib.sha256(), None, None, None])

    def symbols(self, turns: list, known: list, roles: list, texts: list) -> list[int]:
        """Count the faults of the next rows and name their symbols."""
        found = []
        for turn, has_turn, role, text in zip(turns, known, roles, texts):
            if has_turn and turn != self.turns[1]:
                self.turns = [turn if self.turns[0] is None else self.turns[0], turn, self.turns[2] + 1]
            letter = role[:1]
            if self.letter is not None and self.letter + letter not in _LEGAL:
                self.counts["illegal"] += 1
            self.letter = letter
            key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
            visible = text.rstrip(_BLANKS)
            fault = ("blank" if not visible else "duplicate" if key in self.seen
                     else "truncated" if visible[-1] not in ".!?" else None)
            self.seen.add(key)
            if fault:
                self.counts[fault] += 1
            place = _LETTERS.find(letter) if letter else -1
            symbol = 1 + (place if place >= 0 else len(_LETTERS) - 1)
            found.append(0 if fault in ("blank", "duplicate")
                         else symbol + len(_LETTERS) if fault else symbol)
        return found

    def advance(self, matrix: list[list], roles: list, texts: list, last: bool) -> None:
        """Take the next rows' matrix; keep the cheapest way, and its text's digest, to each end."""
        ways = _product([self.ends], matrix)[0]
        digests = [None] * 4
        wanted = [min((w[:2], end) for end, w in enumerate(ways) if w and end in _FINAL)[1]] if last else _STATES
        for end in wanted:
            if ways[end]:
                start = min((a[0] + b[end][0], a[1], b[end][1], n)
                            for n, (a, b) in enumerate(zip(self.ends, matrix)) if a and b[end])[3]
                digests[end] = self.digests[start].copy()
                _write(digests[end], start, _spelled(matrix[start][end][2]), roles, texts)
                ways[end] = (*ways[end][:2], (self.ends[start][2], _spelled(matrix[start][end][2])))
        self.ends = [way if digests[end] else None for end, way in enumerate(ways)]
        self.digests = digests

    def report(self) -> tuple:
        (cost, _, rope), digest = next((e, d) for e, d in zip(self.ends, self.digests) if e)
        first, last, distinct = self.turns
        gaps = min(last - first + 1 - distinct, _LONG_MAX) if distinct else 0
        return (self.conv_id, gaps, *self.counts.values(), cost, _spelled(rope), digest.hexdigest())


def _write(digest, state: int, audit: str, roles: list, texts: list) -> None:
    """Feed the repaired turns, one line each, to a digest."""
    row = 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else (roles[row], texts[row])
        row += edit != "I"
        if edit == "D":
            continue
        new = _AFTER[role[0]][state] if edit == "K" else 3 if state == 2 else 2
        line = f"{role if edit == 'K' else _ROLES[new]}:{text}"
        digest.update((line if state == 0 else "\n" + line).encode())
        state = new


def _advance_all(pieces: list[tuple[_Conversation, pd.DataFrame, bool]]) -> None:
    """Take the next rows of several conversations, with rules shared among them."""
    columns = [[rows[c].tolist() for c in ("turn", "has_turn", "role", "text")] for _, rows, _ in pieces]
    coded, rules = shared_rules([talk.symbols(*c) for (talk, _, _), c in zip(pieces, columns)])
    matrices = transfer_matrices(rules)
    known: dict[tuple, list[list]] = {}
    for (talk, _, last), (_, _, roles, texts), codes in zip(pieces, columns, coded):
        key = (last, codes.tobytes())
        if key not in known:
            product = _IDENTITY
            for code in codes.tolist():
                product = _product(product, matrices[code])
            known[key] = _product(product, _INSERTS) if last else product
        talk.advance(known[key], roles, texts, last)


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reports from rows in order of conversation and turn; a conversation may span batches."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    rest, talk = None, None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(rows):
            continue
        ids = rows["conv_id"].to_numpy()
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        done = []
        for begin, end in zip(starts[:-1], starts[1:]):
            done.append((talk or _Conversation(ids[begin]), rows.iloc[begin:end], True))
            talk = None
        if done:
            _advance_all(done)
            yield pd.DataFrame([t.report() for t, _, _ in done], columns=names)
            rest = rows.iloc[starts[-1]:]
        else:
            # More than a batch of one conversation: go on from here with its ends so far.
            talk = talk or _Conversation(ids[0])
            _advance_all([(talk, rows.iloc[:-1], False)])
            rest = rows.iloc[-1:]
    if rest is not None:
        talk = talk or _Conversation(rest["conv_id"].iloc[0])
        _advance_all([(talk, rest, True)])
        yield pd.DataFrame([talk.report()], columns=names)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation and the cheapest edits that mend it.

    ``turns`` has conv_id, turn, role and text; a conversation's rows count in
    the order of turn (nulls first), then role, then text. A null role or text
    counts as one space; rows without a conv_id are left out, other columns are
    not read. Columns of the result:

    - ``gaps``: turn numbers missing between the first and the last;
    - ``blank``, ``duplicate``, ``truncated``: rows by their first fault;
      ``illegal``: neighbouring roles that may not follow each other;
    - ``cost``, ``audit``: the cheapest edits, a letter each: K keeps a row, R
      makes it a user or assistant turn, D deletes it, I inserts an empty turn.
      Among equal costs the ASCII-least audit is taken;
    - ``repaired_sha256``: digest of the mended ``role:text`` lines.

    Conversations of the table ``conversations`` (conv_id) that have no rows are
    reported as empty ones. An empty table gives an empty result.

    Rows are shuffled once, by conversation, and read as a stream: of a
    conversation longer than a batch only digests of its rows and its audit stay
    in memory. Its rows do meet in one task, as one digest covers them all.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.col("turn").isNotNull().alias("has_turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    found = (rows.repartition("conv_id").sortWithinPartitions("conv_id", "has_turn", "turn", "role", "text")
             .mapInPandas(_repair, f"conv_id {key}, gaps long, blank long, duplicate long, truncated long, "
                                   "illegal long, cost long, audit string, repaired_sha256 string"))
    if conversations is None:
        return found
    ids = conversations.where("conv_id is not null").select("conv_id").distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.join(found, "conv_id", "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
