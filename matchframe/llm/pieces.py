"""Encodes texts into the pieces of a SentencePiece vocabulary and back.

The best split of a word maximises the sum of its pieces' scores. Distinct words
of equal length advance together, one character at a time: the hashes of all
substrings that end there are looked up among the sorted hashes of the pieces,
and the best sum and the piece it ends with are kept for each word. A text comes
back exactly: characters outside the vocabulary become the pieces of their bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from matchframe.llm.lm import text_slices
from matchframe.llm.words import mix

SPACE = "▁"  # stands for a space inside pieces
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNKNOWN_COST = 10.0
# Decoding takes some thirty bytes of memory for each byte of text.
_SLICE_BYTES = 1_000_000
LONG = 24  # words from this length on are cut where no piece can stand; the result is the same
_LITERAL = 0x110000  # for a SPACE character that the text itself has


@dataclass
class Pieces:
    """Sorted hashes of the pieces with their ids and scores, and the bytes of every piece."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    byte_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    data: np.ndarray
    unknown: float
    maybe: np.ndarray  # by the hashes' last 20 bits; spares most substrings the search

    @classmethod
    def load(cls, model_file: str | None = None) -> Pieces:
        """Read a model file, by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
        path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names, scores, ids, content, byte_ids = [], [], [], [], np.zeros(256, dtype=np.int64)
        for k in range(model.get_piece_size()):
            name = model.id_to_piece(k)
            if model.is_byte(k):
                byte_ids[int(name[1:-1], 16)] = k
                content.append(bytes([int(name[1:-1], 16)]))
            elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
                content.append(b"")
            else:
                names.append(name)
                scores.append(model.get_score(k))
                ids.append(k)
                content.append(name.replace(SPACE, " ").encode())
        keys = np.array([_hash(np.frombuffer(x.encode("utf-32-le"), dtype=np.uint32)) for x in names])
        order = np.argsort(keys)
        lengths = np.array([len(x) for x in content])
        maybe = np.zeros(1 << 20, dtype=bool)
        maybe[keys & np.uint64(0xFFFFF)] = True
        return cls(keys[order], np.array(ids)[order], np.array(scores)[order], max(map(len, names)), byte_ids,
                   np.cumsum(lengths) - lengths, lengths, np.frombuffer(b"".join(content), dtype=np.uint8),
                   min(scores, key=lambda x: x if x > -1e8 else 0) - _UNKNOWN_COST, maybe)


def _hash(characters: np.ndarray) -> np.uint64:
    total = np.zeros(1, dtype=np.uint64)
    for c in characters:
        total = total * _BASE + mix(np.array([c + 1], dtype=np.uint64))
    return total[0]


def _letters(text: str) -> np.ndarray:
    """Characters as in the pieces: a space is ``SPACE``, a ``SPACE`` of the text is ``_LITERAL``."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int64)
    return np.where(codes == ord(SPACE), _LITERAL, np.where(codes == 32, ord(SPACE), codes))


def cut_word(word: str, pieces: Pieces) -> list[str]:
    """Parts of a word between which no piece can stand, so that each part can be split by itself.

    All substrings of one length are looked up at once. Text without spaces, such as
    Chinese or encoded data, falls into short parts.
    """
    letters = _letters(word)
    n = len(letters)
    covered = np.zeros(n + 1, dtype=np.int64)  # by differences: +1 where a piece's inside begins, -1 where it ends
    values = mix((letters + 1).astype(np.uint64))
    window = values
    powers = np.cumprod(np.array([1, *[_BASE] * pieces.longest], dtype=np.uint64))
    for length in range(2, min(n, pieces.longest) + 1):
        window = values[: n - length + 1] * powers[length - 1] + window[1:]
        likely = np.flatnonzero(pieces.maybe[window & np.uint64(0xFFFFF)])
        at = np.minimum(np.searchsorted(pieces.keys, window[likely]), len(pieces.keys) - 1)
        start = likely[pieces.keys[at] == window[likely]]
        covered[start + 1] += 1
        covered[start + length] -= 1
    free = np.flatnonzero(np.cumsum(covered)[1:n] == 0) + 1
    edges = [0, *free.tolist(), n]
    return [word[a:b] for a, b in zip(edges[:-1], edges[1:])]


def split_words(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the best pieces of every word, one word after another, and their number."""
    found: list = [None] * len(words)
    by_length: dict[int, list[int]] = {}
    for k, word in enumerate(words):
        by_length.setdefault(len(word), []).append(k)
    powers = np.cumprod(np.array([1, *[_BASE] * pieces.longest], dtype=np.uint64))
    for length, group in by_length.items():
        if not length:
            for k in group:
                found[k] = np.empty(0, dtype=np.int64)
            continue
        letters = _letters("".join(words[k] for k in group)).reshape(-1, length).T
        n = len(group)
        sums = np.zeros((length + 1, n), dtype=np.uint64)
        best = np.zeros((length + 1, n))
        piece = np.zeros((length + 1, n), dtype=np.int64)
        back = np.ones((length + 1, n), dtype=np.int64)
        for end in range(1, length + 1):
            sums[end] = sums[end - 1] * _BASE + mix((letters[end - 1] + 1).astype(np.uint64))
            reach = np.arange(1, min(end, pieces.longest) + 1)
            keys = sums[end] - sums[end - reach] * powers[reach][:, None]
            at = np.zeros(keys.shape, dtype=np.int64)
            likely = pieces.maybe[keys & np.uint64(0xFFFFF)]
            at[likely] = np.minimum(np.searchsorted(pieces.keys, keys[likely]), len(pieces.keys) - 1)
            hit = pieces.keys[at] == keys
            total = best[end - reach] + np.where(hit, pieces.scores[at], -np.inf)
            alone = ~hit[0]
            total[0, alone] = best[end - 1, alone] + pieces.unknown
            chosen = total.argmax(0)
            column = np.arange(n)
            best[end] = total[chosen, column]
            back[end] = chosen + 1
            piece[end] = np.where((chosen == 0) & alone, -1, pieces.ids[at[chosen, column]])
        # All words step back from their ends together.
        place, steps = np.full(n, length), []
        while place.any():
            live = place > 0
            here = piece[place, np.arange(n)]
            letter = letters[np.maximum(place - 1, 0), np.arange(n)]
            steps.append(np.where(live, np.where(here < 0, -1 - letter, here), np.iinfo(np.int64).min))
            place = np.where(live, place - back[place, np.arange(n)], 0)
        ids = np.array(steps[::-1]).T
        used = ids != np.iinfo(np.int64).min
        flat, ends = ids[used], np.cumsum(used.sum(1))
        odd = (used & (ids < 0)).any(1)
        for row, (k, end, size) in enumerate(zip(group, ends.tolist(), used.sum(1).tolist())):
            found[k] = flat[end - size : end]
            if odd[row]:
                found[k] = np.concatenate([[x] if x >= 0 else pieces.byte_ids[list(
                    (SPACE if x == -1 - _LITERAL else chr(-1 - x)).encode())] for x in found[k].tolist()])
    return (np.concatenate(found) if found else np.empty(0, dtype=np.int64)), np.array([len(x) for x in found], dtype=np.int64)


class SplitWords:
    """Words split so far by one task; forgotten once there are ``LIMIT``."""

    LIMIT = 1_000_000

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.places: dict[str, int] = {}
        self.ids, self.counts = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def _split(self, parts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another and their number, each distinct part split once."""
        order = {part: k for k, part in enumerate(dict.fromkeys(part for word in parts for part in word))}
        ids, counts = split_words(list(order), self.pieces)
        place = np.array([order[part] for word in parts for part in word], dtype=np.int64)
        first = np.cumsum([0, *(len(word) for word in parts[:-1])])
        return _gather(ids, (np.cumsum(counts) - counts)[place], counts[place]), np.add.reduceat(counts[place], first)

    def look_up(self, words: list[str]) -> np.ndarray:
        """Place of each word in ``counts``; its ids lie in ``ids`` in the same order."""
        if len(self.places) > self.LIMIT:
            self.__init__(self.pieces)
        new = [word for word in words if word not in self.places]
        if new:
            parts = [cut_word(f" {word}", self.pieces) if len(word) >= LONG else [f" {word}"] for word in new]
            ids, counts = self._split(parts)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.ids, self.counts = np.append(self.ids, ids), np.append(self.counts, counts)
        return np.array([self.places[word] for word in words], dtype=np.int64)


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Slices of ``values`` one after another."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def encode_texts(texts: pa.Array, known: SplitWords) -> pa.Array:
    """Lists of ids; a null text has a null list, an empty one an empty list.

    A space goes before the first word, and each space begins a word.
    """
    split = pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), " ")
    coded = pc.list_flatten(split).dictionary_encode()
    place = known.look_up(coded.dictionary.to_pylist())[coded.indices.to_numpy(zero_copy_only=False)]
    ids, counts = known.ids, known.counts
    blank = pc.equal(pc.binary_length(pc.fill_null(texts, "")), 0).to_numpy(zero_copy_only=False)
    words = np.where(blank, 0, pc.list_value_length(split).to_numpy(zero_copy_only=False))
    place = place[~np.repeat(blank, pc.list_value_length(split).to_numpy(zero_copy_only=False))]
    used = counts[place]
    totals = np.concatenate(([0], np.cumsum(used)))[np.concatenate(([0], np.cumsum(words)))]
    values = _gather(ids, (np.cumsum(counts) - counts)[place], used)
    return pa.ListArray.from_arrays(pa.array(totals.astype(np.int32)), pa.array(values.astype(np.int32)),
                                    mask=pc.is_null(texts))


def decode_ids(ids: pa.Array, pieces: Pieces) -> pa.Array:
    """Texts of lists of ids; bytes that are no valid UTF-8 become replacement characters."""
    flat = pc.list_flatten(ids).to_numpy(zero_copy_only=False)
    lengths = pieces.lengths[flat]
    data = _gather(pieces.data, pieces.starts[flat], lengths).tobytes()
    counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    edges = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))]
    texts = [data[a + 1 : b].decode("utf-8", "replace") for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
    return pa.array(texts, pa.string(), mask=pc.is_null(ids).to_numpy(zero_copy_only=False))


def encode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, ids, restored`` for every document: its pieces, and whether they decode to its text.

    A null text has null ids and counts as restored. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Pieces.load(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = SplitWords(shared.value)
        for batch in text_slices(batches, size=_SLICE_BYTES):
            texts = batch.column("text")
            ids = encode_texts(texts, known)
            same = pc.fill_null(pc.equal(decode_ids(ids, shared.value), texts.cast(pa.string())), True)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, same], ["doc_id", "ids", "restored"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, ids array<int>, restored boolean")
