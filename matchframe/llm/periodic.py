"""Finds stretches of text that repeat with a fixed period, and drops the repeats.

If the words at distance q are equal over a stretch, the stretch has period q.
A run of period q overlaps itself, moved by q, in at least ``max(12 - q, q)``
words. Lags are searched in classes, each up to twice the one before, so every
run of a class holds some k-gram of the guaranteed overlap at a sampled place
and again q words later. Such pairs of places are extended both ways along
their diagonal; pairs that lie where the last one of their lag has already
reached belong to the same run and aren't extended again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
MIN_PERIODS = 2

# Texts of similar length are searched together, about this many bytes at once.
_SLICE_BYTES = 2_000_000
# Two primes below 2**31 and a base for each: products stay within 64 bits.
_PRIMES = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 742_938_285))


class _Stretches:
    """Compares stretches of one array of word numbers by sums modulo two primes."""

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        self.powers, self.sums = [], []
        for prime, base in _PRIMES:
            powers = np.ones(1, dtype=np.uint64)
            step = base
            while len(powers) <= self.size:
                powers = np.append(powers, powers * np.uint64(step) % np.uint64(prime))
                step = step * step % prime
            sums = np.zeros(self.size + 1, dtype=np.uint64)
            # Word numbers are spread first, so neighbouring numbers differ in many bits.
            spread = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(base) % np.uint64(prime)
            np.cumsum(spread * powers[: self.size] % np.uint64(prime), out=sums[1:])
            self.powers.append(powers)
            self.sums.append(sums % np.uint64(prime))

    def _sum(self, n: int, starts, ends) -> np.ndarray:
        prime = np.uint64(_PRIMES[n][0])
        return (self.sums[n][ends] + prime - self.sums[n][starts]) % prime

    def grams(self, k: int) -> np.ndarray:
        """A number for the k words from every place on, equal for equal words."""
        found = np.zeros(self.size - k + 1, dtype=np.uint64)
        for n, (prime, _) in enumerate(_PRIMES):
            part = self._sum(n, slice(0, self.size - k + 1), slice(k, self.size + 1))
            part = part * self.powers[n][self.size - k :: -1][: len(part)] % np.uint64(prime)
            found = (found << np.uint64(31)) | part
        return found

    def equal(self, first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``first`` on equal those from the later ``second`` on."""
        same = np.ones(len(first), dtype=bool)
        for n, (prime, _) in enumerate(_PRIMES):
            moved = self._sum(n, first, first + length) * self.powers[n][second - first] % np.uint64(prime)
            same &= moved == self._sum(n, second, second + length)
        return same

    def reach(self, first: np.ndarray, second: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words after (or before) two places are equal, by bisection."""
        low = np.zeros(len(first), dtype=np.int64)
        high = first.copy() if backwards else self.size - second
        while (low < high).any():
            middle = (low + high + 1) // 2
            shift = middle if backwards else 0
            same = self.equal(first - shift, second - shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _seeds(grams: np.ndarray, stride: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Sampled places and lags, ``low <= lag < high``, at which a gram stands again."""
    order = np.argsort(grams, kind="stable")
    ordered = grams[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    group = np.cumsum(new) - 1
    again = np.bincount(group)[group] > 1
    order, group = order[again], group[again]
    # One ascending number per gram and place; groups lie further apart than any lag.
    index = group * (len(grams) + high) + order
    sampled = np.flatnonzero(order % stride == 0)
    begin = np.searchsorted(index, index[sampled] + low)
    count = np.searchsorted(index, index[sampled] + high) - begin
    place = np.repeat(order[sampled], count)
    partner = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(len(place))
    return place, order[partner] - place


def find_runs(codes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run in an array of word numbers.

    ``longest`` bounds the length of a run, as the longest text in the array does.
    """
    found = [np.empty((0, 3), dtype=np.int64)]
    stretches = _Stretches(codes)
    overlap, low = MIN_WORDS // 2, 1
    while MIN_PERIODS * low <= longest and MIN_WORDS <= longest:
        stride = overlap // 2
        k, high = overlap - stride + 1, 2 * overlap
        place, lag = _seeds(stretches.grams(k), stride, low, high)
        order = np.lexsort((place, lag))
        place, lag = place[order], lag[order]
        covered = np.zeros(len(place), dtype=bool)
        covered[1:] = (lag[1:] == lag[:-1]) & (place[1:] <= place[:-1] + k)
        place, lag = place[~covered], lag[~covered]
        start = place - stretches.reach(place, place + lag, backwards=True)
        end = place + lag + stretches.reach(place, place + lag)
        whole = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * lag)
        found.append(np.column_stack((start, end, lag))[whole])
        low, overlap = high, high
    runs = np.concatenate(found)
    # A stretch that also has a multiple of its period was found once for each.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs[:, 0], runs[:, 1], runs[:, 2]


def _search(ids: pa.Array, texts: list[bytes | None]) -> pa.RecordBatch:
    numbers: dict[bytes, int] = {}
    words = [(text or b"").split() for text in texts]
    codes, starts = [], []
    for n, own in enumerate(words):
        starts.append(len(codes))
        codes += [numbers.setdefault(word, len(numbers)) for word in own]
        # A number of its own parts each text from the next.
        codes.append(numbers.setdefault(n, len(numbers)))
    starts = np.array(starts)
    start, end, period = find_runs(np.array(codes, dtype=np.int64), max(map(len, words)))
    text = np.searchsorted(starts, start, side="right") - 1
    change = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change) == 0
    collapsed = [b" ".join(own if kept[s : s + len(own)].all() else compress(own, kept[s : s + len(own)].tolist()))
                 for own, s in zip(words, starts)]
    offsets = np.append(0, np.cumsum(np.bincount(text, minlength=len(words))))
    runs = pa.StructArray.from_arrays([pa.array(start - starts[text]), pa.array(end - start), pa.array(period)],
                                      names=["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [ids, pa.array([len(w) for w in words], pa.int64()),
         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs), pa.array(collapsed, pa.binary())],
        names=["doc_id", "n_words", "runs", "collapsed"])


def _search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        size = np.array([len(text or b"") + 1 for text in texts], dtype=np.int64)
        order = np.argsort(size, kind="stable")
        part = np.cumsum(size[order]) // _SLICE_BYTES
        for rows in np.split(order, np.flatnonzero(np.diff(part)) + 1):
            if len(rows):
                yield _search(batch.column("doc_id").take(pa.array(rows)), [texts[k] for k in rows])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every document.

    Words are runs of characters other than space and the control characters 9
    to 13, compared as they are written and numbered from 0. ``runs`` lists, by
    start and then period, every stretch (``start``, ``length``, ``period``) of
    at least ``MIN_WORDS`` words and ``MIN_PERIODS`` periods that no neighbouring
    word continues; ``period`` is its smallest one. ``collapsed`` is the text
    with single spaces and without the words that a run repeats: those after its
    first period. Null and blank texts have no words, no runs and an empty
    ``collapsed``. Rows with a null or repeated doc_id are kept and searched like
    others; other columns are not read; an empty table gives an empty result.

    Every text is searched whole, in the task that reads it, in time that grows
    with its length times its logarithm squared, however repetitive it is.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _search_all, f"doc_id {key}, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                     "collapsed binary").withColumn("collapsed", F.col("collapsed").cast("string"))


def run_report(found: DataFrame) -> DataFrame:
    """One row per document of ``periodic_runs``: its longest run, and digests of all runs and of the text.

    Of equally long runs the first counts, then that with the smallest period.
    ``exponent_milli`` is its length over its period in thousandths.
    ``runs_sha256`` covers a line ``start,length,period`` per run.
    """
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r.length).alias("order"), r.start.alias("start"), r.period.alias("period")))), 1)
    lines = F.transform("runs", lambda r: F.concat(
        r.start.cast("string"), F.lit(","), r.length.cast("string"), F.lit(","), r.period.cast("string"), F.lit("\n")))
    return (found.withColumn("longest", F.when(F.size("runs") > 0, longest))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
                    (-F.col("longest.order")).alias("length"), F.col("longest.period").alias("period"),
                    F.expr("(-1000 * longest.order) div longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
