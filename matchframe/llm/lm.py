"""Language-model scores of texts from a log-bilinear model.

The model predicts a word from the one before it: the score of a pair is the
product of two learned vectors plus a bias. It is trained by noise-contrastive
estimation on the pair counts of the whole training part, which Spark gathers;
their number is bounded by the square of the number of symbols. A product of the
two vector tables, normalised row by row, then gives all log-probabilities.

Symbols are the most frequent words and, for all other words, classes by their
last two bytes. Inside a class a word has its add-one share of the class's
tokens, so every word, seen or not, has a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.session import scratch_path

END = ""  # the end of a text; no word is empty
FREQUENT = 1536
CLASSES = 512
SYMBOLS = FREQUENT + CLASSES
# Counts of this many words are sent to every task; those of rarer words are joined.
LISTED = 200_000
VECTOR = 32
NOISE = 512
BATCH = 1024
STEPS = 1200
PRIOR = 1.0
_SLICE_BYTES = 8_000_000


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a bounded size of text; one text is never split.

    Rows are copied: Arrow's text functions misread arrays that begin inside a longer one.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else []
        for a, b in zip(edges[:-1], edges[1:]):
            yield batch.take(pa.array(np.arange(a, b)))


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, each token's place among them, and the texts' first tokens.

    Every text ends with the token ``END``; a null text has only that.
    """
    lowered = pc.ascii_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    split = pc.ascii_split_whitespace(lowered)
    flat = pc.list_flatten(split)
    parent = pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    flat, parent = flat.filter(pa.array(real)), parent[real]
    coded = pa.concat_arrays([flat, pa.array([END], flat.type)]).dictionary_encode()
    places = coded.indices.to_numpy(zero_copy_only=False)
    counts = np.bincount(parent, minlength=len(texts))
    after = np.cumsum(counts)
    return coded.dictionary, np.insert(places[:-1], after, places[-1]), after - counts + np.arange(len(texts))


def word_classes(words: pa.Array) -> np.ndarray:
    """A class for each word from its last two bytes."""
    words = words.cast(pa.large_binary())
    ends = np.frombuffer(words.buffers()[1], dtype=np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.concatenate(([0, 0], np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8))).astype(np.int64)
    length = np.diff(ends)
    last = np.where(length > 0, data[ends[1:] + 1], 0)
    before = np.where(length > 1, data[ends[1:]], 0)
    return (before * 8191 + last * 131) % 65_537 % CLASSES


@dataclass
class Vocabulary:
    """Listed words with their counts, most frequent first, and sums over everything."""

    words: pa.Array
    counts: np.ndarray
    n_tokens: int
    n_words: int
    class_tokens: np.ndarray
    class_words: np.ndarray

    def symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Symbol of each word, and its place among the listed words or -1."""
        if not len(self.words):
            return FREQUENT + word_classes(words), np.full(len(words), -1)
        place = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy(zero_copy_only=False)
        symbol = np.where((place >= 0) & (place < FREQUENT), place, FREQUENT + word_classes(words))
        return symbol, place


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words, places, _ = tokens(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [words.cast(pa.string()), pa.array(np.bincount(places, minlength=len(words)))], ["word", "n"])


def _count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((2, CLASSES), dtype=np.int64)
    for batch in batches:
        of = word_classes(batch.column("word"))
        sums[0] += np.bincount(of, batch.column("n").to_numpy(), CLASSES).astype(np.int64)
        sums[1] += np.bincount(of, minlength=CLASSES)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), *map(pa.array, sums)],
                                     ["of_class", "n", "n_words"])


def _vocabulary(counts: DataFrame) -> Vocabulary:
    total = counts.agg(F.sum("n"), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(LISTED).toArrow().to_pandas()
    classes = np.zeros((2, CLASSES), dtype=np.int64)
    for row in (counts.mapInArrow(_count_classes, "of_class long, n long, n_words long")
                .groupBy("of_class").agg(F.sum("n"), F.sum("n_words")).collect()):
        classes[:, row[0]] = row[1], row[2]
    frequent = pa.array(top["word"][:FREQUENT], pa.large_string())
    if len(frequent):  # frequent words stand for themselves, not for their class
        of = word_classes(frequent)
        classes[0] -= np.bincount(of, top["n"][:FREQUENT], CLASSES).astype(np.int64)
        classes[1] -= np.bincount(of, minlength=CLASSES)
    return Vocabulary(pa.array(top["word"], pa.large_string()), top["n"].to_numpy(np.int64),
                      total[0] or 0, total[1], classes[0], classes[1])


def _before(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The symbol before each token; a text begins after the extra symbol ``SYMBOLS``."""
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[first] = SYMBOLS
    return before


def _count_pairs(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((SYMBOLS + 1) * SYMBOLS, dtype=np.int32)
        for batch in text_slices(batches):
            words, places, first = tokens(batch.column("text"))
            symbol = vocabulary.value.symbols(words)[0][places]
            seen += np.bincount(_before(symbol, first) * SYMBOLS + symbol, minlength=len(seen)).astype(np.int32)
        pairs = np.flatnonzero(seen)
        for a in range(0, len(pairs), 100_000):
            some = pairs[a : a + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some].astype(np.int64))], ["pair", "n"])

    return run


def _add_rows(table: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each of ``rows`` to the row of ``table`` that ``at`` names; names may repeat."""
    order = np.argsort(at, kind="stable")
    starts = np.flatnonzero(np.diff(at[order], prepend=-1))
    table[at[order][starts]] += np.add.reduceat(rows[order], starts)


def train(pairs: np.ndarray, counts: np.ndarray, steps: int = STEPS, seed: int = 1) -> np.ndarray:
    """Log10 probabilities of each symbol after each symbol, from counts of coded pairs.

    Noise-contrastive estimation: observed pairs, drawn by their counts, are to
    be told from pairs whose second symbol is drawn from the symbols' own
    frequencies. Noise is shared within a batch, so scores are matrix products.
    ``PRIOR`` pulls vectors to zero, the less the more pairs there are.
    """
    rng = np.random.default_rng(seed)
    unigram = np.bincount(pairs % SYMBOLS, counts, SYMBOLS) + 1.0
    unigram /= unigram.sum()
    log_unigram = np.log(unigram).astype(np.float32)
    vectors = lambda rows: rng.normal(0, 0.05, (rows, VECTOR)).astype(np.float32)
    params = [vectors(SYMBOLS + 1), vectors(SYMBOLS), log_unigram.copy()]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    heap, noise_heap = np.cumsum(counts, dtype=np.float64), np.cumsum(unigram)
    pull = np.float32(PRIOR / max(1, counts.sum()))
    base = np.float32(np.log(NOISE)) + log_unigram
    sigmoid = lambda x: (1 + np.tanh(x / 2)) / 2
    for step in range(1, steps + 1 if len(pairs) else 1):
        drawn = pairs[np.minimum(np.searchsorted(heap, np.sort(rng.random(BATCH)) * heap[-1], "right"), len(pairs) - 1)]
        before, word = drawn // SYMBOLS, drawn % SYMBOLS
        noise = np.minimum(np.searchsorted(noise_heap, rng.random(NOISE)), SYMBOLS - 1)
        context, target, bias = params
        given = context[before]
        true = 1 - sigmoid((given * target[word]).sum(1) + bias[word] - base[word])
        false = -sigmoid(given @ target[noise].T + bias[noise] - base[noise])
        slopes = [np.zeros_like(p) for p in params]
        _add_rows(slopes[0], before, true[:, None] * target[word] + false @ target[noise])
        _add_rows(slopes[1], word, true[:, None] * given)
        _add_rows(slopes[1], noise, false.T @ given)
        _add_rows(slopes[2], word, true)
        _add_rows(slopes[2], noise, false.sum(0))
        rate = np.float32(0.02 * (1 - step / (steps + 1)))
        for p, slope, (mean, square) in zip(params, slopes, moments):
            slope /= BATCH
            if p is not bias:
                slope -= pull * p
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            p += rate * (mean / np.float32(1 - 0.9**step)) / (np.sqrt(square / np.float32(1 - 0.99**step)) + np.float32(1e-8))
    context, target, bias = params
    scores = (context @ target.T + bias).astype(np.float64)
    scores -= scores.max(1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(1, keepdims=True))
    return (scores / np.log(10)).astype(np.float32)


def _score(shared):
    """Sums over each text; tokens of unlisted words follow as rows with their word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, table = shared.value
        flat = table.ravel()
        in_class = np.log10(vocabulary.class_tokens + vocabulary.class_words + 1.0)
        everything = np.log10(vocabulary.n_tokens + vocabulary.n_words + 1.0)
        counted = np.append(np.log10(vocabulary.counts + 1.0), 0)  # the last is for unlisted words
        names = ["doc_id", "word", "n", "n_tokens", "n_known", "base", "score"]
        for batch in text_slices(batches):
            ids = batch.column("doc_id").to_numpy()
            words, places, first = tokens(batch.column("text"))
            symbol, listed = vocabulary.symbols(words)
            share = counted[listed]
            inside = np.where(symbol < FREQUENT, 0, share - in_class[np.maximum(symbol - FREQUENT, 0)])
            at = symbol[places]
            model = flat[_before(at, first) * SYMBOLS + at] + inside[places]
            base = share[places] - everything
            total = lambda x: np.add.reduceat(x, first)
            length = np.diff(np.append(first, len(places)))
            # A key with a space equals no word, and spreads these rows over all tasks.
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array([f" {i}" for i in ids]), pa.array(np.zeros(len(ids), dtype=np.int64)),
                 pa.array(length), pa.array(total((listed[places] >= 0).astype(np.int64))),
                 pa.array(total(base)), pa.array(total(model.astype(np.float64)))], names)
            rare = np.flatnonzero(listed[places] < 0)
            row = np.repeat(np.arange(len(ids)), length)[rare]
            pair, n = np.unique(row * len(words) + places[rare], return_counts=True)
            none = pa.array(np.zeros(len(pair), dtype=np.int64))
            zero = pa.array(np.zeros(len(pair)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[pair // max(len(words), 1)]), words.take(pa.array(pair % max(len(words), 1))).cast(pa.string()),
                 pa.array(n.astype(np.int64)), none, none, zero, zero], names)

    return run


def score_texts(docs: DataFrame, held_out: str = "pmod(crc32(cast(doc_id as string)), 7) = 2") -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with a model of those not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. Scores are log10 probabilities of the whole text: ``base_score``
    by single words with add-one counts, ``score`` by the model. Null and blank
    texts have one token, their end. Rows without a doc_id are left out; rows
    that share one count as one text. Without training texts all counts are 0.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.expr(held_out).alias("held_out"))
    training = texts.where("not held_out").select("text")
    path = scratch_path(spark, "word-counts")
    (training.mapInArrow(_count_words, "word string, n long")
     .groupBy("word").agg(F.sum("n").alias("n")).where("n > 0").write.parquet(path))
    counts = spark.read.parquet(path)
    vocabulary = _vocabulary(counts)
    pairs = (training.mapInArrow(_count_pairs(spark.sparkContext.broadcast(vocabulary)), "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow().sort_by("pair"))
    table = train(pairs["pair"].to_numpy(), pairs["n"].to_numpy())

    shared = spark.sparkContext.broadcast((vocabulary, table))
    parts = texts.select("doc_id", "text").mapInArrow(_score(shared), (
        "doc_id long, word string, n long, n_tokens long, n_known long, base double, score double"))
    known = counts.select("word", F.col("n").alias("count"))
    rest = F.sum(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + 1.0))
    summed = parts.join(known, "word", "left").groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("n_known"),
        (F.sum("base") + rest).alias("base_score"), (F.sum("score") + rest).alias("score"))
    return summed.select(
        "doc_id", F.expr(held_out).alias("held_out"), "n_tokens", "n_known",
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
