"""Text-corpus operators against brute-force versions, exact round trips and odd rows.

All texts, addresses, numbers and damaged archives here are made up for the tests.
"""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from matchframe.llm import chunks, decontaminate, jaccard, licences, lm, pieces, pii, quality, urls, warc
from matchframe.llm.graph import components
from matchframe.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, n_shingles long"


def documents(spark, texts):
    """Documents numbered from 0, with an extra column whose name clashes with a result's."""
    return spark.createDataFrame([(k, text, None, -1) for k, text in enumerate(texts)], SCHEMA)


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one two", "One  TWO", "one two three", "x" * 5000]
    for _ in range(12):
        base = sentence(rng, rng.randint(30, 120)).split()
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 5)):
            other = list(base)
            for _ in range(rng.randint(0, 3)):
                other[rng.randrange(len(other))] = "changed"
            texts.append(" ".join(other))
    return texts


def linked(texts):
    sets, root, links = [shingles(t) for t in texts], list(range(len(texts))), Counter()
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    return {k: (len(sets[k]), root[k], links[k]) for k in range(len(texts))}


@pytest.mark.parametrize("limit", [4_000_000, 150])
def test_similar_texts_equal_all_pairs(spark, corpus, monkeypatch, limit):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", limit)
    rows = jaccard.similar_texts(documents(spark, corpus)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in rows} == linked(corpus)


def test_shared_shingles_of_many_texts_come_in_few_rows():
    common = " ".join(f"w{k}" for k in range(200))
    texts = pd.DataFrame({"text": [f"{common} own{k}".encode() for k in range(100)]})
    dealt = pd.concat(jaccard._dealt_sets(4)(iter([texts]))).sort_values("range", ignore_index=True)
    shared = pd.concat(jaccard._shared_tokens(4)(iter([dealt])))
    assert len(shared) <= 4 * 4
    # Each text shares all its shingles but the last.
    assert shared["levels"].str.len().sum() == 100 * 196


def test_similar_texts_of_empty_table(spark):
    assert jaccard.similar_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(50, 40), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{k: 0 for k in range(21)}, 40: 40, 50: 40}


def test_chunks_resist_insertion():
    rng = random.Random(1)
    text = sentence(rng, 400).encode()
    cut = lambda x: {x[a:b] for a, b in zip([0, *chunks.chunk_ends(x)[:-1]], chunks.chunk_ends(x))}
    assert len(cut(text) - cut(b"inserted " + text)) <= 2
    assert b"".join(text[a:b] for a, b in zip([0, *chunks.chunk_ends(text)[:-1]], chunks.chunk_ends(text))) == text


def test_repeated_passage_is_found_and_cut(spark):
    rng = random.Random(2)
    passage = sentence(rng, 80)
    texts = [None, "", sentence(rng, 90), f"{sentence(rng, 60)} {passage} {sentence(rng, 30)}",
             f"{sentence(rng, 20)} {passage}", sentence(rng, 200)]
    docs = documents(spark, texts)
    found = chunks.repeated_passages(docs)
    assert {(r.doc_id, r.first_doc_id) for r in found.collect()} == {(4, 3)}
    row = chunks.without_passages(docs, found).first()
    assert row.doc_id == 4 and row.text.startswith(texts[4][:60]) and len(row.text) < len(texts[4]) - 200


def test_every_repeated_passage_of_51_words_is_found(spark):
    rng = random.Random(12)
    passages = [sentence(rng, 51) for _ in range(1500)]
    texts = [f"{sentence(rng, 20)} {passage} {sentence(rng, 20)}" for passage in passages * 2]
    found = {r.doc_id: r for r in chunks.repeated_passages(documents(spark, texts)).collect()}
    assert {k: r.first_doc_id for k, r in found.items()} == {k + 1500: k for k in range(1500)}
    for k, row in found.items():
        assert texts[k][row.start : row.start + row.length] in texts[k - 1500]


def test_copies_of_whole_texts_are_passages_from_end_to_end(spark):
    rng = random.Random(13)
    texts = [sentence(rng, 300), "-" * 5000, "ab, " * 100 + sentence(rng, 30)] * 2
    found = {(r.doc_id, r.start, r.length) for r in chunks.repeated_passages(documents(spark, texts)).collect()}
    assert found == {(k, 0, len(texts[k])) for k in (3, 4, 5)}


def test_tokens_of_divided_batches(monkeypatch):
    monkeypatch.setattr(lm, "_SLICE_BYTES", 40)
    texts = [None, "", "One two  THREE", "é è x", "y" * 100, "\t a b\n"] * 5
    found = []
    for part in lm.text_slices(iter([pa.RecordBatch.from_pydict({"text": texts})])):
        words, places, first = lm.tokens(part.column("text"))
        words.validate(full=True)
        found += words.take(pa.array(places)).to_pylist()
        assert len(first) == part.num_rows
    lower = [(text or "").encode().lower().decode().split() for text in texts]
    assert found == [word for text in lower for word in [*text, lm.END]]


def test_model_scores(spark, monkeypatch):
    monkeypatch.setattr(lm, "LISTED", 20)
    rng = random.Random(3)
    texts = [None, "", "Unseen WORDS é"] + ["der die das und " * 3 if k % 2 else "the and of to " * 3 + sentence(rng, 3)
                                           for k in range(60)]
    held = lambda k: zlib.crc32(str(k).encode()) % 7 == 2
    tokens = lambda text: [*(text or "").encode().lower().split(), b""]
    seen = Counter(t for k, text in enumerate(texts) if not held(k) for t in tokens(text))
    total = sum(seen.values())
    rows = {r.doc_id: r for r in lm.score_texts(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        row = rows[k]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held(k), len(tokens(text)), total)
        assert row.n_known == sum(seen[t] > 0 for t in tokens(text))
        assert row.base_score == pytest.approx(
            sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in tokens(text)))
    unseen_by_model = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in unseen_by_model) > sum(r.base_score for r in unseen_by_model)


def test_model_is_normalised():
    table = lm.train(np.array([5, 9]), np.array([3, 4]), steps=3)
    assert np.allclose((10.0 ** table.astype(float)).sum(1), 1, atol=1e-4)


def test_quality_counts_and_verdict(spark):
    rng = random.Random(4)
    good = [sentence(rng, 80) for _ in range(40)]
    bad = [" ".join(f"{w}###" for w in sentence(rng, 80).split()) for _ in range(20)]
    texts = [None, "", "a b c a b c", "same line\nsame line\n\n\nother", *good, *bad, "again and again " * 40]
    labels = spark.createDataFrame([(k, int(k < 44)) for k in range(4, 64)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.judge_texts(documents(spark, texts), labels).collect()}
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.split()]
        assert (rows[k].n_words, rows[k].word_chars, rows[k].n_symbols, rows[k].n_dup_lines, rows[k].n_repeat_words) == (
            len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered)), text
        assert rows[k].base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert sum(rows[k].kept for k in range(4, 44)) >= 39
    assert not any(rows[k].kept for k in range(44, len(texts)))


def test_quality_learns_from_all_labels(spark):
    rng = random.Random(14)
    docs = documents(spark, [sentence(rng, 60) for _ in range(60)])
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)], "doc_id long, quality int")
    others = spark.range(1000, 101_000).selectExpr("id as doc_id", "1 as quality")
    few, many = (sorted(quality.judge_texts(docs, x).collect()) for x in (labels, labels.union(others)))
    assert few == many


def test_urls(spark):
    cases = {None: ("", "", None), "no scheme": ("", "", None), "http://A.Net/x?y#z": ("a.net", "/x", "net/"),
             "http://b.example.net/en/1": ("b.example.net", "/en/1", "example.net/en/"),
             "http://xexample.com/de/": ("xexample.com", "/de/", None), "http://net?/": ("net", "", None),
             "ftp://example.com/de/a": ("example.com", "/de/a", "example.com/de/")}
    pages = spark.createDataFrame([(k, url) for k, url in enumerate(cases)], "page_id long, url string")
    labelled = spark.createDataFrame(
        [(f"http://casino{k}.com/win", 1) for k in range(20)] + [(f"http://news{k}.com/en", 0) for k in range(20)],
        "url string, blocked int")
    rows = urls.judge_urls(pages, labelled).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == list(cases.values())
    others = spark.createDataFrame([(1, "http://casino99.com/win"), (2, "http://news99.com/en")], "page_id long, url string")
    assert [r.verdict for r in urls.judge_urls(others, labelled).orderBy("page_id").collect()] == ["block", "allow"]
    assert {r.verdict for r in urls.judge_urls(others, labelled.where("blocked = 1")).collect()} == {"allow"}


def test_labelled_urls_teach_words_not_domains(spark):
    """Every fifth word is held out with all URLs that it stands in; language and domain alone decide nothing."""
    table = urls.labelled_urls()
    held = [w for words in (urls.UNWANTED_WORDS, urls.ORDINARY_WORDS) for w in words[::5]]
    train = [row for row in table if not any(w in row[0] for w in held)]
    mixed = [(f"http://{sub}{a}-{b}.{end}/{lang}/12", blocked) for sub in ("www.", "m.", "") for end in ("com", "net", "fr")
             for lang in ("en", "es", "fr") for a, b, blocked in (
                 ("cheap", "pills", 1), ("casino", "win", 1), ("free", "bets", 1), ("adult", "x", 1),
                 ("river", "museum", 0), ("city", "school", 0), ("tulvo", "mensat", 0), ("ostra", "quelin", 0))]
    def share(labelled, judged):
        pages = spark.createDataFrame([(k, url) for k, (url, _) in enumerate(judged)], "page_id long, url string")
        found = urls.judge_urls(pages, spark.createDataFrame(labelled, "url string, blocked int"), {}).collect()
        right = [(r.verdict == "block") == bool(judged[r.page_id][1]) for r in found]
        return sum(right) / len(judged)
    assert share(table, mixed) >= 0.95
    unseen = [row for row in table if row not in train]
    assert share(train, unseen) >= 0.75


def test_licences_that_wrap(spark):
    """Notices of eight words or more, broken every six words as comments in source files are."""
    rng = random.Random(21)
    notices = [(family, text) for family, texts in licences.NOTICES.items() for text in texts if len(text.split()) > 7]
    wrap = lambda words: "\n".join(" * " + " ".join(words[k : k + 6]) for k in range(0, len(words), 6))
    texts = [f"{sentence(rng, 30)}\n{wrap(text.split())}\n{sentence(rng, 30)}" for _, text in notices]
    docs = documents(spark, [*texts, None, "", "\n\n", *(wrap(sentence(rng, 60).split()) for _ in range(100))])
    found = sorted((r.doc_id, r.paragraph_no, r.family) for r in licences.licence_paragraphs(docs).collect())
    assert found == [(k, 1, family) for k, (family, _) in enumerate(notices)]


def test_licences(spark):
    rng = random.Random(6)
    texts = [None, "", *(sentence(rng, 40) for _ in range(60)), sentence(rng, 30) + "\nReleased under the MIT License."]
    rows = licences.licence_paragraphs(documents(spark, texts)).collect()
    assert [(r.doc_id, r.paragraph_no, r.family) for r in rows] == [(62, 1, "mit")]


def test_licences_inside_long_lines(spark):
    rng = random.Random(15)
    notices = [(family, text) for family, texts in licences.NOTICES.items() for text in texts]
    texts = [f"{sentence(rng, 200 + k)} {text} {sentence(rng, 200)}" for k, (_, text) in enumerate(notices)]
    both = f"{sentence(rng, 90)} {notices[0][1]} {sentence(rng, 90)} Released under the MIT License. {sentence(rng, 90)}"
    docs = documents(spark, [*texts, both, *(sentence(rng, 40) for _ in range(200))])
    found = sorted((r.doc_id, r.family) for r in licences.licence_paragraphs(docs).collect())
    assert found == [*((k, family) for k, (family, _) in enumerate(notices)), (len(texts), "apache"), (len(texts), "mit")]


def test_ordinary_paragraphs_differ(spark):
    lines = [f"line {k}" for k in range(60)]
    docs = documents(spark, [None, "", *("\n".join(lines) for _ in range(50)), "All rights reserved."])
    sample = [r.paragraph for r in licences._ordinary_paragraphs(docs).collect()]
    assert len(sample) == len(set(sample)) == 60 and set(sample) == set(lines)


def test_archives_round_trip(spark):
    html = {3: "<p>ä</p>", 5: None, 6: "", 7: "<p>ä</p>", 9: "<b>" + "x" * 50_000}
    pages = spark.createDataFrame([(k, "http://a.example", v) for k, v in html.items()],
                                  "page_id long, url string, html string")
    folder = scratch_path(spark, "test-archives")
    assert warc.write_archives(pages, folder) == 5
    rows = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        3: ("revisit", 7), 5: ("revisit", 6), 6: ("response", None), 7: ("response", None), 9: ("response", None)}
    for k, text in html.items():
        payload = (text or "").encode()
        assert (rows[k].payload_bytes, rows[k].payload_digest) == (len(payload), warc.payload_digest(payload))
        assert rows[k].error is None and (rows[k].record_type == "revisit" or bytes(rows[k].payload) == payload)


def test_damaged_records_are_told():
    record = warc.record_bytes(1, "http://a.example", b"body", None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(record)["payload"] == b"body"
    for damaged in (record[5:], record[:-5] + b"\r\n\r\n", record.replace(b"body", b"bodi"),
                    record.replace(b"WARC-Date", b"X-Date")):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)


def test_surrogates(spark):
    mail, card = "anna.w7@mail.example.com", "4111 1111 1111 1111"
    texts = [None, "", "plain text", f"Write to {mail} or +1 (212) 555-0100.", f"{mail}, {card}, 10.1.2.3",
             "Anna Weber met Mr Weber and Peter Weber.", "password=ab12cd34"]
    rows = {r.doc_id: r for r in pii.with_surrogates(documents(spark, texts), "secret").collect()}
    assert [rows[k].text for k in range(3)] == texts[:3] and len(rows) == len(texts) and rows[3].n_shingles == -1
    new = [(kind, value) for k in range(3, 7) for _, _, kind, value in pii.entities(rows[k].text)]
    old = [(kind, value) for k in range(3, 7) for _, _, kind, value in pii.entities(texts[k])]
    assert len(new) >= 8 and not set(new) & {x for x in old if not x[0].startswith("given")}
    assert rows[3].text.split()[2] == rows[4].text.split(",")[0]
    surname = rows[5].text.split()[1]
    assert rows[5].text.count(surname) == 3 and rows[5].text.split()[0] in pii.GIVEN["female latin"]
    made = [int(c) for c in rows[4].text.split(", ")[1] if c.isdigit()]
    assert len(made) == 16 and pii._luhn(made) == 0


@pytest.mark.parametrize("text, found", [  # all persons and numbers are made up
    ("Michael Smith left. Smith and Michael's dog stayed.", ["Michael", "Smith", "Smith", "Michael"]),
    ("Ask Mr John Smith or Dr. Satoshi Tanaka.", ["John", "Smith", "Satoshi", "Tanaka"]),
    ("Schmidt kam. Anna Schmidt und Schmidts Hund; Frau Weber Montag.", ["Schmidt", "Anna", "Schmidt", "Schmidt", "Weber"]),
    ("John F. O'Brien, Ursula von der Linden, Jean-Pierre Roux", ["John", "O'Brien", "Ursula", "Linden", "Jean", "Pierre", "Roux"]),
    ("(212) 555-0100, 212-555-0100, 030 1234567, 06 12 34 56 78", ["(212) 555-0100", "212-555-0100", "030 1234567", "06 12 34 56 78"]),
    ("+491701234567 or +49 30 1234567", ["+491701234567", "+49 30 1234567"]),
    ("+1 (212) 555-0100 10.1.2.3 06.12.34.56.78", ["+1 (212) 555-0100", "10.1.2.3", "06.12.34.56.78"]),
    ("On 01.02.2024 10:30 or 2024-01-15 we sold 1 000 000 of 12345. The End", []),
])
def test_names_and_numbers_are_found(text, found):
    entities = list(pii.entities(text))
    assert [x[3] for x in entities] == found
    assert all(text[a:b] == value != pii.surrogate("secret", kind, value) for a, b, kind, value in entities)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_pieces_round_trip_and_best_score(spark):
    texts = [None, "", " ", "a  b ", "▁x", "tab\tand\nline", "ñ é 😀", "the quick brown fox", "x" * 3000]
    rows = pieces.encode(documents(spark, texts)).collect()
    assert all(r.restored for r in rows) and len(rows) == len(texts)
    known = pieces.Pieces.load()
    names = {bytes(known.data[a : a + n]).decode("utf-8", "ignore"): s for a, n, s in zip(
        known.starts[known.ids], known.lengths[known.ids], known.scores)}
    score_of = dict(zip(known.ids.tolist(), known.scores.tolist()))
    for word in (" quick", " tokenization", " ab"):
        best = [0.0] + [-math.inf] * len(word)
        for end in range(1, len(word) + 1):
            best[end] = max(best[start] + names.get(word[start:end], -math.inf) for start in range(end))
        ids, _ = pieces.split_words([word], known)
        assert sum(score_of[k] for k in ids.tolist()) == pytest.approx(best[-1])
    assert pieces.encode_texts(pa.array([None, "a"]), pieces.SplitWords(known)).null_count == 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_long_words_are_cut_without_changing_their_pieces():
    rng, known = random.Random(5), pieces.Pieces.load()
    letters = ["的一是不了人我在有他这", "ABCdefgh0123+/", "=", "▁x", "é😀a", "tionthes"]
    words = ["".join(rng.choice(kind) for _ in range(n)) for kind in letters for n in (pieces.LONG, 90, 400)]
    cut = pieces.SplitWords(known)
    cut.look_up(words)
    ids, counts = pieces.split_words([f" {word}" for word in words], known)
    assert cut.ids.tolist() == ids.tolist() and cut.counts.tolist() == counts.tolist()
    assert all("".join(pieces.cut_word(word, known)) == word for word in words)
    assert len(pieces.cut_word(words[2], known)) > 100


def test_benchmark_items_inside_documents(spark):
    rng = random.Random(8)
    items = [sentence(rng, n) for n in (15, 30, 55)] + ["two words", None, ""]
    most = " ".join(items[2].split()[:48])
    texts = [None, "", f"{sentence(rng, 3000)} {items[0].upper()} {sentence(rng, 3000)}", f"{sentence(rng, 9)} {most}",
             " ".join(items[1].split()[:15]), "two words", sentence(rng, 50)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contained_items(documents(spark, texts), benchmark).collect()}
    exact = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
             if shingles(item) and 100 * len(shingles(text) & shingles(item)) >= 75 * len(shingles(item))}
    assert found == exact and {(2, 0), (3, 2), (5, 3)} <= found
