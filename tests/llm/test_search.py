"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roadwatch.llm import search


def direct(docs, queries, top):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    texts = [(d, Counter(words(t))) for d, t in docs]
    n_docs, n_words = sum(bool(c) for _, c in texts), sum(c.total() for _, c in texts)
    holding = Counter(w for _, c in texts for w in c)
    found = set()
    for item, text in queries:
        scores = []
        for doc, counts in texts:
            score = 0
            for w in words(text):
                if counts[w]:
                    m = 75 + 25 * counts.total() * n_docs // n_words
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                    score += weight * (1000000000 * counts[w] // (1000 * counts[w] + 12 * m))
            if score:
                scores.append((-score, doc))
        found |= {(item, i, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return found


def made_up(seed, n):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["Élan", "élan", "x-ray", "W1", "naïve"]
    text = lambda size: " ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=size))
    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(n)]
    docs += [(n + 1, None), (n + 2, ""), (n + 3, " .,\n"), (n + 4, docs[0][1]), (n + 5, docs[1][1]), (n + 6, "w1 " * 5000)]
    queries = [(f"q{i}", text(rng.choice([1, 3, 10, 60]))) for i in range(25)] + [("none", "zzz"), ("null", None), ("", "w0 w0 W0")]
    rng.shuffle(docs)
    return docs, queries


@pytest.mark.parametrize("seed,block_chars", [(1, 4_000_000), (2, 900)])
def test_ranks_equal_scoring_every_document(spark, seed, block_chars):
    docs, queries = made_up(seed, 400)
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    items = spark.createDataFrame(queries, "item_id string, text string")
    got = {tuple(r) for r in search.search(df, items, 7, block_chars).collect()}
    assert got == direct(docs, queries, 7)


@pytest.mark.parametrize("block", [4, 32, 1024])
def test_segment_skips_no_good_document(monkeypatch, block):
    """One segment in blocks of several sizes, against the sum of all lists."""
    monkeypatch.setattr(search, "BLOCK", block)
    rng = np.random.default_rng(block)
    found = [np.unique(rng.zipf(1.3, 20) % 60, return_counts=True) for _ in range(500)]
    lists = search.segment(rng.permutation(500).tolist(), [20] * 500, found)
    here = search.Segment(lists, np.arange(60, 0, -1) * 10, 500, 10_000)
    dense = np.zeros((60, 500), np.int64)
    for i, term in enumerate(here.terms):
        part = slice(*here.starts[i:i + 2])
        dense[term, here.places[part]] = here.values[part]
    for _ in range(50):
        query = list(Counter(rng.integers(0, 60, 12).tolist()).items())
        totals = sum(dense[t] * times for t, times in query)
        want = sorted((-s, i) for i, s in enumerate(totals.tolist()) if s)[:5]
        ids, scores = here.best(query, 5)
        assert list(zip((-scores).tolist(), ids.tolist())) == want


def test_small_segments_and_pieces_hold_everything(monkeypatch):
    monkeypatch.setattr(search, "SEGMENT", 700)
    monkeypatch.setattr(search, "PIECE", 50)
    docs, _ = made_up(4, 300)
    batch = pa.RecordBatch.from_pydict({"doc_id": [d for d, _ in docs], "text": [t for _, t in docs]})
    rows = [r for b in search.index_documents(iter([batch]), {b"w1": 0, b"w7": 1}) for r in b.to_pylist()]
    count = lambda word: sum((t or "").lower().split().count(word) for _, t in docs)
    assert sum(sum(r["counts"]) for r in rows) == count("w1") + count("w7")
    assert sum(r["n_docs"] for r in rows) == len(docs) - 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    queries = spark.createDataFrame([("q", "a"), ("q", None), ("q", "a")], "item_id string, text string")
    assert search.search(none, queries).collect() == []
    assert search.search(one, queries.limit(0)).collect() == []
    assert [r.doc_id for r in search.search(one, queries).collect()] == [1]
