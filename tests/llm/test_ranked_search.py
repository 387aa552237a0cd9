"""The dual-tree search against scoring every small invented document for every query."""

import gc
import math
import random
import re
import weakref

import numpy as np
import pytest

from aerocast.llm import ranked_search

LOREM = "amber birch cedar delta ember fjord grove heron inlet jetty knoll larch marsh north ocean pines quartz river".split()


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items, k):
    own = [(i, words(t)) for i, t in docs]
    n_docs, n_words = sum(bool(w) for _, w in own), sum(len(w) for _, w in own)
    out = []
    for item, text in items:
        found = []
        for i, w in own:
            m = 10 + 90 * len(w) * n_docs // n_words
            score = 0
            for t in set(words(text)) & set(w):
                df = sum(t in x for _, x in own)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10 ** 9 * w.count(t) // (1000 * w.count(t) + 8 * m))
            if score > 0:
                found.append((-score, i is None, i or 0))
        out += [(item, rank, None if no_id else i, -s) for rank, (s, no_id, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("leaf", [1, 16])
def test_search_matches_brute_force(spark, monkeypatch, leaf):
    monkeypatch.setattr(ranked_search, "LEAF", leaf)
    monkeypatch.setattr(ranked_search, "QUERIES", 7)
    monkeypatch.setattr(ranked_search, "FIRST", 40)
    rng = random.Random(leaf)
    text = lambda n: " ".join(rng.choice(LOREM) + rng.choice(["", "", "s", "2", "é"]) for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 40]))) for i in range(250)]
    docs += [(300, None), (301, ""), (302, "- , !"), (303, "É É-é"), (None, docs[4][1]), (305, "amber " * 3000), (4, docs[5][1])]
    docs += [(i, docs[7][1]) for i in range(400, 430)]
    items = [(i, text(rng.choice([1, 3, 12]))) for i in range(20)] + [(20, None), (21, "?"), (22, "unheard"), (3, "AMBER amber"), (None, "É"), (24, docs[7][1])]
    got = ranked_search.best_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
        spark.createDataFrame(items, "item_id long, text string")).select("item_id", "rank", "doc_id", "score").collect()
    assert sorted((tuple(r) for r in got), key=str) == brute_force(docs, items, 10)


def test_distant_documents_are_left_out():
    """Ten groups of documents, each with its own terms: a query's search stays within its group."""
    values = np.kron(np.eye(10, dtype=np.int32), np.random.default_rng(1).integers(50, 90, (100, 5), dtype=np.int32))
    queries = ranked_search.Queries(0, np.arange(50), np.kron(np.eye(10, dtype=np.int64), np.ones((1, 5), np.int64)))
    empty = np.zeros(0, np.int64)
    best = ranked_search.Best(3, np.ones(10, np.int64), [(empty, empty)] * 10)
    assert ranked_search.search(queries, values, np.arange(1000), best) < 10 * 1000 / 3
    scores = values @ queries.weights.T
    for number, column in zip(queries.numbers, scores.T):
        assert best.found[number][0].tolist() == sorted(column, reverse=True)[:3]


def test_a_searched_batch_is_freed_at_once():
    """A task goes through many batches: none may wait for a garbage collection."""
    values = np.eye(100, dtype=np.int32)
    held = weakref.ref(values)
    gc.disable()
    try:
        ranked_search.hierarchy(values, 4)
        del values
        assert held() is None
    finally:
        gc.enable()


def test_long_texts_are_read_whole():
    text = b"one Two " * 300_000 + b"x" * (1 << 21) + b" three"
    assert ranked_search.terms(text) == {b"one": 300_000, b"two": 300_000, b"x" * (1 << 21): 1, b"three": 1}


def test_nothing_to_search(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0
    assert ranked_search.best_documents(docs, items).count() == 1
