"""Ranked search against scores of every document, computed term by term."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from starload.llm import lexical_search


def terms(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs: list[tuple], queries: dict, wanted: int) -> set[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    for query, text in queries.items():
        scored = []
        for i, c in counts:
            m = 100 - 90 + 90 * c.total() * n // max(total, 1)
            score = sum(floor(1000 * log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score > 0 and i is not None:
                scored.append((-score, i))
        out |= {(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:wanted], 1)}
    return out


@pytest.fixture(scope="module")
def made() -> list[tuple]:
    """Documents of invented words, some very frequent, with many equal texts."""
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(900)]
    texts += [texts[3]] * 40 + [None, "", " .,;", "É é W1 w1-W1"]
    return list(enumerate(texts))


def test_ranks_equal_scores_of_all_documents(spark, made, monkeypatch):
    monkeypatch.setattr(lexical_search, "FIRST_READ", 2)
    queries = {q: made[q * 7][1] for q in range(40)} | {50: None, 51: "nowhere", 52: "w1", 53: "é É w1", None: "w2 w3"}
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in made], "doc_id long, text string, score double").repartition(3)
    items = spark.createDataFrame([(q, t, 0) for q, t in queries.items()], "query long, text string, rank int")
    assert {tuple(r) for r in lexical_search.search(docs, items).collect()} == ranked(made, queries, 10)
    monkeypatch.setattr(lexical_search, "QUERY_TERMS_AT_ONCE", 100)
    assert {tuple(r) for r in lexical_search.search(docs, items, 3).collect()} == ranked(made, queries, 3)


def test_empty_tables_and_rows_without_an_id(spark):
    rows = [(None, "a b"), (2, "a c"), (2, "a c"), (1, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("x", "a"), ("x", "c")], "query string, text string")
    assert {tuple(r)[:3] for r in lexical_search.search(docs, items).collect()} == {("x", 1, 2), ("x", 2, 2)}
    assert lexical_search.search(docs.limit(0), items).collect() == []
    assert lexical_search.search(docs, items.limit(0)).collect() == []


def test_search_stops_before_the_end_of_long_lists():
    """Two lists in the same order: the first reads settle the ranking."""
    docs, size = 20_000, 20_000
    impact = np.arange(size, 0, -1) ** 2
    lists = lexical_search.ImpactLists(np.tile(np.arange(docs), 2), np.repeat([0, 1], size), np.tile(impact, 2), docs, 2)
    found, scores = lists.best(np.array([0, 1]), 10, 0)
    assert set(range(10)) <= set(found.tolist()) and len(found) < 200 and scores.max() == 2 * size**2
