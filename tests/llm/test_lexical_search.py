"""Ranked search against a brute-force version, over small made-up texts with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tallyframe.llm import lexical_search
from tallyframe.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def brute_force(documents: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    found = [(i, Counter(terms(t))) for i, t, *_ in documents if i is not None and terms(t)]
    total = sum(c.total() for _, c in found)
    holding = Counter(t for _, c in found for t in c)
    out = []
    for item_id, text, *_ in queries:
        scores = []
        for doc_id, counts in found:
            m = 25 + 75 * counts.total() * len(found) // total
            own = [(math.floor(1000 * math.log((2 * len(found) + 2) / (2 * holding[t] + 1))), counts[t]) for t in terms(text)]
            scores.append((-sum(w * (1_000_000_000 * n // (1000 * n + 8 * m)) for w, n in own), doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1) if score < 0]
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [3, 40, 4096])
def test_ranks_equal_brute_force(spark, monkeypatch, block):
    rng = random.Random(block)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(150)]
    weights = [1 / (i + 1) for i in range(150)]
    documents = [(i, rng.choice([" ", "\n", "-"]).join(rng.choices(words, weights, k=rng.randint(1, 80)))) for i in range(400)]
    documents += [(400, None), (401, ""), (402, "?! _"), (403, "w1 " * 20_000), (7, documents[7][1]), (None, "w3 w4")]
    documents += [(500 + i, "w5 w6 w140") for i in range(30)]
    queries = [(i, " ".join(rng.choices(words, weights, k=rng.randint(1, 25)))) for i in range(30)]
    queries += [(30, None), (31, "unheard of"), (32, "w140 w140 W5"), (None, "w9"), (3, queries[3][1])]
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 20)
    given = spark.createDataFrame([(*d, "x", 1) for d in documents], "doc_id long, text string, term string, rank int").repartition(3)
    asked = spark.createDataFrame([(*q, 5) for q in queries], "item_id int, text string, score int")
    result = best_documents(given, asked)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, result.collect()), key=str) == brute_force(documents, queries, 10)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(documents.limit(0), queries).count() == 0
    assert best_documents(documents, queries.limit(0)).count() == 0
