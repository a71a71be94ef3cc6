"""Ranked search against scoring every pair of item and document, on rows made up here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from procura.llm import ranked_search
from procura.llm.ranked_search import mask_groups, search_documents

SCHEMA = "doc_id long, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    split = [(i, Counter(words(t))) for i, t in docs if words(t)]
    n_docs, total = len(split), sum(sum(c.values()) for _, c in split)
    df = Counter(t for _, c in split for t in c)
    found = set()
    for item, text in items:
        scored = []
        for doc_id, terms in split:
            m = 100 - 25 + 25 * sum(terms.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 12 * m)) for t in words(text))
            if score > 0:
                scored.append((-score, doc_id))
        found |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)}
    return found


@pytest.mark.parametrize("most", [50_000, 60])
def test_equals_scoring_every_pair(spark, monkeypatch, most):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(90)] + ["Größe", "THE", "the", "it's"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(longest):
        return " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, longest)))

    docs = [(i, text(80)) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, " .,"), (2003, "w1 " * 30_000)]
    items = [(i, text(90)) for i in range(12)] + [(50, docs[7][1]), (51, None), (52, "unknown words"), (53, "w1")]
    monkeypatch.setattr(ranked_search, "CELLS", 4_000)
    monkeypatch.setattr(ranked_search.query_blocks, "__defaults__", (most,))
    found = search_documents(spark.createDataFrame(docs, SCHEMA).selectExpr("*", "1 AS item", "2 AS score").repartition(5), spark.createDataFrame(items, "item_id long, text string"), 20)
    assert {tuple(r) for r in found.collect()} == brute_force(docs, items, 20)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b")], SCHEMA)
    items = spark.createDataFrame([(None, "a")], "item_id long, text string")
    more = docs.union(spark.createDataFrame([(9, "c"), (10, "d")], SCHEMA))
    assert [r["doc_id"] for r in search_documents(more, items).orderBy("rank").collect()] == [2, 2, None]
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_masks_of_more_than_64_terms():
    rng = np.random.default_rng(1)
    held = rng.random((150, 40)) < 0.5
    held = held[:, rng.integers(0, 40, 300)]
    first, group = mask_groups(held)
    assert (held[:, first][:, group] == held).all() and len(first) == len({c.tobytes() for c in held.T})
