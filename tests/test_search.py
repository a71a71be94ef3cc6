"""Batch BM25 search against an exhaustive Python scorer, on made-up rows and on the sample tables."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from bm25_brute import terms
from bm25_brute import top_k as brute_top_k
from pyspark.sql import Observation
from pyspark.sql import functions as F
from support import data_root

from procura.functions.text import stem_russian, word_tokens
from procura.operators import search as S
from procura.plans import contract_jobs, search_jobs

# Made-up product texts (not real contracts): repeats, case and spacing variants,
# a null text, and words that stem alike.
DOCS = [
    ("1", 1, "Поставка бумаги офисной А4 для нужд учреждения"),
    ("1", 2, "поставка  бумага офисная а4 для нужд учреждения"),
    ("2", 1, "Поставка бумага офисная А4 для нужд учреждения"),
    ("3", 1, "Поставка ручек шариковых синих"),
    ("4", 1, None),
    ("5", 1, "Поставка ручка шариковая, 0,5 мм"),
    ("6", 1, "Поставка ручка шариковая, 0,5 мм"),
    ("7", 1, "Бумага"),
]
QUERIES = ["Бумага офисная", "ручка шариковая 0,5", "нужд", "ничего общего", None, "Бумага офисная"]


def _rows(result):
    return sorted((r.query, r.rank, r.contract_id, r.lot_number, round(r.score, 6)) for r in result.collect())


@pytest.mark.parametrize("stem", [False, True])
@pytest.mark.parametrize("k", [1, 2, 5])
def test_top_k_matches_exhaustive_scoring(spark, stem, k):
    docs = spark.createDataFrame(DOCS, "contract_id string, lot_number int, subject string")
    queries = spark.createDataFrame([(q,) for q in QUERIES], "query string")
    got = _rows(S.top_k(queries, docs, "subject", k, ["contract_id", "lot_number"], stem))
    rows = [dict(contract_id=c, lot_number=lot, subject=s) for c, lot, s in DOCS]
    want = brute_top_k(QUERIES, rows, "subject", k, ["contract_id", "lot_number"], stem)
    expected = sorted(
        (q, i + 1, d["contract_id"], d["lot_number"], round(s, 6)) for q, hits in want.items() for i, (d, s) in enumerate(hits)
    )
    assert got == expected


def test_common_words_make_no_rows_for_each_pair(spark):
    # Made-up names: all 400 queries and 3000 texts share one word, and few share another.
    docs = spark.range(3000).select(F.concat(F.lit("товар w"), F.col("id") % 700, F.lit(" n"), "id").alias("name"))
    queries = spark.range(400).select(F.concat(F.lit("товар w"), "id").alias("query"))
    seen = Observation("hits")
    asked, terms = S.query_index(queries, False)
    texts, weights = S.text_index(docs, "name", False)
    places = texts.select("_text", F.col("_text").alias("_place"))
    hits = S.best_documents(terms, weights, places, 2).observe(seen, F.count("*").alias("rows"))
    assert hits.select("_query").distinct().count() == 400
    assert seen.get["rows"] <= 400 * 2 * S.LEAST_BLOCKS
    got = S.top_k(queries, docs, "name", 2, ["name"], False)
    want = S.top_k(queries, docs, "name", 2, ["name"], False, exhaustive=True)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_ties_take_no_memory_for_each_pair():
    # Made-up block: every query ties with every document.
    queries = pa.table({"_query": np.arange(2048), "terms": [[1]] * 2048, "times": [[1]] * 2048})
    docs = pa.table({"_place": np.arange(4096), "terms": [[1]] * 4096, "weights": [[0.5]] * 4096})
    tracemalloc.start()
    found = S.block_scorer(2)(queries, docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(zip(found["_query"].to_pylist(), found["_place"].to_pylist(), strict=True)) == [(q, d) for q in range(2048) for d in (0, 1)]
    assert peak < 150e6


def test_texts_count_their_words_without_a_shuffle(spark, capsys):
    texts = spark.createDataFrame([(1, 2, ["a", "a", "b"]), (2, 1, []), (3, 1, ["b"])], "_text long, copies long, terms array<string>")
    got = S.postings(texts)
    assert sorted(map(tuple, got.collect())) == [(1, "a", 2, 3, 2), (1, "b", 1, 3, 2), (3, "b", 1, 1, 1)]
    got.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_tokens_and_stems(spark):
    text = "Бумага офисная А4, 80 г/м2, 0,5 мм; don't a.b №203 __"
    got = spark.createDataFrame([(text,)], "t string").select(word_tokens(F.col("t"))).first()[0]
    assert got == ["бумага", "офисная", "а4", "80", "г", "м2", "0,5", "мм", "don't", "a.b", "203"]
    assert terms(text, False) == got
    assert [stem_russian(w) for w in ["учреждения", "офисная", "листов", "валялась"]] == ["учрежден", "офисн", "лист", "валя"]


@pytest.mark.parametrize("k", [1, 5])
def test_contract_search_matches_exhaustive_scoring(spark, k):
    base = os.path.join(data_root(), "sf0.01")
    docs = contract_jobs.product_contract_stats(spark, base).select("spgz_name")
    queries = search_jobs.ledger_item_queries(spark, base)
    got = sorted((r.query, r.rank, r.spgz_name, round(r.score, 6)) for r in S.top_k(queries, docs, "spgz_name", k, ["spgz_name"], True).collect())
    qs = [r.query for r in queries.collect()]
    want = brute_top_k(qs, [r.asDict() for r in docs.collect()], "spgz_name", k, ["spgz_name"], True)
    expected = sorted((q, i + 1, d["spgz_name"], round(s, 6)) for q, hits in want.items() for i, (d, s) in enumerate(hits))
    assert got == expected


@pytest.mark.parametrize("k", [2, 100])
def test_pruned_top_k_equals_exhaustive(spark, k):
    base = os.path.join(data_root(), "sf0.01")
    order = ["contract_id", "lot_number", "spgz_name", "contract_subject"]
    docs = contract_jobs.contracts_table(spark, base).select(*order)
    queries = search_jobs.ledger_item_queries(spark, base)
    pruned = S.top_k(queries, docs, "contract_subject", k, order, True)
    full = S.top_k(queries, docs, "contract_subject", k, order, True, exhaustive=True)
    assert sorted(map(tuple, pruned.collect())) == sorted(map(tuple, full.collect()))


def test_pruned_two_field_search_equals_exhaustive(spark):
    base = os.path.join(data_root(), "odd")
    docs = search_jobs.table_jobs.build_classifier(spark, base).select("kpgz_code", "kpgz_name", "spgz_code", "spgz_name")
    queries = search_jobs.ledger_item_queries(spark, base)
    args = (queries, docs, {"kpgz_name": 1.0, "spgz_name": 2.0}, 5, ["spgz_code", "kpgz_code"], False)
    pruned = S.top_k_fields(*args)
    full = S.top_k_fields(*args, exhaustive=True)
    assert sorted(map(tuple, pruned.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)


def test_restriction_search_matches_exhaustive_scoring(spark):
    base = os.path.join(data_root(), "odd")
    got = sorted(
        (r.query, r.entity_id, r.okpd2_code, r.restrictions, round(r.score, 6))
        for r in search_jobs.search_restrictions(spark, base).collect()
    )
    docs = [r.asDict() for r in search_jobs.read_table(spark, base, "restrictions").collect()]
    queries = [r.spgz_name for r in contract_jobs.contracts_table(spark, base).select("spgz_name").distinct().collect()]
    want = brute_top_k(queries, docs, "name", 1, ["entity_id", "okpd2_code", "restrictions"], True)
    expected = sorted(
        (q, d["entity_id"], d["okpd2_code"], d["restrictions"], round(s, 6)) for q, hits in want.items() for d, s in hits
    )
    assert got == expected


def test_storage_cost_search_matches_exhaustive_scoring(spark):
    base = os.path.join(data_root(), "sf0.01")
    docs = search_jobs.ledger_jobs.storage_cost_stats(spark, base)
    queries = search_jobs.ledger_item_queries(spark, base)
    got = sorted((r.query, r.rank, r.category, round(r.score, 6)) for r in S.top_k(queries, docs, "category", 5, ["category"], False).collect())
    want = brute_top_k([r.query for r in queries.collect()], [r.asDict() for r in docs.collect()], "category", 5, ["category"], False)
    expected = sorted((q, i + 1, d["category"], round(s, 6)) for q, hits in want.items() for i, (d, s) in enumerate(hits))
    assert got == expected
