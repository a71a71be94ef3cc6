"""Written tables, the stored search index and lot holdings."""

import os
from collections import Counter

import pytest

from procura.operators.holdings import contract_lot_holdings
from procura.operators.search_index import all_postings, index_statistics


def test_index_statistics_count_every_document(spark):
    # Made-up names with a repeated row, a null, an empty text and one without words.
    names = ["Бумага А4", "Бумага А4", "бумага, бумага", None, "", "--"]
    docs = spark.createDataFrame([(n,) for n in names], "name string")
    rows = index_statistics(all_postings([("names", "name", docs, False)])).collect()
    assert {(r.term, r.doc_freq, r.occurrences) for r in rows} == {("бумага", 3, 4), ("а4", 2, 2)}
    assert {(r.index_name, r.field, r.n_docs, r.total_terms) for r in rows} == {("names", "name", 5, 6)}


@pytest.mark.parametrize("lot", [1, None])
def test_holdings_count_a_lot_price_once(spark, lot):
    text = None if lot is None else str(lot)
    match = "contract_id_match_1 string, lot_number_match_1 string, report_date string"
    ledger = spark.createDataFrame(
        [("c", text, "2022-03-31", 2.0, 5.0), ("c", text, "2022-03-31", None, 1.0), (None, None, "2022-03-31", 9.0, 9.0)],
        match + ", turnovers_debit_price double, saldo_end_debit_price double",
    )
    register = spark.createDataFrame([("c", text, "2022-03-31", 7.0), ("c", text, None, None)], match + ", total_price double")
    contracts = spark.createDataFrame([("c", lot, 10.0), ("c", lot, 20.0), ("c", 2, 99.0)], "contract_id string, lot_number int, contract_price double")
    got = Counter(tuple(float(v) if i > 2 else v for i, v in enumerate(r)) for r in contract_lot_holdings(ledger, register, contracts).collect())
    assert got == Counter([("c", text, "2022-03-31", 30.0, 2.0, 2.0, 6.0, 1.0, 7.0), ("c", text, None, 30.0, 0.0, 0.0, 0.0, 1.0, 0.0)])
