"""Jobs of several steps write what these share once."""

import os
from collections import Counter
from decimal import Decimal

import pytest
from support import data_root

from procura.operators import contracts as C
from procura.operators import matching as M
from procura.plans import contract_jobs, ledger_jobs, product_jobs, report_jobs, stored_jobs
from procura.session import checkpoint_root
from procura.sources.schemas import CONTRACT_LOTS


def written(spark, name):
    root = checkpoint_root(spark).removeprefix("file:")
    return {d for d in (os.listdir(root) if os.path.exists(root) else []) if d.startswith(f"{name}-")}


@pytest.mark.parametrize(
    "job",
    [
        product_jobs.build_product_store,
        stored_jobs.build_search_index,
        report_jobs.inflow_history_forecast,
        report_jobs.forecast_text_lines,
        report_jobs.export_search_documents,
        report_jobs.purchase_forecast_summary,
    ],
)
def test_repeated_lots_are_dropped_and_names_matched_once(spark, monkeypatch, job):
    dropped, drop = [], C.distinct_contract_rows
    monkeypatch.setattr(C, "distinct_contract_rows", lambda lots: dropped.append(1) or drop(lots))
    before = written(spark, "matched-ledger")
    assert job(spark, os.path.join(data_root(), "sf0.001")).count() > 0
    assert len(dropped) == 1
    assert len(written(spark, "matched-ledger") - before) == 1


@pytest.mark.parametrize("job", [ledger_jobs.match_report, ledger_jobs.unmatched_lines, ledger_jobs.contract_lot_holdings, stored_jobs.rebuild_tables])
def test_names_of_ledger_and_register_are_searched_together(spark, job):
    before = written(spark, "item-name-matches")
    assert job(spark, os.path.join(data_root(), "sf0.001")).count() > 0
    assert len(written(spark, "item-name-matches") - before) == 1


@pytest.mark.parametrize("other", [[(1, "стол"), (1, "Стол"), (2, None), (None, "бумага, стол")], []])
def test_names_searched_together_match_as_on_their_own(spark, other):
    # Made-up lots and lines with null, blank and repeated names and ids, and names without a contract.
    lots = [("1", 1, "a", "бумага офисная"), ("2", None, None, "бумага"), ("2", None, None, "бумага"), ("3", 1, "b", "стол"), ("4", 1, "b", None), ("5", 1, "b", "")]
    contracts = spark.createDataFrame(lots, "contract_id string, lot_number int, spgz_name string, contract_subject string")
    lines = [(1, "бумага"), (2, "бумага"), (2, "бумага"), (3, None), (4, ""), (5, "--"), (6, "кабель"), (None, "офисная")]
    ledger, register = (spark.createDataFrame(rows, "id long, item_name string") for rows in (lines, other))
    matches = M.written_matches(contracts, ledger, register)
    for match, table in ((M.match_ledger_to_contracts, ledger), (M.match_assets_to_contracts, register)):
        together = match(table, contracts, matches).collect()
        assert Counter(together) == Counter(match(table, contracts).collect())
        assert len(together) == table.count()


def test_columns_that_a_job_does_not_read_are_not_shuffled(spark):
    lots = contract_jobs.contracts_table(spark, os.path.join(data_root(), "sf0.001"), "spgz_name", "contract_date")
    keys = [line for line in lots._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert keys and all("spgz_name" in k and "customer" not in k for k in keys)


def test_rows_that_differ_in_unread_columns_stay_apart(spark):
    # Made-up lots: one repeated row, and others that differ from it in a single column.
    first = {f.name: None for f in CONTRACT_LOTS.fields} | {"reg_num": 1, "spgz_name": "a", "ikz": "1", "customer": "2"}
    changes = [{}, {}, {"ikz": "12", "customer": ""}, {"ikz": "", "customer": "12"}, {"customer": None}, {"paid_percentage": Decimal(0)}]
    changes += [{"fulfilled_by_supplier": v} for v in ("", "0", "-0.0", "1", "1.0")]
    lots = spark.createDataFrame([tuple((first | c).values()) for c in changes], CONTRACT_LOTS)
    narrow = C.build_contracts(C.lot_columns(lots, ["spgz_name"]))
    assert narrow.columns == ["spgz_name"]
    assert narrow.count() == C.build_contracts(lots).count() == 7
