"""Stock jobs: matching against an exhaustive scorer, then the quarter grid and series against SQL over the matched lines."""

import os

import duckdb
from bm25_brute import top_k as brute_top_k
from pyspark.sql import functions as F
from support import assert_same_rows, data_root, spark_rows

from procura.operators import financial as FIN
from procura.operators import matching as M
from procura.plans import contract_jobs, table_jobs

QUARTERS_SQL = """
WITH lines AS (
  SELECT c.spgz_name, e.report_date, e.turnovers_debit_quantity AS tdq, e.turnovers_debit_price AS tdp,
    e.turnovers_credit_quantity AS tcq, e.turnovers_credit_price AS tcp,
    e.saldo_end_debit_quantity AS sdq, e.saldo_end_debit_price AS sdp
  FROM enriched e JOIN contracts c
    ON c.contract_id = e.contract_id_match_1 AND CAST(c.lot_number AS VARCHAR) = e.lot_number_match_1
  WHERE e.report_date IS NOT NULL AND c.spgz_name IS NOT NULL
),
products AS (SELECT DISTINCT spgz_name FROM contracts),
dates AS (SELECT DISTINCT report_date FROM enriched WHERE report_date IS NOT NULL),
cells AS (
  SELECT p.spgz_name, d.report_date,
    COALESCE(sum(l.tdq), 0) AS tdq, COALESCE(sum(l.tdp), 0) AS tdp, COALESCE(sum(l.tcq), 0) AS tcq,
    COALESCE(sum(l.tcp), 0) AS tcp, COALESCE(sum(l.sdq), 0) AS sdq, COALESCE(sum(l.sdp), 0) AS sdp
  FROM products p CROSS JOIN dates d
  LEFT JOIN lines l ON l.spgz_name = p.spgz_name AND l.report_date = d.report_date
  GROUP BY p.spgz_name, d.report_date
)
SELECT spgz_name, report_date, CAST(date_trunc('quarter', report_date) AS DATE) AS start_report_date_quarter,
  tdq, tdp, tcq, tcp, sdq, sdp,
  arg_max(sdq, report_date) OVER (PARTITION BY spgz_name) AS last_q,
  arg_max(sdp, report_date) OVER (PARTITION BY spgz_name) AS last_p,
  sum(CASE WHEN tdq > 0 OR tdp > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY spgz_name) >= 2 AS is_regular
FROM cells"""

SERIES_YEAR_SQL = """
SELECT spgz_name, CAST(date_trunc('year', start_report_date_quarter) + INTERVAL 3 MONTH AS DATE) AS report_date,
  max(CAST(is_regular AS INTEGER)) AS is_regular, sum(tdq), sum(tdp), sum(tcq), sum(tcp), sum(sdq), sum(sdp),
  max(last_q), max(last_p)
FROM quarters GROUP BY spgz_name, date_trunc('year', start_report_date_quarter)"""


def _inputs(spark, folder):
    base = os.path.join(data_root(), folder)
    contracts = contract_jobs.contracts_table(spark, base)
    ledger = table_jobs.build_financial_ledger(spark, base)
    match = M.match_ledger_to_contracts(ledger, contracts)
    return contracts, ledger, match


def test_matches_are_the_exhaustive_top_two(spark):
    contracts, ledger, match = _inputs(spark, "sf0.01")
    order = ["contract_id", "lot_number", "spgz_name", "contract_subject"]
    docs = [r.asDict() for r in contracts.select(*order).collect()]
    items = [r.item_name for r in ledger.select("item_name").distinct().collect()]
    want = brute_top_k(items, docs, "contract_subject", 2, order, True)
    rows = match.collect()
    assert len(rows) == ledger.count()
    for r in rows:
        hits = want.get(r.financial_item_name, [])
        assert r.matched == bool(hits)
        if hits:
            first = hits[0][0]
            assert (r.contracts_contract_id, r.contract_lot_number) == (first["contract_id"], str(first["lot_number"]))
            second = hits[1][0] if len(hits) > 1 else None
            assert r.contracts_contract_id_2_match == (second["contract_id"] if second else "")
        else:
            assert r.contracts_contract_id is None


def test_quarter_grid_and_year_series_match_sql(spark):
    contracts, ledger, match = _inputs(spark, "odd")
    enriched = M.enrich_ledger_with_matches(ledger, match)
    quarters = FIN.financial_quarters(enriched, contracts)
    con = duckdb.connect()
    con.register("enriched", enriched.toArrow())
    con.register("contracts", contracts.select("contract_id", "lot_number", "spgz_name").toArrow())
    expected = con.sql(QUARTERS_SQL).fetchall()
    assert_same_rows(spark_rows(quarters), expected)
    quarter_table = con.sql(QUARTERS_SQL).to_arrow_table()
    con.register("quarters", quarter_table)
    series = FIN.financial_series(quarters, "year")
    assert_same_rows(spark_rows(series), con.sql(SERIES_YEAR_SQL).fetchall())


def test_enrichment_keeps_every_line(spark):
    contracts, ledger, match = _inputs(spark, "odd")
    enriched = M.enrich_ledger_with_matches(ledger, match)
    assert enriched.count() == ledger.count()
    assert enriched.select("id").distinct().count() == ledger.count()


def test_dates_without_lines_are_not_shuffled(spark, capsys):
    measures = ", ".join(f"1.0BD AS {m}" for m in FIN.FLOW_MEASURES)
    ledger = spark.sql(f"SELECT DATE'2022-03-31' AS report_date, 'c' AS contract_id_match_1, '1' AS lot_number_match_1, {measures}")
    ledger = ledger.unionByName(ledger.withColumns({"report_date": F.lit("2022-06-30").cast("date"), "contract_id_match_1": F.lit("other")}))
    contracts = spark.createDataFrame([("c", 1, "a"), ("d", 1, "b"), ("d", 2, None)], "contract_id string, lot_number int, spgz_name string")
    quarters = FIN.financial_quarters(ledger, contracts)
    got = {(r.spgz_name, r.report_date.month): float(r.turnovers_debit_price) for r in quarters.collect()}
    assert got == {("a", 3): 1, ("a", 6): 0, ("b", 3): 0, ("b", 6): 0, (None, 3): 0, (None, 6): 0}
    FIN.financial_quarters(ledger, contracts).explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate explode") < plan.index("Exchange")
