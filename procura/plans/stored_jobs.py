"""Jobs that write the prepared tables and the search index, and readers that start from them.

A table keeps its old version until the new one is complete. Without a folder
for the tables a run writes to a new one below the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from procura.operators import contracts as C
from procura.operators import financial as FIN
from procura.operators import matching as M
from procura.operators import quality as Q
from procura.operators.search_index import all_postings, index_statistics
from procura.plans import contract_jobs, ledger_jobs, table_jobs
from procura.session import new_folder
from procura.sources.sinks import append_missing, current_version_path, read_current, replace_table
from procura.sources.tables import read_table

# Prepared tables and the column whose sum is reported as their control total.
CONTROL_COLUMNS = {
    "build_contracts": "contract_price",
    "build_offers": "price",
    "build_classifier": None,
    "contract_date_facts": "contracts_price",
    "match_ledger_to_contracts": None,
    "match_assets_to_contracts": None,
    "enrich_ledger_with_matches": "saldo_end_debit_price",
    "enrich_assets_with_matches": "total_price",
    "financial_quarters": "turnovers_debit_price",
}


def rebuild_tables(spark: SparkSession, base_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Write every prepared table once, later ones from the written earlier ones; rows and control totals of each.

    Rows and totals are taken while a table is written.
    """
    folder = tables_dir or new_folder(spark, "prepared")
    report: list[tuple] = []

    def keep(name: str, rows: DataFrame) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(replace_table(rows, f"{folder}/{name}"))

    def store(name: str, rows: DataFrame) -> DataFrame:
        control, seen = CONTROL_COLUMNS[name], Observation(name)
        totals = [F.sum(control).cast("decimal(38,2)").alias("total")] if control else []
        observed = rows.observe(seen, F.count(F.lit(1)).alias("rows"), *totals)
        written = keep(name, observed)
        report.append((name, seen.get["rows"], seen.get.get("total")))
        return written

    contracts = store("build_contracts", contract_jobs.contracts_table(spark, base_dir))
    store("build_offers", table_jobs.build_offers(spark, base_dir))
    store("build_classifier", table_jobs.build_classifier(spark, base_dir))
    store("contract_date_facts", C.contract_date_facts(contracts))
    ledger = keep("build_financial_ledger", table_jobs.build_financial_ledger(spark, base_dir))
    register = keep("build_asset_register", table_jobs.build_asset_register(spark, base_dir))
    matches = M.written_matches(contracts, ledger, register)
    ledger_match = store("match_ledger_to_contracts", M.match_ledger_to_contracts(ledger, contracts, matches))
    enriched = store("enrich_ledger_with_matches", M.enrich_ledger_with_matches(ledger, ledger_match))
    register_match = store("match_assets_to_contracts", M.match_assets_to_contracts(register, contracts, matches))
    store("enrich_assets_with_matches", M.enrich_assets_with_matches(register, register_match))
    store("financial_quarters", FIN.financial_quarters(enriched, contracts))

    return spark.createDataFrame(report, "table_name string, rows long, control_total decimal(38,2)")


def load_classifier(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append the joined positions and categories to the classifier table; profile of the whole table.

    Rows that the table holds already are not added again.
    """
    rows = table_jobs.build_classifier(spark, base_dir)
    return Q.classifier_profile(append_missing(rows, table_dir or new_folder(spark, "classifier")))


def stored_stock_series(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    """Stock series from the written quarter table; a filter on the product reaches its scan."""
    return FIN.financial_series(read_current(spark, f"{tables_dir}/financial_quarters"), grain)


def stored_stock_forecast(spark: SparkSession, tables_dir: str, horizon: str) -> DataFrame:
    """Stock forecast from the written quarter table."""
    return FIN.forecast_financial(stored_stock_series(spark, tables_dir, "quarter"), horizon)


def build_search_index(spark: SparkSession, base_dir: str, index_dir: str | None = None, rebuild: bool = False) -> DataFrame:
    """Write the postings of all searchable texts, unless ``index_dir`` has them; statistics per term.

    ``rebuild`` replaces an existing index as a whole.
    """
    folder = index_dir or new_folder(spark, "search-index")
    if rebuild or current_version_path(spark, folder) is None:
        classifier = table_jobs.build_classifier(spark, base_dir)
        contracts = ledger_jobs.lots(spark, base_dir, *contract_jobs.FACT_COLUMNS)
        costs = FIN.storage_cost_stats(ledger_jobs.stock_quarters(spark, base_dir, contracts))
        fields = [
            ("kpgz", "kpgz_name", classifier, False),
            ("kpgz", "spgz_name", classifier, False),
            ("storage_costs", "category", costs, False),
            ("contracts", "spgz_name", C.product_contract_stats(C.contract_date_facts(contracts)), True),
            ("restrictions", "name", read_table(spark, base_dir, "restrictions"), True),
            ("subjects", "contract_subject", contracts, True),
        ]
        replace_table(all_postings(fields), folder)
    return index_statistics(read_current(spark, folder))
