"""Report, document and export jobs: ``job(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.operators import contracts as C
from procura.operators import documents as D
from procura.operators import financial as FIN
from procura.operators import forecast as FC
from procura.operators import reports as R
from procura.operators.series import contract_series
from procura.plans import contract_jobs, ledger_jobs, search_jobs, table_jobs
from procura.session import checkpoint_root, materialize
from procura.sources.tables import read_table


def flow_series_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.flow_series(ledger_jobs.financial_series_quarter(spark, base_dir), "quantity")


def flow_series_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.flow_series(ledger_jobs.financial_series_quarter(spark, base_dir), "amount")


def flow_axis_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    series = materialize(ledger_jobs.financial_series_quarter(spark, base_dir), "stock-series")
    return R.flow_axis_bounds({"quantity": R.flow_series(series, "quantity"), "amount": R.flow_series(series, "amount")})


def inflow_history_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inflow history and forecast; the series is written once for both."""
    series = materialize(ledger_jobs.financial_series_quarter(spark, base_dir), "stock-series")
    return R.inflow_history_forecast(series, FIN.forecast_financial(series, "month"))


def price_history_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.price_history_forecast(
        contract_jobs.contract_series_month(spark, base_dir), contract_jobs.forecast_contracts_year(spark, base_dir)
    )


def quarter_forecasts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stock and contract forecasts for the next quarter, both from contract lots that are written once."""
    contracts = ledger_jobs.lots(spark, base_dir, *contract_jobs.FACT_COLUMNS)
    series = FIN.financial_series(ledger_jobs.stock_quarters(spark, base_dir, contracts), "quarter")
    # Written, it has columns of its own, which a join with the other forecast can tell apart.
    stock = materialize(FIN.forecast_financial(series, "quarter"), "stock-forecast")
    return stock, FC.forecast_contracts(contract_series(C.contract_date_facts(contracts), "month"), "quarter")


def purchase_forecast_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.purchase_forecast_summary(*quarter_forecasts(spark, base_dir))


def forecast_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable quarter forecast message per product (stock block and contract block)."""
    return R.forecast_text_lines(*quarter_forecasts(spark, base_dir))


def contract_document_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.contract_document_rows(
        contract_jobs.last_contract_lots(spark, base_dir),
        contract_jobs.forecast_contracts_month(spark, base_dir),
        search_jobs.restriction_hits(spark, base_dir),
    )


def contract_document(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.contract_document(contract_document_rows(spark, base_dir))


def search_document_sets(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The four search document sets: classifier, storage costs, contract summaries, restrictions."""
    contracts = ledger_jobs.lots(spark, base_dir, *contract_jobs.FACT_COLUMNS)
    return {
        "kpgz": table_jobs.build_classifier(spark, base_dir).select("kpgz_code", "kpgz_name", "spgz_code", "spgz_name"),
        "storage_costs": FIN.storage_cost_stats(ledger_jobs.stock_quarters(spark, base_dir, contracts)),
        "contracts": C.product_contract_stats(C.contract_date_facts(contracts)),
        "restrictions": read_table(spark, base_dir, "restrictions"),
    }


def export_search_documents_to(spark: SparkSession, base_dir: str, out_dir: str, rebuild: bool = False) -> DataFrame:
    """Write the document sets as bulk-load files under ``out_dir``; one row per set with its document count."""
    written = D.export_bulk_documents(search_document_sets(spark, base_dir), out_dir, rebuild=rebuild)
    counts = [
        spark.read.text(path).agg(F.count_if(F.col("value").startswith('{"create"')).alias("documents"))
        .select(F.lit(name).alias("index_name"), "documents")
        for name, path in written.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def export_search_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export into the session's shared checkpoint folder (rebuilding), then count what was written."""
    out_dir = os.path.join(checkpoint_root(spark), "search_documents")
    return export_search_documents_to(spark, base_dir, out_dir, rebuild=True)

