"""The store of all products: series, forecasts, last contract and stock, each product read at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.operators import contracts as C
from procura.operators import financial as FIN
from procura.operators import forecast as FC
from procura.operators.product_store import store_summary, write_store
from procura.operators.series import contract_series
from procura.plans import ledger_jobs
from procura.session import materialize, new_folder

KINDS = ["contract_months", "contract_forecasts", "last_lots", "stock_quarters", "stock_forecasts"]


def build_product_store(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store five results by product; one row per product with its stored rows of each and its contract spend.

    ``procura.operators.product_store.product_rows`` reads one product back.
    """
    contracts = ledger_jobs.lots(spark, base_dir, *C.LAST_LOT_COLUMNS)
    facts = C.contract_date_facts(contracts)
    months = materialize(contract_series(facts, "month"), "contract-months")
    quarters = materialize(FIN.financial_series(ledger_jobs.stock_quarters(spark, base_dir, contracts), "quarter"), "stock-quarters")
    results = [
        (months, "spgz_name"),
        (FC.forecast_contracts(months, "year"), "spgz_name"),
        (C.last_contract_lots(facts, contracts), "for_spgz_name"),
        (quarters, "spgz_name"),
        (FIN.forecast_financial(quarters, "quarter"), "spgz_name"),
    ]
    store = write_store(dict(zip(KINDS, results, strict=True)), store_dir or new_folder(spark, "products"))
    return store_summary(store, KINDS, F.col("contract_months.contracts_price"))
