"""Matching and stock jobs over the raw tables of a folder: ``job(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procura.operators import financial as FIN
from procura.operators import matching as M
from procura.operators import quality as Q
from procura.operators.holdings import contract_lot_holdings as _lot_holdings
from procura.operators.replacement import asset_replacement_plan as _replacement_plan
from procura.operators.stock_cover import stock_cover_plan as _stock_cover
from procura.plans import table_jobs
from procura.plans.contract_jobs import contracts_table, forecast_contracts_year, stored_lots
from procura.session import materialize


def ledger_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide ledger, written once for the search of its names and the joins with its lines."""
    return materialize(table_jobs.build_financial_ledger(spark, base_dir), "ledger-lines")


def register_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The asset register, written once like the ledger."""
    return materialize(table_jobs.build_asset_register(spark, base_dir), "register-lines")


def lots(spark: SparkSession, base_dir: str, *more: str) -> DataFrame:
    """What matches and stock jobs read of the contract lots, and the columns ``more``, written once."""
    return stored_lots(spark, base_dir, *M.CONTRACT_HIT_ORDER, "contract_price", *more)


def match_ledger_to_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.match_ledger_to_contracts(ledger_lines(spark, base_dir), contracts_table(spark, base_dir, *M.CONTRACT_HIT_ORDER))


def match_assets_to_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.match_assets_to_contracts(register_lines(spark, base_dir), contracts_table(spark, base_dir, *M.CONTRACT_HIT_ORDER))


def ledger_with_matches(ledger: DataFrame, contracts: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    return M.enrich_ledger_with_matches(ledger, M.match_ledger_to_contracts(ledger, contracts, matches))


def register_with_matches(register: DataFrame, contracts: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    match = M.match_assets_to_contracts(register, contracts, matches)
    return M.enrich_assets_with_matches(register, match).select(*M.MATCH_COLUMNS, *M.REGISTER_COLUMNS)


def enrich_ledger_with_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger_with_matches(ledger_lines(spark, base_dir), contracts_table(spark, base_dir, *M.CONTRACT_HIT_ORDER))


def enrich_assets_with_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return register_with_matches(register_lines(spark, base_dir), contracts_table(spark, base_dir, *M.CONTRACT_HIT_ORDER))


def match_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched and unmatched lines of the ledger and the register, whose item names are searched together."""
    ledger, register, contracts = ledger_lines(spark, base_dir), register_lines(spark, base_dir), lots(spark, base_dir)
    matches = M.written_matches(contracts, ledger, register)
    return Q.match_report(
        {
            "financial": M.match_ledger_to_contracts(ledger, contracts, matches),
            "balances": M.match_assets_to_contracts(register, contracts, matches),
        }
    )


def unmatched_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ledger and register line without a contract, for correction by hand."""
    ledger, register, contracts = ledger_lines(spark, base_dir), register_lines(spark, base_dir), lots(spark, base_dir)
    matches = M.written_matches(contracts, ledger, register)
    financial = M.match_ledger_to_contracts(ledger, contracts, matches)
    balances = M.match_assets_to_contracts(register, contracts, matches)
    return Q.unmatched_lines(
        ledger, financial, "financial_id", "financial", "saldo_end_debit_quantity", "saldo_end_debit_price"
    ).unionByName(Q.unmatched_lines(register, balances, "balances_id", "balances", "quantity", "total_price"))


def contract_lot_holdings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock and asset values per contract lot and report date; item names of both tables are searched together."""
    ledger, register, contracts = ledger_lines(spark, base_dir), register_lines(spark, base_dir), lots(spark, base_dir)
    matches = M.written_matches(contracts, ledger, register)
    return _lot_holdings(ledger_with_matches(ledger, contracts, matches), register_with_matches(register, contracts, matches), contracts)


def financial_quarters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock measures per product and report date."""
    return stock_quarters(spark, base_dir, lots(spark, base_dir))


def stock_quarters(spark: SparkSession, base_dir: str, contracts: DataFrame) -> DataFrame:
    """``financial_quarters`` of written contract lots; the matched lines are written before the steps that share them."""
    return FIN.financial_quarters(materialize(ledger_with_matches(ledger_lines(spark, base_dir), contracts), "matched-ledger"), contracts)


def financial_series(spark: SparkSession, base_dir: str, grain: str) -> DataFrame:
    return FIN.financial_series(financial_quarters(spark, base_dir), grain)


def financial_series_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    return financial_series(spark, base_dir, "quarter")


def financial_series_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return financial_series(spark, base_dir, "year")


def financial_series_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return financial_series(spark, base_dir, "month")


def forecast_financial(spark: SparkSession, base_dir: str, horizon: str) -> DataFrame:
    return FIN.forecast_financial(financial_series(spark, base_dir, "quarter"), horizon)


def forecast_financial_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_financial(spark, base_dir, "month")


def forecast_financial_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_financial(spark, base_dir, "quarter")


def forecast_financial_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_financial(spark, base_dir, "year")


def stock_cover_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose stock runs out before their next expected contract, and what will be lacking."""
    return _stock_cover(forecast_financial_quarter(spark, base_dir), forecast_contracts_year(spark, base_dir))


def asset_replacement_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """What reaches the end of its useful life in which year, per product."""
    register = register_lines(spark, base_dir)
    return _replacement_plan(register, M.match_assets_to_contracts(register, contracts_table(spark, base_dir, *M.CONTRACT_HIT_ORDER)))


def naive_stock_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return FIN.naive_stock_baseline(financial_series(spark, base_dir, "quarter"))


def storage_cost_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return FIN.storage_cost_stats(financial_quarters(spark, base_dir))
