"""Contract jobs over the raw tables of a folder: ``job(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from procura.operators import budget_range as BR
from procura.operators import catalog as K
from procura.operators import contracts as C
from procura.operators import forecast as FC
from procura.operators import planning as P
from procura.operators.series import contract_series
from procura.session import materialize
from procura.sources.tables import read_table


def contracts_table(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Cleaned, de-duplicated contract lots; with ``columns`` only these, of as many rows."""
    lots = read_table(spark, base_dir, "contract_lots")
    return C.build_contracts(C.lot_columns(lots, columns)).select(*dict.fromkeys(columns)) if columns else C.build_contracts(lots)


# What date facts read of the contract lots.
FACT_COLUMNS = C.FACT_COLUMNS


def stored_lots(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Columns of the cleaned contract lots, written once, so that jobs with several steps drop repeated rows only once."""
    return materialize(contracts_table(spark, base_dir, *columns), "lots")


def date_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (product, contract date) facts over the de-duplicated contract rows."""
    return C.contract_date_facts(C.distinct_contract_rows(C.lot_columns(read_table(spark, base_dir, "contract_lots"), FACT_COLUMNS)))


def series(spark: SparkSession, base_dir: str, grain: str) -> DataFrame:
    return contract_series(date_facts(spark, base_dir), grain)


def build_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return contracts_table(spark, base_dir)


def contract_date_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return date_facts(spark, base_dir)


def contract_series_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return series(spark, base_dir, "day")


def contract_series_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return series(spark, base_dir, "month")


def contract_series_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    return series(spark, base_dir, "quarter")


def contract_series_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return series(spark, base_dir, "year")


def last_contract_lots(spark: SparkSession, base_dir: str) -> DataFrame:
    lots = C.lot_columns(read_table(spark, base_dir, "contract_lots"), C.LAST_LOT_COLUMNS)
    rows = C.distinct_contract_rows(lots)
    return C.last_contract_lots(C.contract_date_facts(rows), C.apply_contract_defaults(rows))


def contract_regularity(spark: SparkSession, base_dir: str) -> DataFrame:
    return FC.contract_regularity(series(spark, base_dir, "month"))


def regular_period_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return FC.regular_period_text(series(spark, base_dir, "month"))


def forecast_contracts(spark: SparkSession, base_dir: str, horizon: str, jitter_seed: int | None = None) -> DataFrame:
    return FC.forecast_contracts(series(spark, base_dir, "month"), horizon, jitter_seed=jitter_seed)


def forecast_contracts_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_contracts(spark, base_dir, "month")


def forecast_contracts_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_contracts(spark, base_dir, "quarter")


def forecast_contracts_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_contracts(spark, base_dir, "year")


def forecast_contracts_jitter(spark: SparkSession, base_dir: str, seed: int = 7) -> DataFrame:
    """Year-horizon forecast with reproducible random variation of later steps."""
    return forecast_contracts(spark, base_dir, "year", jitter_seed=seed)


def naive_contract_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return FC.naive_contract_baseline(series(spark, base_dir, "month"))


def trend_season_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return FC.trend_season_forecast(series(spark, base_dir, "month"))


def product_contract_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.product_contract_stats(date_facts(spark, base_dir))


def category_spend_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.category_spend_by_year(contracts_table(spark, base_dir))


def category_purchase_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The year's forecast contracts of all products as a plan per category and month."""
    return P.category_purchase_plan(
        forecast_contracts_year(spark, base_dir), last_contract_lots(spark, base_dir), contracts_table(spark, base_dir)
    )


def category_budget_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the year's contract spend of each category may stray from plan."""
    return BR.category_budget_range(forecast_contracts_year(spark, base_dir), last_contract_lots(spark, base_dir))


def forecast_backtest(spark: SparkSession, base_dir: str, as_of: _dt.date = _dt.date(2022, 1, 1)) -> DataFrame:
    """Forecast of the last full year from the contracts before it, beside actual spend."""
    return P.forecast_backtest(contracts_table(spark, base_dir), as_of)


def product_name_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product names of the contracts that differ from the official classifier."""
    return K.product_name_audit(contracts_table(spark, base_dir), read_table(spark, base_dir, "positions"))
