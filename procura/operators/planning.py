"""Purchase planning: category plans from forecasts, and forecasts tested on the past."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.operators.contracts import contract_date_facts
from procura.operators.forecast import contract_regularity, forecast_contracts, naive_contract_baseline
from procura.operators.series import contract_series


def product_categories(last_lots: DataFrame) -> DataFrame:
    """Category of each product: the smallest code of its own lots in its last contract."""
    own_lots = last_lots.where(F.col("spgz_name").eqNullSafe(F.col("for_spgz_name")))
    return own_lots.groupBy(F.col("for_spgz_name").alias("_product")).agg(F.min("kpgz_code").alias("kpgz_code"))


def category_purchase_plan(forecast: DataFrame, last_lots: DataFrame, contracts: DataFrame) -> DataFrame:
    """Expected contracts, products and money per category and month.

    A product belongs to the category of its last contract; products without one
    form a group of their own.
    """
    lines = forecast.join(product_categories(last_lots), F.col("spgz_name").eqNullSafe(F.col("_product")), "left")
    # One row per product first, so that products are counted without a distinct count.
    per_product = lines.groupBy("kpgz_code", F.trunc("contract_date", "month").alias("contract_month"), "spgz_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("contract_price").alias("amount")
    )
    plan = per_product.groupBy("kpgz_code", "contract_month").agg(
        F.sum("lines").alias("contracts"), F.count(F.lit(1)).alias("products"), F.sum("amount").alias("planned_amount")
    )
    names = contracts.where(F.col("kpgz_code").isNotNull()).groupBy("kpgz_code").agg(F.max("kpgz_name").alias("kpgz_name"))
    return plan.join(names, "kpgz_code", "left").select(
        "kpgz_code", "contract_month", "kpgz_name", "contracts", "products", "planned_amount"
    )


def forecast_backtest(contracts: DataFrame, as_of: _dt.date) -> DataFrame:
    """Forecast the year from ``as_of`` on from earlier contracts only, beside what was then spent.

    One row per product that has a forecast or was bought in that year. The
    plain-average baseline stands beside the forecast; errors are forecast less actual.
    """
    year_end = as_of.replace(year=as_of.year + 1)
    history = contracts.where(F.col("contract_date") < F.lit(as_of))
    months = contract_series(contract_date_facts(history, as_of), "month", as_of=as_of)

    def in_year(rows: DataFrame) -> DataFrame:
        return rows.where((F.col("contract_date") >= F.lit(as_of)) & (F.col("contract_date") < F.lit(year_end)))

    spent = in_year(contracts).groupBy("spgz_name").agg(F.sum("contract_price").cast("decimal(25,2)").alias("actual"))
    parts = [
        contract_regularity(months).select("spgz_name", "regularity"),
        in_year(forecast_contracts(months, "year", as_of=as_of)).select("spgz_name", F.col("contract_price").alias("forecast")),
        naive_contract_baseline(months).select("spgz_name", F.col("predict_year").alias("naive")),
        spent,
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    summed = rows.groupBy("spgz_name").agg(
        F.max("regularity").alias("regularity"),
        F.coalesce(F.sum("actual"), F.lit(0)).cast("decimal(25,2)").alias("actual_amount"),
        F.coalesce(F.sum("forecast"), F.lit(0.0)).alias("forecast_amount"),
        F.coalesce(F.sum("naive"), F.lit(0.0)).alias("naive_amount"),
    )
    actual = F.col("actual_amount").cast("double")
    return summed.select(
        "*", (F.col("forecast_amount") - actual).alias("forecast_error"), (F.col("naive_amount") - actual).alias("naive_error")
    )
