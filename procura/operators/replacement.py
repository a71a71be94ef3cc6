"""When fixed assets reach the end of their useful life."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.constants import UNKNOWN


def latest_assets(register: DataFrame) -> DataFrame:
    """Assets with a useful life, each as its latest report shows it.

    A register repeats an asset at every report date. Assets without an
    inventory number can't be told apart, so all of their rows count.
    """
    lived = register.where(F.col("accounting_date").isNotNull() & (F.col("useful_months") > 0))
    numbered = F.coalesce(F.col("inventory_number") != UNKNOWN, F.lit(True))
    by_report = Window.partitionBy("account_number", "inventory_number").orderBy(F.col("report_date").desc_nulls_last())
    latest = lived.where(numbered).withColumn("_place", F.rank().over(by_report)).where("_place = 1").drop("_place")
    return latest.unionByName(lived.where(~numbered))


def asset_replacement_plan(register: DataFrame, match: DataFrame) -> DataFrame:
    """Assets, quantity and replacement cost per product and year in which their useful life ends.

    ``useful_months`` holds whole years. ``match`` gives each register line its
    product; lines without one are planned under null.
    """
    products = match.select(F.col("balances_id").alias("id"), F.col("contracts_spgz_name").alias("spgz_name"))
    year = (F.year("accounting_date") + F.col("useful_months")).cast("int")
    return latest_assets(register).join(products, "id", "left").groupBy("spgz_name", year.alias("replacement_year")).agg(
        F.count(F.lit(1)).alias("assets"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(31,2)").alias("replacement_cost"),
    )
