"""Stock and fixed assets traced back to the contract lots they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def contract_lot_holdings(ledger: DataFrame, register: DataFrame, contracts: DataFrame) -> DataFrame:
    """Ledger and register values per matched lot and report date.

    ``ledger`` and ``register`` carry their contract matches; only first matches
    count. Lines are summed per lot and date before the lot prices are joined,
    so a lot with many lines is one row there. Dates are never added together:
    registers repeat an asset at each.
    """
    lot = [
        F.col("contract_id_match_1").alias("contract_id"),
        F.col("lot_number_match_1").alias("lot_number"),
        "report_date",
    ]
    one = F.lit(1).cast("bigint")
    stock = ledger.select(
        *lot,
        one.alias("ledger_line"),
        F.col("turnovers_debit_price").alias("inflow"),
        F.col("saldo_end_debit_price").alias("closing"),
    )
    assets = register.select(*lot, one.alias("asset_line"), F.col("total_price").alias("asset"))
    lines = stock.unionByName(assets, allowMissingColumns=True).where(F.col("contract_id").isNotNull())

    def total(name: str, type_name: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast(type_name)

    held = lines.groupBy("contract_id", "lot_number", "report_date").agg(
        total("ledger_line", "bigint").alias("ledger_lines"),
        total("inflow", "decimal(25,2)").alias("inflow_amount"),
        total("closing", "decimal(25,2)").alias("closing_amount"),
        total("asset_line", "bigint").alias("asset_lines"),
        total("asset", "decimal(31,2)").alias("asset_amount"),
    )
    prices = contracts.groupBy(F.col("contract_id").alias("_contract"), F.col("lot_number").cast("string").alias("_lot")).agg(
        F.sum("contract_price").cast("decimal(25,2)").alias("lot_price")
    )
    same_lot = (F.col("contract_id") == F.col("_contract")) & F.col("lot_number").eqNullSafe(F.col("_lot"))
    return held.join(prices, same_lot, "left").select(
        "contract_id",
        "lot_number",
        "report_date",
        "lot_price",
        "ledger_lines",
        "inflow_amount",
        "closing_amount",
        "asset_lines",
        "asset_amount",
    )
