"""Stock measures per product: dense quarter grid, period series and recency-weighted forecasts.

The product-by-report-date grid is generated per product from the list of
report dates (a scalar subquery over the ledger, bounded by the quarterly
calendar) with ``explode``, not a cross join. Only dates with matched lines
are shuffled; the others are filled in after a product's dates have met in one
task, where the per-product windows run too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.constants import AS_OF, FINANCIAL_PERIOD_END, STOCK_IRREGULAR, STOCK_REGULAR
from procura.functions.numbers import mean_half_away
from procura.operators.forecast import check_horizon, recency_weight

FLOW_MEASURES = [
    "turnovers_debit_quantity",
    "turnovers_debit_price",
    "turnovers_credit_quantity",
    "turnovers_credit_price",
    "saldo_end_debit_quantity",
    "saldo_end_debit_price",
]


def matched_line_measures(enriched_ledger: DataFrame, contracts: DataFrame) -> DataFrame:
    """Ledger measures per contract lot and date, assigned to products through the lines' first contract match.

    A line counts once per contract row with its matched contract id and lot
    number, so it may count several times or never; null products get none.
    Both sides are summed up before the join, so a lot with very many lines or
    contract rows brings one row per date and product.
    """
    lines = enriched_ledger.where(F.col("report_date").isNotNull() & F.col("contract_id_match_1").isNotNull()).select(
        "contract_id_match_1", "lot_number_match_1", "report_date", *FLOW_MEASURES
    ).groupBy("contract_id_match_1", "lot_number_match_1", "report_date").agg(*[F.sum(m).alias(m) for m in FLOW_MEASURES])
    lots = contracts.where(F.col("spgz_name").isNotNull()).select(
        F.col("contract_id").alias("contract_id_match_1"),
        F.col("lot_number").cast("string").alias("lot_number_match_1"),
        "spgz_name",
    )
    lots = lots.groupBy(*lots.columns).agg(F.count(F.lit(1)).cast("decimal(10,0)").alias("times"))
    counted = [(F.col(m) * F.col("times")).cast("decimal(25,2)").alias(m) for m in FLOW_MEASURES]
    return lines.join(lots, ["contract_id_match_1", "lot_number_match_1"]).select("spgz_name", "report_date", *counted)


def financial_quarters(enriched_ledger: DataFrame, contracts: DataFrame) -> DataFrame:
    """Dense (product, report date) stock measures, latest closing stock and regular-inflow flag.

    Products are those of the contracts (null included); report dates those
    of the ledger. Cells without lines hold 0.
    """
    dates = (
        enriched_ledger.where(F.col("report_date").isNotNull())
        .agg(F.sort_array(F.collect_set("report_date")))
        .scalar()
    )
    products = contracts.select("spgz_name").distinct()
    sums = matched_line_measures(enriched_ledger, contracts).groupBy("spgz_name", "report_date").agg(*[F.sum(m).alias(m) for m in FLOW_MEASURES])
    dated = sums.select("spgz_name", F.struct("report_date", F.struct(*FLOW_MEASURES).alias("sums")).alias("dated"))
    # A null is left out of the list, so products without lines get an empty one.
    per_date = F.map_from_entries(F.collect_list("dated")).alias("per_date")
    grid = products.unionByName(dated, allowMissingColumns=True).groupBy("spgz_name").agg(per_date)
    found = grid.select("spgz_name", "per_date", F.explode(dates).alias("report_date")).withColumn("found", F.try_element_at("per_date", "report_date"))
    filled = [F.coalesce(F.col("found")[m], F.lit(0)).cast("decimal(25,2)").alias(m) for m in FLOW_MEASURES]
    cells = found.select("spgz_name", "report_date", *filled)
    per_product = Window.partitionBy("spgz_name")
    inflow = (F.col("turnovers_debit_quantity") > 0) | (F.col("turnovers_debit_price") > 0)
    return cells.select(
        "spgz_name",
        "report_date",
        F.trunc("report_date", "quarter").alias("start_report_date_quarter"),
        "turnovers_debit_quantity",
        "turnovers_debit_price",
        "turnovers_credit_quantity",
        "turnovers_credit_price",
        "saldo_end_debit_quantity",
        "saldo_end_debit_price",
        F.max_by("saldo_end_debit_quantity", "report_date").over(per_product).alias("last_saldo_end_debit_quantity"),
        F.max_by("saldo_end_debit_price", "report_date").over(per_product).alias("last_saldo_end_debit_price"),
        (F.sum(inflow.cast("int")).over(per_product) >= 2).alias("is_regular_spgz"),
    )


def financial_series(quarters: DataFrame, grain: str) -> DataFrame:
    """Per product and period: summed flows and summed closing stocks, latest stock, flag.

    ``report_date`` is the period's first day plus 3 months, the label the charts use.
    """
    if grain not in ("month", "quarter", "year"):
        raise ValueError(f"grain must be month, quarter or year, got {grain!r}")
    period = F.trunc("start_report_date_quarter", grain)
    return quarters.groupBy("spgz_name", period.alias("period")).agg(
        F.max(F.col("is_regular_spgz").cast("int")).alias("is_regular_spgz"),
        *[F.sum(m).cast("decimal(35,2)").alias(m) for m in FLOW_MEASURES],
        F.max("last_saldo_end_debit_quantity").alias("last_saldo_end_debit_quantity"),
        F.max("last_saldo_end_debit_price").alias("last_saldo_end_debit_price"),
    ).select(
        "spgz_name",
        F.add_months("period", 3).alias("report_date"),
        "is_regular_spgz",
        *FLOW_MEASURES,
        "last_saldo_end_debit_quantity",
        "last_saldo_end_debit_price",
    )


def _trunc(c: Column) -> Column:
    """Truncate toward zero, keeping a double."""
    return F.when(c < 0, F.ceil(c)).otherwise(F.floor(c)).cast("double")


def _at_least_one(quantity: Column, amount: Column) -> Column:
    return F.when(amount > 0, F.greatest(quantity, F.lit(1.0))).otherwise(quantity)


def forecast_financial(series_quarter: DataFrame, horizon: str) -> DataFrame:
    """Stock forecast per product for the next month, quarter or year.

    Recency-weighted (i ** 5) quarterly means of outflow and closing stock;
    inflow = closing stock - (latest stock - outflow). Month is a third of
    the quarter, year four quarters; a positive amount keeps at least one
    unit; values are reported as absolute values.
    """
    check_horizon(horizon)
    scale = {"month": 1.0 / 3.0, "quarter": 1.0, "year": 4.0}[horizon]
    by_date = Window.partitionBy("spgz_name").orderBy("report_date")
    rows = series_quarter.select("*", recency_weight(F.row_number().over(by_date)).alias("w"))

    def wmean(c: str) -> Column:
        return F.sum(F.col("w") * F.col(c).cast("double")) / F.sum("w")

    base = rows.groupBy("spgz_name").agg(
        _trunc(F.max("last_saldo_end_debit_quantity").cast("double")).alias("last_q"),
        F.max("last_saldo_end_debit_price").cast("double").alias("last_p"),
        _trunc(wmean("turnovers_credit_quantity")).alias("out_q"),
        wmean("turnovers_credit_price").alias("out_p"),
        _trunc(wmean("saldo_end_debit_quantity")).alias("bal_q"),
        wmean("saldo_end_debit_price").alias("bal_p"),
        F.max("is_regular_spgz").alias("is_regular"),
    )

    def scaled(c: Column) -> Column:
        return c if scale == 1.0 else (c / 3 if horizon == "month" else c * 4)

    in_q = scaled(F.col("bal_q") - (F.col("last_q") - F.col("out_q")))
    in_p = scaled(F.col("bal_p") - (F.col("last_p") - F.col("out_p")))
    out_q, out_p = scaled(F.col("out_q")), scaled(F.col("out_p"))
    bal_q, bal_p = scaled(F.col("bal_q")), scaled(F.col("bal_p"))
    return base.select(
        "spgz_name",
        F.lit(AS_OF).alias("start_quarter"),
        F.lit(FINANCIAL_PERIOD_END[horizon]).alias("end_quarter"),
        F.abs(F.col("last_q")).alias("saldo_start_debit_quantity"),
        F.abs(F.col("last_p")).alias("saldo_start_debit_price"),
        F.abs(_at_least_one(in_q, in_p)).alias("turnovers_debit_quantity"),
        F.abs(in_p).alias("turnovers_debit_price"),
        F.abs(_at_least_one(out_q, out_p)).alias("turnovers_credit_quantity"),
        F.abs(out_p).alias("turnovers_credit_price"),
        F.abs(_at_least_one(bal_q, bal_p)).alias("saldo_end_debit_quantity"),
        F.abs(bal_p).alias("saldo_end_debit_price"),
        F.when(F.col("is_regular") == 1, F.lit(STOCK_REGULAR)).otherwise(F.lit(STOCK_IRREGULAR)).alias("regularity"),
    )


def naive_stock_baseline(series_quarter: DataFrame) -> DataFrame:
    """Plain mean quarterly inflow per product: next month (mean/3), quarter, year."""
    month = F.avg(F.col("turnovers_debit_quantity").cast("double")) / 3
    return series_quarter.groupBy("spgz_name").agg(month.alias("predict_month")).select(
        "spgz_name",
        "predict_month",
        (F.col("predict_month") * 3).alias("predict_quarter"),
        (F.col("predict_month") * 12).alias("predict_year"),
    )


def storage_cost_stats(quarters: DataFrame) -> DataFrame:
    """Per product: mean outflow and latest closing stock, rounded half away from zero."""
    return quarters.groupBy(F.col("spgz_name").alias("category")).agg(
        mean_half_away(F.col("turnovers_credit_quantity")).cast("decimal(29,2)").alias("avg_turnovers_credit_quantity"),
        mean_half_away(F.col("turnovers_credit_price")).cast("decimal(29,2)").alias("avg_turnovers_credit_price"),
        F.round(F.max("last_saldo_end_debit_quantity"), 2).cast("decimal(25,2)").alias("last_saldo_end_debit_quantity"),
        F.round(F.max("last_saldo_end_debit_price"), 2).cast("decimal(25,2)").alias("last_saldo_end_debit_price"),
    )

