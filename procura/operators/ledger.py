"""Quarterly stock ledgers: long-form union and the wide (pivoted) ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.constants import METRIC_AMOUNT, METRIC_QUANTITY
from procura.functions.cleaning import blank_to_default
from procura.functions.ids import with_stable_ids

MEASURES = (
    "saldo_start_debit",
    "saldo_start_credit",
    "turnovers_debit",
    "turnovers_credit",
    "saldo_end_debit",
    "saldo_end_credit",
)

LINE_KEY = [
    "account_number",
    "subcategory_by_account_number",
    "report_date",
    "responsible_person_id",
    "responsible_person",
    "ref_code",
    "item_name",
]

WIDE_MEASURES = [f"{m}_quantity" for m in MEASURES] + [f"{m}_price" for m in MEASURES]


def ledger_union(ledgers: list[DataFrame]) -> DataFrame:
    """All rows of the ledgers (same columns), each distinct row once."""
    return reduce(lambda a, b: a.unionByName(b), ledgers).distinct()


def pivot_metrics(long_rows: DataFrame) -> DataFrame:
    """One row per statement line; quantity and amount rows become ``_quantity``/``_price`` columns.

    A conditional aggregate per measure (one pass, map-side partial), with 0
    where a line has no value of that metric.
    """
    aggs = []
    for metric, suffix in ((METRIC_QUANTITY, "quantity"), (METRIC_AMOUNT, "price")):
        for m in MEASURES:
            value = F.max(F.when(F.col("metric") == F.lit(metric), F.col(m)))
            aggs.append((suffix, m, F.coalesce(value, F.lit(0)).cast("decimal(15,2)").alias(f"{m}_{suffix}")))
    ordered = [a for s, _, a in aggs if s == "quantity"] + [a for s, _, a in aggs if s == "price"]
    return long_rows.groupBy(*LINE_KEY).agg(*ordered)


def build_financial_ledger(ledgers: list[DataFrame]) -> DataFrame:
    """Distinct union of the ledgers pivoted to one wide row per line, with a stable id."""
    wide = with_stable_ids(pivot_metrics(ledger_union(ledgers)), LINE_KEY)
    return wide.select(
        "id",
        "account_number",
        "subcategory_by_account_number",
        "report_date",
        "responsible_person_id",
        "responsible_person",
        blank_to_default("ref_code").alias("ref_code"),
        "item_name",
        *WIDE_MEASURES,
    )
