"""Contracts: cleaning, per-product date facts, last contract, summaries.

Plan shape at scale: the raw export is de-duplicated by a hash aggregate over
the whole row (partial aggregation on the map side, so re-exported copies are
dropped before they are shuffled). Jobs that read few columns let a digest
stand for the others (``lot_columns``), so these are not shuffled. Per-product work then runs on
(product, date) aggregates, which are bounded by the calendar whatever the
data size, so a product that holds a large share of all rows still yields at
most one row per date for the per-product windows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.constants import AS_OF
from procura.functions.cleaning import blank_to_default, blank_zero_cast, code_name, null_to_default
from procura.functions.numbers import mean_half_away, ratio_of_means_half_away

CONTRACT_COLUMNS = [
    "contract_id",
    "lot_number",
    "contract_status",
    "version_number",
    "contract_price",
    "initial_contract_price",
    "paid_amount",
    "paid_percentage",
    "fulfilled_by_supplier_price",
    "contract_basis",
    "contract_subject",
    "ikz",
    "supplier_selection_method",
    "customer",
    "contract_date",
    "registration_date",
    "last_modified_date",
    "execution_start_date",
    "execution_end_date",
    "contract_expiry_date",
    "spgz_code",
    "spgz_name",
    "kpgz_code",
    "kpgz_name",
    "msp",
    "supplier_region",
    "fz",
    "electronic_execution",
]

# Text columns where null or blank becomes the unknown marker after de-duplication.
_BLANK_DEFAULTED = ("contract_basis", "contract_subject", "ikz", "supplier_selection_method", "customer", "supplier_region")

# What date facts read of the contracts.
FACT_COLUMNS = ["contract_id", "spgz_name", "contract_date", "contract_price"]

CONTRACT_KEY = ("contract_id", "lot_number", "spgz_code", "kpgz_code")


def rename_contract_lots(lots: DataFrame) -> DataFrame:
    """Raw contract lots in the contracts table's names and types (no de-duplication).

    The supplier amount text is 0 when blank and otherwise read as a number;
    text that is not a number fails the job (ANSI cast) rather than being guessed.
    """
    return lots.select(
        F.col("reg_num").cast("string").alias("contract_id"),
        "lot_number",
        "contract_status",
        "version_number",
        "contract_price",
        "initial_contract_price",
        "paid_amount",
        "paid_percentage",
        blank_zero_cast("fulfilled_by_supplier", "double").alias("fulfilled_by_supplier_price"),
        "contract_basis",
        "contract_subject",
        "ikz",
        "supplier_selection_method",
        "customer",
        "contract_date",
        "registration_date",
        "last_modified_date",
        "execution_start_date",
        "execution_end_date",
        "contract_expiry_date",
        F.col("spgz_id").cast("string").alias("spgz_code"),
        "spgz_name",
        F.col("final_kpgz_code").alias("kpgz_code"),
        F.col("final_kpgz_name").alias("kpgz_name"),
        F.col("msp_inclusion").alias("msp"),
        "supplier_region",
        F.col("legal_basis").alias("fz"),
        "electronic_execution",
    )


def _whole_row(rows: DataFrame) -> Column:
    """SHA-256 of all columns, alike for two rows only if ``distinct`` takes them for one."""
    parts = []
    for name, kind in rows.dtypes:
        if kind == "string":
            parts.append(F.coalesce(F.concat(F.octet_length(name).cast("string"), F.lit(":"), F.col(name)), F.lit("-")))
        else:
            # Adding 0 turns -0.0 into 0.0, which it equals.
            value = F.col(name) + F.lit(0.0) if kind == "double" else F.col(name)
            parts += [F.coalesce(value.cast("string"), F.lit("")), F.lit(";")]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def lot_columns(lots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Some columns of the renamed raw rows, and ``whole_row`` to tell rows apart that differ in others."""
    rows = rename_contract_lots(lots)
    return rows.select(*dict.fromkeys(columns), _whole_row(rows).alias("whole_row"))


def distinct_contract_rows(lots: DataFrame) -> DataFrame:
    """Renamed raw rows, each distinct row once (blank and null still differ).

    Of ``lot_columns`` it gives these columns, still once per distinct whole row.
    Half of the digest is shuffled: at 128 bits, two of 10 billion rows share one with a chance below 1 in 10^18.
    """
    if "whole_row" not in lots.columns:
        return rename_contract_lots(lots).distinct()
    return lots.withColumn("whole_row", F.substring("whole_row", 1, 16)).distinct().drop("whole_row")


def apply_contract_defaults(rows: DataFrame) -> DataFrame:
    """Defaults applied after de-duplication, plus the code-name labels of the codes and names that ``rows`` hold."""
    replaced = {name: blank_to_default(name).alias(name) for name in _BLANK_DEFAULTED}
    replaced["contract_status"] = null_to_default("contract_status", "Неизвестно").alias("contract_status")
    cols = [replaced.get(name, F.col(name)) for name in CONTRACT_COLUMNS if name in rows.columns]
    labelled = [kind for kind in ("kpgz", "spgz") if {f"{kind}_code", f"{kind}_name"} <= set(rows.columns)]
    return rows.select(*cols, *[code_name(f"{kind}_code", f"{kind}_name").alias(f"{kind}_code_name") for kind in labelled])


def build_contracts(lots: DataFrame) -> DataFrame:
    """Clean contract lots: rename, parse the supplier amount, drop repeats, default blanks, label."""
    return apply_contract_defaults(distinct_contract_rows(lots))


def date_cells(contracts: DataFrame) -> DataFrame:
    """Per (product, contract date): summed price (null when all null) and the contract ids."""
    return (
        contracts.where(F.col("contract_date").isNotNull())
        .groupBy("spgz_name", "contract_date")
        .agg(
            F.sum("contract_price").cast("decimal(25,2)").alias("contracts_price"),
            F.sort_array(F.collect_set("contract_id")).alias("contract_ids"),
        )
    )


def facts_from_cells(cells: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Add the days from each date to the product's next date (``as_of`` after the last)."""
    by_date = Window.partitionBy("spgz_name").orderBy("contract_date")
    next_date = F.coalesce(F.lead("contract_date").over(by_date), F.lit(as_of))
    return cells.select(
        "spgz_name",
        "contract_date",
        "contracts_price",
        F.date_diff(next_date, F.col("contract_date")).cast("int").alias("next_contracts_delta"),
        "contract_ids",
    )


def contract_date_facts(contracts: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Per (product, contract date): summed price, days to the product's next date, contract ids.

    ``contracts`` are de-duplicated contract rows (``build_contracts``). The
    latest date of a product measures its gap to ``as_of`` (negative after it).
    """
    return facts_from_cells(date_cells(contracts), as_of)


LAST_LOT_COLUMNS = [
    "contract_id",
    "lot_number",
    "spgz_code",
    "spgz_name",
    "kpgz_code",
    "kpgz_name",
    "contract_price",
    "contract_date",
    "supplier_selection_method",
    "customer",
    "contract_subject",
]


def last_contract_lots(facts: DataFrame, contracts: DataFrame) -> DataFrame:
    """All lots of the contract signed on each product's latest contract date.

    The contract is the smallest id (as text) of that date. The lookup table
    has one row per product; the join lets adaptive execution broadcast it when
    its measured size is small and shuffle both sides otherwise.
    """
    latest = facts.groupBy("spgz_name").agg(
        F.max_by(F.col("contract_ids").getItem(0), F.col("contract_date")).alias("last_contract_id")
    )
    lots = contracts.select(*LAST_LOT_COLUMNS)
    return latest.join(lots.withColumnRenamed("spgz_name", "lot_spgz_name"), latest.last_contract_id == lots.contract_id).select(
        F.col("spgz_name").alias("for_spgz_name"),
        "contract_id",
        "lot_number",
        "spgz_code",
        F.col("lot_spgz_name").alias("spgz_name"),
        "kpgz_code",
        "kpgz_name",
        "contract_price",
        "contract_date",
        "supplier_selection_method",
        "customer",
        "contract_subject",
    )


def product_contract_stats(facts: DataFrame) -> DataFrame:
    """Per product: mean price, mean gap (rounded up), price per day, first and last date.

    Means are rounded half away from zero exactly (integer arithmetic).
    """
    return facts.groupBy("spgz_name").agg(
        mean_half_away(F.col("contracts_price")).cast("decimal(29,2)").alias("avg_contracts_price"),
        F.ceil(F.avg("next_contracts_delta")).cast("bigint").alias("avg_contracts_delta"),
        ratio_of_means_half_away(F.col("contracts_price"), F.col("next_contracts_delta"))
        .cast("decimal(38,2)")
        .alias("avg_price_per_day"),
        F.min("contract_date").alias("first_contract_date"),
        F.max("contract_date").alias("last_contract_date"),
    )


def category_spend_by_year(contracts: DataFrame) -> DataFrame:
    """Per category and contract year: spend, contracts, lots and distinct products."""
    return (
        contracts.where(F.col("contract_date").isNotNull())
        .groupBy("kpgz_code", F.year("contract_date").alias("year"))
        .agg(
            F.max("kpgz_code_name").alias("kpgz_code_name"),
            F.coalesce(F.sum("contract_price"), F.lit(0)).cast("decimal(25,2)").alias("total_price"),
            F.count_distinct("contract_id").alias("contracts"),
            F.count(F.lit(1)).alias("lots"),
            F.count_distinct("spgz_name").alias("products"),
        )
    )
