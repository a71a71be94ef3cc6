"""Fixed-asset and inventory registers: union of three schemas and the cleaned register."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions.cleaning import blank_to_default, first_dotted_int, whole_number_text
from procura.functions.ids import with_stable_ids

UNION_COLUMNS = [
    ("account_number", "int"),
    ("subcategory_by_account_number", "string"),
    ("report_date", "date"),
    ("responsible_person_id", "bigint"),
    ("responsible_person", "string"),
    ("inventory_number", "string"),
    ("depreciation_group", "string"),
    ("depreciation_method", "string"),
    ("depreciation_rate", "decimal(12,2)"),
    ("accounting_date", "date"),
    ("item_name", "string"),
    ("okof", "string"),
    ("condition", "string"),
    ("quantity", "int"),
    ("price", "decimal(10,2)"),
    ("total_price", "decimal(10,2)"),
    ("depreciation_amount", "decimal(10,2)"),
    ("residual_value", "decimal(10,2)"),
    ("useful_months", "int"),
    ("monthly_depreciation_rate", "decimal(12,2)"),
]


def _aligned(df: DataFrame, mapped: dict) -> DataFrame:
    """Select the union schema; columns the register lacks are typed nulls."""
    cols = []
    for name, dtype in UNION_COLUMNS:
        expr = mapped.get(name, F.col(name) if name in df.columns else F.lit(None))
        cols.append(expr.cast(dtype).alias(name))
    return df.select(*cols)


def align_assets_101(df: DataFrame) -> DataFrame:
    return _aligned(
        df,
        {
            "condition": F.col("condition_"),
            "useful_months": F.col("useful_life_years"),
            "total_price": F.lit(None),
        },
    )


def align_assets_21(df: DataFrame) -> DataFrame:
    """Text rates: blank is 0, whole-number text that number, anything else fails the job."""
    return _aligned(
        df,
        {
            "condition": F.col("condition_"),
            "useful_months": F.col("useful_life_years"),
            "total_price": F.lit(None),
            "depreciation_rate": whole_number_text("depreciation_rate", "decimal(12,2)"),
            "monthly_depreciation_rate": whole_number_text("monthly_depreciation_rate", "decimal(12,2)"),
        },
    )


def align_assets_105(df: DataFrame) -> DataFrame:
    return _aligned(df, {"total_price": F.col("total_amount")})


def asset_union(assets_101: DataFrame, assets_105: DataFrame, assets_21: DataFrame) -> DataFrame:
    """The three registers in one schema, each distinct mapped row once."""
    parts = [align_assets_101(assets_101), align_assets_105(assets_105), align_assets_21(assets_21)]
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


REGISTER_COLUMNS = [
    "id",
    "account_number",
    "subcategory_by_account_number",
    "report_date",
    "responsible_person_id",
    "responsible_person",
    "inventory_number",
    "depreciation_group",
    "depreciation_method",
    "depreciation_rate",
    "accounting_date",
    "item_name",
    "okof",
    "condition",
    "quantity",
    "price",
    "total_price",
    "depreciation_amount",
    "residual_value",
    "useful_months",
    "monthly_depreciation_rate",
]


def build_asset_register(assets_101: DataFrame, assets_105: DataFrame, assets_21: DataFrame) -> DataFrame:
    """Unified register: defaults for codes, total price, zero-filled measures, account fill, stable id."""
    union = asset_union(assets_101, assets_105, assets_21)
    ided = with_stable_ids(union, [name for name, _ in UNION_COLUMNS])
    fixed = {
        name: blank_to_default(name).alias(name)
        for name in ("inventory_number", "depreciation_group", "depreciation_method", "okof", "condition")
    }
    fixed["total_price"] = (F.col("price") * F.col("quantity")).cast("decimal(21,2)").alias("total_price")
    for name in ("depreciation_amount", "residual_value", "useful_months", "monthly_depreciation_rate"):
        fixed[name] = F.coalesce(F.col(name), F.lit(0).cast(ided.schema[name].dataType)).alias(name)
    fixed["account_number"] = F.coalesce(
        F.col("account_number"), first_dotted_int("subcategory_by_account_number")
    ).alias("account_number")
    return ided.select(*[fixed.get(name, F.col(name)) for name in REGISTER_COLUMNS])
