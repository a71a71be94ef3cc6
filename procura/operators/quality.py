"""Data-quality profiles: row, distinct-row and distinct-key counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Business keys of the raw tables.
RAW_KEYS = {
    "contract_lots": ["reg_num", "lot_number", "spgz_id", "final_kpgz_code"],
    "offers": ["reg_num", "ste_name", "characteristic_name"],
    "ledger_101": ["account_number", "item_name", "subcategory_by_account_number", "report_date", "ref_code", "metric"],
    "ledger_105": ["account_number", "item_name", "subcategory_by_account_number", "report_date", "ref_code", "metric"],
    "ledger_21": ["account_number", "item_name", "subcategory_by_account_number", "report_date", "ref_code", "metric"],
    "assets_101": ["account_number", "inventory_number", "accounting_date", "report_date", "item_name"],
    "assets_105": ["account_number", "report_date", "item_name"],
    "assets_21": ["account_number", "inventory_number", "accounting_date", "report_date", "item_name"],
    "positions": ["global_id"],
    "categories": ["global_id"],
    "restrictions": ["entity_id"],
}


def uniqueness(df: DataFrame, key: list[str], name: str) -> DataFrame:
    """One row: rows, distinct whole rows, distinct key tuples (null equals null).

    Rows are first grouped by the whole row (copies collapse map-side), then
    one aggregate over the distinct rows counts them and their key tuples.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.struct(*key)).alias("distinct_keys"),
    ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows", "distinct_keys")


def _row_text(cols: list[str]):
    """Row as JSON text with explicit nulls, so blank and null stay different values."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def approx_uniqueness(df: DataFrame, key: list[str], name: str, lg_config_k: int = 14) -> DataFrame:
    """Exact row count with HyperLogLog distinct-row and distinct-key estimates.

    One pass and no shuffle of rows: only the sketches (2**lg_config_k
    registers, about 0.8 % standard error, exact for small counts) are merged.
    """
    def estimate(cols):
        return F.hll_sketch_estimate(F.hll_sketch_agg(_row_text(cols), lg_config_k))

    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        estimate(df.columns).alias("approx_distinct_rows"),
        estimate(key).alias("approx_distinct_keys"),
    ).select(F.lit(name).alias("table_name"), "rows", "approx_distinct_rows", "approx_distinct_keys")


def profile_tables(tables: dict[str, DataFrame], approx: bool = False) -> DataFrame:
    fn = approx_uniqueness if approx else uniqueness
    parts = [fn(df, RAW_KEYS[name], name) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def classifier_profile(classifier: DataFrame) -> DataFrame:
    """Rows, distinct rows, distinct positions and categories, and unpaired rows of the classifier."""
    per_row = classifier.groupBy(*classifier.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("spgz_code").alias("distinct_spgz_code"),
        F.count_distinct("kpgz_code").alias("distinct_kpgz_code"),
        F.coalesce(F.sum(F.when(F.col("kpgz_global_id").isNull(), F.col("_copies"))), F.lit(0)).cast("bigint").alias("left_only"),
        F.coalesce(F.sum(F.when(F.col("spgz_code").isNull(), F.col("_copies"))), F.lit(0)).cast("bigint").alias("right_only"),
    )


def match_report(runs: dict[str, DataFrame]) -> DataFrame:
    """Per match run: lines, matched and unmatched counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("matched")).alias("matched")).select(
            F.lit(run).alias("run"), "lines", "matched", (F.col("lines") - F.col("matched")).alias("unmatched")
        )
        for run, df in runs.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def unmatched_lines(lines: DataFrame, match: DataFrame, id_col: str, run: str, quantity: str, amount: str) -> DataFrame:
    """Lines that a match run left without a contract, with their holder and value."""
    open_lines = match.where(~F.col("matched")).select(F.col(id_col).alias("line_id"))
    return open_lines.join(lines, F.col("line_id") == lines.id).select(
        F.lit(run).alias("run"),
        "line_id",
        "account_number",
        "report_date",
        "responsible_person",
        "item_name",
        F.col(quantity).cast("decimal(15,2)").alias("quantity"),
        F.col(amount).cast("decimal(21,2)").alias("amount"),
    )


def load_report(stages: dict[str, DataFrame], key: list[str]) -> DataFrame:
    """Rows, distinct rows and distinct key tuples of each stage of a load (before and after cleaning)."""
    parts = [uniqueness(df, key, stage).withColumnRenamed("table_name", "stage") for stage, df in stages.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
