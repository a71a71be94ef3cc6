"""Readers for the raw exports (Parquet or delimited text) with their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from procura.sources.schemas import RAW_SCHEMAS, SEARCH_REQUESTS, STATEMENT_REPORTS

LEDGER_TABLES = ("ledger_101", "ledger_105", "ledger_21")
ASSET_TABLES = ("assets_101", "assets_105", "assets_21")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``base_dir`` with its fixed schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_statement_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(STATEMENT_REPORTS).parquet(table_path(base_dir, "statement_reports"))


def read_search_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(SEARCH_REQUESTS).parquet(table_path(base_dir, "search_requests"))


def read_csv_table(spark: SparkSession, path: str, name: str, sep: str = ";") -> DataFrame:
    """Read a delimited export with a header row into the fixed schema of ``name``.

    Values that do not fit the schema fail the read (FAILFAST) instead of
    turning into nulls.
    """
    return (
        spark.read.schema(RAW_SCHEMAS[name])
        .option("header", True)
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_ledgers(spark: SparkSession, base_dir: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, name) for name in LEDGER_TABLES]


def read_assets(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in ASSET_TABLES}
