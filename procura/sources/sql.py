"""Run parameterised Spark SQL over named DataFrames (no string interpolation of values)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, query: str, tables: dict[str, DataFrame] | None = None, **params) -> DataFrame:
    """Run ``query`` with ``:name`` parameter markers bound from ``params``.

    ``tables`` are passed as DataFrame arguments and referenced in the query
    as ``{name}``, so no temporary view or global name is created.
    """
    return spark.sql(query, args=params or None, **(tables or {}))


def preview(df: DataFrame, rows: int = 10) -> DataFrame:
    """The first rows of a table for a quick look."""
    return df.limit(rows)
