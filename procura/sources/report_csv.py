"""Spreadsheet report exports to semicolon-separated files, before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FILLER_MARK = "Unnamed: "


def drop_filler_columns(df: DataFrame) -> DataFrame:
    """Drop the unnamed filler columns a spreadsheet export adds (index and empty columns)."""
    return df.select([df[c] for c in df.columns if FILLER_MARK not in c])


def convert_report_csv(spark: SparkSession, source: str, target: str, source_sep: str = ",") -> DataFrame:
    """Read exported report CSV files, drop filler columns, write them ';'-separated with a header.

    Values are kept as text exactly as exported. Returns the written table.
    """
    raw = (
        spark.read.option("header", True)
        .option("sep", source_sep)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .csv(source)
    )
    drop_filler_columns(raw).write.option("header", True).option("sep", ";").option("escape", '"').mode(
        "errorifexists"
    ).csv(target)
    return spark.read.option("header", True).option("sep", ";").option("multiLine", True).option("escape", '"').csv(target)
