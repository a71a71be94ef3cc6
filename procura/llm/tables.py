"""Reading the corpus tables of a folder, and names for columns beside those that a table has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``name`` (documents, labels, embeddings, ...) of ``folder``, any store Spark can read."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it in any case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
