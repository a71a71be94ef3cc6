"""Row ids that depend on the rows alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows are numbered within so many buckets, so numbering runs in parallel at any size.
BUCKETS = 1 << 20


def with_stable_ids(df: DataFrame, unique_cols: list[str], id_col: str = "id") -> DataFrame:
    """Add a 64-bit id, unique per row, that every plan over the same rows computes alike.

    A hash of ``unique_cols`` picks a bucket, and rows are numbered by those
    columns within it; bucket and number make the id. It doesn't depend on how
    Spark partitions the data, on which columns are read or on earlier runs.
    ``unique_cols`` must identify a row.
    """
    bucket = F.pmod(F.xxhash64(*unique_cols), F.lit(BUCKETS))
    number = F.row_number().over(Window.partitionBy("_bucket").orderBy(*unique_cols))
    keyed = df.withColumn("_bucket", bucket).withColumn("_number", number)
    return keyed.withColumn(id_col, F.shiftleft("_bucket", 40) + F.col("_number")).drop("_bucket", "_number")
