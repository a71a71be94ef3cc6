"""One stored table that holds everything known about each product, laid out for reading one product.

Each kind of row (a month of contracts, a forecast, a lot, ...) is a struct
column of the same table, so one write replaces the whole store at once. Rows
are dealt to folders by a hash of the product and sorted by it within: reading a
product opens one folder, and the value ranges in its Parquet files rule out
most of these. A product with very many rows is spread over several files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.sources.sinks import read_current, replace_table

PRODUCT = "spgz_name"
SHELVES = 64


def shelf_of(product: Column) -> Column:
    """Folder number of a product; null is a product of its own."""
    return F.pmod(F.xxhash64(product), F.lit(SHELVES)).cast("int")


def write_store(kinds: dict[str, tuple[DataFrame, str]], folder: str) -> DataFrame:
    """Write rows of several kinds, given with the column that names their product, as a new version of the store.

    The old version stays readable until the new one is complete.
    """
    parts = [rows.select(F.col(product).alias(PRODUCT), F.struct(*rows.columns).alias(kind)) for kind, (rows, product) in kinds.items()]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).withColumn("shelf", shelf_of(F.col(PRODUCT)))
    content = F.xxhash64(*kinds)
    laid_out = together.repartitionByRange("shelf", PRODUCT, content).sortWithinPartitions("shelf", PRODUCT)
    return laid_out.sparkSession.read.schema(laid_out.schema).parquet(replace_table(laid_out, folder, partition_by=["shelf"]))


def product_rows(spark: SparkSession, folder: str, kind: str, product: str | None) -> DataFrame:
    """The stored rows of one kind for exactly one product."""
    name = F.lit(product).cast("string")
    rows = read_current(spark, folder).where(F.col("shelf") == shelf_of(name))
    own = rows.where(F.col(PRODUCT).isNull() if product is None else F.col(PRODUCT) == name)
    return own.where(F.col(kind).isNotNull()).select(f"{kind}.*")


def store_summary(store: DataFrame, kinds: list[str], spend: Column) -> DataFrame:
    """Per product the number of its rows of each kind, and the sum of ``spend``."""
    counts = [F.count(kind).alias(kind) for kind in kinds]
    return store.groupBy(PRODUCT).agg(*counts, F.sum(spend).cast("decimal(35,2)").alias("total_spend"))
