"""Gap-filled contract series per product at day, month, quarter or year grain.

The dense calendar is generated inside the per-product window: each active
bucket emits itself plus the empty buckets up to the next active one (the
first also emits the leading empty buckets, the last the trailing ones). So
the whole series costs one aggregate exchange (with map-side partial sums)
and one window exchange over per-product data bounded by the calendar, with
no cross join of products and calendar and no join back to the facts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.constants import AS_OF, HISTORY_START
from procura.functions.dates import bucket, calendar_bounds, check_grain, month_distance, step_interval


def active_buckets(facts: DataFrame, grain: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Active buckets of each product with summed price and months to the next active bucket."""
    check_grain(grain)
    per_bucket = facts.groupBy("spgz_name", bucket(F.col("contract_date"), grain).alias("bucket")).agg(
        F.sum("contracts_price").alias("bucket_price")
    )
    by_bucket = Window.partitionBy("spgz_name").orderBy("bucket")
    nxt = F.lead("bucket").over(by_bucket)
    return per_bucket.select(
        "spgz_name",
        "bucket",
        "bucket_price",
        month_distance(F.col("bucket"), F.coalesce(nxt, F.lit(as_of))).alias("delta"),
        nxt.alias("next_bucket"),
        (F.row_number().over(by_bucket) == 1).alias("is_first"),
    )


def contract_series(
    facts: DataFrame,
    grain: str,
    as_of: _dt.date = AS_OF,
    start: _dt.date = HISTORY_START,
) -> DataFrame:
    """Dense (product, bucket) series: price, months to next active bucket, price per month.

    Buckets run from ``start`` to ``as_of`` at ``grain``. Inactive buckets have
    price 0 and delta 0; active buckets after ``as_of`` only shorten the delta
    of the bucket before them. ``price_per_1_delta`` is price / delta rounded
    half away from zero, 0 when delta is 0.
    """
    first, last = calendar_bounds(grain, start, as_of)
    step = step_interval(grain)
    act = active_buckets(facts, grain, as_of)
    lo = F.greatest(
        F.when(F.col("is_first"), F.lit(first)).otherwise(F.col("bucket")),
        F.lit(first),
    )
    hi = F.least(
        F.coalesce(F.date_add(F.col("next_bucket"), -1), F.lit(last)),
        F.lit(last),
    )
    covered = F.when(lo <= hi, F.sequence(lo, hi, step)).otherwise(F.array().cast("array<date>"))
    dense = act.select("spgz_name", "bucket", "bucket_price", "delta", F.explode(covered).alias("contract_date"))
    is_active = F.col("contract_date") == F.col("bucket")
    price = F.when(is_active, F.coalesce(F.col("bucket_price"), F.lit(0))).otherwise(F.lit(0)).cast("decimal(25,2)")
    delta = F.when(is_active, F.col("delta")).otherwise(F.lit(0)).cast("int")
    return dense.select(
        "spgz_name",
        "contract_date",
        price.alias("contracts_price"),
        delta.alias("delta"),
        F.when(delta == 0, F.lit(0))
        .otherwise(F.round(price / delta, 2))
        .cast("decimal(25,2)")
        .alias("price_per_1_delta"),
    )
