"""How far a category's yearly spend may stray from plan, by drawing many possible years.

Every product is drawn on its own, from a random stream that its name alone
seeds, so runs agree however the products are dealt to tasks. Tasks add up the
drawn years of their products per category before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.constants import AS_OF
from procura.operators.planning import product_categories

DRAWS = 2_000
CHANCES = {"low": 0.1, "middle": 0.5, "high": 0.9}
# Tasks that share the products of one category.
SPREAD = 16


def drawn_years(first: int, price: float, gap: int, steps: int, seed: int, months: int, draws: int = DRAWS) -> np.ndarray:
    """Drawn totals of one product's contracts in the first ``months`` months.

    The first contract is certain. Each later one comes a month early, in time
    or a month late, at a monthly rate up to a tenth off.
    """
    totals = np.full(draws, price if first < months else 0.0)
    if steps > 1:
        random = np.random.Generator(np.random.Philox(key=seed % 2**64))
        gaps = gap - 1 + random.integers(0, 3, (steps - 1, draws))
        rates = price / gap * random.uniform(0.9, 1.1, gaps.shape)
        totals += np.where(first + np.cumsum(gaps, axis=0) < months, rates * gaps, 0.0).sum(axis=0)
    return totals


def category_budget_range(forecast: DataFrame, last_lots: DataFrame, months: int = 12) -> DataFrame:
    """Per category the totals that its spend stays within with a chance of 10, 50 and 90 %.

    ``forecast`` has the planned contracts of each product, in steps.
    """
    offset = F.months_between("contract_date", F.lit(AS_OF)).cast("int")
    products = forecast.groupBy("spgz_name").agg(
        F.min(offset).alias("first"),
        F.coalesce(F.max("contract_price"), F.lit(0.0)).alias("price"),
        F.coalesce(F.max("next_contract_delta"), F.lit(0)).alias("gap"),
        F.max("step").alias("steps"),
    )
    placed = products.join(product_categories(last_lots), F.col("spgz_name").eqNullSafe(F.col("_product")), "left")
    seeded = placed.select("kpgz_code", F.xxhash64("spgz_name").alias("seed"), "first", "price", "gap", "steps")

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str | None, np.ndarray] = {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                years = drawn_years(row.first, row.price, row.gap, row.steps, row.seed, months)
                totals[row.kpgz_code] = totals.get(row.kpgz_code, 0.0) + years
        yield pd.DataFrame({"kpgz_code": pd.Series(list(totals), dtype=object), "totals": list(totals.values())})

    dealt = seeded.repartition("kpgz_code", F.pmod("seed", F.lit(SPREAD)))
    drawn = dealt.mapInPandas(draw, "kpgz_code string, totals array<double>").select("kpgz_code", F.posexplode("totals").alias("draw", "total"))
    years = drawn.groupBy("kpgz_code", "draw").agg(F.round(F.sum("total"), 2).alias("total"))
    ordered = years.groupBy("kpgz_code").agg(F.array_sort(F.collect_list("total")).alias("totals"))
    return ordered.select("kpgz_code", *[F.element_at("totals", int(np.ceil(chance * DRAWS))).alias(name) for name, chance in CHANCES.items()])
