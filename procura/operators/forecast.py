"""Purchase regularity and contract forecasts from the monthly contract series.

All products are forecast in one plan. The monthly series comes out of a
window partitioned by product, so the profile window and aggregate below
reuse that partitioning (no further exchange) and work on at most one row per
calendar month per product.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.constants import (
    AS_OF,
    HORIZON_MONTHS,
    IRREGULAR,
    NO_LONGER_REGULAR,
    RECENCY_POWER,
    REGULAR,
    REGULAR_PERIOD_PREFIX,
    REGULAR_PERIOD_SEPARATOR,
    REGULAR_PERIOD_SUFFIX,
)


def check_horizon(horizon: str) -> int:
    """Months covered by a forecast horizon; anything but month, quarter or year is rejected."""
    if horizon not in HORIZON_MONTHS:
        raise ValueError(f"horizon must be one of month, quarter, year; got {horizon!r}")
    return HORIZON_MONTHS[horizon]


def active_months(series_month: DataFrame) -> DataFrame:
    """Months with a positive contract price, numbered from the oldest (i = 1..n)."""
    by_month = Window.partitionBy("spgz_name").orderBy("contract_date")
    return series_month.where(F.col("contracts_price") > 0).select(
        "spgz_name",
        "contract_date",
        "contracts_price",
        "delta",
        "price_per_1_delta",
        F.row_number().over(by_month).alias("i"),
        F.lead("contract_date").over(by_month).isNull().alias("is_last"),
    )


def recency_weight(i: Column) -> Column:
    """Weight of the i-th oldest observation: i ** 5."""
    return F.pow(i.cast("double"), F.lit(float(RECENCY_POWER)))


def weighted_mean(value: Column, weight: Column) -> Column:
    return F.sum(weight * value) / F.sum(weight)


def purchase_profile(series_month: DataFrame) -> DataFrame:
    """One row per product with active months: gap statistics, class and forecast inputs.

    Gaps are the deltas of all active months but the last; ``last_gap`` is the
    last one. The class is the first rule that holds: at most two gaps, or a
    coefficient of variation (population std / mean) above 1, is irregular;
    a last gap above twice the mean gap is no longer regular; else regular.
    """
    act = active_months(series_month)
    not_last = ~F.col("is_last")
    gap = F.when(not_last, F.col("delta"))
    w = recency_weight(F.col("i"))
    ppd = F.col("price_per_1_delta").cast("double")
    profile = act.groupBy("spgz_name").agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.count(gap).cast("int").alias("n_gaps"),
        F.avg(gap).alias("mean_gap"),
        F.stddev_pop(gap).alias("std_gap"),
        F.max(F.when(F.col("is_last"), F.col("delta"))).cast("int").alias("last_gap"),
        F.max(F.when(F.col("is_last"), F.col("contracts_price"))).cast("double").alias("last_price"),
        F.min("contract_date").alias("first_month"),
        F.max(F.when(not_last, F.col("contract_date"))).alias("last_regular_month"),
        F.avg(ppd).alias("mean_rate"),
        F.avg("delta").alias("mean_delta"),
        (F.sum(F.when(not_last, w * ppd)) / F.sum(F.when(not_last, w))).alias("weighted_rate"),
        weighted_mean(F.col("delta").cast("double"), w).alias("weighted_delta"),
    )
    cv = F.when(F.col("n_gaps") > 0, F.try_divide(F.col("std_gap"), F.col("mean_gap")))
    regularity = (
        F.when(F.col("n_gaps") <= 2, F.lit(IRREGULAR))
        .when(F.col("cv") > 1, F.lit(IRREGULAR))
        .when(F.col("mean_gap") * 2 < F.col("last_gap"), F.lit(NO_LONGER_REGULAR))
        .otherwise(F.lit(REGULAR))
    )
    return profile.withColumn("cv", cv).withColumn("regularity", regularity)


def contract_regularity(series_month: DataFrame) -> DataFrame:
    """Regular, no longer regular or irregular purchasing per product."""
    return purchase_profile(series_month).select(
        "spgz_name", "n_gaps", "mean_gap", "cv", "last_gap", "regularity"
    )


def regular_period_text_column(first: Column, last_regular: Column) -> Column:
    return F.concat(
        F.lit(REGULAR_PERIOD_PREFIX),
        F.date_format(first, "yyyy-MM-dd"),
        F.lit(REGULAR_PERIOD_SEPARATOR),
        F.date_format(last_regular, "yyyy-MM-dd"),
        F.lit(REGULAR_PERIOD_SUFFIX),
    )


def regular_period_text(series_month: DataFrame) -> DataFrame:
    """For products no longer bought regularly: the period in which they were."""
    return (
        purchase_profile(series_month)
        .where(F.col("regularity") == F.lit(NO_LONGER_REGULAR))
        .select(
            "spgz_name",
            "first_month",
            "last_regular_month",
            regular_period_text_column(F.col("first_month"), F.col("last_regular_month")).alias("text"),
        )
    )


def _uniform(seed: int, salt: str, *cols: Column) -> Column:
    """Reproducible uniform [0, 1) value from the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def forecast_plan(series_month: DataFrame) -> DataFrame:
    """Per product: class label, monthly rate, gap and first month offset of the forecast.

    Regular products and products with one active month use plain means;
    the others a recency-weighted rate over all months but the last and a
    weighted gap over all months. ``covered`` = months the last contract still
    pays for; the first forecast month is ``max(1, covered)`` months after the
    analysis date (1 when the rate is 0).
    """
    prof = purchase_profile(series_month)
    plain = (F.col("regularity") == F.lit(REGULAR)) | (F.col("n") == 1)
    rate = F.when(plain, F.col("mean_rate")).otherwise(F.col("weighted_rate"))
    gap = F.when(plain, F.col("mean_delta")).otherwise(F.col("weighted_delta")).cast("int")
    prof = prof.withColumn("rate", rate).withColumn("gap", gap)
    covered = F.when(
        F.col("rate") != 0,
        F.floor((F.col("last_price") - F.col("rate") * F.col("last_gap")) / F.col("rate")),
    )
    label = F.when(
        F.col("regularity") == F.lit(NO_LONGER_REGULAR),
        regular_period_text_column(F.col("first_month"), F.col("last_regular_month")),
    ).otherwise(F.col("regularity"))
    return prof.select(
        "spgz_name",
        "rate",
        "gap",
        F.coalesce(F.greatest(F.lit(1), covered), F.lit(1)).cast("int").alias("first_offset"),
        label.alias("regularity"),
    )


def forecast_contracts(
    series_month: DataFrame,
    horizon: str = "month",
    as_of: _dt.date = AS_OF,
    jitter_seed: int | None = None,
) -> DataFrame:
    """Next contract dates and prices per product over a 1, 3 or 12 month horizon.

    Step 1 is always emitted at ``as_of + first_offset`` months. Further steps
    add ``gap`` months while the offset stays within the horizon (none when
    the gap is 0). Price = rate * gap.

    With ``jitter_seed`` the later steps keep their count but each moves by a
    gap drawn from gap-1..gap+1 months after the previous step and prices at a
    rate scaled by 0.9..1.1; draws are reproducible functions of the seed,
    product and step.
    """
    limit = check_horizon(horizon)
    plan = forecast_plan(series_month)
    extra_steps = F.when(F.col("gap") <= 0, F.lit(0)).otherwise(
        F.greatest(F.lit(0), F.floor((F.lit(limit) - F.col("first_offset")) / F.col("gap")))
    )
    steps = plan.select("*", F.explode(F.sequence(F.lit(1), (extra_steps + 1).cast("int"))).alias("step"))
    if jitter_seed is None:
        offset = F.col("first_offset") + (F.col("step") - 1) * F.col("gap")
        return steps.select(
            "spgz_name",
            F.col("step").cast("int").alias("step"),
            F.add_months(F.lit(as_of), offset.cast("int")).alias("contract_date"),
            (F.col("rate") * F.col("gap")).cast("double").alias("contract_price"),
            F.col("gap").cast("int").alias("next_contract_delta"),
            "regularity",
        )
    later = F.col("step") > 1
    step_gap = F.when(
        later, F.col("gap") - 1 + F.floor(_uniform(jitter_seed, "gap", F.col("spgz_name"), F.col("step")) * 3)
    ).otherwise(F.col("gap"))
    step_rate = F.when(
        later, F.col("rate") * (0.9 + 0.2 * _uniform(jitter_seed, "rate", F.col("spgz_name"), F.col("step")))
    ).otherwise(F.col("rate"))
    jittered = steps.select("*", step_gap.cast("int").alias("step_gap"), step_rate.alias("step_rate"))
    running = Window.partitionBy("spgz_name").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    moved = F.sum(F.when(later, F.col("step_gap")).otherwise(F.lit(0))).over(running)
    return jittered.select(
        "spgz_name",
        F.col("step").cast("int").alias("step"),
        F.add_months(F.lit(as_of), (F.col("first_offset") + moved).cast("int")).alias("contract_date"),
        (F.col("step_rate") * F.col("step_gap")).cast("double").alias("contract_price"),
        F.col("step_gap").alias("next_contract_delta"),
        "regularity",
    )


def naive_contract_baseline(series_month: DataFrame) -> DataFrame:
    """Plain mean of monthly spend over active months: next month (mean/3), quarter, year."""
    month = F.avg(F.col("contracts_price").cast("double")) / 3
    return (
        series_month.where(F.col("contracts_price") > 0)
        .groupBy("spgz_name")
        .agg(month.alias("predict_month"))
        .select(
            "spgz_name",
            "predict_month",
            (F.col("predict_month") * 3).alias("predict_quarter"),
            (F.col("predict_month") * 12).alias("predict_year"),
        )
    )


def trend_season_forecast(series_month: DataFrame, periods: int = 30) -> DataFrame:
    """Linear trend + month-of-year seasonality per product, forecast ``periods`` months ahead.

    The least-squares fit of spend = slope * month index + one intercept per
    month of the year, solved in closed form: the slope is the pooled
    within-month regression slope and each month's intercept is its mean
    spend minus slope * its mean index. ``trend`` is the line through the
    average intercept, ``season`` the month's offset from it. Everything is
    window aggregates per product (no join); each (product, month of year)
    row emits its own future months. Closed form, so no iterative fitting.
    """
    per_product = Window.partitionBy("spgz_name")
    per_season = Window.partitionBy("spgz_name", "season")
    t = (F.year("contract_date") * 12 + F.month("contract_date") - 1).cast("double")
    base = series_month.select(
        "spgz_name",
        "contract_date",
        F.col("contracts_price").cast("double").alias("y"),
        t.alias("t"),
        F.month("contract_date").alias("season"),
    )
    centred = base.select(
        "*",
        (F.col("t") - F.avg("t").over(per_season)).alias("dt"),
        (F.col("y") - F.avg("y").over(per_season)).alias("dy"),
        F.avg("t").over(per_season).alias("season_t"),
        F.avg("y").over(per_season).alias("season_y"),
    )
    slope = F.coalesce(
        F.try_divide(F.sum(F.col("dt") * F.col("dy")).over(per_product), F.sum(F.col("dt") * F.col("dt")).over(per_product)),
        F.lit(0.0),
    )
    fitted = centred.select(
        "*",
        slope.alias("slope"),
        F.max("contract_date").over(per_product).alias("last_date"),
        F.max("t").over(per_product).alias("last_t"),
    )
    seasons = fitted.groupBy("spgz_name", "season").agg(
        (F.max("season_y") - F.max("slope") * F.max("season_t")).alias("intercept"),
        F.max("slope").alias("slope"),
        F.max("last_date").alias("last_date"),
        F.max("last_t").alias("last_t"),
    )
    seasons = seasons.withColumn("level", F.avg("intercept").over(per_product))
    first_step = F.pmod(F.col("season") - F.month("last_date") - 1, F.lit(12)) + 1
    steps = F.when(first_step <= periods, F.sequence(first_step, F.lit(periods), F.lit(12))).otherwise(
        F.array().cast("array<int>")
    )
    future = seasons.select("*", F.explode(steps).alias("step"))
    trend = F.col("level") + F.col("slope") * (F.col("last_t") + F.col("step"))
    season = F.col("intercept") - F.col("level")
    return future.select(
        "spgz_name",
        F.col("step").cast("int").alias("step"),
        F.add_months(F.col("last_date"), F.col("step")).alias("period"),
        trend.alias("trend"),
        season.alias("season"),
        (trend + season).alias("forecast"),
    )
