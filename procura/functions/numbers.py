"""Exact rounding and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio_half_away(num_units: Column, den: Column, scale: int = 2) -> Column:
    """``num_units / den`` rounded half away from zero, as a decimal with ``scale`` places.

    ``num_units`` is an integral count of 10**-scale units (cents for scale 2)
    and ``den`` an integral divisor; null when ``den`` is 0. Integer arithmetic
    on decimal(38,0) keeps the result exact, where a decimal division would
    first round the quotient to 6 places and could round twice.
    """
    num = num_units.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    a = F.abs(num) * 2 + F.abs(d)
    b = F.abs(d) * 2
    q = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    units = (F.signum(num) * F.signum(d)).cast("decimal(38,0)") * q
    return F.when(d != 0, units / F.lit(10**scale).cast("decimal(38,0)")).cast(f"decimal(38,{scale})")


def ratio_of_means_half_away(values: Column, divisors: Column, scale: int = 2) -> Column:
    """Aggregate: mean(values) / mean(divisors) rounded half away from zero; null when the mean divisor is 0.

    ``values`` has at most ``scale`` decimals and ``divisors`` are whole
    numbers; means ignore nulls separately, as SQL ``avg`` does.
    """
    units = F.sum((values * F.lit(10**scale)).cast("decimal(38,0)"))
    return round_ratio_half_away(units * F.count(divisors), F.sum(divisors) * F.count(values), scale)


def mean_half_away(values: Column, scale: int = 2) -> Column:
    """Aggregate: mean of a decimal column with at most ``scale`` places, rounded half away from zero."""
    units = F.sum((values * F.lit(10**scale)).cast("decimal(38,0)"))
    return round_ratio_half_away(units, F.count(values), scale)


def space_grouped(amount: Column, places: int = 2) -> Column:
    """Amount with ``places`` decimals and digit groups separated by spaces (1 234 567.89)."""
    return F.translate(F.format_number(amount, places), ",", " ")
