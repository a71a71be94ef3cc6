"""Stock cover, asset replacement and budget ranges on small rows made up here."""

import datetime as dt
import os
from decimal import Decimal
from itertools import product

import numpy as np
from support import data_root

from procura.operators.budget_range import category_budget_range, drawn_years
from procura.operators.replacement import asset_replacement_plan
from procura.plans import contract_jobs

FORECAST = "spgz_name string, step int, contract_date date, contract_price double, next_contract_delta int"
LOTS = "for_spgz_name string, spgz_name string, kpgz_code string"


def test_each_asset_counts_as_last_reported(spark):
    old, new, bought = dt.date(2022, 3, 31), dt.date(2022, 6, 30), dt.date(2019, 5, 1)
    rows = [
        (1, 101, "n1", old, bought, 5, 1, Decimal(10)),
        (2, 101, "n1", new, bought, 6, 2, Decimal(20)),
        (3, 101, "n2", None, bought, 5, None, None),
        (4, 21, "n1", old, bought, 5, 4, Decimal(40)),
        (5, 101, "Неизвестно", old, bought, 5, 5, Decimal(50)),
        (6, 101, "Неизвестно", new, bought, 5, 6, Decimal(60)),
        (7, 101, "n3", new, None, 5, 7, Decimal(70)),
        (8, 101, "n4", new, bought, 0, 8, Decimal(80)),
        (9, None, "n1", None, bought, 1, 9, Decimal(90)),
    ]
    register = spark.createDataFrame(rows, "id long, account_number int, inventory_number string, report_date date, accounting_date date, useful_months int, quantity int, total_price decimal(21,2)")
    match = spark.createDataFrame([(i, "a" if i < 5 else None) for i in range(1, 10)], "balances_id long, contracts_spgz_name string")
    plan = {tuple(r) for r in asset_replacement_plan(register, match).collect()}
    assert plan == {("a", 2025, 1, 2, 20), ("a", 2024, 2, 4, 40), (None, 2024, 2, 11, 110), (None, 2020, 1, 9, 90)}


def test_drawn_years_follow_all_possible_years():
    """Three contracts, listed with every possible pair of gaps."""
    totals = drawn_years(first=3, price=80.0, gap=4, steps=3, seed=-5, months=12, draws=40_000)
    chances = [80 + 20 * (a * (3 + a < 12) + b * (3 + a + b < 12)) for a, b in product((3, 4, 5), repeat=2)]
    assert abs(totals.mean() - np.mean(chances)) < 1
    assert totals.min() >= 80 + 0.9 * 20 * 3 and totals.max() <= 80 + 1.1 * 20 * 8
    assert (drawn_years(12, 80.0, 4, 1, 0, 12) == 0).all()


def test_categories_add_up_their_products(spark):
    year = [("a", 1, dt.date(2023, 2, 1), 10.0, 12), ("b", 1, dt.date(2023, 3, 1), 5.0, 12), (None, 1, dt.date(2024, 2, 1), 9.0, 12)]
    lots = spark.createDataFrame([("a", "a", "k"), ("b", "b", "k"), ("b", "x", "a")], LOTS)
    rows = {tuple(r) for r in category_budget_range(spark.createDataFrame(year, FORECAST), lots).collect()}
    assert rows == {("k", 15.0, 15.0, 15.0), (None, 0.0, 0.0, 0.0)}


def test_ranges_are_the_same_on_every_run(spark):
    base = os.path.join(data_root(), "sf0.001")
    first = {r[0]: tuple(r)[1:] for r in contract_jobs.category_budget_range(spark, base).collect()}
    assert first == {r[0]: tuple(r)[1:] for r in contract_jobs.category_budget_range(spark, base).collect()}
    assert set(first) == {r[0] for r in contract_jobs.category_purchase_plan(spark, base).select("kpgz_code").distinct().collect()}
    assert all(low <= middle <= high for low, middle, high in first.values()) and any(low < high for low, _, high in first.values())
