"""Hand-computed cases for the date facts, series, regularity and forecasts (analysis date 2023-01-01)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from procura.functions.cleaning import blank_to_default, first_dotted_int, whole_number_text
from procura.functions.dates import month_distance
from procura.operators.contracts import contract_date_facts
from procura.operators.financial import forecast_financial
from procura.operators.forecast import contract_regularity, forecast_contracts, purchase_profile
from procura.operators.series import contract_series

D = dt.date
CONTRACT_ROW = "spgz_name string, contract_date date, contract_price decimal(15,2), contract_id string"


def contracts(spark, rows, product="p"):
    return spark.createDataFrame(
        [(product, d, Decimal(str(p)), f"c{i}") for i, (d, p) in enumerate(rows)], CONTRACT_ROW
    )


def month_series(spark, rows, product="p"):
    return contract_series(contract_date_facts(contracts(spark, rows, product)), "month")


def test_date_facts_days_to_next(spark):
    rows = [(D(2022, 1, 10), 100), (D(2022, 1, 20), 50), (D(2022, 4, 5), 90), (D(2022, 10, 1), 60)]
    facts = contract_date_facts(contracts(spark, rows)).orderBy("contract_date").collect()
    assert [r.next_contracts_delta for r in facts] == [10, 75, 179, 92]


def test_month_series_sparse_buckets(spark):
    rows = [(D(2022, 1, 10), 100), (D(2022, 1, 20), 50), (D(2022, 4, 5), 90), (D(2022, 10, 1), 60)]
    series = month_series(spark, rows).orderBy("contract_date").collect()
    assert len(series) == 61
    active = [(r.contract_date, float(r.contracts_price), r.delta, float(r.price_per_1_delta)) for r in series if r.delta]
    assert active == [
        (D(2022, 1, 1), 150.0, 3, 50.0),
        (D(2022, 4, 1), 90.0, 6, 15.0),
        (D(2022, 10, 1), 60.0, 3, 20.0),
    ]


def test_irregular_forecast_with_two_gaps(spark):
    rows = [(D(2022, 1, 10), 100), (D(2022, 1, 20), 50), (D(2022, 4, 5), 90), (D(2022, 10, 1), 60)]
    series = month_series(spark, rows)
    year = forecast_contracts(series, "year").orderBy("step").collect()
    assert year[0].regularity == "Нерегулярная закупка"
    assert [r.contract_date for r in year] == [D(2023, 2, 1), D(2023, 5, 1), D(2023, 8, 1), D(2023, 11, 1)]
    assert year[0].next_contract_delta == 3
    assert year[0].contract_price == pytest.approx((50 * 1 + 15 * 32) / 33 * 3)
    assert forecast_contracts(series, "month").count() == 1
    assert forecast_contracts(series, "quarter").count() == 1


def _gapped(start, gaps, prices):
    rows, d = [], start
    for gap, price in zip(gaps, prices):
        rows.append((d, price))
        m = d.month - 1 + gap
        d = D(d.year + m // 12, m % 12 + 1, 1)
    return rows


def test_regular_class_and_plain_means(spark):
    rows = _gapped(D(2021, 12, 1), [3, 3, 3, 3], [300, 330, 300, 360]) + [(D(2022, 12, 1), 500)]
    series = month_series(spark, rows)
    prof = purchase_profile(series).first()
    assert prof.regularity == "Закупка регулярна"
    assert prof.cv == pytest.approx(0.0)
    step = forecast_contracts(series, "month").first()
    assert step.next_contract_delta == 2  # int(mean of the deltas 3, 3, 3, 3 and 1)


def test_no_longer_regular_text(spark):
    rows = _gapped(D(2022, 3, 1), [1, 1, 1], [100, 110, 120]) + [(D(2022, 6, 1), 130)]
    series = month_series(spark, rows)
    reg = contract_regularity(series).first()
    assert reg.regularity == "Закупка больше не регулярна"
    assert (reg.n_gaps, reg.last_gap) == (3, 7)
    label = forecast_contracts(series, "month").first().regularity
    assert label == "Закупка была регулярна с 2022-03-01 по 2022-05-01, но потом пересатала проводиться"


@pytest.mark.parametrize("months", [1, 2, 3])
def test_few_active_months_are_irregular(spark, months):
    rows = [(D(2022, m, 15), 10) for m in range(1, months + 1)]
    assert contract_regularity(month_series(spark, rows)).first().regularity == "Нерегулярная закупка"


def test_high_variation_is_irregular(spark):
    rows = _gapped(D(2018, 1, 1), [1, 1, 1, 20, 1], [10, 10, 10, 10, 10]) + [(D(2020, 1, 1), 10)]
    reg = contract_regularity(month_series(spark, rows)).first()
    assert reg.cv > 1
    assert reg.regularity == "Нерегулярная закупка"


def test_zero_gap_gives_one_step(spark):
    rows = [(D(2022, 12, 5), 10), (D(2023, 1, 1), 10)]
    out = forecast_contracts(month_series(spark, rows), "year").collect()
    assert len(out) == 1


def test_financial_forecast_weights(spark):
    rows = [
        ("p", D(2022, 4, 1), 10, 100, 5, 50),
        ("p", D(2022, 7, 1), 20, 200, 5, 50),
        ("p", D(2022, 10, 1), 30, 300, 5, 50),
        ("p", D(2023, 1, 1), 40, 400, 10, 100),
    ]
    df = spark.createDataFrame(rows, "spgz_name string, report_date date, oq int, op int, bq int, bp int").select(
        "spgz_name",
        "report_date",
        F.lit(1).alias("is_regular_spgz"),
        F.lit(0).cast("decimal(35,2)").alias("turnovers_debit_quantity"),
        F.lit(0).cast("decimal(35,2)").alias("turnovers_debit_price"),
        F.col("oq").cast("decimal(35,2)").alias("turnovers_credit_quantity"),
        F.col("op").cast("decimal(35,2)").alias("turnovers_credit_price"),
        F.col("bq").cast("decimal(35,2)").alias("saldo_end_debit_quantity"),
        F.col("bp").cast("decimal(35,2)").alias("saldo_end_debit_price"),
        F.lit(10).cast("decimal(25,2)").alias("last_saldo_end_debit_quantity"),
        F.lit(100).cast("decimal(25,2)").alias("last_saldo_end_debit_price"),
    )
    q = forecast_financial(df, "quarter").first()
    w = sum([1, 32, 243, 1024])
    assert q.turnovers_credit_quantity == int((10 + 20 * 32 + 30 * 243 + 40 * 1024) / w)
    assert q.turnovers_credit_price == pytest.approx((100 + 200 * 32 + 300 * 243 + 400 * 1024) / w)
    assert q.saldo_end_debit_quantity == int((5 + 5 * 32 + 5 * 243 + 10 * 1024) / w)
    assert q.turnovers_debit_quantity == abs(8 - (10 - 37))
    assert q.regularity == "Регулярные товары"
    m = forecast_financial(df, "month").first()
    assert m.turnovers_credit_price == pytest.approx(q.turnovers_credit_price / 3)
    y = forecast_financial(df, "year").first()
    assert y.turnovers_credit_price == pytest.approx(q.turnovers_credit_price * 4)
    assert y.end_quarter == D(2023, 9, 30)


def test_cleaning_rules(spark):
    df = spark.createDataFrame([("",), (None,), ("x",)], "v string")
    assert [r[0] for r in df.select(blank_to_default("v")).collect()] == ["Неизвестно", "Неизвестно", "x"]
    rates = spark.createDataFrame([("",), (None,), ("12",)], "v string")
    assert [r[0] for r in rates.select(whole_number_text("v", "decimal(12,2)")).collect()] == [
        Decimal("0.00"),
        None,
        Decimal("12.00"),
    ]
    bad = spark.createDataFrame([("12.5",)], "v string")
    with pytest.raises(Exception):
        bad.select(whole_number_text("v", "decimal(12,2)")).collect()
    subs = spark.createDataFrame([("101.34",), ("",), (None,), ("x.1",)], "v string")
    assert [r[0] for r in subs.select(first_dotted_int("v")).collect()] == [101, None, None, None]


def test_month_distance_borrows_days(spark):
    df = spark.createDataFrame([(D(2023, 1, 31), D(2023, 2, 28)), (D(2022, 11, 1), D(2023, 3, 1))], "a date, b date")
    assert [r[0] for r in df.select(month_distance(F.col("a"), F.col("b"))).collect()] == [0, 4]
