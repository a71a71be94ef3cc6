"""Streams against the batch jobs (restart, repeats, late rows), and round trips of the file outputs."""

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from procura.operators import contracts as C
from procura.operators import documents as D
from procura.operators.forecast import forecast_contracts
from procura.operators.series import contract_series
from procura.sources.report_csv import convert_report_csv
from procura.sources.schemas import CONTRACT_LOTS
from procura.streaming.contracts import current_date_facts, start_contracts_merge, start_date_facts_stream


def _lot(spgz, reg, lot, date, price, subject="Поставка товара", fulfilled=""):
    # Made-up contract lot for the test; only the columns the jobs read are varied.
    row = {f.name: None for f in CONTRACT_LOTS.fields}
    row.update(
        spgz_id=1000 + reg, spgz_name=spgz, reg_num=reg, lot_number=lot, contract_date=date,
        contract_price=None if price is None else Decimal(str(price)), contract_subject=subject,
        fulfilled_by_supplier=fulfilled, customer="", contract_status=None,
    )
    return tuple(row[f.name] for f in CONTRACT_LOTS.fields)


BATCHES = [
    [_lot("a", 1, 1, dt.date(2022, 5, 1), 10), _lot("a", 1, 1, dt.date(2022, 5, 1), 10), _lot("b", 2, 1, dt.date(2021, 1, 3), 5)],
    [_lot("a", 3, 1, dt.date(2022, 1, 1), 7), _lot("b", 2, 1, dt.date(2021, 1, 3), 5), _lot(None, 4, 2, None, None)],
    [_lot("a", 5, 1, dt.date(2022, 5, 1), None), _lot("b", 6, 1, dt.date(2020, 2, 2), 1.5, fulfilled="12.5")],
]


def _all_rows(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], CONTRACT_LOTS)


def test_contract_stream_survives_restart_and_repeats(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    for batch in BATCHES[:2]:
        spark.createDataFrame(batch, CONTRACT_LOTS).write.mode("append").parquet(landing)
    start_contracts_merge(spark, landing, f"{root}/table", f"{root}/ckpt").awaitTermination()
    spark.createDataFrame(BATCHES[2], CONTRACT_LOTS).write.mode("append").parquet(landing)
    start_contracts_merge(spark, landing, f"{root}/table", f"{root}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{root}/table")
    want = C.build_contracts(_all_rows(spark))
    assert got.count() == want.count() == 6
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_date_facts_stream_handles_late_rows(spark):
    root = tempfile.mkdtemp(prefix="facts-")
    landing = os.path.join(root, "landing")
    for batch in BATCHES:
        spark.createDataFrame(batch, CONTRACT_LOTS).write.mode("append").parquet(landing)
        start_date_facts_stream(spark, landing, f"{root}/state", f"{root}/ckpt").awaitTermination()
    got = current_date_facts(spark, f"{root}/state")
    want = C.contract_date_facts(C.distinct_contract_rows(_all_rows(spark)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    a = {r.contract_date: r for r in got.where(F.col("spgz_name") == "a").collect()}
    assert a[dt.date(2022, 1, 1)].next_contracts_delta == 120
    assert a[dt.date(2022, 5, 1)].contract_ids == ["1", "5"]


def test_contract_document_in_full(spark):
    # Made-up lots of one draft contract.
    rows = [
        ("бумага", "77", n, dt.date(2023, 2, 1), dt.date(2023, 2, 4), "2023", Decimal(price), name, "11", "01.02", "Бумага", "Аукцион", entity)
        for n, price, name, entity in [(2, "5.50", "картон", ""), (1, "10.00", "бумага", "E1")]
    ]
    frame = spark.createDataFrame(
        rows,
        "for_spgz_name string, contract_id string, lot_number int, start_date date, end_date date, year string, nmc decimal(15,2), "
        "characteristic_name string, spgz_code string, kpgz_code string, kpgz_name string, select_type string, entity_id string",
    )

    def lot(number, price, name, entity):
        return {
            "DeliverySchedule": {"dates": {"end_date": "2023-02-04", "start_date": "2023-02-01"}, "deliveryAmount": "", "deliveryConditions": "", "year": "2023"},
            "address": {"gar_id": "", "text": ""},
            "entityId": entity, "id": "", "lotNumber": number, "nmc": price, "okei_code": "", "purchaseAmount": "",
            "spgzCharacteristics": [{
                "characteristicName": name,
                "characteristicSpgzEnums": [{"spgz_code": "11", "kpgz_name": "Бумага", "kpgz_code": "01.02"}],
                "conditionTypeId": "", "kpgzCharacteristicId": "", "okei_id": "", "selectType": "Аукцион", "typeId": "",
            }],
        }

    got = D.contract_document(frame).collect()
    assert [(r.spgz_name, r.contract_id, r.lots) for r in got] == [("бумага", "77", 2)]
    assert json.loads(got[0].document) == {
        "id": "77", "lotEntityId": "E1", "CustomerId": "", "spgzName": "бумага",
        "rows": [lot(1, "10.00", "бумага", "E1"), lot(2, "5.50", "картон", "")],
    }


def test_bulk_export_round_trip(spark):
    root = tempfile.mkdtemp(prefix="bulk-")
    docs = spark.createDataFrame(
        [(f"код {i}", None if i % 3 == 0 else f"имя {i}", None if i % 5 == 0 else float(i)) for i in range(25)],
        "code string, name string, amount double",
    )
    written = D.export_bulk_documents({"kpgz": docs}, root)
    lines = spark.read.text(written["kpgz"]).collect()
    assert len(lines) == 50
    actions, bodies = lines[0::2], lines[1::2]
    assert all(json.loads(a.value) == {"create": {"_index": "kpgz"}} for a in actions)
    parsed = [json.loads(b.value) for b in bodies]
    assert {p["code"] for p in parsed} == {f"код {i}" for i in range(25)}
    assert all(p["name"] != "" or int(p["code"].split()[1]) % 3 == 0 for p in parsed)
    assert all(p["amount"] == 0 or int(p["code"].split()[1]) % 5 != 0 for p in parsed)
    assert "код" in open([os.path.join(written["kpgz"], f) for f in os.listdir(written["kpgz"]) if f.endswith(".txt")][0], encoding="utf-8").read()


def test_report_csv_drops_filler_columns(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    src = os.path.join(root, "in.csv")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write('Unnamed: 0,name,amount,Unnamed: 3\n0,"Бумага, А4",10.5,\n1,Ручка,,\n')
    out = convert_report_csv(spark, src, os.path.join(root, "out"))
    assert out.columns == ["name", "amount"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted([("Бумага, А4", "10.5"), ("Ручка", None)], key=str)
    text = "".join(open(os.path.join(root, "out", f), encoding="utf-8").read() for f in os.listdir(os.path.join(root, "out")) if f.endswith(".csv"))
    assert text.splitlines()[0] == "name;amount"


def test_jitter_is_reproducible_and_bounded(spark):
    rows = [("p", dt.date(2018 + i // 12, i % 12 + 1, 5), Decimal("100.00"), str(i)) for i in range(0, 60, 2)]
    lots = spark.createDataFrame(rows, "spgz_name string, contract_date date, contract_price decimal(15,2), contract_id string")
    series = contract_series(C.contract_date_facts(lots), "month")
    plain = {r.step: r for r in forecast_contracts(series, "year").collect()}
    one = sorted(map(tuple, forecast_contracts(series, "year", jitter_seed=3).collect()))
    two = sorted(map(tuple, forecast_contracts(series, "year", jitter_seed=3).collect()))
    assert one == two and len(one) == len(plain)
    for step, _date, price, gap, _label in [(r[1], r[2], r[3], r[4], r[5]) for r in one]:
        base = plain[step]
        if step == 1:
            assert (gap, price) == (base.next_contract_delta, base.contract_price)
        else:
            assert abs(gap - base.next_contract_delta) <= 1
            rate = base.contract_price / base.next_contract_delta
            assert 0.9 * rate * gap - 1e-9 <= price <= 1.1 * rate * gap + 1e-9


def test_trend_season_recovers_an_exact_model(spark):
    from procura.operators.forecast import trend_season_forecast

    season = [5, -5, 3, -3, 0, 0, 2, -2, 1, -1, 4, -4]
    rows = []
    for i in range(48):
        d = dt.date(2018 + i // 12, i % 12 + 1, 1)
        rows.append(("p", d, Decimal(str(100 + 2 * i + season[i % 12])), 0, Decimal("0")))
    series = spark.createDataFrame(
        rows, "spgz_name string, contract_date date, contracts_price decimal(25,2), delta int, price_per_1_delta decimal(25,2)"
    )
    out = {r.step: r for r in trend_season_forecast(series, periods=30).collect()}
    assert sorted(out) == list(range(1, 31))
    for step, r in out.items():
        i = 47 + step
        assert r.forecast == pytest.approx(100 + 2 * i + season[i % 12], abs=1e-6)
