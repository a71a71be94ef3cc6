"""Readers with fixed schemas and the rejection of values that do not parse."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from procura.operators.contracts import build_contracts
from procura.sources.schemas import CONTRACT_LOTS, POSITIONS
from procura.sources.tables import read_csv_table


def test_csv_export_reads_into_the_fixed_schema(spark):
    root = tempfile.mkdtemp(prefix="csv-in-")
    path = os.path.join(root, "positions.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("spgzname;kpgzparent;global_id\nБумага офисная;global_id=7;1\n;none;2\n")
    df = read_csv_table(spark, path, "positions")
    assert df.schema == POSITIONS
    assert sorted(map(tuple, df.collect()), key=str) == sorted([("Бумага офисная", "global_id=7", "1"), (None, "none", "2")], key=str)


def test_csv_value_that_does_not_fit_fails_the_read(spark):
    root = tempfile.mkdtemp(prefix="csv-bad-")
    path = os.path.join(root, "lots.csv")
    header = ";".join(f.name for f in CONTRACT_LOTS.fields)
    values = ["x"] * len(CONTRACT_LOTS.fields)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + ";".join(values) + "\n")
    with pytest.raises(Exception):
        read_csv_table(spark, path, "contract_lots").collect()


def _lot(fulfilled):
    # Made-up contract lot for the test.
    row = {f.name: None for f in CONTRACT_LOTS.fields}
    row.update(reg_num=1, spgz_name="p", contract_date=dt.date(2022, 1, 1), contract_price=Decimal("1.00"), fulfilled_by_supplier=fulfilled)
    return tuple(row[f.name] for f in CONTRACT_LOTS.fields)


def test_supplier_amount_text_is_parsed_or_rejected(spark):
    good = spark.createDataFrame([_lot(""), _lot("12.5"), _lot(None)], CONTRACT_LOTS)
    assert sorted(r.fulfilled_by_supplier_price for r in build_contracts(good).collect() if r.fulfilled_by_supplier_price is not None) == [0.0, 12.5]
    bad = spark.createDataFrame([_lot("twelve")], CONTRACT_LOTS)
    with pytest.raises(Exception):
        build_contracts(bad).collect()
