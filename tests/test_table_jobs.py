"""Cleaning, dimension and profile jobs against their reference SQL."""

import os

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, data_root, spark_rows, sql_rows

from procura.plans import table_jobs as J
from procura.plans import table_sql as S

FOLDERS = ["sf0.01", "odd"]

CASES = [
    ("ledger_union", S.LEDGER_UNION),
    ("asset_union", S.ASSET_UNION),
    ("build_classifier", S.BUILD_CLASSIFIER),
    ("classifier_profile", S.CLASSIFIER_PROFILE),
    ("build_offers", S.BUILD_OFFERS),
    ("uniqueness_profile", S.UNIQUENESS_PROFILE),
    ("offer_contract_coverage", S.OFFER_CONTRACT_COVERAGE),
    ("contract_offer_rollup", S.CONTRACT_OFFER_ROLLUP),
    ("restriction_text", S.RESTRICTION_TEXT),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, folder):
    base = os.path.join(data_root(), folder)
    df = getattr(J, name)(spark, base)
    cols, expected = sql_rows(base, sql)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "name,sql",
    [
        ("build_financial_ledger", S.FINANCIAL_LEDGER_WITHOUT_ID),
        ("build_asset_register", S.ASSET_REGISTER_WITHOUT_ID),
    ],
)
def test_wide_tables_and_ids(spark, name, sql, folder):
    base = os.path.join(data_root(), folder)
    df = getattr(J, name)(spark, base)
    cols, expected = sql_rows(base, sql)
    assert df.columns == ["id"] + cols
    assert_same_rows(spark_rows(df.drop("id")), expected)
    ids = df.agg(F.count("id").alias("n"), F.count_distinct("id").alias("d"), F.count(F.lit(1)).alias("rows")).first()
    assert ids.n == ids.d == ids.rows
    again = getattr(J, name)(spark, base)
    assert sorted(spark_rows(df)) == sorted(spark_rows(again)), "ids must not change between runs"


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_profile_within_five_percent(spark, folder):
    base = os.path.join(data_root(), folder)
    approx = {r.table_name: r for r in J.approx_uniqueness_profile(spark, base).collect()}
    exact = {r.table_name: r for r in J.uniqueness_profile(spark, base).collect()}
    assert approx.keys() == exact.keys()
    for name, e in exact.items():
        a = approx[name]
        assert a.rows == e.rows
        assert abs(a.approx_distinct_rows - e.distinct_rows) <= 0.05 * e.distinct_rows
        assert abs(a.approx_distinct_keys - e.distinct_keys) <= 0.05 * e.distinct_keys
        assert e.distinct_keys <= e.distinct_rows <= e.rows
