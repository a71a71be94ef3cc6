"""Contract jobs against their reference SQL on the sample tables and the odd-rows copy."""

import os

import pytest
from support import assert_same_rows, data_root, spark_rows, sql_rows

from procura.plans import contract_jobs as J
from procura.plans import contract_sql as S

CASES = [
    ("build_contracts", S.BUILD_CONTRACTS),
    ("contract_date_facts", S.CONTRACT_DATE_FACTS),
    ("contract_series_day", S.CONTRACT_SERIES_DAY),
    ("contract_series_month", S.CONTRACT_SERIES_MONTH),
    ("contract_series_quarter", S.CONTRACT_SERIES_QUARTER),
    ("contract_series_year", S.CONTRACT_SERIES_YEAR),
    ("last_contract_lots", S.LAST_CONTRACT_LOTS),
    ("contract_regularity", S.CONTRACT_REGULARITY),
    ("regular_period_text", S.REGULAR_PERIOD_TEXT),
    ("forecast_contracts_month", S.FORECAST_CONTRACTS_MONTH),
    ("forecast_contracts_quarter", S.FORECAST_CONTRACTS_QUARTER),
    ("forecast_contracts_year", S.FORECAST_CONTRACTS_YEAR),
    ("naive_contract_baseline", S.NAIVE_CONTRACT_BASELINE),
    ("product_contract_stats", S.PRODUCT_CONTRACT_STATS),
    ("category_spend_by_year", S.CATEGORY_SPEND_BY_YEAR),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, folder):
    base = os.path.join(data_root(), folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    df = getattr(J, name)(spark, base)
    cols, expected = sql_rows(base, sql)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_report_matches_reference_sql(spark, folder):
    from procura.plans import table_jobs

    base = os.path.join(data_root(), folder)
    df = table_jobs.contract_load_report(spark, base)
    cols, expected = sql_rows(base, S.CONTRACT_LOAD_REPORT)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected)
