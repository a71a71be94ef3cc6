"""Purchase plan, forecast test and name audit against their reference SQL."""

import os

import pytest
from support import assert_same_rows, data_root, spark_rows, sql_rows

from procura.plans import contract_jobs as J
from procura.plans import planning_sql as S

CASES = [
    ("category_purchase_plan", S.CATEGORY_PURCHASE_PLAN),
    ("forecast_backtest", S.FORECAST_BACKTEST),
    ("product_name_audit", S.PRODUCT_NAME_AUDIT),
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
    assert expected
    assert_same_rows(spark_rows(df), expected, abs_=1e-3)
