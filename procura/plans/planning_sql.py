"""Reference SQL (DuckDB) of the planning and name audit jobs, made of that of the contract jobs."""

from procura.plans import contract_sql as C

CATEGORY_PURCHASE_PLAN = f"""
WITH plan AS ({C.FORECAST_CONTRACTS_YEAR}),
last_lots AS ({C.LAST_CONTRACT_LOTS}),
contracts AS ({C.BUILD_CONTRACTS}),
category AS (
  SELECT for_spgz_name, min(kpgz_code) AS kpgz_code FROM last_lots
  WHERE spgz_name IS NOT DISTINCT FROM for_spgz_name GROUP BY for_spgz_name
),
names AS (SELECT kpgz_code, max(kpgz_name) AS kpgz_name FROM contracts GROUP BY kpgz_code)
SELECT c.kpgz_code, CAST(date_trunc('month', p.contract_date) AS DATE) AS contract_month,
  max(CASE WHEN c.kpgz_code IS NOT NULL THEN n.kpgz_name END) AS kpgz_name, count(*) AS contracts,
  count(DISTINCT coalesce('=' || p.spgz_name, '')) AS products, sum(p.contract_price) AS planned_amount
FROM plan p
LEFT JOIN category c ON p.spgz_name IS NOT DISTINCT FROM c.for_spgz_name
LEFT JOIN names n ON n.kpgz_code = c.kpgz_code
GROUP BY 1, 2"""


def _until_2022(sql: str) -> str:
    """The same query over the contracts before 2022, with that year's first day as analysis date."""
    return sql.replace("contract_lots", "earlier_lots").replace("2023-01-01", "2022-01-01")


FORECAST_BACKTEST = f"""
WITH earlier_lots AS (SELECT * FROM contract_lots WHERE contract_date < DATE '2022-01-01'),
classes AS ({_until_2022(C.CONTRACT_REGULARITY)}),
steps AS ({_until_2022(C.FORECAST_CONTRACTS_YEAR)}),
naive AS ({_until_2022(C.NAIVE_CONTRACT_BASELINE)}),
contracts AS ({C.BUILD_CONTRACTS}),
parts AS (
  SELECT spgz_name, regularity, NULL AS actual, NULL AS forecast, NULL AS naive FROM classes
  UNION ALL SELECT spgz_name, NULL, NULL, contract_price, NULL FROM steps WHERE year(contract_date) = 2022
  UNION ALL SELECT spgz_name, NULL, NULL, NULL, predict_year FROM naive
  UNION ALL SELECT spgz_name, NULL, contract_price, NULL, NULL FROM contracts WHERE year(contract_date) = 2022
),
summed AS (
  SELECT spgz_name, max(regularity) AS regularity, CAST(coalesce(sum(actual), 0) AS DECIMAL(25,2)) AS actual_amount,
    coalesce(sum(forecast), 0) AS forecast_amount, coalesce(sum(naive), 0) AS naive_amount
  FROM parts GROUP BY spgz_name
)
SELECT *, forecast_amount - CAST(actual_amount AS DOUBLE) AS forecast_error, naive_amount - CAST(actual_amount AS DOUBLE) AS naive_error
FROM summed"""

PRODUCT_NAME_AUDIT = rf"""
WITH contracts AS ({C.BUILD_CONTRACTS}),
official AS (SELECT global_id, max(spgzname) AS official_name FROM positions GROUP BY global_id),
spellings AS (SELECT spgz_code, count(DISTINCT spgz_name) AS spellings FROM contracts GROUP BY spgz_code),
names AS (
  SELECT spgz_code, spgz_name, count(*) AS lots, CAST(coalesce(sum(contract_price), 0) AS DECIMAL(25,2)) AS total_price
  FROM contracts GROUP BY spgz_code, spgz_name
)
SELECT n.spgz_code, n.spgz_name, o.official_name,
  CASE WHEN n.spgz_name IS NULL OR o.official_name IS NULL THEN 'unknown'
       WHEN n.spgz_name = o.official_name THEN 'same'
       WHEN trim(regexp_replace(lower(n.spgz_name), '[\s\pZ]+', ' ', 'g')) = trim(regexp_replace(lower(o.official_name), '[\s\pZ]+', ' ', 'g'))
         THEN 'spelling'
       ELSE 'different' END AS verdict,
  s.spellings, n.lots, n.total_price
FROM names n LEFT JOIN official o ON o.global_id = n.spgz_code LEFT JOIN spellings s ON s.spgz_code = n.spgz_code"""
