"""Reference SQL (DuckDB dialect) stating what the contract jobs return.

Each constant runs over views named after the raw tables and is compared with
the Spark job of the same name in the tests. The SQL is written the plain
relational way (calendar cross joins, joins back to facts) because it only
has to be right on small data; the Spark jobs are planned for scale.
"""



def _round_ratio(num: str, den: str) -> str:
    """num / den rounded half away from zero, num in cents; null when den is 0."""
    return (
        f"CASE WHEN ({den}) <> 0 THEN CAST(CAST(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den}))"
        f" // (2 * abs({den}))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END"
    )


def mean_half_away(col: str) -> str:
    """Exact mean of a 2-decimal column rounded half away from zero (integer cents)."""
    return _round_ratio(f"sum(CAST({col} * 100 AS HUGEINT))", f"count({col})")


def ratio_of_means_half_away(values: str, divisors: str) -> str:
    """Exact avg(values) / avg(divisors) rounded half away from zero."""
    return _round_ratio(
        f"(sum(CAST({values} * 100 AS HUGEINT)) * count({divisors}))",
        f"(CAST(sum({divisors}) AS HUGEINT) * count({values}))",
    )


# Renamed raw contract rows, each distinct row once.
CONTRACT_ROWS = """
contract_rows AS (
  SELECT DISTINCT
    CAST(reg_num AS VARCHAR) AS contract_id, lot_number, contract_status, version_number,
    contract_price, initial_contract_price, paid_amount, paid_percentage,
    CASE WHEN fulfilled_by_supplier = '' THEN 0.0 ELSE CAST(fulfilled_by_supplier AS DOUBLE) END
      AS fulfilled_by_supplier_price,
    contract_basis, contract_subject, ikz, supplier_selection_method, customer,
    contract_date, registration_date, last_modified_date, execution_start_date,
    execution_end_date, contract_expiry_date,
    CAST(spgz_id AS VARCHAR) AS spgz_code, spgz_name,
    final_kpgz_code AS kpgz_code, final_kpgz_name AS kpgz_name,
    msp_inclusion AS msp, supplier_region, legal_basis AS fz, electronic_execution
  FROM contract_lots
)"""

CONTRACTS_FROM_ROWS = """
contracts AS (
  SELECT contract_id, lot_number, COALESCE(contract_status, 'Неизвестно') AS contract_status,
    version_number, contract_price, initial_contract_price, paid_amount, paid_percentage,
    fulfilled_by_supplier_price,
    CASE WHEN contract_basis IS NULL OR contract_basis = '' THEN 'Неизвестно' ELSE contract_basis END AS contract_basis,
    CASE WHEN contract_subject IS NULL OR contract_subject = '' THEN 'Неизвестно' ELSE contract_subject END AS contract_subject,
    CASE WHEN ikz IS NULL OR ikz = '' THEN 'Неизвестно' ELSE ikz END AS ikz,
    CASE WHEN supplier_selection_method IS NULL OR supplier_selection_method = '' THEN 'Неизвестно'
         ELSE supplier_selection_method END AS supplier_selection_method,
    CASE WHEN customer IS NULL OR customer = '' THEN 'Неизвестно' ELSE customer END AS customer,
    contract_date, registration_date, last_modified_date, execution_start_date,
    execution_end_date, contract_expiry_date, spgz_code, spgz_name, kpgz_code, kpgz_name, msp,
    CASE WHEN supplier_region IS NULL OR supplier_region = '' THEN 'Неизвестно' ELSE supplier_region END AS supplier_region,
    fz, electronic_execution,
    kpgz_code || ' ' || kpgz_name AS kpgz_code_name,
    spgz_code || ' ' || spgz_name AS spgz_code_name
  FROM contract_rows
)"""

CONTRACTS = CONTRACT_ROWS + "," + CONTRACTS_FROM_ROWS

FACTS = CONTRACT_ROWS + """,
facts_base AS (
  SELECT spgz_name, contract_date,
    CAST(SUM(contract_price) AS DECIMAL(25,2)) AS contracts_price,
    list_sort(list_distinct(list(contract_id))) AS contract_ids
  FROM contract_rows WHERE contract_date IS NOT NULL GROUP BY spgz_name, contract_date
),
facts AS (
  SELECT spgz_name, contract_date, contracts_price,
    CAST(date_diff('day', contract_date,
      COALESCE(lead(contract_date) OVER (PARTITION BY spgz_name ORDER BY contract_date), DATE '2023-01-01')) AS INTEGER)
      AS next_contracts_delta,
    contract_ids
  FROM facts_base
)"""

BUILD_CONTRACTS = "WITH " + CONTRACTS + "\nSELECT * FROM contracts"

CONTRACT_DATE_FACTS = "WITH " + FACTS + "\nSELECT * FROM facts"


def _series(trunc: str, start: str, step: str) -> str:
    bucket = "contract_date" if trunc == "day" else f"CAST(date_trunc('{trunc}', contract_date) AS DATE)"
    return FACTS + f""",
act AS (
  SELECT spgz_name, {bucket} AS b, SUM(contracts_price) AS p FROM facts GROUP BY ALL
),
act_next AS (
  SELECT spgz_name, b, p,
    COALESCE(lead(b) OVER (PARTITION BY spgz_name ORDER BY b), DATE '2023-01-01') AS e FROM act
),
act_delta AS (
  SELECT spgz_name, b, p,
    CAST((year(e) - year(b)) * 12 + month(e) - month(b) - CASE WHEN day(e) < day(b) THEN 1 ELSE 0 END AS INTEGER) AS delta
  FROM act_next
),
cal AS (
  SELECT CAST(unnest(generate_series(DATE '{start}', DATE '2023-01-01', INTERVAL {step})) AS DATE) AS d
),
products AS (SELECT DISTINCT spgz_name FROM facts),
series AS (
  SELECT pr.spgz_name, cal.d AS contract_date,
    CAST(COALESCE(a.p, 0) AS DECIMAL(25,2)) AS contracts_price,
    COALESCE(a.delta, 0) AS delta,
    CAST(CASE WHEN COALESCE(a.delta, 0) = 0 THEN 0
         ELSE CAST(sign(COALESCE(a.p, 0)) * ((2 * abs(CAST(COALESCE(a.p, 0) * 100 AS HUGEINT)) + abs(a.delta)) // (2 * abs(a.delta)))
                   * sign(a.delta) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS DECIMAL(25,2)) AS price_per_1_delta
  FROM products pr CROSS JOIN cal
  LEFT JOIN act_delta a ON a.spgz_name IS NOT DISTINCT FROM pr.spgz_name AND a.b = cal.d
)"""


SERIES_MONTH = _series("month", "2018-01-01", "'1 month'")

CONTRACT_SERIES_DAY = "WITH " + _series("day", "2018-01-09", "'1 day'") + "\nSELECT * FROM series"
CONTRACT_SERIES_MONTH = "WITH " + SERIES_MONTH + "\nSELECT * FROM series"
CONTRACT_SERIES_QUARTER = "WITH " + _series("quarter", "2018-01-01", "'3 months'") + "\nSELECT * FROM series"
CONTRACT_SERIES_YEAR = "WITH " + _series("year", "2018-01-01", "'1 year'") + "\nSELECT * FROM series"

LAST_CONTRACT_LOTS = "WITH " + FACTS + "," + CONTRACTS_FROM_ROWS + """,
latest AS (
  SELECT spgz_name, arg_max(contract_ids[1], contract_date) AS cid FROM facts GROUP BY spgz_name
)
SELECT l.spgz_name AS for_spgz_name, c.contract_id, c.lot_number, c.spgz_code, c.spgz_name,
  c.kpgz_code, c.kpgz_name, c.contract_price, c.contract_date, c.supplier_selection_method,
  c.customer, c.contract_subject
FROM latest l JOIN contracts c ON c.contract_id = l.cid"""

# Active months numbered from the oldest, with the last one flagged.
_ACTIVE = SERIES_MONTH + """,
active AS (
  SELECT *, row_number() OVER (PARTITION BY spgz_name ORDER BY contract_date) AS i,
    count(*) OVER (PARTITION BY spgz_name) AS n
  FROM series WHERE contracts_price > 0
),
profile AS (
  SELECT spgz_name,
    CAST(count(*) FILTER (WHERE i < n) AS INTEGER) AS n_gaps,
    avg(delta) FILTER (WHERE i < n) AS mean_gap,
    stddev_pop(delta) FILTER (WHERE i < n) AS std_gap,
    CAST(max(delta) FILTER (WHERE i = n) AS INTEGER) AS last_gap,
    CAST(max(contracts_price) FILTER (WHERE i = n) AS DOUBLE) AS last_price,
    min(contract_date) AS first_month,
    max(contract_date) FILTER (WHERE i = n - 1) AS last_regular_month,
    max(n) AS n,
    avg(CAST(price_per_1_delta AS DOUBLE)) AS mean_rate,
    avg(delta) AS mean_delta,
    sum(pow(i, 5) * CAST(price_per_1_delta AS DOUBLE)) FILTER (WHERE i < n)
      / sum(pow(i, 5)) FILTER (WHERE i < n) AS weighted_rate,
    sum(pow(i, 5) * delta) / sum(pow(i, 5)) AS weighted_delta
  FROM active GROUP BY spgz_name
),
classed AS (
  SELECT *,
    CASE WHEN n_gaps > 0 THEN std_gap / mean_gap END AS cv,
    CASE WHEN n_gaps <= 2 THEN 'Нерегулярная закупка'
         WHEN n_gaps > 0 AND std_gap / mean_gap > 1 THEN 'Нерегулярная закупка'
         WHEN mean_gap * 2 < last_gap THEN 'Закупка больше не регулярна'
         ELSE 'Закупка регулярна' END AS regularity
  FROM profile
)"""

CONTRACT_REGULARITY = "WITH " + _ACTIVE + """
SELECT spgz_name, n_gaps, mean_gap, cv, last_gap, regularity FROM classed"""

REGULAR_PERIOD_TEXT = "WITH " + _ACTIVE + """
SELECT spgz_name, first_month, last_regular_month,
  'Закупка была регулярна с ' || strftime(first_month, '%Y-%m-%d') || ' по '
    || strftime(last_regular_month, '%Y-%m-%d') || ', но потом пересатала проводиться' AS text
FROM classed WHERE regularity = 'Закупка больше не регулярна'"""


def _forecast(limit: int) -> str:
    return "WITH " + _ACTIVE + f""",
plan AS (
  SELECT spgz_name, regularity, first_month, last_regular_month, last_price, last_gap,
    CASE WHEN regularity = 'Закупка регулярна' OR n = 1 THEN mean_rate ELSE weighted_rate END AS rate,
    CAST(trunc(CASE WHEN regularity = 'Закупка регулярна' OR n = 1 THEN mean_delta ELSE weighted_delta END) AS INTEGER) AS gap
  FROM classed
),
firsts AS (
  SELECT *,
    CAST(COALESCE(greatest(1, CASE WHEN rate <> 0 THEN floor((last_price - rate * last_gap) / rate) END), 1) AS INTEGER) AS s1
  FROM plan
),
stepped AS (
  SELECT *, unnest(generate_series(0, CASE WHEN gap <= 0 THEN 0 ELSE greatest(0, CAST(floor(({limit} - s1) / gap) AS INTEGER)) END)) AS k
  FROM firsts
)
SELECT spgz_name, CAST(k + 1 AS INTEGER) AS step,
  CAST(DATE '2023-01-01' + to_months(CAST(s1 + k * gap AS INTEGER)) AS DATE) AS contract_date,
  CAST(rate * gap AS DOUBLE) AS contract_price, gap AS next_contract_delta,
  CASE WHEN regularity = 'Закупка больше не регулярна' THEN
    'Закупка была регулярна с ' || strftime(first_month, '%Y-%m-%d') || ' по '
    || strftime(last_regular_month, '%Y-%m-%d') || ', но потом пересатала проводиться'
  ELSE regularity END AS regularity
FROM stepped"""


FORECAST_CONTRACTS_MONTH = _forecast(1)
FORECAST_CONTRACTS_QUARTER = _forecast(3)
FORECAST_CONTRACTS_YEAR = _forecast(12)

NAIVE_CONTRACT_BASELINE = "WITH " + SERIES_MONTH + """
SELECT spgz_name, avg(CAST(contracts_price AS DOUBLE)) / 3 AS predict_month,
  avg(CAST(contracts_price AS DOUBLE)) / 3 * 3 AS predict_quarter,
  avg(CAST(contracts_price AS DOUBLE)) / 3 * 12 AS predict_year
FROM series WHERE contracts_price > 0 GROUP BY spgz_name"""

PRODUCT_CONTRACT_STATS = "WITH " + FACTS + f"""
SELECT spgz_name,
  CAST({mean_half_away("contracts_price")} AS DECIMAL(29,2)) AS avg_contracts_price,
  CAST(ceil(avg(next_contracts_delta)) AS BIGINT) AS avg_contracts_delta,
  CAST({ratio_of_means_half_away("contracts_price", "next_contracts_delta")} AS DECIMAL(38,2)) AS avg_price_per_day,
  min(contract_date) AS first_contract_date, max(contract_date) AS last_contract_date
FROM facts GROUP BY spgz_name"""

CATEGORY_SPEND_BY_YEAR = "WITH " + CONTRACTS + """
SELECT kpgz_code, CAST(year(contract_date) AS INTEGER) AS year, max(kpgz_code_name) AS kpgz_code_name,
  CAST(COALESCE(sum(contract_price), 0) AS DECIMAL(25,2)) AS total_price,
  count(DISTINCT contract_id) AS contracts, count(*) AS lots, count(DISTINCT spgz_name) AS products
FROM contracts WHERE contract_date IS NOT NULL GROUP BY kpgz_code, year(contract_date)"""

# Renamed raw contract rows with their repeats (the input of de-duplication).
RAW_CONTRACT_ROWS = CONTRACT_ROWS.replace("contract_rows AS (\n  SELECT DISTINCT", "raw_rows AS (\n  SELECT")

CONTRACT_LOAD_REPORT = "WITH " + CONTRACTS + "," + RAW_CONTRACT_ROWS + """
SELECT 'raw' AS stage, (SELECT count(*) FROM raw_rows) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_rows)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT contract_id, lot_number, spgz_code, kpgz_code FROM raw_rows)) AS distinct_keys
UNION ALL
SELECT 'cleaned', (SELECT count(*) FROM contracts),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM contracts)),
  (SELECT count(*) FROM (SELECT DISTINCT contract_id, lot_number, spgz_code, kpgz_code FROM contracts))"""
