"""Reference SQL (DuckDB dialect) for the cleaning, dimension and data-quality jobs.

Jobs whose ``id`` values are open (the wide ledger, the asset register) have
SQL for every other column; the tests compare those and check the ids apart.
"""

from procura.plans.contract_sql import FACTS, mean_half_away, ratio_of_means_half_away

MEASURES = (
    "saldo_start_debit",
    "saldo_start_credit",
    "turnovers_debit",
    "turnovers_credit",
    "saldo_end_debit",
    "saldo_end_credit",
)

LEDGER_UNION = """
SELECT DISTINCT * FROM (
  SELECT * FROM ledger_101 UNION ALL SELECT * FROM ledger_105 UNION ALL SELECT * FROM ledger_21
)"""

_WIDE_MEASURES = ",\n".join(
    f"    CAST(COALESCE(max({m}) FILTER (WHERE metric = '{metric}'), 0) AS DECIMAL(15,2)) AS {m}_{suffix}"
    for metric, suffix in (("Кол.", "quantity"), ("Сумма", "price"))
    for m in MEASURES
)

WIDE_LEDGER = f"""
wide AS (
  SELECT account_number, subcategory_by_account_number, report_date, responsible_person_id,
    responsible_person,
    CASE WHEN ref_code IS NULL OR ref_code = '' THEN 'Неизвестно' ELSE ref_code END AS ref_code,
    item_name,
{_WIDE_MEASURES}
  FROM ({LEDGER_UNION}) u
  GROUP BY account_number, subcategory_by_account_number, report_date, responsible_person_id,
    responsible_person, u.ref_code, item_name
)"""

# The wide ledger without its open-valued id.
FINANCIAL_LEDGER_WITHOUT_ID = "WITH " + WIDE_LEDGER + "\nSELECT * FROM wide"

ASSET_UNION = """
SELECT DISTINCT * FROM (
  SELECT account_number, subcategory_by_account_number, report_date, responsible_person_id,
    responsible_person, inventory_number, depreciation_group, depreciation_method,
    CAST(depreciation_rate AS DECIMAL(12,2)) AS depreciation_rate, accounting_date, item_name, okof,
    condition_ AS condition, quantity, price, CAST(NULL AS DECIMAL(10,2)) AS total_price,
    depreciation_amount, residual_value, useful_life_years AS useful_months,
    CAST(monthly_depreciation_rate AS DECIMAL(12,2)) AS monthly_depreciation_rate
  FROM assets_101
  UNION ALL
  SELECT account_number, subcategory_by_account_number, report_date, responsible_person_id,
    responsible_person, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
    CAST(NULL AS DECIMAL(12,2)), CAST(NULL AS DATE), item_name, CAST(NULL AS VARCHAR),
    CAST(NULL AS VARCHAR), quantity, price, total_amount, CAST(NULL AS DECIMAL(10,2)),
    CAST(NULL AS DECIMAL(10,2)), CAST(NULL AS INTEGER), CAST(NULL AS DECIMAL(12,2))
  FROM assets_105
  UNION ALL
  SELECT account_number, subcategory_by_account_number, report_date, responsible_person_id,
    responsible_person, inventory_number, depreciation_group, depreciation_method,
    CAST(CASE WHEN depreciation_rate = '' THEN 0 ELSE CAST(depreciation_rate AS BIGINT) END AS DECIMAL(12,2)),
    accounting_date, item_name, okof, condition_, quantity, price, CAST(NULL AS DECIMAL(10,2)),
    depreciation_amount, residual_value, useful_life_years,
    CAST(CASE WHEN monthly_depreciation_rate = '' THEN 0 ELSE CAST(monthly_depreciation_rate AS BIGINT) END AS DECIMAL(12,2))
  FROM assets_21
)"""


def _unknown(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR {col} = '' THEN 'Неизвестно' ELSE {col} END AS {col}"


# The unified register without its open-valued id.
ASSET_REGISTER_WITHOUT_ID = f"""
SELECT
  COALESCE(account_number,
    CASE WHEN regexp_full_match(split_part(subcategory_by_account_number, '.', 1), '[0-9]+')
         THEN CAST(split_part(subcategory_by_account_number, '.', 1) AS INTEGER) END) AS account_number,
  subcategory_by_account_number, report_date, responsible_person_id, responsible_person,
  {_unknown("inventory_number")}, {_unknown("depreciation_group")}, {_unknown("depreciation_method")},
  depreciation_rate, accounting_date, item_name, {_unknown("okof")}, {_unknown("condition")},
  quantity, price, CAST(price * quantity AS DECIMAL(21,2)) AS total_price,
  COALESCE(depreciation_amount, 0) AS depreciation_amount,
  COALESCE(residual_value, 0) AS residual_value,
  COALESCE(useful_months, 0) AS useful_months,
  COALESCE(monthly_depreciation_rate, 0) AS monthly_depreciation_rate
FROM ({ASSET_UNION}) u"""

CLASSIFIER = """
classifier AS (
  SELECT c.kpgzcode AS kpgz_code, c.kpgzname AS kpgz_name, p.global_id AS spgz_code,
    p.spgzname AS spgz_name, c.global_id AS kpgz_global_id
  FROM (SELECT *, NULLIF(regexp_extract(kpgzparent, 'global_id=([0-9]+)', 1), '') AS pid FROM positions) p
  FULL OUTER JOIN categories c ON p.pid = c.global_id
)"""

BUILD_CLASSIFIER = "WITH " + CLASSIFIER + "\nSELECT * FROM classifier"

CLASSIFIER_PROFILE = "WITH " + CLASSIFIER + """
SELECT count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM classifier)) AS distinct_rows,
  count(DISTINCT spgz_code) AS distinct_spgz_code,
  count(DISTINCT kpgz_code) AS distinct_kpgz_code,
  count(*) FILTER (WHERE kpgz_global_id IS NULL) AS left_only,
  count(*) FILTER (WHERE spgz_code IS NULL) AS right_only
FROM classifier"""

OFFERS = f"""
offers_named AS (
  SELECT CAST(reg_num AS VARCHAR) AS contract_id, ste_name, characteristic_name AS characteristics,
    CASE WHEN final_category IS NULL OR final_category = '' THEN 'Неизвестно' ELSE final_category END AS category,
    COALESCE(CAST(spgz_code AS VARCHAR), 'Неизвестно') AS spgz_code,
    CASE WHEN spgz IS NULL OR spgz = '' THEN 'Неизвестно' ELSE spgz END AS spgz_name,
    {_unknown("kpgz_code")},
    CASE WHEN kpgz IS NULL OR kpgz = '' THEN 'Неизвестно' ELSE kpgz END AS kpgz_name,
    CAST(COALESCE(reference_price, 0) AS DECIMAL(15,2)) AS price
  FROM (SELECT DISTINCT * FROM offers) o
),
offers_clean AS (
  SELECT *, kpgz_code || ' ' || kpgz_name AS kpgz_code_name, spgz_code || ' ' || spgz_name AS spgz_code_name
  FROM offers_named
)"""

BUILD_OFFERS = "WITH " + OFFERS + "\nSELECT * FROM offers_clean"

_PROFILE_KEYS = {
    "contract_lots": "reg_num, lot_number, spgz_id, final_kpgz_code",
    "offers": "reg_num, ste_name, characteristic_name",
    "ledger_101": "account_number, item_name, subcategory_by_account_number, report_date, ref_code, metric",
    "ledger_105": "account_number, item_name, subcategory_by_account_number, report_date, ref_code, metric",
    "ledger_21": "account_number, item_name, subcategory_by_account_number, report_date, ref_code, metric",
    "assets_101": "account_number, inventory_number, accounting_date, report_date, item_name",
    "assets_105": "account_number, report_date, item_name",
    "assets_21": "account_number, inventory_number, accounting_date, report_date, item_name",
    "positions": "global_id",
    "categories": "global_id",
    "restrictions": "entity_id",
}

UNIQUENESS_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t})) AS distinct_keys"""
    for t, k in _PROFILE_KEYS.items()
)

OFFER_CONTRACT_COVERAGE = "WITH " + OFFERS + """
SELECT count(*) AS total,
  count(*) FILTER (WHERE contract_id IN (SELECT CAST(reg_num AS VARCHAR) FROM contract_lots)) AS matched,
  count(*) - count(*) FILTER (WHERE contract_id IN (SELECT CAST(reg_num AS VARCHAR) FROM contract_lots)) AS unmatched
FROM offers_clean"""

CONTRACT_OFFER_ROLLUP = "WITH " + FACTS + "," + OFFERS + f""",
per_contract AS (
  SELECT spgz_name, cid AS contract_id,
    CAST({mean_half_away("contracts_price")} AS DOUBLE) AS avg_price,
    CAST(ceil(avg(next_contracts_delta)) AS DOUBLE) AS avg_delta,
    CAST({ratio_of_means_half_away("contracts_price", "next_contracts_delta")} AS DOUBLE) AS price_per_day,
    min(contract_date) AS first_date, max(contract_date) AS last_date
  FROM (SELECT *, unnest(contract_ids) AS cid FROM facts) f
  GROUP BY spgz_name, cid
)
SELECT COALESCE(o.ste_name, '') AS ste_name, COALESCE(o.category, '') AS ste_category, p.spgz_name,
  list_sort(list(p.contract_id)) AS contract_ids,
  avg(avg_price) AS avg_contracts_price, avg(avg_delta) AS avg_contracts_delta,
  avg(price_per_day) AS avg_price_per_day,
  min(first_date) AS first_contract_date, min(last_date) AS last_contract_date
FROM per_contract p LEFT JOIN offers_clean o ON o.contract_id = p.contract_id
GROUP BY COALESCE(o.ste_name, ''), COALESCE(o.category, ''), p.spgz_name"""

RESTRICTION_TEXT = """
SELECT entity_id, CAST(count(restrictions) AS INTEGER) AS n_lines,
  CASE WHEN count(restrictions) > 0 THEN array_to_string(list_sort(list(restrictions)), chr(10)) END AS text
FROM restrictions GROUP BY entity_id"""
