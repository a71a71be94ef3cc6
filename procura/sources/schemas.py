"""Fixed schemas of the raw exports.

Every raw table is read with its schema, never inferred, so a file whose
columns drift fails at read time instead of silently changing types.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(15, 2)
SMALL_MONEY = DecimalType(10, 2)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CONTRACT_LOTS = _schema(
    ("spgz_id", LongType()),
    ("spgz_name", StringType()),
    ("reg_num", LongType()),
    ("lot_number", IntegerType()),
    ("ikz", StringType()),
    ("customer", StringType()),
    ("contract_subject", StringType()),
    ("supplier_selection_method", StringType()),
    ("contract_basis", StringType()),
    ("contract_status", StringType()),
    ("version_number", IntegerType()),
    ("contract_price", MONEY),
    ("initial_contract_price", MONEY),
    ("paid_amount", MONEY),
    ("paid_percentage", DecimalType(5, 2)),
    ("final_kpgz_code", StringType()),
    ("final_kpgz_name", StringType()),
    ("contract_date", DateType()),
    ("registration_date", DateType()),
    ("last_modified_date", DateType()),
    ("execution_start_date", DateType()),
    ("execution_end_date", DateType()),
    ("contract_expiry_date", DateType()),
    ("msp_inclusion", StringType()),
    ("supplier_region", StringType()),
    ("legal_basis", StringType()),
    ("electronic_execution", StringType()),
    ("fulfilled_by_supplier", StringType()),
)

OFFERS = _schema(
    ("reg_num", LongType()),
    ("ste_name", StringType()),
    ("characteristic_name", StringType()),
    ("final_category", StringType()),
    ("spgz_code", LongType()),
    ("spgz", StringType()),
    ("kpgz_code", StringType()),
    ("kpgz", StringType()),
    ("reference_price", MONEY),
)

LEDGER = _schema(
    ("account_number", IntegerType()),
    ("report_date", DateType()),
    ("responsible_person", StringType()),
    ("responsible_person_id", LongType()),
    ("subcategory_by_account_number", SMALL_MONEY),
    ("item_name", StringType()),
    ("ref_code", StringType()),
    ("metric", StringType()),
    ("saldo_start_debit", MONEY),
    ("saldo_start_credit", MONEY),
    ("turnovers_debit", MONEY),
    ("turnovers_credit", MONEY),
    ("saldo_end_debit", MONEY),
    ("saldo_end_credit", MONEY),
)

_ASSET_HEAD = (
    ("account_number", IntegerType()),
    ("report_date", DateType()),
    ("responsible_person", StringType()),
    ("responsible_person_id", LongType()),
    ("subcategory_by_account_number", StringType()),
)


def _fixed_asset_schema(rate_type):
    return _schema(
        *_ASSET_HEAD,
        ("inventory_number", StringType()),
        ("okof", StringType()),
        ("depreciation_group", StringType()),
        ("depreciation_method", StringType()),
        ("accounting_date", DateType()),
        ("condition_", StringType()),
        ("useful_life_years", IntegerType()),
        ("monthly_depreciation_rate", rate_type),
        ("depreciation_rate", rate_type),
        ("item_name", StringType()),
        ("price", SMALL_MONEY),
        ("quantity", IntegerType()),
        ("depreciation_amount", SMALL_MONEY),
        ("residual_value", SMALL_MONEY),
    )


ASSETS_101 = _fixed_asset_schema(SMALL_MONEY)
# The account-21 register stores both depreciation rates as text.
ASSETS_21 = _fixed_asset_schema(StringType())
ASSETS_105 = _schema(
    *_ASSET_HEAD,
    ("item_name", StringType()),
    ("price", SMALL_MONEY),
    ("quantity", IntegerType()),
    ("total_amount", SMALL_MONEY),
)

POSITIONS = _schema(("spgzname", StringType()), ("kpgzparent", StringType()), ("global_id", StringType()))
CATEGORIES = _schema(("kpgzcode", StringType()), ("kpgzname", StringType()), ("global_id", StringType()))
RESTRICTIONS = _schema(
    ("entity_id", StringType()),
    ("okpd2_code", StringType()),
    ("name", StringType()),
    ("doughters", StringType()),
    ("restrictions", StringType()),
)

# Statements as spreadsheets export them: text cells named as the ledger columns, between filler columns.
STATEMENT_REPORTS = _schema(
    ("report_name", StringType()),
    ("line_no", IntegerType()),
    ("unnamed_0", StringType()),
    *[(name, StringType()) for name in LEDGER.fieldNames()[:5]],
    ("unnamed_1", StringType()),
    *[(name, StringType()) for name in LEDGER.fieldNames()[5:]],
    ("unnamed_2", StringType()),
)
SEARCH_REQUESTS = _schema(("request_id", LongType()), ("asked_on", DateType()), ("request_text", StringType()))

RAW_SCHEMAS = {
    "contract_lots": CONTRACT_LOTS,
    "offers": OFFERS,
    "ledger_101": LEDGER,
    "ledger_105": LEDGER,
    "ledger_21": LEDGER,
    "assets_101": ASSETS_101,
    "assets_105": ASSETS_105,
    "assets_21": ASSETS_21,
    "positions": POSITIONS,
    "categories": CATEGORIES,
    "restrictions": RESTRICTIONS,
}
