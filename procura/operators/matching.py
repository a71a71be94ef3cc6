"""Match ledger and register lines to contract lots by text relevance of the contract subject."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.operators.search import Searchable, searchable, top_k_of
from procura.session import materialize

# Tie order of equally relevant contract lots.
CONTRACT_HIT_ORDER = ["contract_id", "lot_number", "spgz_name", "contract_subject"]


def searchable_subjects(contracts: DataFrame) -> Searchable:
    """Contract lots prepared for searches of their two best by subject (stemmed BM25)."""
    docs = contracts.where(F.col("contract_subject").isNotNull()).select(*CONTRACT_HIT_ORDER)
    return searchable(docs, "contract_subject", 2, CONTRACT_HIT_ORDER, stem=True)


NAME_MATCH = [
    "contracts_contract_id",
    "contract_lot_number",
    "contracts_spgz_name",
    "contracts_contract_subject",
    "contracts_contract_id_2_match",
    "contracts_lot_number_2_match",
]


def match_names(item_names: DataFrame, subjects: Searchable) -> DataFrame:
    """One row per matched item name with its two best contract lots.

    The columns of the second one are blank when a name has only one.
    """
    hits = top_k_of(item_names.select(F.col("item_name").alias("query")), subjects)

    def of(rank: int, column: str) -> F.Column:
        return F.max(F.when(F.col("rank") == rank, F.col(column).cast("string")))

    def second(column: str) -> F.Column:
        return F.when(F.max("rank") > 1, of(2, column)).otherwise("")

    values = [of(1, "contract_id"), of(1, "lot_number"), of(1, "spgz_name"), of(1, "contract_subject"), second("contract_id"), second("lot_number")]
    return hits.groupBy(F.col("query").alias("item_name")).agg(*[v.alias(c) for v, c in zip(values, NAME_MATCH, strict=True)])


def attach_matches(lines: DataFrame, matches: DataFrame, id_name: str, item_name: str) -> DataFrame:
    """One row per line with the match of its item name; nulls where there is none."""
    known = matches.withColumn("_hit", F.lit(True))
    joined = lines.select("id", "item_name").join(known, "item_name", "left")
    return joined.select(F.col("id").alias(id_name), F.col("item_name").alias(item_name), *NAME_MATCH, F.col("_hit").isNotNull().alias("matched"))


def written_matches(contracts: DataFrame, *tables: DataFrame) -> DataFrame:
    """Matches of all item names of the tables, each name searched once.

    They are written, so that a join can split an item name with very many lines.
    """
    names = reduce(lambda a, b: a.unionByName(b), [lines.select("item_name") for lines in tables])
    return materialize(match_names(names, searchable_subjects(contracts)), "item-name-matches")


def match_lines(lines: DataFrame, contracts: DataFrame, id_name: str, item_name: str, matches: DataFrame | None = None) -> DataFrame:
    """One row per line with its first and second contract hit; every distinct item name is searched once.

    ``matches`` are the ``written_matches`` of a job that searches the names of several tables together.
    """
    return attach_matches(lines, matches or written_matches(contracts, lines), id_name, item_name)


def match_ledger_to_contracts(ledger: DataFrame, contracts: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    return match_lines(ledger, contracts, "financial_id", "financial_item_name", matches)


def match_assets_to_contracts(register: DataFrame, contracts: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    return match_lines(register, contracts, "balances_id", "balances_item_name", matches)


def _match_columns(match: DataFrame, id_name: str) -> DataFrame:
    return match.select(
        F.col(id_name).alias("_line_id"),
        F.col("contracts_contract_id").alias("contract_id_match_1"),
        F.col("contract_lot_number").alias("lot_number_match_1"),
        F.col("contracts_contract_id_2_match").alias("contract_id_match_2"),
        F.col("contracts_lot_number_2_match").alias("lot_number_match_2"),
    )


MATCH_COLUMNS = ["contract_id_match_1", "lot_number_match_1", "contract_id_match_2", "lot_number_match_2"]
REGISTER_COLUMNS = ["id", "account_number", "report_date", "item_name", "quantity", "price", "total_price"]


def enrich_ledger_with_matches(ledger: DataFrame, match: DataFrame) -> DataFrame:
    """Wide ledger lines with their first and second contract match (null when unmatched)."""
    m = _match_columns(match, "financial_id")
    joined = ledger.join(m, ledger.id == m._line_id, "left")
    head = [
        "id",
        "account_number",
        "subcategory_by_account_number",
        "report_date",
        "responsible_person_id",
        "responsible_person",
        "ref_code",
        "item_name",
        "turnovers_debit_quantity",
        "turnovers_credit_quantity",
        "saldo_end_debit_quantity",
        "turnovers_debit_price",
        "turnovers_credit_price",
        "saldo_end_debit_price",
    ]
    kept = [
        "saldo_start_debit_quantity",
        "saldo_start_credit_quantity",
        "saldo_end_credit_quantity",
        "saldo_start_debit_price",
        "saldo_start_credit_price",
        "saldo_end_credit_price",
    ]
    return joined.select(*MATCH_COLUMNS, *head, *kept)


def enrich_assets_with_matches(register: DataFrame, match: DataFrame) -> DataFrame:
    """Register lines with their first and second contract match; every register column kept."""
    m = _match_columns(match, "balances_id")
    joined = register.join(m, register.id == m._line_id, "left")
    rest = [c for c in register.columns if c not in REGISTER_COLUMNS]
    return joined.select(*MATCH_COLUMNS, *REGISTER_COLUMNS, *rest)
