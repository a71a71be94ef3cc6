"""Cleaning, dimension and data-quality jobs: ``job(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procura.operators import assets as A
from procura.operators import catalog as K
from procura.operators import contracts as C
from procura.operators import ledger as L
from procura.operators import quality as Q
from procura.operators.restrictions import restriction_text as _restriction_text
from procura.sources.schemas import RAW_SCHEMAS
from procura.sources.tables import read_ledgers, read_table


def ledger_union(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.ledger_union(read_ledgers(spark, base_dir))


def build_financial_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.build_financial_ledger(read_ledgers(spark, base_dir))


def _assets(spark: SparkSession, base_dir: str):
    return (
        read_table(spark, base_dir, "assets_101"),
        read_table(spark, base_dir, "assets_105"),
        read_table(spark, base_dir, "assets_21"),
    )


def asset_union(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.asset_union(*_assets(spark, base_dir))


def build_asset_register(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.build_asset_register(*_assets(spark, base_dir))


def build_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.build_classifier(read_table(spark, base_dir, "positions"), read_table(spark, base_dir, "categories"))


def build_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.build_offers(read_table(spark, base_dir, "offers"))


def uniqueness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.profile_tables({name: read_table(spark, base_dir, name) for name in RAW_SCHEMAS})


def approx_uniqueness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.profile_tables({name: read_table(spark, base_dir, name) for name in RAW_SCHEMAS}, approx=True)


def classifier_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.classifier_profile(build_classifier(spark, base_dir))


def offer_contract_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    contracts = C.distinct_contract_rows(read_table(spark, base_dir, "contract_lots"))
    return K.offer_contract_coverage(build_offers(spark, base_dir), contracts)


def contract_offer_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    facts = C.contract_date_facts(C.distinct_contract_rows(read_table(spark, base_dir, "contract_lots")))
    return K.contract_offer_rollup(facts, build_offers(spark, base_dir))


def restriction_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return _restriction_text(read_table(spark, base_dir, "restrictions"))


def contract_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract rows before and after de-duplication: rows, distinct rows, distinct lot keys."""
    renamed = C.rename_contract_lots(read_table(spark, base_dir, "contract_lots"))
    return Q.load_report({"raw": renamed, "cleaned": C.build_contracts(read_table(spark, base_dir, "contract_lots"))}, list(C.CONTRACT_KEY))


def offer_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offer rows before and after de-duplication: rows, distinct rows, distinct (contract, offer, characteristics)."""
    offers = read_table(spark, base_dir, "offers")
    raw = offers.select(
        "*", offers.reg_num.cast("string").alias("contract_id"), offers.characteristic_name.alias("characteristics")
    )
    return Q.load_report({"raw": raw, "cleaned": build_offers(spark, base_dir)}, ["contract_id", "ste_name", "characteristics"])


def ledger_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows in long form and in the wide table: rows, distinct rows, distinct line keys."""
    ledgers = read_ledgers(spark, base_dir)
    long_rows = ledgers[0].unionByName(ledgers[1]).unionByName(ledgers[2])
    wide = build_financial_ledger(spark, base_dir).drop("id")
    return Q.load_report({"long": long_rows, "wide": wide}, L.LINE_KEY)
