"""Product classifier, catalogue offers and their link to contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.constants import UNKNOWN
from procura.functions.cleaning import blank_to_default, code_name
from procura.functions.numbers import mean_half_away, ratio_of_means_half_away


def parent_category_id(kpgzparent) -> F.Column:
    """Digits right after the first 'global_id=' of the parent reference; null when none."""
    found = F.regexp_extract(kpgzparent, r"global_id=([0-9]+)", 1)
    return F.when(found != F.lit(""), found)


def build_classifier(positions: DataFrame, categories: DataFrame) -> DataFrame:
    """Full outer join of product positions to categories on the id in the parent reference.

    Positions without a category and categories without a position are kept.
    Positions that name no parent can't match, so they are added after the join
    instead of meeting in one of its partitions.
    """
    pos = positions.select(
        F.col("global_id").alias("spgz_code"),
        F.col("spgzname").alias("spgz_name"),
        parent_category_id(F.col("kpgzparent")).alias("parent_id"),
    )
    cat = categories.select(
        F.col("kpgzcode").alias("kpgz_code"),
        F.col("kpgzname").alias("kpgz_name"),
        F.col("global_id").alias("kpgz_global_id"),
    )
    named = pos.where(F.col("parent_id").isNotNull())
    joined = named.join(cat, named.parent_id == cat.kpgz_global_id, "full").drop("parent_id")
    alone = pos.where(F.col("parent_id").isNull()).drop("parent_id")
    return joined.unionByName(alone, allowMissingColumns=True).select(
        "kpgz_code", "kpgz_name", "spgz_code", "spgz_name", "kpgz_global_id"
    )


OFFER_COLUMNS = [
    "contract_id",
    "ste_name",
    "characteristics",
    "category",
    "spgz_code",
    "spgz_name",
    "kpgz_code",
    "kpgz_name",
    "price",
    "kpgz_code_name",
    "spgz_code_name",
]


def build_offers(offers: DataFrame) -> DataFrame:
    """Distinct catalogue offers with names, unknown-defaults and code-name labels."""
    rows = offers.distinct()
    cleaned = rows.select(
        F.col("reg_num").cast("string").alias("contract_id"),
        "ste_name",
        F.col("characteristic_name").alias("characteristics"),
        blank_to_default("final_category").alias("category"),
        F.coalesce(F.col("spgz_code").cast("string"), F.lit(UNKNOWN)).alias("spgz_code"),
        blank_to_default("spgz").alias("spgz_name"),
        blank_to_default("kpgz_code").alias("kpgz_code"),
        blank_to_default("kpgz").alias("kpgz_name"),
        F.coalesce(F.col("reference_price"), F.lit(0)).cast("decimal(15,2)").alias("price"),
    )
    return cleaned.select(
        "*",
        code_name("kpgz_code", "kpgz_name").alias("kpgz_code_name"),
        code_name("spgz_code", "spgz_name").alias("spgz_code_name"),
    )


def offer_contract_coverage(offers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Offers whose contract id exists among the contracts: total, matched, unmatched.

    The contract side is reduced to its distinct ids first (partial aggregate),
    so the join never fans out.
    """
    ids = contracts.select("contract_id").where(F.col("contract_id").isNotNull()).distinct().withColumn("_hit", F.lit(1))
    joined = offers.select("contract_id").join(ids, "contract_id", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("_hit").alias("matched"),
    ).select("total", "matched", (F.col("total") - F.col("matched")).alias("unmatched"))


def product_name_audit(contracts: DataFrame, positions: DataFrame) -> DataFrame:
    """Each spelling of a product name in the contracts beside the official name of its code.

    The verdict tells spellings that differ in case and white space only from
    other names. ``spellings`` counts the names used with a code.
    """

    def plain(name: str) -> F.Column:
        return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))

    names = contracts.groupBy("spgz_code", "spgz_name").agg(
        F.count(F.lit(1)).alias("lots"), F.coalesce(F.sum("contract_price"), F.lit(0)).cast("decimal(25,2)").alias("total_price")
    )
    official = positions.groupBy(F.col("global_id").alias("spgz_code")).agg(F.max("spgzname").alias("official_name"))
    used = names.where(F.col("spgz_code").isNotNull()).groupBy("spgz_code").agg(F.count("spgz_name").alias("spellings"))
    verdict = (
        F.when(F.col("spgz_name").isNull() | F.col("official_name").isNull(), "unknown")
        .when(F.col("spgz_name") == F.col("official_name"), "same")
        .when(plain("spgz_name") == plain("official_name"), "spelling")
        .otherwise("different")
    )
    return names.join(official, "spgz_code", "left").join(used, "spgz_code", "left").select(
        "spgz_code", "spgz_name", "official_name", verdict.alias("verdict"), "spellings", "lots", "total_price"
    )


def contract_offer_rollup(facts: DataFrame, offers: DataFrame) -> DataFrame:
    """Contract statistics averaged per (offer name, offer category, product).

    Step 1 summarises each (product, contract) over the date facts that list
    the contract; step 2 attaches the contract's offers and averages the
    summaries per group. ``last_contract_date`` is, by this report's
    definition, the smallest of the contracts' last dates.
    """
    per_contract = (
        facts.select(
            "spgz_name",
            F.explode("contract_ids").alias("contract_id"),
            "contracts_price",
            "next_contracts_delta",
            "contract_date",
        )
        .groupBy("spgz_name", "contract_id")
        .agg(
            mean_half_away(F.col("contracts_price")).cast("double").alias("avg_price"),
            F.ceil(F.avg("next_contracts_delta")).cast("double").alias("avg_delta"),
            ratio_of_means_half_away(F.col("contracts_price"), F.col("next_contracts_delta"))
            .cast("double")
            .alias("price_per_day"),
            F.min("contract_date").alias("first"),
            F.max("contract_date").alias("last"),
        )
    )
    offer_keys = offers.select("contract_id", "ste_name", F.col("category").alias("ste_category"))
    joined = per_contract.join(offer_keys, "contract_id", "left")
    return joined.groupBy(
        F.coalesce(F.col("ste_name"), F.lit("")).alias("ste_name"),
        F.coalesce(F.col("ste_category"), F.lit("")).alias("ste_category"),
        "spgz_name",
    ).agg(
        F.sort_array(F.collect_list("contract_id")).alias("contract_ids"),
        F.avg("avg_price").alias("avg_contracts_price"),
        F.avg("avg_delta").alias("avg_contracts_delta"),
        F.avg("price_per_day").alias("avg_price_per_day"),
        F.min("first").alias("first_contract_date"),
        F.min("last").alias("last_contract_date"),
    )
