"""Contract matches kept per item name, so that a new delivery searches only names not seen before."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from procura.operators.matching import CONTRACT_HIT_ORDER, NAME_MATCH, match_names, searchable_subjects
from procura.operators.search import Searchable
from procura.session import materialize
from procura.sources.sinks import read_appended

# A row per searched name; names without a match have nulls. ``contracts`` tells for which contracts a row holds.
STORED = StructType()
for _name in ["item_name", *NAME_MATCH, "contracts"]:
    STORED = STORED.add(_name, StringType())


@dataclass
class StoredMatches:
    """Matches of all item names seen so far, and how many names the last delivery had to search."""

    names: DataFrame
    searched: int

    def matched(self) -> DataFrame:
        return self.names.where(F.col("contracts_contract_id").isNotNull())


def contracts_version(contracts: DataFrame) -> str:
    """A text that changes with the contract lots that matches are searched in, not with their order."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *CONTRACT_HIT_ORDER).cast("decimal(38,0)")) for seed in (0, 1)]
    return "-".join(str(v or 0) for v in contracts.agg(F.count("*"), *sums).first())


def match_new_names(item_names: DataFrame, contracts: DataFrame, folder: str, subjects: Searchable | None = None) -> StoredMatches:
    """Match the names of a delivery that have no stored match, and store the new matches in ``folder``.

    When the contracts have changed, the stored names are searched again too.
    A delivery that stopped half way is completed by running it again. Several
    deliveries can share the ``searchable_subjects`` of the contracts.
    """
    spark, version = contracts.sparkSession, contracts_version(contracts)
    stored = read_appended(spark, folder, STORED)
    current = stored.where(F.col("contracts") == version)
    known = item_names.select("item_name").unionByName(stored.select("item_name")).where("item_name IS NOT NULL").distinct()
    new = materialize(known.join(current, "item_name", "left_anti"), "new-item-names")
    searched = new.count()
    if searched:
        found = new.join(match_names(new, subjects or searchable_subjects(contracts)), "item_name", "left").withColumn("contracts", F.lit(version))
        found.write.mode("append").partitionBy("contracts").parquet(folder)
    return StoredMatches(read_appended(spark, folder, STORED).where(F.col("contracts") == version).drop("contracts"), searched)
