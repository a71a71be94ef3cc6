"""Matches kept per item name, appends that a rerun can't double; all rows are made up here."""

import os
from collections import Counter

from support import data_root, spark_rows

from procura.operators.matching import attach_matches, match_lines
from procura.plans import stored_jobs, table_jobs
from procura.plans.stored_matches import match_new_names

LOTS = "contract_id string, lot_number int, spgz_name string, contract_subject string"


def names(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "item_name string")


def test_only_unseen_names_are_searched(spark, tmp_path):
    contracts = spark.createDataFrame([("1", 1, "a", "бумага белая"), ("2", None, "b", "бумага"), ("3", 4, "c", "стол")], LOTS)
    folder = str(tmp_path)
    first = match_new_names(names(spark, "бумага", "бумага", "лампа", None), contracts, folder)
    second = match_new_names(names(spark, "бумага", "стол дубовый"), contracts, folder)
    again = match_new_names(names(spark, "бумага", "стол дубовый", None), contracts.orderBy("spgz_name"), folder)
    assert (first.searched, second.searched, again.searched) == (2, 1, 0)

    lines = names(spark, "бумага", "стол дубовый", "лампа", None).selectExpr("item_name", "monotonically_increasing_id() AS id")
    whole = match_lines(lines, contracts, "line", "name")
    assert Counter(spark_rows(attach_matches(lines, again.matched(), "line", "name"))) == Counter(spark_rows(whole))

    # Other contracts renew the stored names too, not only those delivered.
    renewed = match_new_names(names(spark, "стул"), contracts.where("contract_id != '2'"), folder)
    assert renewed.searched == 4 and renewed.names.count() == 4
    assert {r["item_name"]: r["contracts_contract_id"] for r in renewed.names.collect()} == {"бумага": "1", "стол дубовый": "3", "лампа": None, "стул": None}


def test_second_hit_without_a_lot_number_is_no_missing_hit(spark):
    contracts = spark.createDataFrame([("1", 1, "a", "бумага"), ("2", None, "b", "бумага"), ("3", 4, "c", "стол")], LOTS)
    lines = spark.createDataFrame([(1, "бумага"), (2, "стол"), (3, "лампа")], "id long, item_name string")
    rows = {r["line"]: (r["contracts_contract_id_2_match"], r["contracts_lot_number_2_match"]) for r in match_lines(lines, contracts, "line", "name").collect()}
    assert rows == {1: ("2", None), 2: ("", ""), 3: (None, None)}


def test_classifier_loaded_twice_stays_the_same(spark, tmp_path):
    base, folder = os.path.join(data_root(), "sf0.001"), f"{tmp_path}/classifier"
    profile = stored_jobs.load_classifier(spark, base, folder).first()
    assert stored_jobs.load_classifier(spark, base, folder).first() == profile
    assert Counter(spark_rows(spark.read.parquet(folder))) == Counter(spark_rows(table_jobs.build_classifier(spark, base)))
