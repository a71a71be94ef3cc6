"""Line ids and contract matches agree however Spark partitions the data."""

import pytest
from pyspark.sql import functions as F

from procura.functions.cleaning import blank_zero_cast
from procura.functions.ids import with_stable_ids
from procura.functions.text import word_tokens
from procura.operators import matching as M
from procura.operators import quality as Q

LEDGER_VALUES = [f"{kind}_{measure}" for measure in ("quantity", "price") for kind in (
    "turnovers_debit", "turnovers_credit", "saldo_end_debit", "saldo_start_debit", "saldo_start_credit", "saldo_end_credit")]


@pytest.fixture
def many_partitions(spark):
    """Adaptive execution that merges partitions by size, and so differently for wide and narrow plans."""
    own = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    before = {key: spark.conf.get(key) for key in own}
    for key, value in own.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_match_belongs_to_the_line(spark, many_partitions):
    names = F.concat(F.lit("item"), F.col("id") % 700)
    raw = spark.range(6000).select(names.alias("item_name"), F.col("id").alias("ref_code"), F.repeat(F.lit("x"), 200).alias("responsible_person")).distinct()
    lines = with_stable_ids(raw, ["item_name", "ref_code"])
    for column in ("account_number", "subcategory_by_account_number", "report_date", "responsible_person_id", *LEDGER_VALUES):
        lines = lines.withColumn(column, F.lit(1))
    hit = F.concat(F.lit("contract of "), F.col("item_name"))
    match = lines.select(F.col("id").alias("financial_id"), hit.alias("contracts_contract_id"), F.lit("1").alias("contract_lot_number"),
                         F.lit("").alias("contracts_contract_id_2_match"), F.lit("").alias("contracts_lot_number_2_match"))
    rows = M.enrich_ledger_with_matches(lines, match).collect()
    assert len(rows) == 6000 and len({r["id"] for r in rows}) == 6000
    assert all(r["contract_id_match_1"] == "contract of " + r["item_name"] for r in rows)


@pytest.mark.parametrize("text", ["NaN", "Infinity", "12d", "1,5"])
def test_amounts_that_are_no_numbers_fail(spark, text):
    with pytest.raises(Exception, match="not a number"):
        spark.createDataFrame([(text,)], "t string").select(blank_zero_cast("t", "double")).collect()


def test_words_keep_joined_letters_and_lose_format_characters(spark):
    rows = spark.createDataFrame([("про­тивогаз д‘арт а․б 3,5 м/с",)], "t string").select(word_tokens(F.col("t"))).first()
    assert rows[0] == ["противогаз", "д‘арт", "а․б", "3,5", "м", "с"]


def test_empty_table_has_zero_rows(spark):
    assert Q.uniqueness(spark.createDataFrame([], "a int"), ["a"], "t").first()["rows"] == 0


def test_zero_width_spaces_and_chinese_characters_end_words(spark):
    text = "стол​стул бума⁠га А4中文かな 漢"
    rows = spark.createDataFrame([(text,)], "t string").select(word_tokens(F.col("t"))).first()
    assert rows[0] == ["стол", "стул", "бумага", "а4", "中", "文", "か", "な", "漢"]
