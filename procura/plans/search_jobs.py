"""Search jobs over the raw tables of a folder: ``job(spark, base_dir) -> DataFrame``.

Queries are the distinct item names typed in the ledgers (or the product
names of the contracts); documents are built from the tables, so the work
grows with the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions.text import stem_word, word_tokens
from procura.operators import search as S
from procura.operators.contracts import contract_date_facts, product_contract_stats
from procura.operators.spelling import nearest_names
from procura.plans import contract_jobs, ledger_jobs, table_jobs
from procura.session import materialize, new_folder
from procura.sources.sinks import replace_table
from procura.sources.tables import read_ledgers, read_search_requests, read_table


def ledger_item_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-null item names of the three ledgers, as typed."""
    names = reduce(lambda a, b: a.unionByName(b), [t.select("item_name") for t in read_ledgers(spark, base_dir)])
    return names.where(F.col("item_name").isNotNull()).select(F.col("item_name").alias("query")).distinct()


def tokenize_postings(spark: SparkSession, base_dir: str, postings_dir: str | None = None) -> DataFrame:
    """Term postings of product position names (no stemming), one row per (position, term).

    They are written to ``postings_dir``, where ``read_current`` finds them.
    """
    docs = read_table(spark, base_dir, "positions").where(F.col("spgzname").isNotNull())
    terms = docs.select("global_id", word_tokens(F.col("spgzname")).alias("terms"))
    n_docs = terms.agg(F.count(F.lit(1))).scalar()
    avgdl = terms.agg(F.avg(F.size("terms")).cast("double")).scalar()
    per_term = (
        terms.select("global_id", F.size("terms").cast("int").alias("doc_len"), F.explode("terms").alias("term"))
        .groupBy("global_id", "term")
        .agg(F.count(F.lit(1)).cast("int").alias("tf"), F.max("doc_len").alias("doc_len"))
    )
    counted = materialize(per_term, "position-terms")
    doc_freq = counted.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    rows = counted.join(doc_freq, "term").select(
        "global_id", "term", "tf", "doc_len", "df", n_docs.alias("n_docs"), avgdl.alias("avgdl")
    )
    return spark.read.schema(rows.schema).parquet(replace_table(rows, postings_dir or new_folder(spark, "position-postings")))


def stem_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct Russian word of the searchable texts (subjects, product and restriction names) with its stem."""
    lots = read_table(spark, base_dir, "contract_lots")
    restrictions = read_table(spark, base_dir, "restrictions")
    texts = (
        lots.select(F.col("contract_subject").alias("t"))
        .unionByName(lots.select(F.col("spgz_name").alias("t")))
        .unionByName(restrictions.select(F.col("name").alias("t")))
    )
    words = texts.select(F.explode(word_tokens(F.col("t"))).alias("word")).where(F.col("word").rlike("[а-яё]")).distinct()
    return words.select("word", stem_word(F.col("word")).alias("stem"))


def search_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five best classifier rows per ledger item: max(category-name score, 2 x position-name score)."""
    docs = table_jobs.build_classifier(spark, base_dir).select("kpgz_code", "kpgz_name", "spgz_code", "spgz_name")
    return S.top_k_fields(
        ledger_item_queries(spark, base_dir),
        docs,
        {"kpgz_name": 1.0, "spgz_name": 2.0},
        k=5,
        order_cols=["spgz_code", "kpgz_code"],
        stem=False,
    )


def search_storage_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five products per ledger item whose storage-cost summary name fits best (no stemming)."""
    docs = ledger_jobs.storage_cost_stats(spark, base_dir)
    return S.top_k(ledger_item_queries(spark, base_dir), docs, "category", 5, ["category"], stem=False)


def contract_hits(spark: SparkSession, base_dir: str, queries: DataFrame, k: int) -> DataFrame:
    return product_hits(contract_jobs.product_contract_stats(spark, base_dir), queries, k)


def product_hits(products: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    return S.top_k(queries, products, "spgz_name", k, ["spgz_name"], stem=True)


def search_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five products per ledger item whose contract summary name fits best under Russian stemming."""
    return contract_hits(spark, base_dir, ledger_item_queries(spark, base_dir), 5)


def restriction_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best restriction entry per product name of the contracts (stemmed relevance of the entry name)."""
    queries = contract_jobs.contracts_table(spark, base_dir, "spgz_name").select(F.col("spgz_name").alias("query"))
    docs = read_table(spark, base_dir, "restrictions")
    hits = S.top_k(queries, docs, "name", 1, ["entity_id", "okpd2_code", "restrictions"], stem=True)
    return hits.select("query", "entity_id", "okpd2_code", "name", "doughters", "restrictions", "score")


def search_restrictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return restriction_hits(spark, base_dir)


def resolve_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical product name (rank-1 contract summary hit) per free-text request; null when none."""
    requests = ledger_item_queries(spark, base_dir)
    best = contract_hits(spark, base_dir, requests, 1).select(F.col("query").alias("_q"), "spgz_name")
    return requests.join(best, requests.query == best._q, "left").select("query", "spgz_name")


def search_distinct_top5(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to five distinct non-empty product names per typed text, in relevance order of the top 100 hits."""
    hits = contract_hits(spark, base_dir, ledger_item_queries(spark, base_dir), 100)
    first_seen = (
        hits.where(F.col("spgz_name") != F.lit(""))
        .groupBy("query", "spgz_name")
        .agg(F.min("rank").alias("first_rank"))
    )
    per_query = Window.partitionBy("query").orderBy("first_rank")
    return (
        first_seen.withColumn("position", F.row_number().over(per_query).cast("int"))
        .where(F.col("position") <= 5)
        .select("query", "position", "spgz_name")
    )


def resolve_search_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product that each typed request means: the nearest spelling, else the best hit by its words."""
    requests = read_search_requests(spark, base_dir).where("request_text IS NOT NULL").select(F.col("request_text").alias("text")).distinct()
    contracts = contract_jobs.stored_lots(spark, base_dir, *contract_jobs.FACT_COLUMNS)
    products = contracts.groupBy(F.col("spgz_name").alias("name")).agg(F.count("*").alias("weight"))
    spelled = materialize(nearest_names(requests, products), "spelled-requests").withColumn("found_by", F.lit("spelling"))
    others = requests.join(spelled, "text", "left_anti").select(F.col("text").alias("query"))
    hits = product_hits(product_contract_stats(contract_date_facts(contracts)), others, 1)
    found = hits.select(F.col("query").alias("text"), F.col("spgz_name").alias("name"), F.lit("words").alias("found_by"))
    together = spelled.unionByName(found, allowMissingColumns=True)
    return requests.join(together, "text", "left").select(F.col("text").alias("request_text"), F.col("name").alias("spgz_name"), "found_by", "distance", "candidates")
