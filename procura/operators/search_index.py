"""One stored term index of all searchable texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions.text import analyzed_terms


def field_postings(docs: DataFrame, index_name: str, text_col: str, stem: bool) -> DataFrame:
    """Postings of a field: distinct text, number of documents with it, its length, term and frequency.

    Each text also has one row without a term, so texts that hold no words still count.
    """
    texts = docs.where(F.col(text_col).isNotNull()).groupBy(F.col(text_col).alias("doc_text")).agg(F.count(F.lit(1)).alias("copies"))
    terms = texts.withColumn("terms", analyzed_terms(F.col("doc_text"), stem))
    marked = F.concat(F.array(F.lit(None).cast("string")), "terms")
    exploded = terms.select("doc_text", "copies", F.size("terms").alias("doc_length"), F.explode(marked).alias("term"))
    counted = exploded.groupBy("doc_text", "term").agg(
        F.count("term").alias("tf"), F.max("doc_length").alias("doc_length"), F.max("copies").alias("copies")
    )
    return counted.select(F.lit(index_name).alias("index_name"), F.lit(text_col).alias("field"), "*")


def all_postings(fields: list[tuple[str, str, DataFrame, bool]]) -> DataFrame:
    """Postings of several fields: (index name, text column, documents, whether words are stemmed)."""
    return reduce(lambda a, b: a.unionByName(b), [field_postings(docs, name, column, stem) for name, column, docs, stem in fields])


def index_statistics(postings: DataFrame) -> DataFrame:
    """Per field and term: documents and occurrences, beside the field's documents and terms."""
    with_term = F.col("term").isNotNull()
    totals = postings.where(~with_term).groupBy("index_name", "field").agg(
        F.sum("copies").alias("n_docs"), F.sum(F.col("copies") * F.col("doc_length")).alias("total_terms")
    )
    per_term = postings.where(with_term).groupBy("index_name", "field", "term").agg(
        F.sum("copies").alias("doc_freq"), F.sum(F.col("copies") * F.col("tf")).alias("occurrences")
    )
    return per_term.join(totals, ["index_name", "field"]).select(
        "index_name", "field", "term", "doc_freq", "occurrences", "n_docs", "total_terms"
    )
