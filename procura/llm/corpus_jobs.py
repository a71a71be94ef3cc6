"""Corpus jobs over a folder of tables: ``job(spark, folder) -> DataFrame``.

Each applies one operator with its production parameters to a whole table and
returns one row per document, vector or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm import (
    byte_bpe,
    embedding_dedup,
    language_id,
    license_scan,
    line_dedup,
    lm_scoring,
    ngram_join,
    packing,
    quality_classifier,
    quality_rules,
    ranked_search,
    token_counts,
)
from procura.llm.packing import default_tokenizer
from procura.llm.tables import read_corpus_table


def id_remainder(doc_id: Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def documents_by_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    return quality_rules.assess_documents(read_corpus_table(spark, folder, "documents"))


def learned_quality(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> quality_classifier.AttentionClassifier:
    """Quality model of the labels, without every fifth document, which stays held out."""
    labels = read_corpus_table(spark, folder, "labels").where(id_remainder(F.col("doc_id"), 5) != 0)
    return quality_classifier.learn_quality(docs or read_corpus_table(spark, folder, "documents"), labels)


def documents_by_quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, marked if its label was held out."""
    scored = quality_classifier.score_documents(read_corpus_table(spark, folder, "documents"), learned_quality(spark, folder))
    return scored.select("doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")


def documents_by_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Loss of every document under a model of the good documents less its loss under a model of all."""
    docs = read_corpus_table(spark, folder, "documents")
    good = read_corpus_table(spark, folder, "labels").where("quality = 1")
    return lm_scoring.score_documents(docs, lm_scoring.learn_models(docs, good))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document under links of 75 % shared five-word shingles."""
    return ngram_join.jaccard_components(read_corpus_table(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector under a cosine of 0.98 within its label."""
    return embedding_dedup.near_duplicate_vectors(read_corpus_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned without every third document, which stays held out."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    languages = language_id.learn_languages(docs.where(~held_out))
    predicted = language_id.predict_languages(docs, languages)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(read_corpus_table(spark, folder, "documents"), default_tokenizer("piece_bpe_32k.model"))


def document_byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE round trip of every document: token count and digests of ids and decoded bytes."""
    return byte_bpe.round_trip_digests(read_corpus_table(spark, folder, "documents"), default_tokenizer("byte_bpe_50k.tiktoken"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Placement of all documents in training sequences of 4,096 tokens."""
    return packing.pack_documents(read_corpus_table(spark, folder, "documents"), default_tokenizer("word_bpe_49k.json"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of line runs of 50 words or more, and how many lines went."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_runs(docs)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices of every document, also misspelt ones."""
    return license_scan.license_summary(license_scan.find_notices(read_corpus_table(spark, folder, "documents")))


def documents_like_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best, to look for passages that leaked into the corpus."""
    return ranked_search.search_documents(read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "benchmark"))
