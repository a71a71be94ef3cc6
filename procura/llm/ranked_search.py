"""Ranked lexical search of many queries over all documents, by masks of matched terms.

Two passes read the documents, and nothing but counts and best hits is
shuffled. The first counts documents and the query terms in them. In the second
every task takes its documents in blocks: the terms of a query that a document
holds form a bit mask, documents with the same mask share an upper bound of
their score, and masks are evaluated by descending bound until no other one can
reach the query's best ``k``.

Queries are held by every task, so they come in blocks of at most
``BLOCK_TERMS`` terms; each block reads the documents anew.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from procura.llm.plain_words import plain_words

BLOCK_TERMS = 50_000
# Cells (query terms x documents) that a task scores at once.
CELLS = 12_000_000
NO_ID = np.iinfo(np.int64).max
# Groups of tasks whose hits are merged before all meet.
MERGE_GROUPS = 64
FOUND = ["item_id", "item", "part", "score", "doc_id"]

Item = tuple[Any, Counter]


def query_blocks(items: DataFrame, most: int = BLOCK_TERMS) -> Iterator[list[Item]]:
    """(item_id, terms with repeats) of all items that have terms, in blocks of at most ``most`` terms or one item."""
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        terms = Counter(plain_words(row["text"]))
        if block and size + len(terms) > most:
            yield block
            block, size = [], 0
        if terms:
            block.append((row["item_id"], terms))
            size += len(terms)
    if block:
        yield block


def _term_ids(texts: list[str | None], known: dict[bytes, int]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Number of terms of each text, and the ids of those that are known."""
    sizes, ids = np.zeros(len(texts), np.int64), []
    for i, text in enumerate(texts):
        words = plain_words(text)
        sizes[i] = len(words)
        found = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
        ids.append(found[found >= 0])
    return sizes, ids


def corpus_counts(docs: DataFrame, terms: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        totals = np.zeros(len(known) + 2, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                (size,), (ids,) = _term_ids([text.as_py()], known)
                totals[-2:] += (size > 0, size)
                totals[np.unique(ids)] += 1
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], ["term", "n"])

    totals = np.zeros(len(terms) + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        totals[row["term"]] = row["n"]
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def mask_groups(held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For terms x documents: a document of each distinct mask of held terms, and the mask number of each document."""
    bits = np.packbits(held, axis=0)
    words = np.zeros((held.shape[1], -(-len(bits) // 8) * 8), np.uint8)
    words[:, : len(bits)] = bits.T
    first, group = np.zeros(1, np.int64), np.zeros(held.shape[1], np.int64)
    for column in words.view(np.uint64).T:
        _, part = np.unique(column, return_inverse=True)
        _, first, group = np.unique(group * held.shape[1] + part, return_index=True, return_inverse=True)
    return first, group


class BestHits:
    """The ``k`` best documents of each query so far: by score, then by id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = [np.zeros(0, np.int64)] * queries
        self.ids = [np.zeros(0, np.int64)] * queries

    def least(self, query: int) -> int:
        """Score that a further document must reach."""
        return int(self.scores[query][-1]) if len(self.scores[query]) == self.k else 1

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[query], scores]), np.concatenate([self.ids[query], ids])
        best = np.lexsort((ids, -scores))[: self.k]
        best = best[scores[best] > 0]
        self.scores[query], self.ids[query] = scores[best], ids[best]


def rank_block(best: BestHits, queries: list[tuple[np.ndarray, np.ndarray]], shares: np.ndarray, doc_ids: np.ndarray) -> None:
    """Add a block of documents to the best hits.

    ``shares`` (terms x documents) is what a term of weight 1 adds to a
    document's score; queries are terms with weights.
    """
    highest = shares.max(axis=1).astype(np.int64)
    for number, (terms, weights) in enumerate(queries):
        least = best.least(number)
        if (weights * highest[terms]).sum() < least:
            continue
        own = shares[terms]
        held = own > 0
        first, group = mask_groups(held)
        bounds = (weights * highest[terms]) @ held[:, first]
        order = np.argsort(-bounds, kind="stable")
        sizes, at = np.bincount(group, minlength=len(first))[order], 0
        while at < len(order) and bounds[order[at]] >= least:
            # Enough masks for k documents; then the k-th score so far tells which others can matter.
            until = at + 1 + int(np.searchsorted(np.cumsum(sizes[at:]), best.k))
            chosen = np.zeros(len(first), bool)
            chosen[order[at:until]] = bounds[order[at:until]] >= least
            docs = np.flatnonzero(chosen[group])
            best.add(number, weights @ own[:, docs].astype(np.int64), doc_ids[docs])
            at, least = until, best.least(number)


def _search(docs: DataFrame, block: list[Item], item_type: DataType, k: int) -> DataFrame:
    """Best hits of every group of tasks for the items of one block."""
    terms = {term: i for i, term in enumerate(sorted(set().union(*(t for _, t in block))))}
    n_docs, n_terms, holding = corpus_counts(docs, terms)
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding]
    queries = [(np.array([terms[t] for t in own]), np.array([n * weight[terms[t]] for t, n in own.items()], np.int64)) for _, own in block]
    shared = docs.sparkSession.sparkContext.broadcast((terms, queries))
    item_ids, width = pa.array([item_id for item_id, _ in block], to_arrow_type(item_type)), max(16, min(4096, CELLS // len(terms)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, queries = shared.value
        best = BestHits(len(queries), k)
        for whole in batches:
            for at in range(0, whole.num_rows, width):
                batch = whole.slice(at, width)
                sizes, ids = _term_ids(batch.column("text").to_pylist(), known)
                cells = np.concatenate(ids) * len(sizes) + np.repeat(np.arange(len(sizes)), list(map(len, ids)))
                shares = np.bincount(cells, minlength=len(known) * len(sizes))
                filled = np.flatnonzero(shares)
                times = shares[filled]
                length = np.array([75 + 25 * size * n_docs // max(n_terms, 1) for size in sizes.tolist()], np.int64)
                shares = np.zeros(len(shares), np.int32)
                shares[filled] = 1_000_000_000 * times // (1000 * times + 12 * length[filled % len(sizes)])
                doc_ids = batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy()
                rank_block(best, queries, shares.reshape(len(known), len(sizes)), doc_ids)
        hits = list(map(len, best.ids))
        found = np.concatenate(best.ids)
        number = np.repeat(np.arange(len(hits)), hits)
        columns = [number, np.full(len(found), TaskContext.get().partitionId() % MERGE_GROUPS), np.concatenate(best.scores)]
        yield pa.RecordBatch.from_arrays([item_ids.take(pa.array(number)), *map(pa.array, columns), pa.array(found, mask=found == NO_ID)], FOUND)

    kinds = [item_type.simpleString(), "long", "long", "long", "long"]
    found = docs.select("doc_id", "text").mapInArrow(search, ", ".join(map(" ".join, zip(FOUND, kinds, strict=True))))
    for keys in (["item", "part"], ["item"]):
        order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("item_id", "rank", F.col("doc_id").cast(docs.schema["doc_id"].dataType), "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank (from 1), doc_id and score: the ``k`` best documents for the text of every item.

    A term's weight falls with the number of documents that hold it, its share
    of a score grows with its occurrences and falls with the document's length.
    Only scores above 0 count; equal ones rank by ascending doc_id, documents
    without id last. Rows are documents of their own, also repeated ones, and so
    are items. Texts without terms (null, empty) are never found and as items
    find nothing; empty tables give no rows; other columns are ignored.
    """
    parts = [_search(docs, block, items.schema["item_id"].dataType, k) for block in query_blocks(items)]
    if not parts:
        return docs.sparkSession.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")
    return reduce(DataFrame.unionByName, parts)
