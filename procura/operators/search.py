"""Batch BM25 search over DataFrames: postings, scoring and top-k per query.

There is no search server. Queries and documents are dealt into blocks of
bounded size, and every pair of a query block and a document block is a task of
its own that returns each query's best documents of the block.

Plan choices for scale:
- A (query, document) pair exists only as a number in a task's array, so
  shuffles and disk grow with the texts and never with the pairs that share a word.
- Documents keep only the words that some query asks for. Those that then hold
  the same words with the same weights score alike, so the k first of them (by
  the tie order) stand for all. Queries with the same words are searched once.
- Distinct texts carry a copy count and are written once before scoring, so every text is tokenized and stemmed once;
  corpus statistics (N, df, average length) still count every document.
- N and the average length are scalar subqueries (computed once, used as
  literals), not a join.
- Top-k uses ``row_number() <= k``, which Spark plans as a per-partition
  limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.constants import BM25_B, BM25_K1
from procura.functions.ids import with_stable_ids
from procura.functions.text import analyzed_terms
from procura.session import materialize, temporary_table

# Scores are rounded before ranking so that equal sums reached in another
# addition order tie exactly and fall to the tie-break columns.
SCORE_DECIMALS = 9

# Wider than the rounding unit, so that a score that ties the k-th one after rounding is kept.
BOUND_MARGIN = 1e-8

# Most queries and documents that one task scores against each other, and the least number of blocks of each.
QUERY_BLOCK = 1 << 15
DOC_BLOCK = 1 << 17
LEAST_BLOCKS = 4

# Within a task, most queries and documents of one matrix product.
QUERIES_AT_ONCE = 256
DOCS_AT_ONCE = 4096
FOUND = np.dtype([("query", np.int64), ("doc", np.int64), ("score", np.float64)])


def text_index(docs: DataFrame, text_col: str, stem: bool) -> tuple[DataFrame, DataFrame]:
    """Distinct non-null texts of a field and their weighted postings, each written once.

    Texts have a 64-bit key ``_text``, their content, document count and terms
    in alphabetical order; postings refer to them by key.
    """
    distinct = docs.where(F.col(text_col).isNotNull()).groupBy(F.col(text_col).alias("doc_text")).agg(F.count(F.lit(1)).alias("copies"))
    keyed = with_stable_ids(distinct, ["doc_text"], "_text")
    texts = materialize(keyed.select("_text", "doc_text", "copies", F.sort_array(analyzed_terms(F.col("doc_text"), stem)).alias("terms")), "texts")
    return texts, materialize(term_weights(texts), "postings")


def postings(texts: DataFrame) -> DataFrame:
    """(_text, term) with term frequency, document length and copy count.

    ``terms`` are sorted, so that each text counts its own words, without a shuffle.
    """
    numbers = F.transform("terms", lambda _, i: i)
    starts = F.filter(numbers, lambda i: (i == 0) | (F.get("terms", i) != F.get("terms", i - 1)))
    ends = F.concat(F.slice(starts, 2, F.size("terms")), F.array(F.size("terms")))
    counted = F.zip_with(starts, ends, lambda a, b: F.struct(F.get("terms", a).alias("term"), (b - a).cast("long").alias("tf")))
    words = texts.where(F.size("terms") > 0).select("_text", "copies", F.size("terms").alias("dl"), F.explode(counted).alias("word"))
    return words.select("_text", "word.term", "word.tf", "dl", "copies")


def term_weights(texts: DataFrame) -> DataFrame:
    """BM25 weight of every (text, term): idf * tf * (k1 + 1) / (tf + k1 * norm)."""
    post = postings(texts)
    n_docs = texts.agg(F.sum("copies").cast("double")).scalar()
    avgdl = texts.agg((F.sum(F.col("copies") * F.size("terms")) / F.sum("copies")).cast("double")).scalar()
    doc_freq = post.groupBy("term").agg(F.sum("copies").cast("double").alias("df"))
    idf = F.log(1 + (n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = 1 - BM25_B + BM25_B * F.col("dl") / avgdl
    weight = idf * F.col("tf") * (BM25_K1 + 1) / (F.col("tf") + BM25_K1 * norm)
    # Stored texts look small beside their postings, which must not be broadcast.
    return post.hint("merge").join(doc_freq, "term").select("_text", "term", weight.alias("weight"))


def query_index(queries: DataFrame, stem: bool) -> tuple[DataFrame, DataFrame]:
    """Distinct queries with a 64-bit key ``_query`` of their words, and these words with repeat counts, each written once.

    Queries that hold the same words in any order share a key.
    """
    distinct = queries.select("query").where(F.col("query").isNotNull()).distinct()
    split = materialize(distinct.select("query", F.sort_array(analyzed_terms(F.col("query"), stem)).alias("words")), "query-words")
    keyed = materialize(with_stable_ids(split.select("words").distinct(), ["words"], "_query"), "queries")
    terms = keyed.select("_query", F.explode("words").alias("term")).groupBy("_query", "term").agg(F.count(F.lit(1)).alias("qtf"))
    return split.join(keyed, "words").select("_query", "query"), materialize(terms, "query-terms")


def all_scores(q: DataFrame, weights: DataFrame) -> DataFrame:
    """(_query, _text, score) of every text that shares a term with the query."""
    # However small, a score above 0 is a hit, so it is tested before rounding.
    summed = q.join(weights, "term").groupBy("_query", "_text").agg(F.sum(F.col("qtf") * F.col("weight")).alias("score")).where(F.col("score") > 0)
    return summed.withColumn("score", F.round("score", SCORE_DECIMALS))


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Values of all lists of a column one after the other, and where each list starts, with the end of the last."""
    chunks = column.chunks
    lengths = np.concatenate([np.diff(c.offsets.to_numpy()) for c in chunks])
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in chunks]), np.append(0, np.cumsum(lengths))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _best_of_each(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best rows of every query, ties by document; a document found again counts once."""
    found = found[np.lexsort((found["doc"], -np.round(found["score"], SCORE_DECIMALS), found["query"]))]
    same = (found["query"][1:] == found["query"][:-1]) & (found["doc"][1:] == found["doc"][:-1])
    found = found[np.append(True, ~same)] if len(found) else found
    return found[np.arange(len(found)) - np.searchsorted(found["query"], found["query"]) < k]


def block_scorer(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Function that finds each query's ``k`` best documents of a block, ties by ascending ``_place``.

    A query is compared with the documents that hold its weightiest word, then
    with those that hold the next one, until the words left could not lift a
    document to the k-th best score (exact MaxScore pruning). Queries at the
    same word are scored together, as a matrix product.
    """

    def best(queries: pa.Table, docs: pa.Table) -> pa.Table:
        found = np.empty(0, FOUND)
        if queries.num_rows and docs.num_rows:
            docs = docs.sort_by("_place")
            terms, doc_starts = _lists(docs["terms"])
            weights, doc_lengths = _lists(docs["weights"])[0], np.diff(doc_starts)
            known, terms = np.unique(terms, return_inverse=True)
            by_term = np.argsort(terms, kind="stable")
            holders = np.repeat(np.arange(docs.num_rows), doc_lengths)[by_term]
            term_starts = np.searchsorted(terms[by_term], np.arange(len(known) + 1))
            most = np.maximum.reduceat(weights[by_term], term_starts[:-1])

            # Words of the queries that the block holds, the weightiest of a query first.
            asked, starts = _lists(queries["terms"])
            at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
            held = np.flatnonzero(known[at] == asked)
            query, word, times = np.repeat(np.arange(queries.num_rows), np.diff(starts))[held], at[held], _lists(queries["times"])[0][held]
            order = np.lexsort((-most[word] * times, query))
            query, word, times = query[order], word[order], times[order]
            starts = np.searchsorted(query, np.arange(queries.num_rows + 1))
            so_far = np.append(0, np.cumsum(most[word] * times))
            column = np.full(len(known), -1)

            def scored(part: np.ndarray, own: np.ndarray) -> np.ndarray:
                """The best of the documents ``own`` for a part of the queries."""
                lengths = starts[part + 1] - starts[part]
                words = _ranges(starts[part], lengths)
                asked_words, place = np.unique(word[words], return_inverse=True)
                wanted, held = np.zeros((len(part), len(asked_words))), np.zeros((len(asked_words), len(own)))
                wanted[np.repeat(np.arange(len(part)), lengths), place] = times[words]
                at, at_doc = _ranges(doc_starts[own], doc_lengths[own]), np.repeat(np.arange(len(own)), doc_lengths[own])
                column[asked_words] = np.arange(len(asked_words))
                row = column[terms[at]]
                column[asked_words] = -1
                held[row[row >= 0], at_doc[row >= 0]] = weights[at[row >= 0]]
                scores = wanted @ held
                if len(own) > k:
                    least = np.partition(scores, -k, axis=1)[:, -k] - BOUND_MARGIN
                    of, doc = np.nonzero(scores >= least[:, None])
                else:
                    of, doc = np.nonzero(scores)
                rows = np.empty(len(of), FOUND)
                rows["query"], rows["doc"], rows["score"] = part[of], own[doc], scores[of, doc]
                # Very many documents can tie with the k-th one.
                return _best_of_each(rows, k) if len(rows) > k * len(part) else rows

            turn, active = 0, np.flatnonzero(np.diff(starts))
            while len(active):
                active = active[np.argsort(word[starts[active] + turn], kind="stable")]
                now, groups = np.unique(word[starts[active] + turn], return_index=True)
                parts = [found]
                for term, group in zip(now, np.split(active, groups[1:]), strict=True):
                    own = holders[term_starts[term] : term_starts[term + 1]]
                    for a in range(0, len(group), QUERIES_AT_ONCE):
                        few = [scored(group[a : a + QUERIES_AT_ONCE], own[b : b + DOCS_AT_ONCE]) for b in range(0, len(own), DOCS_AT_ONCE)]
                        parts.append(few[0] if len(few) == 1 else _best_of_each(np.concatenate(few), k))
                found = _best_of_each(np.concatenate(parts), k)
                # With fewer than k documents any other one is still wanted.
                kth = np.full(queries.num_rows, -np.inf)
                full = np.flatnonzero(found["query"][k - 1 :] == found["query"][: max(0, len(found) - k + 1)]) + k - 1
                kth[found["query"][full]] = found["score"][full]
                turn += 1
                active = active[starts[active] + turn < starts[active + 1]]
                active = active[so_far[starts[active + 1]] - so_far[starts[active] + turn] >= kth[active] - BOUND_MARGIN]
        keys, places = (t[c].to_numpy()[found[of]] for t, c, of in ((queries, "_query", "query"), (docs, "_place", "doc")))
        return pa.table({"_query": keys, "_place": places, "score": found["score"]})

    return best


def _blocks(rows: DataFrame, most: int) -> int:
    return max(LEAST_BLOCKS, -(-rows.count() // most))


def best_documents(terms: DataFrame, weights: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """(_query, _place, score) with at least each query's ``k`` best documents, ties by ascending ``_place``.

    ``places`` gives the place of documents in the tie order and their ``_text``.
    """
    vocabulary = materialize(with_stable_ids(terms.select("term").distinct(), ["term"], "_term"), "asked-words")
    asked = terms.join(vocabulary, "term").groupBy("_query").agg(F.collect_list(F.struct("_term", "qtf")).alias("words"))
    profiles = weights.join(vocabulary, "term").groupBy("_text").agg(F.sort_array(F.collect_list(F.struct("_term", "weight"))).alias("words"))
    alike = Window.partitionBy("words").orderBy("_place")
    first = places.join(profiles, "_text").withColumn("_r", F.row_number().over(alike)).where(F.col("_r") <= k)
    asked = materialize(asked.select("_query", F.col("words._term").alias("terms"), F.col("words.qtf").alias("times")), "asked")
    held = materialize(first.select("_place", F.col("words._term").alias("terms"), F.col("words.weight").alias("weights")), "held-words")

    across, down = _blocks(asked, QUERY_BLOCK), _blocks(held, DOC_BLOCK)

    def dealt(rows: DataFrame, key: str, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        placed = rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(own_blocks)).cast("int"))
        placed = placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))
        # More partitions than block pairs, so that few tasks get two of them.
        return placed.repartition(3 * across * down, "_across", "_down")

    left = dealt(asked, "_query", "_across", across, "_down", down).groupBy("_across", "_down")
    right = dealt(held, "_place", "_down", down, "_across", across).groupBy("_across", "_down")
    hits = left.cogroup(right).applyInArrow(block_scorer(k), "_query long, _place long, score double")
    return hits.withColumn("score", F.round("score", SCORE_DECIMALS))


def _order(cols: list[str], nulls_last: bool) -> list[Column]:
    return [F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc_nulls_first() for c in cols]


def in_tie_order(docs: DataFrame, order_cols: list[str], nulls_last: bool) -> DataFrame:
    """Documents with a number ``_place`` that grows along the tie order; the other columns decide what that leaves open."""
    order = order_cols + [c for c in docs.columns if c not in order_cols]
    return materialize(docs.orderBy(*_order(order, nulls_last)).withColumn("_place", F.monotonically_increasing_id()), "placed-docs")


def first_of_texts(docs: DataFrame, text_col: str, k: int, order: list[Column]) -> DataFrame:
    """The ``k`` first documents of each text; all documents of a text score alike, so no others can be hits."""
    per_text = Window.partitionBy(text_col).orderBy(*order)
    numbered = docs.where(F.col(text_col).isNotNull()).withColumn("_in_text", F.row_number().over(per_text))
    return numbered.where(F.col("_in_text") <= k).drop("_in_text")


def field_hits(terms: DataFrame, index: tuple[DataFrame, DataFrame], placed: DataFrame, text_col: str, k: int, exhaustive: bool) -> DataFrame:
    """(_query, _place, score) of the documents that may be among a query's ``k`` best by one field."""
    texts, weights = index
    named = texts.select("_text", "doc_text")
    places = placed.join(named, placed[text_col] == named.doc_text).select("_text", "_place")
    return all_scores(terms, weights).join(places, "_text").drop("_text") if exhaustive else best_documents(terms, weights, places, k)


def rank_hits(hits: DataFrame, asked: DataFrame, placed: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best hits by score, then place, with the query's text, ``rank`` and the document's columns."""
    per_query = Window.partitionBy("_query").orderBy(F.col("score").desc(), F.col("_place"))
    best = hits.withColumn("rank", F.row_number().over(per_query)).where(F.col("rank") <= k)
    doc_cols = [c for c in placed.columns if c != "_place"]
    return best.join(placed, "_place").join(asked, "_query").select("query", "rank", *doc_cols, "score")


@dataclass
class Searchable:
    """Documents written for searches of one field: its texts with postings, and in tie order the documents that can be hits."""

    index: tuple[DataFrame, DataFrame]
    placed: DataFrame
    text_col: str
    k: int
    stem: bool


def searchable(docs: DataFrame, text_col: str, k: int, order_cols: list[str], stem: bool, nulls_last: bool = True) -> Searchable:
    """Prepare documents for any number of ``top_k_of`` searches."""
    with temporary_table(docs, "searched-docs") as kept:
        index = text_index(kept, text_col, stem)
        placed = in_tie_order(first_of_texts(kept, text_col, k, _order(order_cols, nulls_last)), order_cols, nulls_last)
    return Searchable(index, placed, text_col, k, stem)


def top_k_of(queries: DataFrame, docs: Searchable, exhaustive: bool = False) -> DataFrame:
    """``top_k`` of prepared documents."""
    asked, terms = query_index(queries, docs.stem)
    return rank_hits(field_hits(terms, docs.index, docs.placed, docs.text_col, docs.k, exhaustive), asked, docs.placed, docs.k)


def top_k(
    queries: DataFrame,
    docs: DataFrame,
    text_col: str,
    k: int,
    order_cols: list[str],
    stem: bool,
    nulls_last: bool = True,
    exhaustive: bool = False,
) -> DataFrame:
    """Best ``k`` documents per query by BM25 on ``text_col``; ties by ``order_cols`` ascending.

    Returns ``query``, ``rank`` (1..k), the document's columns and ``score``.
    ``exhaustive`` joins every (query, text) pair sharing a term instead of
    scoring by blocks; the result is the same.
    """
    return top_k_of(queries, searchable(docs, text_col, k, order_cols, stem, nulls_last), exhaustive)


def top_k_fields(
    queries: DataFrame,
    docs: DataFrame,
    boosts: dict[str, float],
    k: int,
    order_cols: list[str],
    stem: bool,
    nulls_last: bool = True,
    exhaustive: bool = False,
) -> DataFrame:
    """Best ``k`` documents per query scoring several fields: score = max over fields of boost * field score.

    Each field has its own statistics (over documents whose field is not null).
    A document in the overall top ``k`` is in the top ``k`` of its best field
    (whatever ranks above it there ranks above it overall), so each field's own
    top ``k`` hold it with its full score, and others can't rise above theirs.
    ``exhaustive`` scores every (query, document) pair sharing a term instead.
    """
    placed = in_tie_order(docs, order_cols, nulls_last)
    asked, terms = query_index(queries, stem)
    parts = []
    for field, boost in boosts.items():
        index = text_index(placed, field, stem)
        firsts = placed if exhaustive else first_of_texts(placed, field, k, [F.col("_place")])
        hits = field_hits(terms, index, firsts, field, k, exhaustive)
        parts.append(hits.withColumn("score", F.col("score") * boost))
    best = reduce(lambda a, b: a.unionByName(b), parts).groupBy("_query", "_place").agg(F.max("score").alias("score"))
    return rank_hits(best, asked, placed, k)
