"""Cross-entropy difference: how much better a target model predicts a text than a background model.

Both are interpolated bigram models over one vocabulary, counted over the whole
corpus: the target model over the texts marked as target, the background model
over all. A text's score is the mean difference of the two losses per token;
the lower, the more it is like the target.

Words and bigrams that occur ``LEAST`` times are in the models, however large
the corpus is; rarer words share one symbol and rarer bigrams fall back on
words. A text's loss is a sum over its words and bigrams, so the models are a
table of terms with their shares of the loss. Every task holds the terms that
make up at least one in ``COMMON`` of all tokens, of which there can only be so
many; a text's other terms are joined to the table.

Most bigrams occur once or twice. A sketch of fixed size first counts all of
them, never too low, so that tasks hand on only bigrams that may be in the
models. With very many bigrams it lets more pass, never fewer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.llm.ngram_join import membership_filter, passes
from procura.session import materialize, temporary_table

LEAST = 3
COMMON = 2**21
DISCOUNT = 0.5
# Tokens a task counts before it hands on what it has.
FLUSH = 1_000_000
# Cells of the bigram sketch, and the parts in which it is added up.
SKETCH_BITS = 28
SKETCH_PARTS = 64
PART_CELLS = (1 << SKETCH_BITS) // SKETCH_PARTS


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the lower-cased words between ASCII white space."""
    words = (text or "").lower().encode("utf-8", "replace").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys of bigrams: the first hash rotated by one bit, xor the second."""
    bits = first.view(np.uint64)
    return ((bits << np.uint64(1)) | (bits >> np.uint64(63))).view(np.int64) ^ second


def _pair_key(first: Column, second: Column) -> Column:
    """``pair_keys`` of columns."""
    return F.shiftleft(first, 1).bitwiseOR(F.shiftrightunsigned(first, 63)).bitwiseXOR(second)


def _cells(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def may_be_kept(frequent: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Which bigram keys lie in cells of the sketch that count ``LEAST`` or more."""
    cells = _cells(pairs)
    return (frequent[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1


def _word_counts(hashes: np.ndarray, target: np.ndarray) -> pd.DataFrame:
    found, at, both = np.unique(hashes, return_inverse=True, return_counts=True)
    of_target = np.bincount(at, target, len(found)).astype(np.int64)
    return pd.DataFrame({"key": found, "target": of_target, "total": both - of_target})


def _pair_counts(first: np.ndarray, second: np.ndarray, target: np.ndarray) -> pd.DataFrame:
    keys = pair_keys(first, second)
    counted = _word_counts(keys, target)
    _, at = np.unique(keys, return_index=True)
    # In the order of first words, which compresses better.
    return counted.assign(first=first[at], second=second[at]).drop(columns="key").sort_values("first")


def _sketch_parts(pairs: np.ndarray) -> pd.DataFrame:
    """Counted cells of the sketch by part: gaps between cells as planes of bytes, then the counts up to ``LEAST``."""
    cells, counts = np.unique(_cells(pairs), return_counts=True)
    edges = np.searchsorted(cells, np.arange(SKETCH_PARTS + 1) * PART_CELLS)
    parts, packed = [], []
    for part in np.flatnonzero(np.diff(edges)):
        held = slice(edges[part], edges[part + 1])
        gaps = np.diff(cells[held], prepend=part * PART_CELLS).astype("<u4")
        parts.append(part)
        packed.append(gaps.view(np.uint8).reshape(-1, 4).T.tobytes() + np.minimum(counts[held], LEAST).astype(np.uint8).tobytes())
    return pd.DataFrame({"part": parts, "cells": packed})


def _token_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word hashes of many texts at once, whether each is of the target, and which have a next word."""
    held, flags, size = [], [], 0

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = list(map(len, held))
        text = np.repeat(np.arange(len(held)), sizes)
        return np.concatenate(held), np.repeat(np.array(flags, bool), sizes), text[1:] == text[:-1]

    for batch in batches:
        for text, flag in zip(batch["text"], batch["is_target"], strict=True):
            held.append(word_hashes(text))
            flags.append(flag)
            size += len(held[-1])
            if size > FLUSH:
                yield block()
                held, flags, size = [], [], 0
    if size:
        yield block()


def _words_and_sketch(texts: DataFrame) -> DataFrame:
    """Per task: its word counts (key, target, total) and its part of the bigram sketch (part, cells)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for hashes, target, inner in _token_blocks(batches):
            yield _word_counts(hashes, target).assign(part=-1, cells=None)
            pairs = pair_keys(hashes[:-1], hashes[1:])[inner & ~target[1:]]
            yield _sketch_parts(pairs).assign(key=0, target=0, total=0)

    return texts.mapInPandas(count, "key long, target long, total long, part int, cells binary")


def _frequent_cells(sketches: DataFrame) -> np.ndarray:
    """Bit map of the cells that count ``LEAST`` or more over all tasks; each part is added up row by row."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch["part"], batch["cells"], strict=True):
                planes = np.frombuffer(packed, np.uint8).reshape(5, -1)
                cells = np.cumsum(np.ascontiguousarray(planes[:4].T).view("<u4").ravel(), dtype=np.int64)
                total = sums.setdefault(part, np.zeros(PART_CELLS, np.uint8))
                total[cells] = np.minimum(total[cells] + planes[4], LEAST)
        for part, total in sums.items():
            yield pd.DataFrame({"part": [part], "bits": [np.packbits(total >= LEAST).tobytes()]})

    frequent = np.zeros((SKETCH_PARTS, PART_CELLS // 8), np.uint8)
    for row in sketches.repartition(SKETCH_PARTS, "part").mapInPandas(add, "part int, bits binary").toLocalIterator():
        frequent[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return frequent.ravel()


def _frequent_pairs(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """first, second, target and total of all bigrams that occur ``LEAST`` times."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for hashes, target, inner in _token_blocks(batches):
            first, second, target = hashes[:-1][inner], hashes[1:][inner], target[1:][inner]
            kept = may_be_kept(shared.value, pair_keys(first, second))
            yield _pair_counts(first[kept], second[kept], target[kept])

    counted = texts.mapInPandas(count, "target long, total long, first long, second long").groupBy("first", "second")
    return counted.agg(F.sum("target").alias("target"), F.sum("total").alias("total")).where(F.col("total") >= LEAST)


def _target_texts(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Texts of the target documents. Ids grow with the corpus, so a bit map of fixed size spares shuffling most other texts."""
    chosen = target.select("doc_id").distinct()
    bits = docs.sparkSession.sparkContext.broadcast(membership_filter(chosen.select(F.xxhash64("doc_id").alias("set_id"))))

    @F.pandas_udf("boolean")
    def likely(ids: pd.Series) -> pd.Series:
        return pd.Series(passes(bits.value, ids.to_numpy(np.int64)))

    near = docs.select("doc_id", "text").where("text IS NOT NULL").where(likely(F.xxhash64("doc_id")))
    return near.join(chosen.hint("shuffle_hash"), "doc_id", "left_semi").select("text")


@dataclass
class BigramModels:
    """``terms`` (key, total, target_loss, background_loss) of words, last words and bigrams, and what
    each token of a text loses besides them under both models; ``common`` is the total from which
    tasks hold a term, ``frequent`` the bit map of bigrams that may be terms."""

    terms: DataFrame
    token_loss: tuple[float, float]
    common: float
    frequent: np.ndarray


def learn_models(docs: DataFrame, target: DataFrame, common: int = COMMON) -> BigramModels:
    """Count both models over all of ``docs``; ``target`` has the doc_id of the target texts.

    Without target documents both models are equal but for smoothing.
    """
    with temporary_table(_target_texts(docs, target), "target-texts") as of_target:
        texts = docs.where("text IS NOT NULL").select("text", F.lit(False).alias("is_target")).union(of_target.select("text", F.lit(True)))
        with temporary_table(_words_and_sketch(texts), "words-and-sketch") as parts:
            frequent = _frequent_cells(parts.where("part >= 0").select("part", "cells"))
            words = parts.where("part = -1").groupBy("key").agg(F.sum("target").alias("target"), F.sum("total").alias("total"))
            counted = materialize(words, "word-counts")
        pairs = materialize(_frequent_pairs(texts, frequent), "bigram-counts")
    kept = F.col("total") >= LEAST
    sums = counted.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("target", "total")], *[F.coalesce(F.sum(F.when(kept, F.col(c))), F.lit(0)) for c in ("target", "total")], F.count_if(kept)).first()
    tokens, rare, symbols = sums[:2], (sums[0] - sums[2], sums[1] - sums[3]), sums[4] + 1

    def word_p(count: Column | float, model: int):
        return (count + DISCOUNT) / (tokens[model] + DISCOUNT * symbols)

    token_loss = tuple(float(-np.log(word_p(rare[m], m))) if tokens[m] else float(np.log(symbols)) for m in (0, 1))
    names = ("target", "total")
    seen = {c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) for c in names}
    followed = pairs.groupBy(F.col("first").alias("key")).agg(*[F.sum(seen[c]).alias(f"{c}_seen") for c in names])
    words = counted.where(kept).join(followed, "key", "left").select(
        "key",
        "total",
        *[F.greatest(F.col(c), F.lit(1)).alias(f"{c}_count") for c in names],
        *[F.greatest(1 - F.coalesce(f"{c}_seen", F.lit(0.0)) / F.greatest(F.col(c), F.lit(1)), F.lit(1e-6)).alias(f"{c}_fallback") for c in names],
        *[word_p(F.col(c), m).alias(f"{c}_p") for m, c in enumerate(names)],
    )
    words = materialize(words, "word-probabilities")
    before = words.select(F.col("key").alias("first"), *[(F.col(f"{c}_count") * F.col(f"{c}_fallback")).alias(f"{c}_left") for c in names])
    after = words.select(F.col("key").alias("second"), *[f"{c}_p" for c in names])

    def term(key: Column, losses: list[Column]) -> list[Column]:
        return [key.alias("key"), F.col("total"), losses[0].alias("target_loss"), losses[1].alias("background_loss")]

    # Every word counts as one that another follows; the term of the last word takes that back.
    fallback = [F.log(f"{c}_fallback") for c in names]
    of_words = words.select(*term(F.col("key"), [-F.log(f"{c}_p") - token_loss[m] - fallback[m] for m, c in enumerate(names)]))
    of_last = words.select(*term(F.bitwise_not("key"), fallback))
    gains = [-F.log1p(seen[c] / (F.col(f"{c}_left") * F.col(f"{c}_p"))) for c in names]
    of_pairs = pairs.join(before, "first").join(after, "second").select(*term(_pair_key(F.col("first"), F.col("second")), gains))
    return BigramModels(materialize(of_words.union(of_last).union(of_pairs), "loss-terms"), token_loss, tokens[1] / common, frequent)


def _text_terms(hashes: list[np.ndarray], frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, last words and ``frequent`` bigrams of some texts, and the number of the text of each."""
    sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
    flat, text = np.concatenate(hashes), np.repeat(np.arange(len(hashes)), sizes)
    inner = text[1:] == text[:-1]
    filled = np.flatnonzero(sizes)
    pairs, of_pairs = pair_keys(flat[:-1], flat[1:])[inner], text[1:][inner]
    kept = may_be_kept(frequent, pairs)
    keys = [flat, pairs[kept], ~flat[np.cumsum(sizes)[filled] - 1]]
    return np.concatenate(keys), np.concatenate([text, of_pairs[kept], filled])


def score_documents(docs: DataFrame, models: BigramModels) -> DataFrame:
    """doc_id, n_tokens, target_loss, background_loss (nats per token) and score, their difference.

    Texts that are null or have no words have 0 tokens and null losses and score.
    Repeated rows each get their own, equal, row; an empty table gives none. Other
    columns are ignored.
    """
    held = models.terms.where(F.col("total") >= models.common).select("key", "target_loss", "background_loss").toArrow()
    keys, *losses = (held.column(c).to_numpy() for c in held.column_names)
    order = np.argsort(keys)
    shared = docs.sparkSession.sparkContext.broadcast((keys[order], np.stack([c[order] for c in losses])))
    frequent = docs.sparkSession.sparkContext.broadcast(models.frequent)
    token_loss = models.token_loss

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text with the sum of its common terms, and one per other term."""
        known, losses = shared.value
        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                batch = whole.slice(k, 500)
                hashes = [word_hashes(text) for text in batch.column("text").to_pylist()]
                sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
                keys, text = _text_terms(hashes, frequent.value)
                at = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
                common = known[at] == keys if len(known) else np.zeros(len(keys), bool)
                sums = [sizes * token_loss[m] + np.bincount(text[common], losses[m][at[common]], len(sizes)) for m in (0, 1)]
                keys, text = keys[~common], text[~common]
                order = np.lexsort((keys, text))
                keys, text = keys[order], text[order]
                new = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))[: len(keys)])
                row = batch.column("row").to_numpy()
                own = pa.StructArray.from_arrays([batch.column("doc_id"), pa.array(sizes), *map(pa.array, sums)], ["doc_id", "n_tokens", "target_loss", "background_loss"])
                # The row number as key spreads the texts' own rows over the tasks of the join.
                columns = [np.append(row, row[text[new]]), np.append(row, keys[new]), np.append(np.zeros(len(row), np.int64), np.diff(np.append(new, len(keys))))]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.concat_arrays([own, pa.nulls(len(new), own.type)])], ["row", "key", "times", "own"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    found = numbered.mapInArrow(look_up, f"row long, key long, times long, own struct<doc_id: {kind}, n_tokens: long, target_loss: double, background_loss: double>")
    others = models.terms.where(F.col("total") < models.common).select("key", "target_loss", "background_loss").hint("shuffle_hash")
    sums = [F.sum(F.coalesce(f"own.{c}", F.col("times") * F.col(c), F.lit(0.0))).alias(c) for c in ("target_loss", "background_loss")]
    summed = found.join(others, "key", "left").groupBy("row").agg(F.max("own.doc_id").alias("doc_id"), F.max("own.n_tokens").alias("n_tokens"), *sums)
    means = [F.when(F.col("n_tokens") > 0, F.col(c) / F.col("n_tokens")).alias(c) for c in ("target_loss", "background_loss")]
    return summed.select("doc_id", "n_tokens", *means).withColumn("score", F.col("target_loss") - F.col("background_loss"))
