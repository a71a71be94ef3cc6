"""Exact Jaccard join of documents on word shingles, by partitioning the universe of shingles.

Two sets with similarity t differ in few shingles, so if the universe is
divided into more segments than that, some segment holds the same shingles in
both. The number of segments depends on the size band of a set; sets near a
band's lower bound also take part in the band below. A signature is the hash of
a segment's part of a set, and two sets can only be linked if they share one.

Allocation by cost: a set needs only one signature more than the differences
allowed, and any order that all sets follow is right, so each takes its rarest
segments. A sketch of shingle frequencies of fixed size, counted over all
documents, says what is rare. Passages that many documents share therefore
cost nothing unless a document has little else. Sets so small that one
difference is all they may have are one segment with its one-deletion
neighbourhood instead.

Sets sharing a signature are listed under the smallest of them. Long lists are
cut into blocks that are compared pair by pair, each pair of blocks a bounded
task that verifies exact intersections at once and returns only links that span
its groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.llm.components import connected_components
from procura.llm.groups import unite
from procura.llm.shingles import mixed, shingle_set
from procura.session import materialize

SKETCH_BITS = 21
SKETCH_PARTS = 64
# Sets of up to so many shingles have one shingle per segment.
SINGLES = 128
BLOCK = 256
FILTER_BITS = 26
FILTER_CHUNKS = 64
# Shingles are numbers of 48 bits, six bytes each, in stored sets.
UNIVERSE_BITS = 48


def _pack(shingles: np.ndarray) -> bytes:
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def _set_id(shingles: np.ndarray) -> int:
    """Hash of a whole set; equal sets have equal ids."""
    return int(mixed(np.array([mixed(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)]))[0].astype(np.int64))


def stored_set(text: str | None) -> np.ndarray:
    """The shingles of a text as numbers of the universe, ascending."""
    return np.unique(shingle_set(text) >> np.uint64(64 - UNIVERSE_BITS))


def describe_sets(docs: DataFrame) -> DataFrame:
    """Stored per document: doc_id, set_id and n_shingles; per task: its part of the frequency sketch."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch.iloc[k : k + 1000]
                sets = [stored_set(text) for text in part["text"]]
                counts += np.bincount((np.concatenate(sets) >> np.uint64(UNIVERSE_BITS - SKETCH_BITS)).astype(np.int64), minlength=len(counts))
                yield pd.DataFrame({"doc_id": part["doc_id"], "set_id": list(map(_set_id, sets)), "n_shingles": list(map(len, sets)), "part": -1, "counts": None})
        if counts.any():
            # Counts beyond 16 bits within one task are hot at any rate.
            parts = np.minimum(counts, 2**16 - 1).astype("<u2").reshape(SKETCH_PARTS, -1)
            yield pd.DataFrame({"doc_id": None, "set_id": 0, "n_shingles": -1, "part": range(SKETCH_PARTS), "counts": [p.tobytes() for p in parts]})

    schema = "doc_id long, set_id long, n_shingles long, part int, counts binary"
    return materialize(docs.select("doc_id", "text").mapInPandas(build, schema), "shingle-set-sizes")


def frequency_classes(stored: DataFrame) -> np.ndarray:
    """Per cell of the sketch, the binary logarithm of its count in eighths."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(c, "<u2").astype(np.float64) for c in rows["counts"]], axis=0)
        return pd.DataFrame({"part": rows["part"].iloc[:1], "classes": [np.round(8 * np.log2(1 + total)).astype("<u2").tobytes()]})

    rows = stored.where("part >= 0").select("part", "counts").groupBy("part").applyInPandas(add, "part int, classes binary").collect()
    found = b"".join(row["classes"] for row in sorted(rows, key=lambda r: r["part"]))
    return np.frombuffer(found, "<u2") if found else np.zeros(1 << SKETCH_BITS, np.uint16)


def membership_filter(ids: DataFrame) -> np.ndarray:
    """Bit map of fixed size that is set for every id of ``ids`` (set_id) and for few others.

    It saves shuffling sets that nothing shares; with very many ids it lets more
    pass, never fewer.
    """
    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros((1 << FILTER_BITS) // FILTER_CHUNKS, bool)
        bits[rows["place"].to_numpy(np.int64) // FILTER_CHUNKS] = True
        return pd.DataFrame({"chunk": rows["chunk"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})

    found = np.zeros((FILTER_CHUNKS, (1 << FILTER_BITS) // FILTER_CHUNKS // 8), np.uint8)
    places = ids.select(F.col("set_id").bitwiseAND((1 << FILTER_BITS) - 1).alias("place")).distinct()
    spread = places.withColumn("chunk", F.pmod("place", F.lit(FILTER_CHUNKS)).cast("int"))
    for row in spread.groupBy("chunk").applyInPandas(fill, "chunk int, bits binary").collect():
        found[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)
    return found


def passes(bits: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
    place = set_ids & ((1 << FILTER_BITS) - 1)
    chunk, at = place % FILTER_CHUNKS, place // FILTER_CHUNKS
    return (bits[chunk, at // 8] >> (7 - at % 8)) & 1 == 1


def signatures(shingles: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Signatures under which a set must be listed to meet every set of similarity 0.75 or more.

    With sizes s and up to 4s/3, linked sets differ in at most s/3 shingles, and
    the larger of them in at most 2/7 of its size.
    """
    n, found = len(shingles), []
    if 3 <= n <= 6:
        whole = mixed(shingles).sum(dtype=np.uint64)
        found.append(mixed(np.append(whole - mixed(shingles), whole)))
    if n < 6:
        return np.concatenate(found) if found else np.zeros(0, np.uint64)
    upper = SINGLES
    while upper < n:
        upper *= 2
    found.append(_rarest(shingles, upper, n // 3 + 1, classes))
    if upper > SINGLES and 3 * n <= 4 * (upper // 2):
        found.append(_rarest(shingles, upper // 2, 2 * n // 7 + 1, classes))
    return np.concatenate(found)


def _rarest(shingles: np.ndarray, upper: int, wanted: int, classes: np.ndarray) -> np.ndarray:
    """The ``wanted`` rarest segment signatures of a set in the band up to ``upper`` shingles."""
    rarity = classes[(shingles >> np.uint64(UNIVERSE_BITS - SKETCH_BITS)).astype(np.int64)]
    names = mixed(shingles + np.uint64(upper))
    if upper > SINGLES:
        segment = mixed(shingles ^ np.uint64(0x5BD1E995)) % np.uint64(upper * 2 // 3)
        order = np.argsort(segment)
        segment = segment[order]
        starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        names = mixed(np.add.reduceat(names[order], starts) + segment[starts])
        rarity = np.minimum.reduceat(rarity[order], starts)
    if len(names) <= wanted:
        return names
    # Class above, hash below: one number orders all signatures alike in every set.
    key = (rarity.astype(np.uint64) << np.uint64(48)) | (names >> np.uint64(16))
    return names[np.argpartition(key, wanted - 1)[:wanted]]


def linked_sets(a: list[np.ndarray], b: list[np.ndarray] | None, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of sets of ``a`` and ``b`` (of ``a`` alone if None) with a similarity of at least ``percent`` %."""
    everything = a if b is None else a + b
    sizes = np.fromiter(map(len, everything), np.int64)
    owner, shingles = np.repeat(np.arange(len(everything)), sizes), np.concatenate(everything)
    _, column, count = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    rows, split = len(a), 0 if b is None else len(a)
    common = np.zeros((rows, len(everything) - split), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        i, j = np.searchsorted(column, (low, low + 4096))
        held = np.zeros((len(everything), 4096), np.float32)
        held[owner[i:j], column[i:j] - low] = 1
        common += held[:rows] @ held[split:].T
    union = sizes[:rows, None] + sizes[None, split:] - common
    i, j = np.nonzero(100 * common.astype(np.int64) >= percent * union.astype(np.int64))
    return (i, j + split) if b is not None else (i[i < j], j[i < j])


def jaccard_components(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.75 or more of their five-word shingles.

    Returns per row doc_id, n_shingles (size of its set) and component_id (the
    smallest doc_id reachable by links, itself included). A text with fewer than
    five words is one shingle. Null texts and texts without words have no
    shingles and link with nothing. Equal texts always link, repeated rows too.
    """
    percent = 75
    texts = docs.select("text")
    stored = describe_sets(docs)
    classes = frequency_classes(stored)
    sets = stored.where("n_shingles > 0").groupBy("set_id").agg(F.first("n_shingles").alias("n"))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 1000):
                found = [stored_set(text) for text in batch["text"].iloc[k : k + 1000]]
                names = [signatures(s, classes) for s in found]
                yield pd.DataFrame({"signature": np.concatenate(names).view(np.int64), "set_id": np.repeat(np.array(list(map(_set_id, found)), np.int64), list(map(len, names)))})

    signed = texts.mapInPandas(sign, "signature long, set_id long")
    listed = Window.partitionBy("signature").orderBy("set_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared = signed.withColumn("head", F.first("set_id").over(listed)).where("set_id != head").select("head", "set_id").distinct()
    members = materialize(shared, "shingle-lists")
    members = members.unionByName(members.select("head", F.col("head").alias("set_id")).distinct())
    needed = membership_filter(members.select("set_id"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 1000):
                found = [stored_set(text) for text in batch["text"].iloc[k : k + 1000]]
                ids = np.array(list(map(_set_id, found)), np.int64)
                chosen = np.flatnonzero(passes(needed, ids))
                yield pd.DataFrame({"set_id": ids[chosen], "shingles": [_pack(found[c]) for c in chosen]})

    content = texts.mapInPandas(pack, "set_id long, shingles binary").groupBy("set_id").agg(F.first("shingles").alias("shingles"))
    by_size = Window.partitionBy("head").orderBy("n", "set_id")
    placed = members.join(sets, "set_id").withColumn("block", F.floor((F.row_number().over(by_size) - 1) / BLOCK).cast("int"))
    placed = placed.withColumn("listed", F.count(F.lit(1)).over(Window.partitionBy("head")))
    packed = placed.join(content, "set_id").groupBy("head", "block")
    blocks = materialize(packed.agg(F.first("listed").alias("listed"), F.min("n").alias("least"), F.max("n").alias("most"), F.collect_list(F.struct("set_id", "shingles")).alias("sets")), "shingle-blocks")

    # A block is compared with itself where it lies; only lists of several blocks are joined.
    alone = blocks.select(F.col("sets").alias("a_sets"), F.array().cast(blocks.schema["sets"].dataType).alias("b_sets"))
    long_lists = blocks.where(F.col("listed") > BLOCK)
    left, right = long_lists.select("head", "block", "most").alias("l"), long_lists.where("block > 0").select("head", "block", "least").alias("r")
    close = (F.col("l.head") == F.col("r.head")) & (F.col("l.block") < F.col("r.block")) & (100 * F.col("l.most") >= percent * F.col("r.least"))
    pairs = left.join(right, close).select("l.head", F.col("l.block").alias("a"), F.col("r.block").alias("b"))
    several = pairs.join(long_lists.select("head", F.col("block").alias("a"), F.col("sets").alias("a_sets")), ["head", "a"])
    several = several.join(long_lists.select("head", F.col("block").alias("b"), F.col("sets").alias("b_sets")), ["head", "b"])

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a_sets, b_sets in zip(batch["a_sets"], batch["b_sets"], strict=True):
                both = [*a_sets, *b_sets]
                ids, found = np.array([s["set_id"] for s in both]), [_unpack(s["shingles"]) for s in both]
                i, j = linked_sets(found[: len(a_sets)], found[len(a_sets) :] or None, percent)
                if len(i):
                    root = unite(np.arange(len(ids)), i, j)
                    moved = np.flatnonzero(root != np.arange(len(ids)))
                    yield pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})

    links = alone.mapInPandas(verify, "a long, b long").unionByName(several.select("a_sets", "b_sets").mapInPandas(verify, "a long, b long"))
    groups = connected_components(links)
    own = stored.where("n_shingles >= 0").select("doc_id", "set_id", "n_shingles")
    grouped = own.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
    # Sets without links are groups of their own; so is every document without shingles.
    grouped = grouped.withColumn("component", F.coalesce("component", "set_id"))
    smallest = grouped.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    joined = grouped.join(smallest, (grouped.component == smallest.component) & (F.col("n_shingles") > 0), "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
