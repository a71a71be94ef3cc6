"""Best-fit packing of tokenized documents into sequences of bounded length.

Hierarchical: every task packs its own documents by best fit, longest first.
Sequences that are nearly full are final. What is left of a task goes up a
tree as whole items, where groups of tasks pack it again, until one group is
left. After best fit at most one sequence of a group is half empty or worse
(two such would have been joined), so a group hands up that one and its
emptiest others: the work at every level of the tree is bounded whatever the
number of documents, and nothing but small placement rows is shuffled.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.word_ids import WordEncoder
from procura.session import materialize

PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, fill long, level_group long"

# Children of a tree node, and sequences with free space that a group hands up.
FAN = 16
HANDED_UP = 64
# Characters of texts that a task encodes at once.
ENCODED_CHARACTERS = 1_500_000
# From this share of the capacity a sequence counts as full.
FULL = 0.99


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every item, longest items first, and the fill of every bin.

    ``free`` lists the open bins by free space; a bit mask of the free spaces in
    use finds the tightest fit in constant time.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    in_use, spaces = 0, []
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fits = in_use >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            home = free[space].pop()
            if not free[space]:
                in_use ^= 1 << space
        else:
            space, home = capacity, len(spaces)
            spaces.append(capacity)
        bins[item], offsets[item] = home, capacity - space
        spaces[home] = space - size
        if space > size:
            free[space - size].append(home)
            in_use |= 1 << (space - size)
    return bins, offsets, capacity - np.array(spaces, np.int64)


def token_pieces(texts: pd.Series, doc_ids: pd.Series, encoder: WordEncoder, capacity: int, end_id: int) -> pd.DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``capacity`` tokens; the last may be shorter."""
    end, width, rows = np.array([end_id], "<u4").tobytes(), 4 * capacity, []
    texts = texts.fillna("")
    # Texts are encoded together as far as their length allows, so that their words are looked up once.
    parts = np.cumsum(texts.str.len().to_numpy(np.int64)) // ENCODED_CHARACTERS
    for part in np.unique(parts):
        chosen = parts == part
        for doc_id, ids in zip(doc_ids[chosen], encoder.encode_all(texts[chosen].tolist()), strict=True):
            ids += end
            for piece, at in enumerate(range(0, len(ids), width)):
                part = ids[at : at + width]
                rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
    return pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})


def pack_group(items: pd.DataFrame, capacity: int, group: int, level: int) -> pd.DataFrame:
    """Pack whole sequences (rows that share a sequence_id) of one group by best fit.

    ``level_group`` is the group for the sequences handed up and null for final ones.
    """
    old, first, which = np.unique(items["sequence_id"].to_numpy(np.int64), return_index=True, return_inverse=True)
    bins, offsets, fills = best_fit(items["fill"].to_numpy(np.int64)[first], capacity)
    items = items.assign(offset=items["offset"].to_numpy(np.int64) + offsets[which], fill=fills[bins][which])
    items["sequence_id"] = (level << 58) + (group << 32) + bins[which]
    open_bins = np.flatnonzero(fills < FULL * capacity)
    handed = open_bins[np.argsort(fills[open_bins], kind="stable")[:HANDED_UP]]
    items["level_group"] = pd.array(np.where(np.isin(bins[which], handed), group, -1), dtype="Int64")
    return items


def _merger(capacity: int, level: int):
    return lambda items: pack_group(items, capacity, int(items["level_group"].iloc[0]), level)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Placement of every document's tokens in sequences of at most ``capacity`` tokens.

    Returns per piece doc_id, piece, start (tokens of the document before it),
    length, ids_crc32 (of its ids as little-endian unsigned 32-bit numbers),
    sequence_id and offset (place in the sequence, without gaps from 0). Only
    documents longer than ``capacity`` are cut. A null or empty text is its end
    token alone; repeated rows are packed as often as they occur; an empty table
    gives no rows. Other columns are ignored.
    """

    def pack_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder.of(tokenizer_path)
        parts = [token_pieces(b["text"], b["doc_id"], encoder, capacity, end_id) for b in batches if len(b)]
        # The worker lives on and may do other work next.
        encoder.forget()
        if parts:
            items = pd.concat(parts, ignore_index=True)
            items["sequence_id"], items["offset"], items["fill"] = np.arange(len(items)), 0, items["length"]
            yield pack_group(items, capacity, TaskContext.get().partitionId(), 0)

    spark = docs.sparkSession
    packed = materialize(docs.select("doc_id", "text").mapInPandas(pack_task, PLACED), "packed-documents")
    done = packed.where("level_group < 0")
    open_items = packed.where("level_group >= 0")
    groups = (packed.agg(F.max("level_group")).first()[0] or 0) + 1
    for level in range(1, 1 + math.ceil(math.log(groups, FAN)) if groups > 1 else 1):
        parents = open_items.withColumn("level_group", F.floor(F.col("level_group") / FAN)).groupBy("level_group")
        merged = materialize(parents.applyInPandas(_merger(capacity, level), PLACED), "packed-remains")
        done = done.unionByName(merged.where("level_group < 0"))
        open_items = merged.where("level_group >= 0")
    return done.unionByName(open_items).drop("fill", "level_group")


def default_tokenizer(name: str) -> str:
    """Path of a public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
