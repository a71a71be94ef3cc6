"""Merkle manifest of a dataset: one root that vouches for every row, and a proof for each.

The rows of a source are the leaves of its tree, ordered by id; three
neighbouring nodes make their parent until one is left. The tops of all sources
are the leaves of one more tree, whose top is the root of the dataset.

Proofs are made per group of leaves and not one by one. Leaves are dealt out as
small whole subtrees. A group works out which nodes its leaves need from outside
(each one once, however many proofs hold it), fetches these with one join,
derives all nodes between from its own, and then expands the proofs locally.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.session import materialize

ARITY = 3
# Levels of a subtree that one task hashes (729 leaves), and leaves of a group of subtrees.
LEVELS = 6
GROUP_LEAVES = 8_000
# Number of the tree whose leaves are the tops of all others.
TOP = -1

NODE_COLUMNS = ["tree", "size", "level", "place", "digest"]
NODES = "tree long, size long, level int, place long, digest string"
PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of values with their lengths, so that no other values give the same input; null is ``-``."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up, left to right."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda step: F.concat(step["before"], step["after"]))), 256)


def width(size: int, level: int) -> int:
    """Nodes at a level of a tree over ``size`` leaves."""
    return -(-size // ARITY**level)


def height(size: int) -> int:
    level = 0
    while width(size, level) > 1:
        level += 1
    return level


def parents(digests: Sequence[str]) -> list[str]:
    return [sha256("".join(digests[i : i + ARITY]).encode()).hexdigest() for i in range(0, len(digests), ARITY)]


def _subtrees(nodes: pd.DataFrame, levels: int) -> Iterator[tuple[int, int, int, int, list[str]]]:
    """(tree, size, level, place, digests) of each run of nodes that share an ancestor ``levels`` up."""
    nodes = nodes.sort_values(["tree", "place"], kind="stable")
    trees, families = nodes["tree"].to_numpy(), nodes["place"].to_numpy() // ARITY**levels
    starts = np.flatnonzero(np.append(True, (trees[1:] != trees[:-1]) | (families[1:] != families[:-1]))).tolist()
    sizes, places, level, digests = nodes["size"].to_numpy(), nodes["place"].to_numpy(), int(nodes["level"].iloc[0]), nodes["digest"].tolist()
    for start, end in zip(starts, [*starts[1:], len(nodes)], strict=True):
        yield int(trees[start]), int(sizes[start]), level, int(places[start]), digests[start:end]


def _climb(whole: bool, levels: int):
    """Nodes up to ``levels`` above the given ones: all, or the highest of each subtree only."""

    def climb(nodes: pd.DataFrame) -> pd.DataFrame:
        found = []
        for tree, size, level, place, digests in _subtrees(nodes, levels):
            for _ in range(min(levels, height(width(size, level)))):
                digests, level, place = parents(digests), level + 1, place // ARITY
                if whole:
                    found += [(tree, size, level, place + i, digest) for i, digest in enumerate(digests)]
            if not whole:
                found.append((tree, size, level, place, digests[0]))
        return pd.DataFrame(found, columns=["tree", "size", "level", "place", "digest"])

    return climb


def _siblings(tree_size: int, level: int, place: int) -> list[int]:
    first = place - place % ARITY
    return [i for i in range(first, min(first + ARITY, width(tree_size, level))) if i != place]


def _with_group(climb):
    return lambda rows: climb(rows).assign(group=rows["group"].iloc[0])


def missing_nodes(own: dict[int, tuple[int, int, set[int]]], trees: int) -> list[tuple[int, int, int]]:
    """(tree, level, place) of the fewest nodes that lead all own nodes to the root.

    ``own``: by tree its size, and the level and places of the nodes at hand.
    What own nodes give is derived and not asked for. ``trees``: number of trees.
    """
    needed = []

    def up(tree: int, size: int, level: int, places: set[int]) -> None:
        while width(size, level) > 1:
            needed.extend((tree, level, i) for i in {i for p in places for i in _siblings(size, level, p)} - places)
            places, level = {p // ARITY for p in places}, level + 1

    for tree, (size, level, places) in own.items():
        up(tree, size, level, places)
    up(TOP, trees, 0, set(own))
    return needed


def expand_proofs(leaves: pd.DataFrame, known: dict[tuple[int, int, int], str], trees: int, levels: int) -> tuple[list[str], str, pa.Array]:
    """Subroot of every leaf of a group (sorted by tree and place), the root, and every leaf's proof.

    ``known``: fetched digests by tree, level and place. ``trees``: number of trees.
    """
    known = dict(known)

    def node(tree: int, size: int, level: int, place: int) -> str:
        if (tree, level, place) not in known:
            below = range(ARITY * place, min(ARITY * place + ARITY, width(size, level - 1)))
            known[tree, level, place] = parents([node(tree, size, level - 1, i) for i in below])[0]
        return known[tree, level, place]

    def steps(tree: int, size: int, level: int, place: int) -> tuple[list[str], list[str]]:
        """Siblings before and after the path from a node to the top of its tree."""
        before, after = [], []
        while width(size, level) > 1:
            others = _siblings(size, level, place)
            before.append("".join(node(tree, size, level, i) for i in others if i < place))
            after.append("".join(node(tree, size, level, i) for i in others if i > place))
            level, place = level + 1, place // ARITY
        return before, after

    subtrees = []
    for tree, size, _, place, digests in _subtrees(leaves, levels):
        lines = [digests]
        while len(lines) <= min(levels, height(size)):
            lines.append(parents(lines[-1]))
        top = len(lines) - 1, place // ARITY ** (len(lines) - 1)
        known[tree, *top] = lines[-1][0]
        subtrees.append((tree, size, top, lines))
    tops = {tree: node(tree, size, height(size), 0) for tree, size, _, _ in subtrees}
    known |= {(TOP, 0, tree): digest for tree, digest in tops.items()}
    last = {tree: steps(TOP, trees, 0, tree) for tree in tops}

    before, after, lengths, subroots = [], [], [], []
    for tree, size, top, lines in subtrees:
        upper = [a + b for a, b in zip(steps(tree, size, *top), last[tree], strict=True)]
        for i in range(len(lines[0])):
            for line in lines[:-1]:
                first = i - i % ARITY
                before.append("".join(line[first:i]))
                after.append("".join(line[i + 1 : first + ARITY]))
                i //= ARITY
            before += upper[0]
            after += upper[1]
        lengths += [len(lines) - 1 + len(upper[0])] * len(lines[0])
        subroots += [tops[tree]] * len(lines[0])
    siblings = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    return subroots, node(TOP, trees, height(trees), 0), pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), siblings)


def _placed_leaves(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leaves with their tree, its size and their place in it; and a row for each tree.

    Rows are sorted over all tasks and counted per source and task, so that
    even a source with most of the rows is numbered in parallel.
    """
    order = ["source_key", "doc_id", "digest"]
    sorted_rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    rows = materialize(sorted_rows.withColumn("task", F.shiftright("row", 33)), "sorted-leaves")
    runs = materialize(rows.groupBy("source_key", "task").agg(F.min("row").alias("first"), F.count("*").alias("n")), "leaf-runs")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    sources = runs.groupBy("source_key").agg(F.min("first").alias("first"), F.sum("n").alias("size")).withColumn("task", F.shiftright("first", 33))
    # Sources are numbered by the task that they begin in, then within it.
    begun = sources.groupBy("task").agg(F.count("*").alias("sources"))
    begun = begun.select("task", F.coalesce(F.sum("sources").over(earlier.orderBy("task")), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("task").orderBy("first")) - 1
    trees = materialize(sources.withColumn("number", number).join(begun, "task").select("source_key", "size", (F.col("before") + F.col("number")).alias("tree")), "source-trees")
    offset = F.coalesce(F.sum("n").over(earlier.partitionBy("source_key").orderBy("task")), F.lit(0))
    starts = runs.select("source_key", "task", (offset - F.col("first")).alias("shift")).join(trees, "source_key")
    return rows.join(starts, ["source_key", "task"]).withColumn("place", F.col("row") + F.col("shift")).drop("shift", "task", "source_key"), trees


def _all_nodes(nodes: DataFrame, largest: int, levels: int) -> DataFrame:
    """Given nodes of one level and all above them; ``largest``: the most such nodes in a tree."""
    found, level = nodes, nodes
    while largest > 1:
        family = F.pmod(F.xxhash64("tree", F.floor(F.col("place") / ARITY**levels)), F.lit(1 << 20))
        above = materialize(level.where(F.ceil(F.col("size") / F.pow(F.lit(ARITY), F.col("level"))) > 1).groupBy(family).applyInPandas(_climb(True, levels), NODES), "tree-nodes")
        found = found.unionByName(above)
        top = above.agg(F.max("level")).first()[0]
        level, largest = above.where(F.col("level") == top), width(largest, levels)
    return found


def build_manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), carried: dict[str, Column] | None = None, levels: int = LEVELS, group_leaves: int = GROUP_LEAVES) -> DataFrame:
    """doc_id, leaf, subroot, root and proof of every row of ``docs``, and the ``carried`` columns.

    The leaf is the digest of ``columns``; a proof has a step for each level,
    with the siblings before and after the path. Sources are ordered as UTF-8
    bytes, a null source is one of its own and comes first; rows of a source are
    ordered by doc_id (null first), then leaf, so repeated rows are leaves of
    their own. An empty table gives no rows. Other columns are ignored.
    """
    source_key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    extra = [column.alias(name) for name, column in (carried or {}).items()]
    leaves = materialize(docs.select("doc_id", source_key.alias("source_key"), leaf_digest(*map(F.col, columns)).alias("digest"), F.struct(F.lit(True).alias("row"), *extra).alias("carried")), "leaves")
    placed, trees = _placed_leaves(leaves)
    n_trees, n_leaves, largest = trees.agg(F.count("*"), F.sum("size"), F.max("size")).first()
    n_trees, n_leaves, largest = n_trees or 1, n_leaves or 0, largest or 1

    # Neighbouring subtrees share most of what they lack, so they go to the same group.
    near = F.floor(F.col("place") / ARITY ** (levels + 2))
    group = F.pmod(F.xxhash64("tree", near), F.lit(1 + n_leaves // group_leaves)).alias("group")
    placed = materialize(placed.select(group, "tree", "size", F.lit(0).alias("level"), "place", "digest", "doc_id", "carried"), "placed-leaves")
    tops = materialize(placed.select("group", *NODE_COLUMNS).groupBy("group").applyInPandas(_with_group(_climb(False, levels)), f"group long, {NODES}"), "subtree-tops")

    # Small trees end below ``levels``; the others go on from there.
    high = F.col("level") == levels
    inner = _all_nodes(tops.where(high).drop("group"), width(largest, levels), levels).unionByName(tops.where(~high).drop("group"))
    inner = materialize(inner, "inner-nodes")
    is_top = F.ceil(F.col("size") / F.pow(F.lit(ARITY), F.col("level"))) <= 1
    crown = inner.where(is_top).select(F.lit(TOP).cast("long").alias("tree"), F.lit(n_trees).cast("long").alias("size"), F.lit(0).alias("level"), F.col("tree").alias("place"), "digest")
    nodes = inner.unionByName(_all_nodes(materialize(crown, "subroots"), n_trees, levels))

    def lacking(tops: pd.DataFrame) -> pd.DataFrame:
        own = {int(tree): (int(rows["size"].iloc[0]), int(rows["level"].iloc[0]), set(rows["place"].tolist())) for tree, rows in tops.groupby("tree")}
        found = pd.DataFrame(missing_nodes(own, n_trees), columns=["tree", "level", "place"])
        return found.assign(group=tops["group"].iloc[0])

    wanted = tops.groupBy("group").applyInPandas(lacking, "group long, tree long, level int, place long")
    fetched = wanted.join(nodes.select("tree", "level", "place", "digest"), ["tree", "level", "place"])

    def expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        known = zip(*(fetched[c].to_pylist() for c in ("tree", "level", "place")), strict=True)
        leaves = leaves.sort_by([("tree", "ascending"), ("place", "ascending")])
        subroots, root, proofs = expand_proofs(leaves.select(NODE_COLUMNS).to_pandas(), dict(zip(known, fetched["digest"].to_pylist(), strict=True)), n_trees, levels)
        return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["digest"], "subroot": pa.array(subroots, pa.string()), "root": pa.array([root] * len(leaves), pa.string()), "proof": proofs, "carried": leaves["carried"]})

    kinds = {name: placed.schema[name].dataType.simpleString() for name in ("doc_id", "carried")}
    schema = f"doc_id {kinds['doc_id']}, leaf string, subroot string, root string, proof {PROOF}, carried {kinds['carried']}"
    proofs = placed.groupBy("group").cogroup(fetched.groupBy("group")).applyInArrow(expand, schema)
    return proofs.select("doc_id", "leaf", "subroot", "root", "proof", *[F.col(f"carried.{name}") for name in carried or {}])
