"""The manifest against trees built plainly in one piece, on rows made up here."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from procura.llm.merkle_manifest import build_manifest, fold_proof, leaf_digest, missing_nodes, proof_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The top of a tree and the siblings of every leaf, from the leaf up."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = range(at - at % 3, min(at - at % 3 + 3, len(nodes)))
            siblings[i] += [nodes[j] for j in run if j != at]
        places = [at // 3 for at in places]
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], siblings


def plain_manifest(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources]
    trees = [tree([leaf(r) for r in part]) for part in parts]
    root, upper = tree([top for top, _ in trees])
    return sorted((r[0] or 0, leaf(r), top, root, h(*below, *above)) for part, (top, siblings), above in zip(parts, trees, upper, strict=True) for r, below in zip(part, siblings, strict=True))


@pytest.mark.parametrize(("levels", "group_leaves"), [(1, 20), (2, 40), (6, 8_000)])
def test_equals_plain_trees(spark, levels, group_leaves):
    rng = random.Random(levels)
    sources = [None, "", "Größe", "z", "🙂", *(f"s{i}" for i in range(20))]
    rows = [(i, "hot" if i % 3 else rng.choice(sources), rng.choice(["de", None]), i, rng.choice(["a\nb", None, "", "№ 5"])) for i in range(300)]
    rows += [rows[4], rows[4], (None, "hot", None, None, "no id")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS row", "2 AS digest", "3 AS tree").repartition(4)
    changed = {"changed": leaf_digest(F.lit("other"), F.col("doc_id"))}
    found = build_manifest(docs, carried=changed, levels=levels, group_leaves=group_leaves).withColumn("folded", fold_proof(F.col("leaf"), F.col("proof"))).withColumn("false", fold_proof(F.col("changed"), F.col("proof"))).withColumn("siblings", proof_digest(F.col("proof"))).collect()
    assert sorted((r["doc_id"] or 0, r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in found) == plain_manifest(rows)
    assert all(r["folded"] == r["root"] != r["false"] for r in found)


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, None, None, None, None)], SCHEMA)
    (row,) = build_manifest(docs).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == h("1:1", "-", "-", "-", "-") and row["proof"] == []
    assert build_manifest(docs.limit(0)).count() == 0


def test_nodes_are_asked_for_once_and_only_if_they_cannot_be_derived():
    # Nodes 0 to 2 of 27 give their parent; nodes 1 and 2 above it are missing, then two more.
    assert sorted(missing_nodes({0: (27, 0, {0, 1, 2})}, 1)) == [(0, 1, 1), (0, 1, 2), (0, 2, 1), (0, 2, 2)]
    assert missing_nodes({0: (9, 0, set(range(9)))}, 1) == []
    assert missing_nodes({0: (1, 0, {0}), 2: (1, 0, {0})}, 3) == [(-1, 0, 1)]
