"""Near-duplicate vectors by epsilon grid order.

Vectors of a label lie within ``eps`` of each other, as unit vectors, exactly
when their cosine reaches the threshold. They are sorted by the cells of a grid
of width ``eps`` on the leading principal dimensions and cut into intervals of
bounded length. Two intervals are joined only if the boxes around their
projections come within ``eps``; inside a join, both are halved again and
again, and halves that are provably apart are skipped. What remains is compared
by cosine in double precision.

Equal vectors are one point with a count, so a vector that half the table
repeats costs as much as any other. Each pair of intervals is one small task:
no group of vectors, however dense, meets in one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.components import connected_components
from procura.llm.groups import unite
from procura.session import materialize

INTERVAL = 1024
LEAF = 64
GRID_DIMENSIONS = 6
# Projections and bounds are computed in floating point; cosines decide, so boxes may err on the near side.
SLACK = 1e-6


def principal_axes(points: DataFrame, dimensions: int = GRID_DIMENSIONS) -> dict[int, np.ndarray]:
    """By length of the unit vectors, the directions of their largest spread, one per column.

    Every task hands over its sums of products, whose size depends on the width of the vectors alone.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, same in batch.groupby(batch["unit"].map(len)):
                x = np.stack(same["unit"].to_numpy())
                x = np.column_stack([np.ones(len(x)), x])
                total[width] = total.get(width, 0) + x.T @ x
        if total:
            yield pd.DataFrame({"width": list(total), "products": [t.ravel() for t in total.values()]})

    found = points.select("unit").mapInPandas(sums, "width int, products array<double>").toPandas()
    axes = {}
    for width, parts in found.groupby("width"):
        products = np.sum([np.asarray(p) for p in parts["products"]], axis=0).reshape(width + 1, width + 1)
        mean = products[0, 1:] / products[0, 0]
        _, vectors = np.linalg.eigh(products[1:, 1:] / products[0, 0] - np.outer(mean, mean))
        axes[int(width)] = vectors[:, ::-1][:, :dimensions]
    return axes


def _unit(vectors: pd.Series) -> pd.Series:
    """Unit vectors in double precision; None for null, zero and non-finite ones and for null components."""

    def scaled(v) -> np.ndarray | None:
        if v is None:
            return None
        x = np.array([np.nan if c is None else c for c in v] if v.dtype == object else v, dtype=np.float64)
        top = np.abs(x).max(initial=0.0)
        if not np.isfinite(x).all() or top == 0:
            return None
        x = x / top
        return x / np.sqrt((x * x).sum())

    return vectors.map(scaled)


def near_pairs(a: np.ndarray, b: np.ndarray, pa: np.ndarray, pb: np.ndarray, threshold: float, eps: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows of ``a`` and ``b`` with cosine from ``threshold`` on.

    ``pa`` and ``pb`` are their projections. Intervals halve until they are
    small; two whose boxes are farther apart than ``eps`` are skipped. With
    ``same``, a and b are one interval and each pair is found once.
    """
    stack = [(0, len(a), 0, len(b))]
    while stack:
        a0, a1, b0, b1 = stack.pop()
        if a0 == a1 or b0 == b1 or same and b1 <= a0:
            continue
        x, y = pa[a0:a1], pb[b0:b1]
        gap = np.maximum(0, np.maximum(x.min(0) - y.max(0), y.min(0) - x.max(0)))
        if (gap * gap).sum() > eps * eps:
            continue
        if max(a1 - a0, b1 - b0) > LEAF:
            am, bm = (a0 + a1) // 2, (b0 + b1) // 2
            stack += [(a0, am, b0, bm), (a0, am, bm, b1), (am, a1, b0, bm), (am, a1, bm, b1)]
            continue
        i, j = np.nonzero(a[a0:a1] @ b[b0:b1].T >= threshold)
        i, j = i + a0, j + b0
        keep = i < j if same else slice(None)
        yield i[keep], j[keep]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links and groups of vectors with equal labels and a cosine of at least ``threshold``.

    ``vectors`` has vec_id, embedding and label. Returns per row vec_id, n_links
    (other vectors linked directly), component_id (smallest vec_id reachable by
    links, itself included) and kept (whether it is that vector). Vectors that
    are null, zero or hold null or non-finite components, and rows without a
    label, link with nothing; so do vectors of different length.
    """
    spark = vectors.sparkSession
    eps = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + SLACK
    unit = F.pandas_udf(_unit, "array<double>")
    own = vectors.select("vec_id", "label", "embedding").where("label IS NOT NULL AND embedding IS NOT NULL")
    distinct = own.groupBy("label", "embedding").agg(F.min("vec_id").alias("point"), F.count("*").alias("copies"))
    points = materialize(distinct.select("label", "embedding", "point", "copies", unit("embedding").alias("unit")).where("unit IS NOT NULL"), "vector-points")
    axes = principal_axes(points)

    @F.pandas_udf("cell array<int>, place array<double>")
    def locate(units: pd.Series) -> pd.DataFrame:
        places = [u @ axes[len(u)] for u in units]
        return pd.DataFrame({"cell": [np.floor(p / eps).astype(np.int32) for p in places], "place": places})

    located = points.withColumn("_l", locate("unit")).select("label", F.size("unit").alias("width"), "point", "copies", "unit", "_l.*")
    ordered = located.repartitionByRange("label", "width", "cell", "point").sortWithinPartitions("label", "width", "cell", "point")

    def intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows of up to INTERVAL neighbours in grid order, of one label and width."""

        def packed(rows: pd.DataFrame) -> dict:
            places = np.stack(rows["place"].to_numpy())
            first = rows.iloc[0]
            return {
                "label": first["label"], "width": first["width"], "interval": first["point"], "low": places.min(0), "high": places.max(0),
                "points": rows["point"].to_numpy(np.int64), "copies": rows["copies"].to_numpy(np.int64),
                "units": np.stack(rows["unit"].to_numpy()).tobytes(), "places": places.tobytes(),
            }

        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            changes = np.flatnonzero((held["label"].to_numpy()[1:] != held["label"].to_numpy()[:-1]) | (held["width"].to_numpy()[1:] != held["width"].to_numpy()[:-1])) + 1
            bounds = [0, *changes, len(held)]
            cuts = [(k, min(k + INTERVAL, b)) for a, b in zip(bounds, bounds[1:]) for k in range(a, b, INTERVAL)]
            if cuts[:-1]:
                yield pd.DataFrame([packed(held.iloc[a:b]) for a, b in cuts[:-1]])
            held = held.iloc[cuts[-1][0] :] if cuts else held
        if held is not None and len(held):
            yield pd.DataFrame([packed(held)])

    label = vectors.schema["label"].dataType.simpleString()
    blocks = materialize(
        ordered.mapInPandas(intervals, f"label {label}, width int, interval long, low array<double>, high array<double>, points array<long>, copies array<long>, units binary, places binary"),
        "vector-intervals",
    )

    # Candidate intervals meet in a cell of the first dimension that both reach; the smallest such cell counts.
    cells = F.sequence(F.floor(F.col("low")[0] / eps).cast("int"), F.floor((F.col("high")[0] + eps) / eps).cast("int"))
    boxes = blocks.select("label", "width", "interval", "low", "high", F.explode(cells).alias("cell"))
    left, right = boxes.alias("l"), boxes.alias("r")

    def apart(i):
        return F.greatest(F.lit(0.0), F.get("l.low", i) - F.get("r.high", i), F.get("r.low", i) - F.get("l.high", i))

    gap = F.aggregate(F.sequence(F.lit(0), F.size("l.low") - 1), F.lit(0.0), lambda total, i: total + apart(i) * apart(i))
    pairs = (
        left.join(right, (F.col("l.label") == F.col("r.label")) & (F.col("l.width") == F.col("r.width")) & (F.col("l.cell") == F.col("r.cell")) & (F.col("l.interval") <= F.col("r.interval")))
        .where(gap <= eps * eps)
        .select(F.col("l.interval").alias("a"), F.col("r.interval").alias("b"))
        .distinct()
    )
    content = blocks.select("interval", "width", "points", "copies", "units", "places")
    tasks = pairs.join(content.select(*[F.col(c).alias(f"a_{c}") for c in content.columns]), F.col("a") == F.col("a_interval")).join(
        content.select(*[F.col(c).alias(f"b_{c}") for c in content.columns]), F.col("b") == F.col("b_interval")
    )

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Direct links per point, and one link of every point to a smaller one of its group in this pair of intervals."""
        for batch in batches:
            for row in batch.itertuples():
                a, b = (np.frombuffer(x, np.float64).reshape(-1, row.a_width) for x in (row.a_units, row.b_units))
                pa, pb = np.frombuffer(row.a_places, np.float64).reshape(len(a), -1), np.frombuffer(row.b_places, np.float64).reshape(len(b), -1)
                same = row.a == row.b
                ids = np.concatenate([row.a_points, row.b_points]) if not same else np.asarray(row.a_points)
                copies = np.concatenate([row.a_copies, row.b_copies]) if not same else np.asarray(row.a_copies)
                links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
                shift = 0 if same else len(a)
                for i, j in near_pairs(a, b, pa, pb, threshold, eps, same):
                    j = j + shift
                    np.add.at(links, i, copies[j])
                    np.add.at(links, j, copies[i])
                    root = unite(root, i, j)
                found = np.flatnonzero(links)
                if len(found):
                    yield pd.DataFrame({"point": ids[found], "other": ids[root[found]], "links": links[found]})

    links = materialize(tasks.mapInPandas(join, "point long, other long, links long"), "vector-links")
    groups = connected_components(links.where("point != other").select(F.col("point").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy(F.col("point").alias("_p")).agg(F.sum("links").alias("_links"))
    summary = (
        points.select("label", "embedding", "point", "copies")
        .join(counts, F.col("point") == F.col("_p"), "left")
        .join(groups.select(F.col("id").alias("_g"), "component"), F.col("point") == F.col("_g"), "left")
        .select(F.col("label").alias("_label"), F.col("embedding").alias("_embedding"), (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "point").alias("component_id"))
    )
    rows = vectors.select("vec_id", "label", "embedding").join(summary, (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")), "left")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))

