"""Document quality by attention over passages, learned from labels of whole documents.

A document is a bag of passages. Every passage is encoded by itself; a gated
attention layer learns which passages decide a document's label, and the
weighted mean of the encodings gives the score. So one bad part can decide a
long document although no passage was ever labelled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.llm.tables import unused_name

PASSAGE_WORDS = 128
# Shares of 127 ASCII codes and of other bytes, distinct words, immediate repeats, word length, filled part of the passage.
FEATURES = 132
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def encode_passages(text: str | None) -> np.ndarray:
    """One feature row per ``PASSAGE_WORDS`` words of the whole text; one row of zeros without words."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    words = data.tobytes().split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    space = _SPACE[data]
    starts = ~space
    starts[1:] &= space[:-1]
    passage = np.maximum(np.cumsum(starts) - 1, 0) // PASSAGE_WORDS
    n = int(passage[-1]) + 1
    codes = np.bincount(passage * 128 + np.minimum(data, 127), minlength=n * 128).reshape(n, 128).astype(np.float32)
    size = codes.sum(1)
    which = np.arange(len(words)) // PASSAGE_WORDS
    in_passage = np.bincount(which, minlength=n)
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    order = np.lexsort((hashes, which))
    new = np.ones(len(words), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (which[order][1:] != which[order][:-1])
    repeats = np.bincount(which[1:][hashes[1:] == hashes[:-1]], minlength=n)
    rest = [np.bincount(which[order], new, n) / in_passage, repeats / in_passage, size / in_passage / 20, in_passage / PASSAGE_WORDS]
    return np.column_stack([np.sqrt(codes / size[:, None]), *rest]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionClassifier:
    """Encoder, gated attention and output layer; ``weights`` by name."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for passages ``x``; ``starts`` has the first row of each document."""
        w, sizes = self.weights, np.diff([*starts, len(x)])
        h = np.tanh((x - w["mean"]) / w["scale"] @ w["encode"] + w["encode_0"])
        t, s = np.tanh(h @ w["attend"]), _sigmoid(h @ w["gate"])
        e = (t * s) @ w["weigh"]
        a = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"h": h, "t": t, "s": s, "a": a, "z": z, "sizes": sizes, "score": _sigmoid(z @ w["out"] + w["out_0"])}

    @classmethod
    def fit(cls, bags: list[np.ndarray], labels: np.ndarray, units: int = 24, epochs: int = 40, batch: int = 64, rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> AttentionClassifier:
        """Minimise log loss by Adam over batches of documents, in one fixed order of random draws."""
        rng, everything = np.random.default_rng(seed), np.concatenate(bags)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        w = {"encode": draw(FEATURES, units), "encode_0": np.zeros(units), "attend": draw(units, units), "gate": draw(units, units), "weigh": draw(units), "out": draw(units), "out_0": np.zeros(1)}
        model = cls(w | {"mean": everything.mean(0), "scale": everything.std(0) + 0.02})
        moments, step = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in w.items()}, 0
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for k in range(0, len(bags), batch):
                chosen = order[k : k + batch]
                x = np.concatenate([bags[i] for i in chosen])
                starts = np.cumsum([0, *(len(bags[i]) for i in chosen[:-1])])
                step += 1
                for name, slope in model._slopes(x, starts, labels[chosen]).items():
                    first, second = moments[name]
                    slope = slope + decay * model.weights[name]
                    first += 0.1 * (slope - first)
                    second += 0.001 * (slope**2 - second)
                    model.weights[name] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        return model

    def _slopes(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(x, starts)
        h, t, s, a = f["h"], f["t"], f["s"], f["a"]
        d_out = (f["score"] - y) / len(y)
        d_z = np.repeat(d_out, f["sizes"])[:, None] * w["out"]
        d_a = (h * d_z).sum(1)
        d_e = a * (d_a - np.repeat(np.add.reduceat(a * d_a, starts), f["sizes"]))
        d_t, d_s = d_e[:, None] * w["weigh"] * s * (1 - t**2), d_e[:, None] * w["weigh"] * t * s * (1 - s)
        d_h = (a[:, None] * d_z + d_t @ w["attend"].T + d_s @ w["gate"].T) * (1 - h**2)
        return {
            "encode": ((x - w["mean"]) / w["scale"]).T @ d_h, "encode_0": d_h.sum(0), "attend": h.T @ d_t, "gate": h.T @ d_s,
            "weigh": (t * s).T @ d_e, "out": f["z"].T @ d_out, "out_0": d_out.sum(keepdims=True),
        }

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Scores of texts, some thousand passages at a time."""
        scores, bags, held = [], [], 0
        for k, text in enumerate(texts):
            bags.append(encode_passages(text))
            held += len(bags[-1])
            if held > 8192 or k == len(texts) - 1:
                scores.append(self.forward(np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])]))["score"])
                bags, held = [], 0
        return np.concatenate(scores) if scores else np.zeros(0)


def learn_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 3_000) -> AttentionClassifier:
    """Fit on at most ``max_documents`` labelled documents, those whose doc_id hashes lowest.

    ``labels`` has doc_id and quality (0 or 1); rows without either are passed
    over. Only the chosen ids and their passages' features reach the driver.
    Without any labelled document the model gives 0.5 for every text.
    """
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    encode = F.pandas_udf(lambda texts: texts.map(lambda t: encode_passages(t).astype(np.float16).tobytes()), "binary")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", encode("text").alias("x")).collect()
    if not rows:
        zero = {k: np.zeros(s) for k, s in {"mean": FEATURES, "encode": (FEATURES, 1), "encode_0": 1, "attend": (1, 1), "gate": (1, 1), "weigh": 1, "out": 1, "out_0": 1}.items()}
        return AttentionClassifier(zero | {"scale": np.ones(FEATURES)})
    rows.sort(key=lambda r: (r["doc_id"], r["x"]))
    bags = [np.frombuffer(r["x"], np.float16).reshape(-1, FEATURES).astype(np.float32) for r in rows]
    return AttentionClassifier.fit(bags, np.array([r["quality"] for r in rows], float))


def quality_score(text: Column, model: AttentionClassifier) -> Column:
    """Column: how likely the label 1 is, 0 to 1; null and empty texts are scored as a passage without words."""
    # Not deterministic on paper, so that a filter on the score doesn't run it again.
    return F.pandas_udf(lambda texts: pd.Series(model.score(texts.tolist())), "double").asNondeterministic()(text)


def score_documents(docs: DataFrame, model: AttentionClassifier, threshold: float = 0.3) -> DataFrame:
    """doc_id, score and predicted (1 from ``threshold`` on) for every row; only the text is looked at."""
    scored = docs.select("doc_id", quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good_documents(docs: DataFrame, model: AttentionClassifier, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` predicted as good, with all their columns, whatever their names.

    Repeated rows stay or go together; an empty table gives none.
    """
    score = unused_name(docs, "score")
    return docs.withColumn(score, quality_score(F.col("text"), model)).where(F.col(score) >= threshold).drop(score)
