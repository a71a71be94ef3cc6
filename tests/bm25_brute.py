"""Brute-force BM25 ranking in plain Python, used to check the Spark search operators."""

from __future__ import annotations

import math
from collections import Counter

import regex

from procura.functions.text import WORD_PATTERN, stem_russian

_WORD = regex.compile(WORD_PATTERN)
_HAS = regex.compile(r"[\p{L}\p{Nd}]")


def terms(text: str, stem: bool) -> list[str]:
    words = [w for w in _WORD.findall(text.lower()) if _HAS.search(w)]
    return [stem_russian(w) for w in words] if stem else words


def top_k(queries, docs, text_key, k, order_keys, stem):
    """Exhaustive scoring of every query against every document; ties by order_keys (nulls last)."""
    docs = [d for d in docs if d[text_key] is not None]
    analysed = [terms(d[text_key], stem) for d in docs]
    n = len(docs)
    avgdl = sum(len(t) for t in analysed) / n
    df = Counter(t for ts in analysed for t in set(ts))
    tfs = [Counter(ts) for ts in analysed]
    out = {}
    for q in {q for q in queries if q is not None}:
        qtf = Counter(terms(q, stem))
        scored = []
        for d, tf, ts in zip(docs, tfs, analysed):
            s = 0.0
            for t, c in qtf.items():
                if t in tf:
                    idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                    s += c * idf * tf[t] * 2.2 / (tf[t] + 1.2 * (0.25 + 0.75 * len(ts) / avgdl))
            s = round(s, 9)
            if s > 0:
                key = tuple((d[o] is None, d[o] if d[o] is not None else "") for o in order_keys)
                scored.append((-s, key, d, s))
        scored.sort(key=lambda x: (x[0], x[1]))
        out[q] = [(d, s) for _, _, d, s in scored[:k]]
    return out
