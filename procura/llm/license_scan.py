"""Fuzzy search for short license notices in whole texts.

A notice may differ from the text in a few characters. With at most ``edits``
differences, one of ``edits + 1`` pieces of the notice must stand in the text
unchanged, so one pass of an automaton over all pieces finds every candidate
place. The ``regex`` library then matches the notice with bounded errors there,
which verifies the edits and gives the span.

Texts are compared as words in lower case with single spaces between them, so
punctuation and line breaks don't count.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.plain_words import plain_words

# Characters of a notice for each difference that is allowed.
CHARACTERS_PER_EDIT = 12


@dataclass(frozen=True)
class Notice:
    """Words that name a license, and in how many characters a text may depart from them."""

    label: str
    words: str
    edits: int = 0

    @classmethod
    def fuzzy(cls, label: str, words: str) -> Notice:
        return cls(label, words, len(words) // CHARACTERS_PER_EDIT)


# Names of licenses that count wherever they stand exactly.
LICENSE_NAMES = (Notice("mit", "mit license"), Notice("apache", "apache license"), Notice("gpl", "general public license"))

# Sentences by which texts and programs are put under a license.
LICENSE_NOTICES = tuple(
    Notice.fuzzy(label, words)
    for label, words in (
        ("apache", "licensed under the apache license version 2 0"),
        ("mit", "released under the mit license"),
        ("mit", "licensed under the mit license"),
        ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
        ("gpl", "licensed under the gnu general public license"),
        ("gpl", "under the terms of the gnu general public license"),
        ("lgpl", "under the terms of the gnu lesser general public license"),
        ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
        ("mpl", "subject to the terms of the mozilla public license"),
        ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
        ("boost", "distributed under the boost software license version 1 0"),
        ("unlicense", "this is free and unencumbered software released into the public domain"),
        ("cc-by", "licensed under cc by 4 0"),
        ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
        ("cc-by-sa", "licensed under cc by sa 4 0"),
        ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
        ("cc-by-nc", "licensed under cc by nc 4 0"),
        ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
        ("cc-by-nd", "licensed under cc by nd 4 0"),
        ("cc-by-nd", "licensed under a creative commons attribution noderivatives 4 0 international license"),
    )
)

MATCHES = "array<struct<label: string, notice: string, first_word: long, last_word: long, start: long, end: long, edits: int, similarity: double>>"


class NoticeScanner:
    """Finds notices in texts; made once in every task."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.notices = notices
        self.spaced = [f" {n.words} " for n in notices]
        self.patterns = [regex.compile(f"(?:{regex.escape(s)}){{e<={n.edits}}}", regex.BESTMATCH) for s, n in zip(self.spaced, notices, strict=True)]
        seeds: dict[str, list[tuple[int, int]]] = {}
        for i, (text, notice) in enumerate(zip(self.spaced, notices, strict=True)):
            cuts = [len(text) * k // (notice.edits + 1) for k in range(notice.edits + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                seeds.setdefault(text[start:end], []).append((i, start))
        self.automaton = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.automaton.add_word(seed, (len(seed), places))
        if seeds:
            self.automaton.make_automaton()
        # The same passage often stands in many texts.
        self.verified = lru_cache(maxsize=50_000)(self._verified)

    def _verified(self, i: int, window: str) -> tuple[int, int, int] | None:
        """Start, end and edits of the closest match of notice i in a stretch of text that has room for one."""
        found = self.patterns[i].search(window)
        return found and (*found.span(), sum(found.fuzzy_counts))

    def _spans(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Notice, start, end and edits of all matches in a text of single-spaced words."""
        places: dict[int, list[int]] = {}
        for last, (size, seeds) in self.automaton.iter(text) if len(self.automaton) else ():
            for i, offset in seeds:
                places.setdefault(i, []).append(last - size + 1 - offset)
        fuzzy = set()
        for i, starts in places.items():
            slack, size = self.notices[i].edits, len(self.spaced[i])
            if not slack:
                yield from ((i, start, start + size, 0) for start in starts)
                continue
            starts.sort()
            first = starts[0]
            for start, following in zip(starts, [*starts[1:], None], strict=True):
                if following is None or following - first > 2 * slack:
                    low = max(0, first - slack)
                    if match := self.verified(i, text[low : start + size + 2 * slack]):
                        fuzzy.add((i, low + match[0], low + match[1], match[2]))
                    first = following
        # Where similar notices overlap, the closest one is meant.
        taken: list[tuple[int, int]] = []
        for i, start, end, edits in sorted(fuzzy, key=lambda m: (m[3] / len(self.spaced[m[0]]), m[1] - m[2], m[0], m[1])):
            at = bisect(taken, (start, end))
            if (not at or taken[at - 1][1] - 1 <= start) and (at == len(taken) or end - 1 <= taken[at][0]):
                taken.insert(at, (start, end))
                yield i, start, end, edits

    def scan(self, text: str | None) -> tuple[int, list[dict]]:
        """Number of words of the text, and its matches in order."""
        words = plain_words(text)
        joined = b" ".join([b"", *words, b""]).decode("utf-8")
        spans = sorted(self._spans(joined), key=lambda m: (m[1], m[2], m[0]))
        if not spans:
            return len(words), []
        gaps = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), "<u4") == 32)
        places = [m.span() for m in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)]
        found = []
        for i, start, end, edits in spans:
            # The gap of the same number stands before a word.
            first, last = int(np.searchsorted(gaps, start, "right")) - 1, int(np.searchsorted(gaps, end - 1)) - 1
            notice = self.notices[i]
            found.append({"label": notice.label, "notice": notice.words, "first_word": first, "last_word": last, "start": places[first][0], "end": places[last][1], "edits": edits, "similarity": max(0.0, 1 - edits / len(notice.words))})
        return len(words), found


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = LICENSE_NAMES + LICENSE_NOTICES) -> DataFrame:
    """doc_id, n_words and ``matches``: the notices that stand in every whole text, in order.

    A match has the label and words of its notice, its first and last word
    (from 0), its span in characters of the text, the edits and the similarity
    (1 if exact). Notices without allowed edits are reported at every place; of
    notices with edits that overlap, the closest one. Null and empty texts have
    no words and no matches; repeated rows are scanned each; an empty table
    gives no rows; other columns are ignored.
    """

    @F.pandas_udf(f"n_words long, matches {MATCHES}")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = NoticeScanner(notices)
        for texts in batches:
            yield pd.DataFrame([scanner.scan(text) for text in texts], columns=["n_words", "matches"])

    return docs.select("doc_id", scan("text").alias("_found")).select("doc_id", "_found.n_words", "_found.matches")


def license_summary(found: DataFrame, names: tuple[Notice, ...] = LICENSE_NAMES) -> DataFrame:
    """Per document: places of the plain license names, their labels, all labels, and the similarity of the best match."""
    base = F.filter("matches", lambda m: m["notice"].isin([n.words for n in names]) & (m["edits"] == 0))
    starts = F.transform(base, lambda m: m["first_word"])

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["similarity"])), F.lit(0.0)).alias("score"),
    )
