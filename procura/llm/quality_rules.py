"""Line-first cleaning: rules per line remove lines; a document that loses too much text is rejected.

Every line is judged by itself, so one navigation bar or licence line costs a
document that line and not its life. A document is rejected when its counts
are bad as a whole (too few words, too many repeated five-word windows) or
when the removed lines held more than ``max_lost`` of its word characters.

One scan of the texts, no shuffle: texts go to pandas UDF batches and one
small row per document comes back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.tables import unused_name

SYMBOLS = "#*$%&|<>"
ASCII_SPACES = " \t\n\v\f\r"
SENTENCE_MARKS = (".", "!", "?", ":", ";", "…", "。", "！", "？")
SEPARATORS = "|»›•·"

# Notices that sites and repositories repeat under unrelated content.
BOILERPLATE = re.compile(
    r"all rights reserved|licensed under|released under the .{1,40}licen[cs]e|copyright (?:\(c\)|©|\d{4})|©\s*\d{4}"
    r"|terms (?:of use|and conditions)|privacy policy|we use cookies|accept (?:all )?cookies|enable javascript"
    r"|subscribe to our newsletter|click here to",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the line rules and of the document verdict.

    min_words, max_repeated: a document needs so many words, and at most this
    share of them in five-word windows that it repeats. max_lost: share of
    word characters that removed lines may hold. boilerplate_words: longer
    lines are prose that mentions a notice. max_marked: share of a line's words
    that may carry a symbol or doubled exclamation marks. max_separators:
    separators per word from which a line is a navigation bar. max_capitals:
    share of words in capitals in a line of at least ``capitals_words`` words.
    heading_words: a shorter line without any sentence mark is kept as a heading.
    """

    min_words: int = 10
    max_repeated: float = 0.2
    max_lost: float = 0.7
    boilerplate_words: int = 25
    max_marked: float = 0.3
    max_separators: float = 0.25
    max_capitals: float = 0.7
    capitals_words: int = 4
    heading_words: int = 40


def repeated_window_words(words: list[bytes], size: int = 5) -> int:
    """Words lying in a ``size``-word window that the list holds twice or more."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = hashes[:n].copy()
    for k in range(1, size):
        windows *= np.uint64(0x9E3779B97F4A7C15)
        windows += hashes[k : k + n]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, twice).astype(np.int64)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += found
    edges[size : size + n] -= found
    return int((np.cumsum(edges) > 0).sum())


def failed_rule(line: str, rules: LineRules) -> str | None:
    """Name of the first rule that a line with words breaks, or None."""
    words = line.split()
    n = len(words)
    if n <= rules.boilerplate_words and BOILERPLATE.search(line):
        return "boilerplate"
    if sum(map(line.count, SEPARATORS)) > max(1, rules.max_separators * n):
        return "navigation"
    marks = sum(map(line.count, SYMBOLS)) + line.count("!!")
    if marks > rules.max_marked * n and sum("!!" in w or any(s in w for s in SYMBOLS) for w in words) > rules.max_marked * n:
        return "punctuation"
    if n > rules.heading_words and not any(mark in line for mark in SENTENCE_MARKS):
        return "punctuation"
    if n >= rules.capitals_words and sum(map(str.isupper, words)) > rules.max_capitals * n:
        return "capitals"
    return None


def assess_text(text: str | None, rules: LineRules) -> tuple:
    """Counts, verdict, removed lines and the remaining text of one document."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n_words = len(words)
    word_chars = len(text) - sum(map(text.count, ASCII_SPACES))
    lines = text.split("\n")
    with_word = [line for line in lines if line.strip(ASCII_SPACES)]
    repeated = repeated_window_words(words)
    base_failed = n_words < rules.min_words or repeated > rules.max_repeated * n_words
    kept_lines, lost = [], 0
    for line in lines:
        if line.strip(ASCII_SPACES) and failed_rule(line, rules):
            lost += len(line) - sum(map(line.count, ASCII_SPACES))
        else:
            kept_lines.append(line)
    lost_share = lost / word_chars if word_chars else 0.0
    return (
        n_words,
        word_chars,
        sum(map(text.count, SYMBOLS)),
        len(with_word) - len(set(with_word)),
        repeated,
        base_failed,
        not base_failed and lost_share <= rules.max_lost,
        len(lines) - len(kept_lines),
        lost_share,
        "\n".join(kept_lines),
    )


COUNTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_removed_lines long, lost_share double"
)


def assessment(text, rules: LineRules = LineRules(), with_text: bool = False):
    """Column: struct of counts and verdict of ``text``; ``clean_text`` too if asked for."""
    names = [c.split()[0] for c in COUNTS.split(", ")] + ["clean_text"] * with_text

    # Not deterministic on paper, so that a filter on the verdict doesn't run it again.
    @F.pandas_udf(COUNTS + ", clean_text string" * with_text)
    def assess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([assess_text(t, rules)[: len(names)] for t in texts], columns=names)

    return assess.asNondeterministic()(text)


def assess_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """One row per row of ``docs``: doc_id, the counts, base_failed, kept and what the line rules removed.

    A null text counts as empty; an empty or very short text fails ``min_words``.
    Repeated rows each get their own, equal, row. Other columns are ignored.
    """
    return docs.select("doc_id", assessment(F.col("text"), rules).alias("_a")).select("doc_id", "_a.*")


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Documents that pass, without their removed lines; all columns stay, ``n_chars`` follows the new text."""
    verdict = unused_name(docs, "verdict")
    judged = docs.withColumn(verdict, assessment(F.col("text"), rules, with_text=True)).where(F.col(verdict).kept)
    cleaned = judged.withColumn("text", F.col(verdict).clean_text).drop(verdict)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned
