"""Text analysis for search: Unicode word tokens, lower case, Russian stemming.

Tokens follow the Unicode word-boundary rules (UAX #29) for letters and
digits: a word is a run of letters, digits and underscores in which a letter
may be joined to the next letter by a colon, a middle dot, a full stop or an
apostrophe and a digit to the next digit by a comma, a semicolon, a full stop
or an apostrophe, in any of their Unicode forms (so ``0,5`` and ``don't`` stay one word while
``г/м2`` is two). Only tokens holding a letter or digit are kept. The same
expression runs in Spark (Java regex) and DuckDB (RE2): it needs no
look-around.

Stemming is the published Snowball algorithm for Russian, a small per-word
helper applied through a vectorised pandas UDF.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

# Letters (with combining marks and letter numbers), then their joiners;
# decimal digits, then their joiners; underscore joins anything.
_EITHER = ".'‘’․﹒＇．"
_LETTERS = _EITHER + ":··՟״‧︓﹕："
_DIGITS = _EITHER + ",;;։،؍٬߸⁄︐︔﹐﹔，；"
WORD_PATTERN = rf"(?:[\p{{L}}\p{{M}}\p{{Nl}}](?:[{_LETTERS}][\p{{L}}\p{{M}}\p{{Nl}}])*|\p{{Nd}}(?:[{_DIGITS}]\p{{Nd}})*|_)+"

# Invisible characters such as the soft hyphen are no part of a word and don't end it; only the zero-width space does.
FORMAT_PATTERN = r"[^\P{Cf}\x{200B}]"

# Hiragana and Chinese characters are words of their own.
SINGLE_PATTERN = r"([\x{3040}-\x{309F}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}])"


def word_tokens(text: Column) -> Column:
    """Lower-cased word tokens of ``text`` in order, repeats kept; null text gives null."""
    visible = F.regexp_replace(F.lower(text), FORMAT_PATTERN, "")
    found = F.regexp_extract_all(F.regexp_replace(visible, SINGLE_PATTERN, " $1 "), F.lit(WORD_PATTERN), 0)
    return F.filter(found, lambda t: t.rlike(r"[\p{L}\p{Nd}]"))


# Snowball Russian endings, grouped as the algorithm defines them. Group-1
# endings only count when preceded by а or я.
PERFECTIVE_GERUND_1 = ("в", "вши", "вшись")
PERFECTIVE_GERUND_2 = ("ив", "ивши", "ившись", "ыв", "ывши", "ывшись")
ADJECTIVE = (
    "ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым", "ом",
    "его", "ого", "ему", "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею",
)
PARTICIPLE_1 = ("ем", "нн", "вш", "ющ", "щ")
PARTICIPLE_2 = ("ивш", "ывш", "ующ")
REFLEXIVE = ("ся", "сь")
VERB_1 = ("ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют", "ны", "ть", "ешь", "нно")
VERB_2 = (
    "ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл", "им", "ым", "ен",
    "ило", "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить", "ыть", "ишь", "ую", "ю",
)
NOUN = (
    "а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей", "ой", "ий", "й",
    "иям", "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях", "ы", "ь", "ию", "ью", "ю", "ия", "ья", "я",
)
SUPERLATIVE = ("ейш", "ейше")
DERIVATIONAL = ("ост", "ость")
VOWELS = frozenset("аеиоуыэюя")


def _regions(word: str) -> tuple[int, int]:
    """Start of RV (after the first vowel) and of R2, as string indexes."""
    n = len(word)

    def find(start: int, vowel: bool) -> int:
        for i in range(start, n):
            if (word[i] in VOWELS) == vowel:
                return i
        return -1

    v = find(0, True)
    if v < 0:
        return n, n
    rv = v + 1
    c1 = find(rv, False)
    v2 = find(c1 + 1, True) if c1 >= 0 else -1
    c2 = find(v2 + 1, False) if v2 >= 0 else -1
    return rv, (c2 + 1 if c2 >= 0 else n)


def _ending(word: str, rv: int, groups) -> int:
    """Length of the longest ending of the groups inside RV, 0 if none or its condition fails.

    ``groups`` is a sequence of (endings, needs_a_or_ya).
    """
    best, needs = 0, False
    for endings, cond in groups:
        for e in endings:
            if len(e) > best and word.endswith(e) and len(word) - len(e) >= rv:
                best, needs = len(e), cond
    if best and needs:
        i = len(word) - best - 1
        if i < rv or word[i] not in "ая":
            return 0
    return best


def stem_russian(word: str) -> str:
    """Snowball stem of one lower-case word (non-Cyrillic tokens pass through unchanged)."""
    if word is None:
        return None
    w = word.replace("ё", "е")
    rv, r2 = _regions(w)
    cut = _ending(w, rv, ((PERFECTIVE_GERUND_1, True), (PERFECTIVE_GERUND_2, False)))
    if cut:
        w = w[:-cut]
    else:
        cut = _ending(w, rv, ((REFLEXIVE, False),))
        if cut:
            w = w[:-cut]
        cut = _ending(w, rv, ((ADJECTIVE, False),))
        if cut:
            w = w[:-cut]
            cut = _ending(w, rv, ((PARTICIPLE_1, True), (PARTICIPLE_2, False)))
            if cut:
                w = w[:-cut]
        else:
            cut = _ending(w, rv, ((VERB_1, True), (VERB_2, False)))
            if not cut:
                cut = _ending(w, rv, ((NOUN, False),))
            if cut:
                w = w[:-cut]
    if w.endswith("и") and len(w) - 1 >= rv:
        w = w[:-1]
    cut = _ending(w, rv, ((DERIVATIONAL, False),))
    if cut and len(w) - cut >= r2:
        w = w[:-cut]
    cut = _ending(w, rv, ((SUPERLATIVE, False), (("н", "ь"), False)))
    if cut and w.endswith("ь") and cut == 1:
        w = w[:-1]
    elif cut == 1:
        if w.endswith("нн") and len(w) - 2 >= rv:
            w = w[:-1]
    elif cut:
        w = w[:-cut]
        if w.endswith("нн") and len(w) - 2 >= rv:
            w = w[:-1]
    return w


@lru_cache(maxsize=1 << 18)
def _cached_stem(word: str) -> str:
    return stem_russian(word)


@pandas_udf(ArrayType(StringType()))
def stem_tokens(tokens: pd.Series) -> pd.Series:
    """Stem every token of every array (Arrow batches; a per-worker cache avoids repeat work)."""
    return tokens.map(lambda arr: None if arr is None else [_cached_stem(t) for t in arr])


@pandas_udf(StringType())
def stem_word(words: pd.Series) -> pd.Series:
    return words.map(lambda w: None if w is None else _cached_stem(w))


def analyzed_terms(text: Column, stem: bool) -> Column:
    """Search terms of ``text``: word tokens, lower case, optionally Russian stems."""
    tokens = word_tokens(text)
    return stem_tokens(tokens) if stem else tokens
