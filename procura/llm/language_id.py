"""Language identification by compression: the dictionary that shortens a text most names its language.

A raw-content zstandard dictionary is taken from sample texts of every
language. A text is compressed once with each; words and word parts that the
dictionary holds cost little, so the right language gives the smallest output.
When the best two languages are nearly level, the prediction is marked as
rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageSamples:
    """What the dictionaries are made of: at most ``texts`` different texts per language (those
    whose hash is lowest), an excerpt of ``text_chars`` characters of each, ``dictionary_bytes`` in all."""

    texts: int = 1_600
    text_chars: int = 500
    dictionary_bytes: int = 262_144


def excerpt(text: Column, chars: int) -> Column:
    """``chars`` characters from a place that the hash of the text's opening chooses.

    Openings are often headers or menus that say little about the language. The
    places are a power of two in number, so that near copies of about the same
    length give the same excerpt.
    """
    places = F.pow(F.lit(2), F.length(F.bin(F.greatest(F.length(text) - chars, F.lit(0)) + 1)) - 1).cast("long")
    return F.substring(text, (F.pmod(F.xxhash64(F.substring(text, 1, chars)), places) + 1).cast("int"), F.lit(chars))


def learn_languages(labelled: DataFrame, samples: LanguageSamples = LanguageSamples()) -> dict[str, bytes]:
    """Dictionary content per value of ``lang``; rows without text or lang are passed over.

    The driver receives the bounded samples alone.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    short = known.select("lang", F.lower(excerpt(F.col("text"), samples.text_chars)).alias("text")).withColumn("_hash", F.xxhash64("text"))
    # Thin out languages of many texts by hash first, so that choosing the lowest hashes orders few rows. Copies count once throughout.
    counts = short.select("lang", "_hash").distinct().groupBy("lang").count().collect()
    shares = {row["lang"]: min(1.0, 3 * samples.texts / row["count"]) for row in counts}
    if not shares:
        return {}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    thin = short.where(F.pmod("_hash", F.lit(1 << 30)) < share * (1 << 30)).distinct()
    by_hash = Window.partitionBy("lang").orderBy("_hash", "text")
    chosen = thin.withColumn("_n", F.row_number().over(by_hash)).where(F.col("_n") <= samples.texts)
    found: dict[str, list[str]] = {}
    for row in sorted(chosen.collect(), key=lambda r: (r["lang"], r["_n"])):
        found.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(texts).encode()[: samples.dictionary_bytes] for lang, texts in found.items()}


def classify(text: Column, languages: dict[str, bytes], min_margin: float = 0.02, level: int = 6) -> Column:
    """Column: struct of lang_pred, score (0 to 1) and rejected.

    ``score`` says how far the best language is ahead: 0.5 when level with the
    second, towards 1 with the margin. ``rejected`` marks margins under
    ``min_margin`` of the compressed size. Texts that are null or hold no letter
    are ``und`` with score 0, and so is every text when no language was learned.
    """
    block = 65_536

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        tools = []
        for lang, content in sorted(languages.items()):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=level)
            tools.append((lang, zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False)))
        rows = []
        for text in texts:
            if text is None or not tools or not any(map(str.isalpha, text)):
                rows.append((UNDETERMINED, 0.0, True))
                continue
            data = text.lower().encode("utf-8", "replace")
            # In blocks, so that the dictionary counts throughout a long text and not only at its start.
            blocks = [data[k : k + block] for k in range(0, len(data), block)]
            sizes = sorted((sum(len(tool.compress(b)) for b in blocks), lang) for lang, tool in tools)
            margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
            rows.append((sizes[0][1], 0.5 + 0.5 * min(1.0, 4 * margin), margin < min_margin))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"])

    return predict(text)


def predict_languages(docs: DataFrame, languages: dict[str, bytes], min_margin: float = 0.02) -> DataFrame:
    """doc_id, lang_pred, score and rejected for every row; only the text is looked at."""
    return docs.select("doc_id", classify(F.col("text"), languages, min_margin).alias("_p")).select("doc_id", "_p.*")
