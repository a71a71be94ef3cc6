"""Find names that differ from a typed text in a few characters, without comparing every pair.

A name cut into ``most + 1`` pieces keeps one of them unchanged under ``most``
edits, and that piece stands in the text at most ``most`` characters away from
its old place. So names are listed under their pieces, texts under all parts
where a piece may stand, and pairs that meet are checked by their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def plain_spelling(text: str | Column) -> Column:
    """Lower case, with single spaces and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def _piece(length: Column, number: int, pieces: int) -> tuple[Column, Column]:
    """Start (from 0) and length of a piece of a name of the given length."""
    start = F.floor(length * number / pieces).cast("int")
    return start, F.floor(length * (number + 1) / pieces).cast("int") - start


def close_names(texts: DataFrame, names: DataFrame, most: int = 2) -> DataFrame:
    """(text, name, distance) of every pair of distinct ``texts.text`` and ``names.name`` at most ``most`` edits apart.

    An edit inserts, deletes or replaces one character. Nulls are close to nothing.
    """
    pieces = most + 1
    listed = names.where("name IS NOT NULL").select("name").distinct().withColumn("length", F.char_length("name"))
    keys = []
    for number in range(pieces):
        start, size = _piece(F.col("length"), number, pieces)
        keys.append(F.struct(F.lit(number).alias("number"), F.substring(F.col("name"), start + 1, size).alias("part")))
    listed = listed.select("name", "length", F.inline(F.array(*keys)))

    # A name within reach has a piece without edits that as many edits precede as pieces do, and the others follow it.
    # So these places, counted from the start and from the end, are all where that piece can stand.
    places = []
    for longer in range(-most, most + 1):
        length = F.char_length("text") + longer
        for number in range(pieces):
            start, size = _piece(length, number, pieces)
            for shift in range(-number, number + 1):
                if abs(shift + longer) <= most - number:
                    at = start + shift
                    inside = (length >= 0) & (at >= 0) & (at + size <= F.char_length("text"))
                    part = F.substring(F.col("text"), at + 1, size)
                    places.append(F.when(inside, F.struct(length.alias("length"), F.lit(number).alias("number"), part.alias("part"))))
    asked = texts.where("text IS NOT NULL").select("text").distinct()
    asked = asked.select("text", F.inline(F.array_distinct(F.array_compact(F.array(*places)))))

    # Both sides hold several rows per text, which Spark doesn't foresee: without the hint it may broadcast them.
    # Distances are taken before repeated pairs are dropped, so only close pairs are shuffled.
    pairs = asked.join(listed.hint("merge"), ["length", "number", "part"])
    return pairs.select("text", "name", F.levenshtein("text", "name", most).alias("distance")).where("distance >= 0").distinct()


def nearest_names(texts: DataFrame, names: DataFrame, most: int = 2) -> DataFrame:
    """Per text its nearest name, the distance and the number of names that near; texts without a near one are left out.

    ``names`` has name and weight; both sides are compared in their plain
    spelling. Among names at the same distance the one with most weight wins,
    then the first by code point.
    """
    spelled = names.where("name IS NOT NULL").withColumn("plain", plain_spelling("name"))
    asked = texts.where("text IS NOT NULL").select("text", plain_spelling("text").alias("plain")).distinct()
    close = close_names(asked.select(F.col("plain").alias("text")), spelled.select(F.col("plain").alias("name")), most)
    least = F.min("distance").over(Window.partitionBy("text"))
    nearest = close.withColumn("least", least).where("distance = least").select(F.col("text").alias("asked"), "distance", F.col("name").alias("plain"))
    # Spellings that differ only in case or spaces are names of their own.
    per_plain = spelled.groupBy("plain").agg(F.count("*").alias("names"), F.min(F.struct(-F.col("weight"), "name")).alias("best"))
    chosen = nearest.join(per_plain, "plain").groupBy("asked", "distance").agg(F.sum("names").alias("candidates"), F.min("best").alias("best"))
    return asked.join(chosen, asked.plain == chosen.asked).select("text", F.col("best.name").alias("name"), "distance", "candidates")
