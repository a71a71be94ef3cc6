"""Deletes later copies of line runs that repeat within or across documents.

A text is a sequence of lines, and every line starts a suffix of it. Prefix
doubling names the first 1, 2, 4, ... lines of every suffix: the name of 2k
lines is made of two names of k lines, so suffixes with equal names lie in one
longest-common-prefix interval of that depth. A copy counts from ``min_words``
words on, so each suffix is named to the depth where it reaches them, which
two overlapping power-of-two names cover exactly; the same is done for the
lines before each line. Every line of a run that repeats lies in such a block
that repeats, and every such block is a copy itself, so the repeated blocks of a
document hold exactly the lines to delete.

Everything is DataFrame functions. Names are made within each row; the rows
shuffled are one small row per line, first pre-aggregated by name. Frequent
names are salted before the join that marks later copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.llm.tables import unused_name
from procura.session import materialize

SALTS = 16


def _text_lines() -> Column:
    """Lines that hold a word, trimmed: line number, two independent hashes, number of words."""
    lines = F.transform(F.split("text", "\n", -1), lambda line, n: F.struct(F.trim(F.translate(line, "\t\r\f\v", "    ")).alias("line"), n.alias("n")))
    return F.transform(
        F.filter(lines, lambda x: x.line != ""),
        lambda x: F.struct(x.n.alias("n"), F.xxhash64(x.line).alias("a"), F.xxhash64(F.lit(1), x.line).alias("b"), F.size(F.split(x.line, " +")).alias("words")),
    )


def _double(names: Column, step: int) -> Column:
    """Names and word counts of twice as many lines; null where a suffix is shorter."""

    def pair(x: Column, i: Column) -> Column:
        y = F.get(names, i + step)
        both = F.struct(F.xxhash64(x.a, y.a).alias("a"), F.xxhash64(x.b, y.b, F.lit(2)).alias("b"), (x.words + y.words).alias("words"))
        return F.when(x.isNotNull() & y.isNotNull(), both)

    return F.transform(names, pair)


def _blocks(depths: int, min_words: int) -> Column:
    """The shortest blocks of ``min_words`` words from every line on and up to every line: first, last, name."""
    levels, lines = F.col("levels"), F.col("lines")
    downward = F.array(*[F.lit(d) for d in reversed(range(depths))])

    def reach(i: Column, forward: bool) -> Column:
        """Number of lines whose words, counted from line ``i``, stay below ``min_words``."""

        def longer(state: Column, d: Column) -> Column:
            width = F.pow(F.lit(2), d).cast("int")
            start = i + state.taken if forward else i - state.taken - width + 1
            more = F.when(start >= 0, F.get(F.get(levels, d), start).words)
            fits = F.coalesce(state.words + more < min_words, F.lit(False))
            return F.struct((state.taken + F.when(fits, width).otherwise(0)).alias("taken"), (state.words + F.when(fits, more).otherwise(0)).alias("words"))

        return F.aggregate(downward, F.struct(F.lit(0).alias("taken"), F.lit(0).alias("words")), longer).taken

    def spans(forward: bool) -> Column:
        def span(_: Column, i: Column) -> Column:
            other = i + reach(i, True) if forward else i - reach(i, False)
            return F.struct((i if forward else other).alias("first"), (other if forward else i).alias("last"))

        return F.filter(F.transform(lines, span), lambda s: (s.first >= 0) & (s.last < F.size(lines)))

    def named(s: Column) -> Column:
        depth = F.floor(F.log2((s.last - s.first + 1).cast("double")) + 1e-9).cast("int")
        names = F.get(levels, depth)
        x, y = F.get(names, s.first), F.get(names, s.last + 1 - F.pow(F.lit(2), depth).cast("int"))
        length = s.last - s.first
        return F.struct(
            F.get(lines, s.first).n.alias("first"), F.get(lines, s.last).n.alias("last"), F.xxhash64(x.a, y.a, length).alias("a"), F.xxhash64(x.b, y.b, length).alias("b")
        )

    return F.transform(F.array_distinct(F.concat(spans(True), spans(False))), named)


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Maximal runs of lines that are copies of earlier ones: doc_id, text_hash, first and last line number.

    Earlier means a smaller doc_id (null first), then a smaller hash of the text,
    then an earlier line. ``text_hash`` tells apart rows that share a doc_id;
    rows equal in both are one document here and are not copies of each other.
    """
    depths = max(1, min_words.bit_length())
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _text_lines().alias("lines"))
    rows = rows.withColumn("level0", F.transform("lines", lambda x: F.struct(x.a.alias("a"), x.b.alias("b"), x.words.alias("words"))))
    for d in range(1, depths):
        rows = rows.withColumn(f"level{d}", _double(F.col(f"level{d - 1}"), 2 ** (d - 1)))
    rows = rows.withColumn("levels", F.array(*[f"level{d}" for d in range(depths)]))
    exploded = rows.select("doc_id", "text_hash", F.explode(_blocks(depths, min_words)).alias("x")).select("doc_id", "text_hash", "x.*")
    blocks = materialize(exploded, "line-blocks")

    place = F.struct("doc_id", "text_hash", "first")
    named = blocks.groupBy("a", "b").agg(F.min(place).alias("original"), F.max(place).alias("latest"))
    repeated = materialize(named.where("original != latest").select("a", "b", "original"), "repeated-blocks")
    salted = repeated.withColumn("salt", F.explode(F.array(*[F.lit(s) for s in range(SALTS)])))
    copies = (
        blocks.withColumn("salt", F.pmod(F.xxhash64("doc_id", "text_hash", "first"), F.lit(SALTS)).cast("int"))
        .join(salted, ["a", "b", "salt"])
        .where(place != F.col("original"))
        .select("doc_id", "text_hash", "first", "last")
        .distinct()
    )
    in_text = Window.partitionBy("doc_id", "text_hash").orderBy("first", "last")
    before = in_text.rowsBetween(Window.unboundedPreceding, -1)
    starts = (F.col("first") > F.coalesce(F.max("last").over(before), F.lit(-2)) + 1).cast("int")
    runs = copies.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_text))
    return runs.groupBy("doc_id", "text_hash", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def remove_repeated_runs(docs: DataFrame, min_words: int = 50, removed: str = "removed_lines") -> DataFrame:
    """``docs`` without the later copies of repeated line runs, and the number of lines that went as ``removed``.

    All rows and columns stay; only ``text`` changes, and a column named as
    ``removed`` is replaced. A row whose whole text is a copy keeps an empty text.
    Null texts stay null, texts without a repeated run stay as they are, blank
    lines inside a removed run go with it. Repeated rows are treated alike; an
    empty table stays empty.
    """
    own_hash, doc, text_hash, held = (unused_name(docs, name) for name in ("own_hash", "run_doc", "run_hash", "runs"))
    runs = repeated_runs(docs, min_words).groupBy(F.col("doc_id").alias(doc), F.col("text_hash").alias(text_hash)).agg(F.collect_list(F.struct("first", "last")).alias(held))
    joined = docs.withColumn(own_hash, F.xxhash64("text")).join(runs, F.col(own_hash).eqNullSafe(F.col(text_hash)) & F.col("doc_id").eqNullSafe(F.col(doc)), "left")
    kept = F.filter(F.split("text", "\n", -1), lambda line, n: ~F.exists(held, lambda run: n.between(run.first, run.last)))
    lines = F.aggregate(F.coalesce(held, F.array()), F.lit(0).cast("long"), lambda total, run: total + run.last - run.first + 1)
    text = F.when(F.col(held).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
    return joined.select(
        *[text if c == "text" else F.col(c) for c in docs.columns if c.lower() != removed.lower()],
        F.when(F.col(held).isNull(), F.lit(0).cast("long")).otherwise(lines).alias(removed),
    )
