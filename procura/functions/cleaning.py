"""Cleaning rules: blank and null defaults, guarded casts, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from procura.constants import UNKNOWN


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for the empty string only (blank is not null)."""
    return col_(c) == F.lit("")


def blank_to_default(c: str | Column, default: str = UNKNOWN) -> Column:
    """Null or the empty string become ``default``; other text is kept exactly."""
    c = col_(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(default)).otherwise(c)


def null_to_default(c: str | Column, default) -> Column:
    """Only null becomes ``default`` (blank text is kept)."""
    return F.coalesce(col_(c), F.lit(default))


def blank_zero_cast(c: str | Column, dtype: str) -> Column:
    """Blank text is 0, numbers in decimal notation are cast, null stays null; any other text fails the job."""
    c = col_(c)
    return (
        F.when(c.isNull(), F.lit(None).cast(dtype))
        .when(c == F.lit(""), F.lit(0).cast(dtype))
        .when(c.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), c.cast(dtype))
        .otherwise(F.raise_error(F.concat(F.lit("not a number: "), c)).cast(dtype))
    )


def whole_number_text(c: str | Column, dtype: str) -> Column:
    """Blank is 0, whole-number text is that number, null stays null.

    Text that is not a whole number fails the job instead of being guessed at.
    """
    c = col_(c)
    return (
        F.when(c.isNull(), F.lit(None).cast(dtype))
        .when(c == F.lit(""), F.lit(0).cast(dtype))
        .when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(c).cast("long").cast(dtype))
        .otherwise(F.raise_error(F.concat(F.lit("not a whole number: "), c)).cast(dtype))
    )


def code_name(code: str | Column, name: str | Column) -> Column:
    """``code + ' ' + name``; null when either part is null."""
    return F.concat(col_(code), F.lit(" "), col_(name))


def first_dotted_int(c: str | Column) -> Column:
    """Integer before the first '.' of a text such as '101.34'; null when there is none."""
    head = F.split(col_(c), r"\.").getItem(0)
    return F.when(head.rlike(r"^[0-9]+$"), head.cast("int")).otherwise(F.lit(None).cast("int"))


def decimal_text(c: str | Column) -> Column:
    """A whole number as decimal text."""
    return col_(c).cast("string")
