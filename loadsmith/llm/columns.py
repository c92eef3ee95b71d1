"""Column expressions and join hints shared by the DataFrame-only operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest table that is sent whole to every executor.
MAX_BROADCAST_BYTES = 64 << 20

#: Long texts are matched in pieces of this many words.
PIECE_WORDS = 256

#: Splits text into runs of digits, letters and non-ASCII characters (after lower-casing).
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z; every other character as it is.  Null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The lower-cased words of a text, in order."""
    return F.array_remove(F.split(lower_ascii(text), BETWEEN_WORDS), "")


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of every word of a text, in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def in_pieces(hashes: Column, before: int, after: int) -> Column:
    """An array cut into pieces of ``PIECE_WORDS``, each with its neighbours on both sides.

    A piece has ``start`` (the position of its first own word), ``lead`` (how
    many words before it are included) and ``words``.  Rows made from a piece
    stay small however long the text is.
    """

    def piece(whole: Column, k: Column) -> Column:
        start = k * PIECE_WORDS
        lead = F.least(start, F.lit(before))
        return F.struct(start.alias("start"), lead.alias("lead"), F.slice(whole, start - lead + 1, lead + PIECE_WORDS + after).alias("words"))

    def cut(whole: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(whole) / PIECE_WORDS).cast("int")), lambda k: piece(whole, k))

    return with_value(hashes, cut)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added while the table has a column called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def hash_sample(df: DataFrame, col: str, size: int) -> DataFrame:
    """The ``size`` distinct values of a text column with the smallest hashes, as a table of that column.

    The choice is made among the hashes, so no task gathers more texts than the
    sample holds.  Nulls are never picked.
    """
    key = F.xxhash64(col)
    rows = df.select(col).where(F.col(col).isNotNull())
    last = rows.select(key.alias("key")).distinct().orderBy("key").limit(size).agg(F.max("key")).first()[0]
    return rows.where(key <= F.lit(last)).groupBy(key.alias("__key")).agg(F.any_value(col).alias(col)).drop("__key")


def send_if_small(df: DataFrame, row_bytes: Column | int, limit: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark a table for a broadcast join if its rows take at most ``limit`` bytes; else it is shuffled."""
    width = F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes
    held = df.agg(F.sum(width.cast("long"))).first()[0] or 0
    return F.broadcast(df) if held <= limit else df.hint("merge")
