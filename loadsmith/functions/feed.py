"""Column expressions for the tab-separated employee feed.

A feed line carries up to eight tab-separated fields with no header and no
quoting.  The rules here follow Java's ``String.split``: a line loses one
trailing carriage return, then trailing empty fields are dropped, so
``'a\\tb\\t\\t'`` has two fields, a line of only tabs has none and an empty
line has one empty field.  Everything is a built-in expression, so it stays in
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Positions 1..8 of a feed line.
FIELD_NAMES = ("empno", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_text(value: str | Column = "value") -> Column:
    """The stored line without one trailing carriage return."""
    v = _col(value)
    return F.when(v.endswith("\r"), F.left(v, F.length(v) - 1)).otherwise(v)


def split_fields(line: str | Column, keep_trailing: bool = False, sep: str = "\t") -> Column:
    """Split a line on a separator (tabs by default).

    With ``keep_trailing=False`` trailing empty fields are dropped, as Java's
    ``split`` does; ``keep_trailing=True`` keeps every field.
    """
    ln = _col(line)
    literal = re.escape(sep)
    if keep_trailing:
        return F.split(ln, literal, -1)
    stripped = F.rtrim(ln, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(ln, f"(?:{literal})+$", "")
    return (
        F.when(ln == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, literal, -1))
    )


def feed_fields(value: str | Column = "value") -> Column:
    """Fields of a stored feed line under the feed rules."""
    return split_fields(line_text(value))


def field(fields: str | Column, position: int) -> Column:
    """Field at a 1-based position, null when the line is shorter."""
    return F.get(_col(fields), position - 1)


def key_field(fields: str | Column, position: int) -> Column:
    """Field used as a key: null when absent or empty, text otherwise unchanged."""
    return F.nullif(field(fields, position), F.lit(""))


def n_empty_fields(fields: str | Column) -> Column:
    """Number of fields that are the empty string."""
    fs = _col(fields)
    return F.size(fs) - F.size(F.array_remove(fs, ""))


def is_complete(fields: str | Column) -> Column:
    """True when no field is the empty string."""
    return ~F.array_contains(_col(fields), "")


def with_feed_fields(df, value: str = "value", out: str = "fields"):
    """Add the parsed ``fields`` array beside the stored line."""
    return df.withColumn(out, feed_fields(value))


def utf8_line_bytes(line: str | Column) -> Column:
    """Bytes a line takes in a text file: its UTF-8 length plus the newline."""
    return F.octet_length(_col(line)) + F.lit(1)


def fingerprint(line: str | Column) -> Column:
    """A number from the first 32 bits of a line's MD5; summed, it tells whether two sets of lines are the same in any order."""
    return F.conv(F.left(F.md5(_col(line).cast("binary")), F.lit(8)), 16, 10).cast("bigint")


def parse_delimited(df, schema=None, sep: str = "\t", keep_trailing: bool = False, value: str = "value"):
    """Split a table of lines into a ``fields`` array, plus typed columns when given a schema.

    ``schema`` is a list of (name, type) pairs by position; a value that does
    not convert, or a position the line lacks, is null.  No quoting is
    interpreted.  The stored line stays in ``value``.
    """
    line = line_text(value)
    out = df.withColumn("fields", split_fields(line, keep_trailing, sep))
    for i, (name, dtype) in enumerate(schema or [], start=1):
        out = out.withColumn(name, F.nullif(field("fields", i), F.lit("")).try_cast(dtype))
    return out


def format_delimited(cols, sep: str = ",") -> Column:
    """Join columns into one line; a null becomes empty text so the field count never shifts."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def routing_label(cols, style: str = "dir") -> Column:
    """Routing label of a row: ``a=x/b=y`` (``dir``) or ``a-x/b-y`` (``dash``); null when a key is null."""
    sep = "-" if style == "dash" else "="
    parts = [F.concat(F.lit(f"{c}{sep}"), _col(c)) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = F.concat(out, F.lit("/"), p)
    return out
