"""Typed parsing and validation of feed fields.

Integers and decimals may carry surrounding spaces; anything that is not a
plain number (``n/a``, ``NULL``, ``1,250.00``) is null, as are values out of
the column's range.  Hire dates are ``year-month-day`` with one- or two-digit
month and day; impossible dates and other layouts are null.  Parsing never
fails a job: every conversion is a ``try_`` form guarded by a pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadsmith.functions.feed import field

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DATE_FORMAT = "yyyy-M-d"

SAL_TYPE = "decimal(7,2)"

# Feed positions that a usable line must carry: empno, ename, job, hiredate, sal, deptno.
REQUIRED_POSITIONS = (1, 2, 3, 5, 6, 8)

# Reasons for setting a line aside, checked in this order.
REASONS = ("blank", "header", "too_many_fields", "missing_field", "bad_value")


def parse_int(text: Column) -> Column:
    """Integer with optional surrounding spaces; null otherwise or out of range."""
    t = F.trim(text)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def parse_decimal(text: Column, dtype: str = SAL_TYPE) -> Column:
    """Plain decimal with optional surrounding spaces; null otherwise or out of range."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(dtype))


def parse_date(text: Column) -> Column:
    """``yyyy-M-d`` date (one- or two-digit month and day); null when impossible."""
    return F.when(
        text.rlike(DATE_PATTERN), F.call_function("try_to_date", text, F.lit(DATE_FORMAT))
    )


def typed_columns(fields: str | Column) -> list[Column]:
    """The eight typed employee columns of a parsed line, named by position."""
    fs = F.col(fields) if isinstance(fields, str) else fields

    def raw(i: int) -> Column:
        return F.nullif(field(fs, i), F.lit(""))

    return [
        parse_int(raw(1)).alias("empno"),
        raw(2).alias("ename"),
        raw(3).alias("job"),
        parse_int(raw(4)).alias("mgr"),
        parse_date(raw(5)).alias("hiredate"),
        parse_decimal(raw(6)).alias("sal"),
        parse_decimal(raw(7)).alias("comm"),
        parse_int(raw(8)).alias("deptno"),
    ]


def reject_reason(line: str | Column, fields: str | Column) -> Column:
    """Why a line is unusable, or null for a valid line; the first reason that applies wins."""
    ln = F.col(line) if isinstance(line, str) else line
    fs = F.col(fields) if isinstance(fields, str) else fields

    def raw(i: int) -> Column:
        return field(fs, i)

    def present(i: int) -> Column:
        return F.coalesce(raw(i), F.lit("")) != ""

    blank = F.translate(ln, " \t", "") == ""
    header = F.lower(raw(1)) == "empno"
    too_many = F.size(fs) > 8
    missing = ~present(1)
    for i in REQUIRED_POSITIONS[1:]:
        missing = missing | ~present(i)
    bad = (
        parse_int(raw(1)).isNull()
        | (present(4) & parse_int(raw(4)).isNull())
        | parse_int(raw(8)).isNull()
        | parse_decimal(raw(6)).isNull()
        | (present(7) & parse_decimal(raw(7)).isNull())
        | parse_date(raw(5)).isNull()
    )
    return (
        F.when(blank, F.lit("blank"))
        .when(header, F.lit("header"))
        .when(too_many, F.lit("too_many_fields"))
        .when(missing, F.lit("missing_field"))
        .when(bad, F.lit("bad_value"))
    )
