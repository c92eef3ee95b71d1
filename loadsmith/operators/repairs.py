"""Repair of quarantined feed lines whose fault has one clear reading.

Four faults are mended: fields after the eighth, the text ``NULL`` as a manager,
thousands commas in amounts, and hire dates written day/month/year.  A mended
line still has to pass every check that valid lines pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.functions import feed
from loadsmith.functions.parse import reject_reason, typed_columns
from loadsmith.operators.employees import TYPED_COLUMNS, merge_current
from loadsmith.sinks.versions import read_version, write_version

REPAIRABLE = ("too_many_fields", "bad_value")
THOUSANDS_PATTERN = r"^ *[+-]?[0-9]{1,3}(,[0-9]{3})+([.][0-9]*)? *$"
DAY_FIRST_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"


def mend_fields(fields: str | Column) -> Column:
    """The first eight fields with the repairs applied; a field without a known fault stays as it is."""

    def amount(i: int) -> Column:
        text = feed.field(fields, i)
        return F.when(text.rlike(THOUSANDS_PATTERN), F.translate(text, ",", "")).otherwise(text)

    mgr = feed.field(fields, 4)
    mended = {
        4: F.when(F.upper(F.trim(mgr)) == "NULL", F.lit("")).otherwise(mgr),
        5: F.regexp_replace(feed.field(fields, 5), DAY_FIRST_PATTERN, "$3-$2-$1"),
        6: amount(6),
        7: amount(7),
    }
    return F.array(*[mended.get(i, feed.field(fields, i)) for i in range(1, len(TYPED_COLUMNS) + 1)])


def mend_lines(rejected: DataFrame) -> DataFrame:
    """Lines with their ``reason`` (line_id, load_stamp, reason, value), the repairable ones tried again.

    A repaired line has no reason any more and carries its typed columns; those
    of all other lines are null.
    """
    line = rejected.select("line_id", "load_stamp", "reason", "value", feed.line_text("value").alias("line"))
    fields = line.select("*", feed.split_fields("line").alias("found")).select("*", mend_fields("found").alias("fields"))
    tried = fields.select("*", reject_reason("line", "fields").alias("left"), F.struct(*typed_columns("fields")).alias("typed"))
    repaired = F.col("reason").isin(*REPAIRABLE) & F.col("left").isNull()
    return tried.select(
        "line_id", "load_stamp", F.when(~repaired, F.col("reason")).alias("reason"), "value",
        *[F.when(repaired, F.col("typed")[c]).alias(c) for c in TYPED_COLUMNS],
    )


def repair_quarantine(spark: SparkSession, quarantine: str, current: str) -> DataFrame:
    """Repair what can be repaired in a quarantine table and merge it into the current employees.

    Both are versioned tables (see :mod:`loadsmith.sinks.versions`).  Repaired
    lines stay in the quarantine table without a reason, so a run that stopped
    before the merge is finished by the next one, and a further run changes
    nothing.  Returns all repaired lines.
    """
    held = read_version(spark, quarantine)
    open_lines = mend_lines(held.where(F.col("reason").isNotNull()))
    if "empno" in held.columns:
        open_lines = open_lines.unionByName(held.where(F.col("reason").isNull()))
    write_version(open_lines, quarantine)
    repaired = read_version(spark, quarantine).where(F.col("reason").isNull())
    write_version(merge_current(read_version(spark, current), repaired), current)
    return repaired
