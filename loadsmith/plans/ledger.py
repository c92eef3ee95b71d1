"""Running staged loads in order, with a ledger of what each one changed.

A later load always replaces what earlier ones said of an employee, so the
table before a load is the last line each employee had in the accepted loads
before it.  That makes the whole series one Spark job over all loads, with
the outcome of running them one by one, and running it again gives the same
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadsmith.functions import paths
from loadsmith.operators import employees
from loadsmith.operators.joins import broadcast_if_small, last_per_key


def run_loads(emp_lines: DataFrame, loads: DataFrame, out: str) -> DataFrame:
    """Merge the accepted loads into an employee table and keep a ledger of all; the ledger.

    ``loads`` has one row per load: load_stamp, n_lines and accepted.  Below
    ``out``, ``lines/outcome=quarantine`` gets the unusable lines of accepted
    loads with their reason, ``current`` the employee table and ``ledger`` the
    counts per load.  All three are replaced by a rerun.
    """
    spark = emp_lines.sparkSession
    accepted, _ = broadcast_if_small(loads.where("accepted").select("load_stamp"))
    lines = emp_lines.join(accepted, paths.load_stamp("file_path") == F.col("load_stamp"), "left_semi")
    employees.write_sorted_lines(lines, f"{out}/lines")
    schema = employees.classify_lines(emp_lines).schema.add("outcome", "string")
    checked = spark.read.schema(schema).parquet(f"{out}/lines")
    clean = checked.where(F.col("outcome") == "clean")
    employees.merge_current(None, clean).write.mode("overwrite").parquet(f"{out}/current")

    row = F.struct(*employees.TYPED_COLUMNS)
    merged = last_per_key(clean.select("load_stamp", "line_id", *employees.TYPED_COLUMNS), ["empno", "load_stamp"], ["line_id"])
    before = F.lag(row).over(Window.partitionBy("empno").orderBy("load_stamp"))
    changes = merged.select("load_stamp", row.alias("row"), before.alias("before")).groupBy("load_stamp").agg(
        F.count_if(F.col("before").isNull()).alias("n_inserted"),
        F.count_if(F.col("before").isNotNull() & ~F.col("row").eqNullSafe(F.col("before"))).alias("n_updated"),
        F.count_if(F.col("row").eqNullSafe(F.col("before"))).alias("n_unchanged"),
    )
    bad = checked.where(F.col("outcome") == "quarantine").groupBy("load_stamp").agg(F.count(F.lit(1)).alias("n_quarantined"))
    counts = ["n_quarantined", "n_inserted", "n_updated", "n_unchanged"]
    ledger = loads.join(bad, "load_stamp", "left").join(changes, "load_stamp", "left").select(
        "load_stamp", "accepted", "n_lines", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts]
    )
    # The running total needs the loads in one order; there is one row per load here, not per line.
    in_order = Window.orderBy("load_stamp")
    ledger.withColumn("table_rows", F.sum("n_inserted").over(in_order)).write.mode("overwrite").parquet(f"{out}/ledger")
    return spark.read.parquet(f"{out}/ledger")
