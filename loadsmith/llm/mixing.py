"""Mixing sources to target weights by Poisson replication.

Every source gets the mean repetition rate that brings it to its target share
of the output, and every document the number of copies that its own hash picks
from the Poisson distribution with that mean.  A rerun gives the same copies,
no document needs to know of any other, and no source is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsmith.llm.columns import free_name, send_if_small

#: Without given weights a source weighs its row count to this power: 1 keeps the mixture, 0 levels it.
EXPONENT = 0.5
#: Rates above this are drawn as a sum of several Poisson numbers, so tables of probabilities stay short.
MAX_MEAN = 32.0


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) picked by a hash."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def repetition_rates(
    docs: DataFrame, source_col: str = "source", weights: Mapping[str, float] | None = None, total: float | None = None
) -> DataFrame:
    """One row per source: ``source``, ``n_rows`` and the mean number of copies ``rate``.

    ``weights`` gives relative target shares; a source that it does not name
    gets none.  ``total`` is the expected number of rows of the mixture, by
    default as many as there are.
    """
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n_rows"))
    if weights is None:
        weighed = counts.withColumn("weight", F.pow("n_rows", F.lit(EXPONENT)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(w)) for k, w in weights.items()], "name string, weight double")
        weighed = counts.join(given, F.col("source").eqNullSafe(F.col("name")), "left").drop("name").fillna({"weight": 0.0})
    rows, weight = weighed.agg(F.sum("n_rows"), F.sum("weight")).first()
    size = float(rows or 0) if total is None else float(total)
    return weighed.select("source", "n_rows", (F.col("weight") * size / (weight or 1.0) / F.col("n_rows")).alias("rate"))


def _cumulative(mean: Column) -> Column:
    """P(X <= k) of a Poisson number for k = 0, 1, ... as far as a double can tell it from 1."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 24).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), F.array_append(acc["sums"], F.element_at(acc["sums"], -1) + p).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["sums"])


def mix_sources(
    docs: DataFrame,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    weights: Mapping[str, float] | None = None,
    total: float | None = None,
    seed: int = 1,
) -> DataFrame:
    """Replicate documents so that sources reach their target weights, in a random global order.

    Returns the input's columns and ``copy`` (1, 2, ...; with underscores added
    if the input has such a column).  A null source is a source like any other.
    Copies follow from the seed and the id (for a null id, the text), so rows
    with the same id get equally many.  An empty table stays empty.
    """
    rates = repetition_rates(docs, source_col, weights, total)
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / MAX_MEAN).cast("int"))
    tables = rates.select(F.col("source").alias("__source"), draws.alias("__draws"), _cumulative(F.col("rate") / draws).alias("__sums"))
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text_col)))
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("__draws")),
        F.lit(0),
        lambda n, i: n + F.size(F.filter("__sums", lambda p: p <= _uniform(key, i))),
    )
    copy = free_name(docs, "copy")
    joined = docs.join(send_if_small(tables, F.size("__sums") * 8 + 64), F.col(source_col).eqNullSafe(F.col("__source")))
    copies = joined.withColumn("__copies", drawn).where("__copies > 0").select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias(copy))
    place = F.xxhash64(F.lit(seed), F.lit("order"), F.col(id_col), F.col(copy))
    return copies.withColumn("__place", place).repartition("__place").sortWithinPartitions("__place").drop("__place")
