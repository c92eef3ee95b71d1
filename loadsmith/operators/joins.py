"""Lookup collapse and the two inner joins: map-side (broadcast) and reduce-side (shuffle).

The two joins differ on duplicate keys.  The map-side join first collapses the
lookup to one row per key (the latest version wins) and so emits at most one
row per fact row; the shuffle join keeps every matching pair.  Null keys
never match, as in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A lookup side whose rows take more bytes than this is joined by shuffle instead of broadcast.
BROADCAST_MAX_BYTES = 64 << 20


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    ``order_by`` must be unique within a key for the result to be determined.
    Implemented as ``max_by`` over a struct, an aggregate that combines
    map-side, so a key holding a third of all rows still leaves each task with
    one candidate row per key before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    picked = F.max_by(F.struct(*[F.col(c) for c in others]), ordering).alias("_last")
    return df.groupBy(*keys).agg(picked).select(*keys, "_last.*")


def broadcast_if_small(small: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> tuple[DataFrame, bool]:
    """Mark ``small`` for broadcast after checking the bytes of its rows; returns the frame and the decision."""
    row = F.octet_length(F.to_json(F.struct(*small.columns))) + 32
    held = small.agg(F.sum(row)).first()[0] or 0
    if held <= max_bytes:
        return F.broadcast(small), True
    return small, False


def join_broadcast_lookup(
    fact: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    order_by: Sequence[str | Column] | None = None,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Map-side inner equi-join of ``fact`` to a lookup, with at most one match per fact row.

    ``order_by`` collapses repeated keys to their last row; without it a
    repeated key raises a ``ValueError``.

    The lookup is sent whole to every task when its checked size allows;
    above ``max_bytes`` the same join runs as a shuffle join, so the result
    never depends on the size.
    """
    if order_by is not None:
        lookup = last_per_key(lookup, on, order_by)
    elif not lookup.dropna(subset=list(on)).groupBy(*on).count().where("count > 1").isEmpty():
        raise ValueError(f"the lookup repeats keys of {', '.join(on)}; pass order_by to keep the last row of each")
    side, _ = broadcast_if_small(lookup, max_bytes)
    return fact.join(side, on=list(on), how="inner")


def join_as_of(
    fact: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    at: str,
    since: str,
    order_by: Sequence[str],
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Left join of each fact row to the version of its key in force at the time ``at``.

    A version holds from its ``since`` until the next one of its key; of
    versions sharing a time the greatest ``order_by`` tuple counts.  Turning
    the change log into such spans first leaves at most one match per fact
    row, so the join never multiplies rows.  Rows without a version yet keep
    nulls.  The spans are broadcast when their checked size allows, else the
    same join runs by shuffle.
    """
    changes = last_per_key(versions.where(F.col(since).isNotNull()), [*on, since], order_by)
    until = F.lead(since).over(Window.partitionBy(*on).orderBy(since))
    spans = changes.withColumn("_until", until).withColumnsRenamed({k: f"_key_{k}" for k in on})
    side, _ = broadcast_if_small(spans, max_bytes)
    in_force = (F.col(since) <= F.col(at)) & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    for k in on:
        in_force = in_force & (F.col(k) == F.col(f"_key_{k}"))
    return fact.join(side, in_force, "left").drop("_until", *[f"_key_{k}" for k in on])


def join_shuffle_inner(left: DataFrame, right: DataFrame, on, hint: str | None = "merge") -> DataFrame:
    """Reduce-side inner equi-join; duplicate keys give every matching pair.

    The default ``merge`` hint asks for a sort-merge join, which spills and so
    holds for inputs of any size; adaptive execution may still split skewed
    partitions.
    """
    r = right.hint(hint) if hint else right
    return left.join(r, on=on, how="inner")
