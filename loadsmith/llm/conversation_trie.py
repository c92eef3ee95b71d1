"""A prefix trie over conversations: which ones begin alike, and what storing each beginning once would save.

A node stands for a sequence of turns that some conversation begins with; the
conversations that do are its members.  Conversations are cut into blocks of a
few turns, and grouped by the digests of successive blocks first.  Only where a
group splits, that is where several blocks follow the same beginning, is the
place of the split looked up turn by turn.  All other turns of a block share
the block's members, so long unshared conversations cost one row a block.

A node is known by its depth and its smallest member.  The smallest members
along one conversation's turns only ever grow, so the nodes known by one
conversation are the last stretch of its own turns, and everything said of a
subtree is a sum over its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.session import materialize

BLOCK_TURNS = 4
ROOT = ""
#: Ids of this range of values are joined before they are hashed in order.
ID_RANGE = 4096


@F.pandas_udf(T.ArrayType(T.StringType()))
def _chain(blocks: pd.Series) -> pd.Series:
    """A digest for each block together with all blocks before it."""

    def one(digests) -> list[str]:
        keys, key = [], ROOT
        for digest in digests:
            key = hashlib.md5((key + digest).encode()).hexdigest()
            keys.append(key)
        return keys

    return blocks.map(one)


def _text(name: str) -> Column:
    return F.coalesce(name, F.lit(""))


def _joined(digests: Column, size: Column | int) -> Column:
    return F.md5(F.array_join(F.slice(digests, 1, size), "").cast("binary"))


def gather_turns(turns: DataFrame) -> DataFrame:
    """Conversations (conv_id, turns) from one row per turn (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; ties by role, then text.  Null roles
    and texts are empty.
    """
    turn = F.struct("turn", _text("role").alias("role"), _text("text").alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _segments(conversations: DataFrame, block: int) -> DataFrame:
    """Stretches of turns of every conversation that have the same members throughout.

    One row per conversation and stretch: ``key`` tells the beginning up to turn
    ``hi`` and ``before`` the one up to turn ``lo``; ``bytes`` has the text bytes
    of the turns between.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    filled = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    told = F.transform(
        filled,
        lambda t: F.struct(
            F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]).cast("binary")).alias("digest"),
            F.octet_length(t["text"]).cast("long").alias("bytes"),
        ),
    )
    rows = conversations.where(F.col("conv_id").isNotNull()).select("conv_id", told.alias("turns")).groupBy("conv_id").agg(F.min("turns").alias("turns"))
    rows = rows.withColumn("length", F.size("turns"))
    starts = F.when(F.col("length") > 0, F.sequence(F.lit(0), F.col("length") - 1, F.lit(block))).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn("blocks", F.transform(starts, lambda at: F.slice("turns", at + 1, block)))
    keys = _chain(F.transform("blocks", lambda b: _joined(b["digest"], F.size(b))))
    rows = rows.withColumn("keys", keys)
    cut = materialize(
        rows.select("conv_id", "length", "keys", F.posexplode("blocks").alias("at", "block")).select(
            "conv_id", "length", (F.col("at") * block).alias("lo"), F.col("block.digest").alias("digests"), F.col("block.bytes").alias("sizes"),
            F.when(F.col("at") > 0, F.get("keys", F.col("at") - 1)).otherwise(ROOT).alias("before"), F.get("keys", "at").alias("key"),
        ),
        "blocks",
    )
    splits = cut.select("before", "key").distinct().groupBy("before").count().where("count > 1").select("before", F.lit(True).alias("split"))
    cut = cut.join(splits, "before", "left")

    def step(n: Column) -> Column:
        """The turn ``n`` of a block as a stretch of its own."""
        key = lambda size: F.when(size > 0, F.md5(F.concat("before", _joined(F.col("digests"), size)).cast("binary"))).otherwise(F.col("before"))
        return F.struct(key(n - 1).alias("before"), key(n).alias("key"), (F.col("lo") + n - 1).alias("lo"), (F.col("lo") + n).alias("hi"), F.slice("sizes", n, 1).alias("sizes"))

    whole = F.struct("before", "key", "lo", (F.col("lo") + F.size("digests")).alias("hi"), "sizes")
    steps = F.when(F.col("split"), F.transform(F.sequence(F.lit(1), F.size("digests")), step)).otherwise(F.array(whole))
    root = rows.select("conv_id", "length", F.lit(None).cast("string").alias("before"), F.lit(ROOT).alias("key"), F.lit(-1).alias("lo"), F.lit(0).alias("hi"), F.array(F.lit(0).cast("long")).alias("sizes"))
    return materialize(cut.select("conv_id", "length", F.inline(steps)).unionByName(root), "stretches")


def prefix_trie(conversations: DataFrame, block: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie over ``conversations`` (conv_id, turns), and where every conversation ends.

    ``turns`` is an array of structs with ``role`` and ``text``, in order; null
    fields are empty, and a null array has no turns.  Every conversation is a
    member of the root, which has depth 0.  Of rows that share an id one is used;
    rows without an id are left out.  Other columns are ignored.

    The nodes have conv_id (the smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves (childless nodes in the subtree, itself included) and
    saved_tokens: over the subtree, the bytes of each node's last text times the
    members beyond the first.  The ends have conv_id and depth of the node, and
    ``member`` for each conversation that has no further turn.
    """
    segments = _segments(conversations, block)
    ended = F.count_if(F.col("length") == F.col("hi"))
    groups = segments.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), ended.alias("n_ended"),
        *[F.any_value(c).alias(c) for c in ("before", "lo", "hi", "sizes")],
    )
    groups = materialize(groups, "groups")
    repeated = (F.col("n_convs") - 1) * F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    own = groups.groupBy("conv_id").agg(F.sum(repeated).alias("saved"), F.count_if(F.col("n_ended") == F.col("n_convs")).alias("leaves"))
    below = (
        segments.select("conv_id", "key").distinct().join(own, "conv_id").groupBy("key")
        .agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("n_leaves"))
    )
    parents = groups.select(F.col("key").alias("before"), F.col("conv_id").alias("above"))
    children = groups.where(F.col("before").isNotNull()).groupBy(F.col("before").alias("key")).agg(F.count("*").alias("next"))
    nodes = groups.join(below, "key").join(parents, "before", "left").join(children, "key", "left")

    nodes = nodes.select("*", F.posexplode("sizes").alias("at", "size"))
    first, last = F.col("at") == 0, F.col("lo") + F.col("at") + 1 == F.col("hi")
    earlier = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    spent = F.coalesce(F.sum((F.col("n_convs") - 1) * F.col("size")).over(earlier), F.lit(0))
    nodes = nodes.withColumn("depth", (F.col("lo") + F.col("at") + 1).cast("long")).select(
        "conv_id", "depth", F.when(first, F.col("above")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(last, F.coalesce("next", F.lit(0))).otherwise(1).cast("long").alias("n_children"),
        "n_leaves", (F.col("saved") - spent).alias("saved_tokens"),
    )
    ends = segments.where(F.col("length") == F.col("hi")).select("key", F.col("conv_id").alias("member"))
    return nodes, ends.join(groups.select("key", "conv_id", F.col("hi").cast("long").alias("depth")), "key").select("conv_id", "depth", "member")


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's sorted parts, joined by commas, read as a stream."""
    node, digest = None, None
    for batch in batches:
        done = []
        for conv_id, depth, part in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "part")), strict=True):
            if (conv_id, depth) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256()
            digest.update(part.encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))], ["conv_id", "depth", "ends_sha256"])


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending ids of the conversations that end at each node.

    Such a list can hold most conversations, so ids are joined in ranges first, and
    the ranges of a node are hashed one after another without being held together.
    """
    ranges = ends.groupBy("conv_id", "depth", F.floor(F.col("member") / ID_RANGE).alias("range")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("member")), lambda m: m.cast("string")), ",").alias("part")
    )
    n = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = ranges.repartition(n, "conv_id", "depth").sortWithinPartitions("conv_id", "depth", "range")
    return in_order.select("conv_id", "depth", "part").mapInArrow(_hash_in_order, "conv_id long, depth long, ends_sha256 string")
