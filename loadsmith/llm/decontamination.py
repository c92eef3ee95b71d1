"""Finding benchmark passages in training documents with spaced seeds.

A seed hashes the words of a window at fixed positions and ignores the others,
so a window still matches when an ignored word was replaced.  The windows are
chosen so that every stretch with the allowed share of replaced words has a seed
without any of them.  Benchmark seeds are joined to the seeds of every document
position, and each hit is verified on its alignment.  Items too short for that
are found by one hash of all their words.  Everything is built-in expressions
and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsmith.llm.columns import PIECE_WORDS, in_pieces, send_if_small, word_hashes

#: Window masks: 1 compares the word at this position, 0 ignores it.  Wherever three words of twelve
#: or two of nine are replaced, one of the masks fits between them.
MASKS = ("110111", "110001011", "1111001", "101000111", "100000010111")
#: The shortest item that may have replaced words.
MIN_ITEM = 9
#: A passage is a stretch of this many aligned words (or a whole shorter item) ...
MIN_WORDS = 13
#: ... of which at least this share agree.
MIN_AGREEMENT = 0.75


def _seeds(words: Column, at: Column) -> Column:
    """The seeds of the windows that start at a position, one for each mask; null where the words end before."""
    picked = [[F.get(words, at + i) for i, bit in enumerate(mask) if bit == "1"] for mask in MASKS]
    return F.array(*(F.when(own[-1].isNotNull(), F.xxhash64(F.lit(k), *own)) for k, own in enumerate(picked)))


def _whole(words: Column, size: Column) -> Column:
    """The seed of an item that must agree in every word."""
    return F.xxhash64(-size, words)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Find benchmark items that a document holds in whole or in part.

    Returns a row for each document id and item: ``id_col``, ``item_id``,
    ``first_word`` (where the earliest agreeing stretch begins, words from 0),
    ``n_words`` (the words of the item that agree in such stretches) and
    ``share`` (the same as a part of the item).  Words are runs of letters,
    digits and non-ASCII characters, lower-cased.  Items of fewer than
    ``MIN_ITEM`` words are found where all their words agree.  Texts and items
    that are null or empty match nothing.  Rows that share an id
    count as one document.  Other columns are ignored.
    """
    items = (
        benchmark.select(F.col(item_id_col).alias("item_id"), word_hashes(F.col(item_text_col)).alias("item"))
        .where(F.size("item") > 0)
        .distinct()
    )
    spaced = items.where(F.size("item") >= MIN_ITEM).withColumn("item_at", F.explode(F.sequence(F.lit(0), F.size("item") - 1)))
    spaced = spaced.select("item_id", "item", "item_at", F.posexplode(_seeds(F.col("item"), F.col("item_at"))).alias("mask", "seed"))
    spaced = spaced.where(F.col("seed").isNotNull()).withColumn("window", F.get(F.array(*(F.lit(len(m)) for m in MASKS)), "mask"))
    short = items.where(F.size("item") < MIN_ITEM).withColumn("window", F.size("item"))
    sizes = sorted(row["window"] for row in short.select("window").distinct().collect())
    short = short.withColumn("item_at", F.lit(0)).withColumn("seed", _whole(F.col("item"), F.col("window")))
    seeds = spaced.drop("mask").unionByName(short)

    # An agreeing stretch holds the whole window.
    cut = in_pieces(word_hashes(F.col(text_col)), MIN_WORDS - min(map(len, MASKS)), MIN_WORDS - 1)
    pieces = docs.select(F.col(id_col).alias("id"), F.explode(cut).alias("piece")).select("id", "piece.*")
    own = F.least(F.lit(PIECE_WORDS), F.size("words") - F.col("lead"))
    placed = pieces.where(own > 0).withColumn("at", F.explode(F.sequence(F.col("lead"), F.col("lead") + own - 1)))
    whole = [F.when(F.col("at") + n <= F.size("words"), _whole(F.slice("words", F.col("at") + 1, n), F.lit(n))) for n in sizes]
    seeded = placed.withColumn("seed", F.explode(F.concat(_seeds(F.col("words"), F.col("at")), F.array(*whole).cast("array<bigint>"))))
    # The first join only drops positions without a hit, before whole rows are built for the second.
    known = send_if_small(seeds.select("seed").distinct(), 32)
    hits = seeded.join(known, "seed", "left_semi").join(send_if_small(seeds, F.size("item") * 8 + 64), "seed")

    stretch = F.least(F.lit(MIN_WORDS), F.size("item"))
    first = F.greatest(F.lit(0), F.col("item_at") + F.col("window") - stretch)
    last = F.least(F.col("item_at"), F.size("item") - stretch)
    shift = F.col("at") - F.col("item_at")
    reach = F.sequence(first, last + stretch - 1)
    agreeing = F.filter(reach, lambda i: (i + shift >= 0) & (F.get("words", i + shift) == F.get("item", i)))
    enough = F.filter(
        F.sequence(first, last),
        lambda i: F.size(F.filter("agreeing", lambda j: (j >= i) & (j < i + stretch))) >= F.ceil(stretch * MIN_AGREEMENT),
    )
    inside = F.filter("agreeing", lambda j: F.exists("stretches", lambda i: (j >= i) & (j < i + stretch)))
    return (
        hits.withColumn("agreeing", agreeing)
        .withColumn("stretches", enough)
        .where(F.size("stretches") > 0)
        .withColumn("agreeing", inside)
        .groupBy(F.col("id").alias(id_col), "item_id")
        .agg(
            F.min(F.col("start") - F.col("lead") + F.array_min("agreeing") + shift).alias("first_word"),
            F.size(F.array_distinct(F.flatten(F.collect_set("agreeing")))).alias("n_words"),
            F.max(F.size("item")).alias("size"),
        )
        .select(id_col, "item_id", "first_word", "n_words", (F.col("n_words") / F.col("size")).alias("share"))
    )
