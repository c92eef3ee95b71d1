"""Choosing documents like a target text by importance resampling.

Two generative models of hashed word n-grams, one of the target texts and one of
all texts, give every document a log importance weight.  Gumbel noise from a hash
is added, and the documents with the largest sums are a sample without
replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsmith.llm.columns import send_if_small
from loadsmith.session import materialize
from loadsmith.llm.tokens import row_groups, shingles, split_words

#: Places that unigrams and bigrams are hashed to.
PLACES = 1 << 14
#: Share of the documents that is sampled.
SHARE = 0.8


def _places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed unigrams and bigrams of every text, and the text of each."""
    words = split_words(texts)
    pairs, text = shingles(words, 2)
    own = np.repeat(np.arange(len(texts)), np.diff(words.rows))
    return np.concatenate([words.hashes, pairs]).astype(np.uint64) % np.uint64(PLACES), np.concatenate([own, text])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, PLACES), np.int64)
    for batch in batches:
        target = batch.column("target").to_numpy(zero_copy_only=False).astype(np.int64)
        for a, b in row_groups(batch.column("text")):
            place, text = _places(batch.column("text").slice(a, b - a))
            counts += np.bincount(target[a:b][text] * PLACES + place.astype(np.int64), minlength=2 * PLACES).reshape(2, PLACES)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(PLACES)), pa.array(counts[0] + counts[1]), pa.array(counts[1])], ["place", "raw", "target"])


def importance_weights(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log ratio of every text's probability under the target model and under the model of all texts.

    Returns the id column and ``log_weight``.  The target is the texts whose id
    is in ``target_ids``.  Null and empty texts weigh 0 (a ratio of 1), as every
    text does without target texts.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ids = target_ids.select(F.col(target_ids.columns[0]).alias("id")).dropna().distinct().withColumn("target", F.lit(True))
    marked = rows.join(send_if_small(ids, 32), "id", "left").select("text", F.coalesce("target", F.lit(False)).alias("target"))
    counted = marked.mapInArrow(_count, "place long, raw long, target long").groupBy("place").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    table = counted.orderBy("place").toArrow()  # one row per place, however many texts there are
    raw, target = (np.append(table[c].to_numpy(), []) if len(table) else np.zeros(PLACES) for c in ("raw", "target"))
    ratio = np.log((target + 1) / (target.sum() + PLACES)) - np.log((raw + 1) / (raw.sum() + PLACES)) if target.any() else np.zeros(PLACES)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_groups(batch.column("text")):
                place, text = _places(batch.column("text").slice(a, b - a))
                weight = np.bincount(text, ratio[place], b - a).astype(float)  # whole numbers if no text has words
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, b - a), pa.array(weight)], ["id", "log_weight"])

    return rows.mapInArrow(weigh, rows.select("id").schema.add("log_weight", "double")).withColumnRenamed("id", id_col)


def _kth_largest(table: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column, from counts over ever narrower ranges."""
    low, high = table.agg(F.min(column), F.max(column)).first()
    while True:
        width = (high - low) / 1024
        inside = table.where(F.col(column).between(low, high))
        if width <= 0 or low + width == low:
            return low
        counts = inside.groupBy(F.least(F.lit(1023), F.floor((F.col(column) - low) / width)).alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in counts.orderBy(F.desc("bin")).collect():
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
        if k == 1:
            return high


def resample(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: float = SHARE, seed: int = 1) -> DataFrame:
    """Sample a share of the documents in proportion to their importance weights.

    Returns the id column and ``log_weight`` of the documents drawn.  The draw
    follows from the seed and the id, so rows that share id and text are drawn
    together.  An empty table gives an empty sample.
    """
    weights = importance_weights(docs, target_ids, id_col, text_col)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 0.5) / F.lit(float(1 << 53))
    keyed = materialize(weights.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "importance")
    k = round(share * keyed.count())
    chosen = keyed.where(F.col("key") >= _kth_largest(keyed, "key", k)) if k else keyed.limit(0)
    return chosen.select(id_col, "log_weight")
