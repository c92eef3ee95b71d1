"""Nearest neighbours of query vectors with a hash-prefix forest.

The rows are dealt into shards.  Every shard keeps a forest: for each tree the
long hash strings of its vectors (signs of random projections) in sorted order.
A query descends in every tree to the longest prefix it shares with a vector and
then ascends in all trees at once, one letter at a time, until enough candidates
have been met; these are ranked by their exact distance.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 64
HASH_BITS = 24
#: Share of a shard's vectors that a query meets.  Vectors without clusters need a large one for a recall of 0.9.
CANDIDATE_SHARE = 0.45
#: In small shards a query meets at least so many.
MIN_CANDIDATES = 256
SHARD_ROWS = 8192
QUERY_ROWS = 2048


def _usable(vector: Column) -> Column:
    """Not null or empty, without null or non-finite components, and not zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vector.isNotNull() & F.coalesce(fine, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    flat = (rows.chunk(0) if isinstance(rows, pa.ChunkedArray) else rows).flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(rows), -1)


def _candidates(codes: np.ndarray, order: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Rows that one query meets: ``codes`` are sorted per tree, ``order`` has their rows."""
    n = codes.shape[1]
    enough = min(n, max(MIN_CANDIDATES, int(CANDIDATE_SHARE * n)))
    met = np.zeros(n, bool)
    for cut in range(HASH_BITS + 1):  # from the whole string to the empty prefix
        low = (asked >> cut) << cut
        high = low + (1 << cut)
        for tree in range(len(codes)):
            a, b = np.searchsorted(codes[tree], (low[tree], high[tree]))
            met[order[tree, a:b]] = True
        if np.count_nonzero(met) >= enough:
            break
    return np.flatnonzero(met)


def _search(table: pa.Table, k: int, seed: int) -> pa.Table:
    asked = table["is_query"].to_numpy()
    ids = table["vec_id"].to_numpy()
    vectors = _matrix(table["vector"])
    rows, queries = vectors[~asked], vectors[asked]
    row_ids, query_ids = ids[~asked], ids[asked]
    out: list[list[np.ndarray]] = [[], [], []]
    if len(rows) and len(queries):
        planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], TREES * HASH_BITS))
        bits = 1 << np.arange(HASH_BITS - 1, -1, -1)
        hashed = np.vstack([((v @ planes > 0).reshape(len(v), TREES, HASH_BITS) @ bits) for v in np.array_split(vectors, len(vectors) // 512 + 1)])
        codes = hashed[~asked].T
        order = np.argsort(codes, axis=1, kind="stable")
        codes = np.take_along_axis(codes, order, axis=1)
        for query, own, code in zip(queries, query_ids, hashed[asked], strict=True):
            met = _candidates(codes, order, code)
            met = met[row_ids[met] != own]
            distance = np.sqrt(((rows[met] - query) ** 2).sum(axis=1))
            best = np.lexsort((row_ids[met], distance))[:k]
            for column, values in zip(out, (np.full(len(best), own), row_ids[met][best], distance[best]), strict=True):
                column.append(values)
    return pa.table({name: np.concatenate([np.empty(0, kind), *x]) for name, kind, x in zip(("query_id", "vec_id", "score"), (np.int64, np.int64, np.float64), out, strict=True)})


def nearest(
    table: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10, seed: int = 1
) -> DataFrame:
    """The ``k`` nearest rows that the forest finds for every query row, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1, ties to the smaller id), ``vec_id``
    and ``score``.  A row is no neighbour of its own id.  Vectors that are null,
    empty, zero, or hold null or non-finite components take no part, nor do null
    ids; vectors of another length than the query's are never compared with it.
    """
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("is_query"))
    rows = rows.where(_usable(F.col("vector")) & F.col("vec_id").isNotNull()).withColumn("size", F.size("vector"))
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = -(-n_rows // SHARD_ROWS) or 1, -(-n_queries // QUERY_ROWS) or 1

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def everywhere(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    held = rows.withColumn("is_query", F.lit(False)).withColumn("shard", dealt(shards)).withColumn("block", everywhere(blocks))
    asked = rows.where("is_query").withColumn("block", dealt(blocks)).withColumn("shard", everywhere(shards))
    found = (
        held.unionByName(asked)
        .groupBy("size", "shard", "block")
        .applyInArrow(lambda group: _search(group, k, seed), "query_id long, vec_id long, score double")
    )
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
