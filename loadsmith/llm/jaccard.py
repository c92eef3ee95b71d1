"""Exact similarity join of documents on word n-grams by T-occurrence search.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches the threshold.  A linked document shares at least that share of its own
shingles, so most documents drop out as soon as the corpus-wide frequency of
every shingle is known, and the rest meet only through their rarest shared
shingles.  These meetings split the corpus into small blocks, and within each
block an inverted index answers one T-occurrence query per document: short
lists are merged, long lists are probed by binary search (DivideSkip), and the
documents that reach the required overlap are linked.

Shuffles carry packed arrays of shingle hashes instead of one row per shingle.
Blocks of any size are covered: a large one is split into chunks, and every
pair of chunks is searched by a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsmith.llm.components import connected_components
from loadsmith.session import materialize
from loadsmith.llm.tokens import row_groups, shingles, split_words

#: Words in a shingle, and the similarity in percent from which documents link.
SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: Shingles that one frequency-counting group handles on average.
GROUP_SHINGLES = 1 << 21
#: Documents of one block that a task compares at once.
CHUNK_DOCS = 4096
#: Weight of a long list's length against the number of lists when dividing them.
DIVIDE_WEIGHT = 0.01

_SETS = "node binary, n_shingles long, hashes binary, rare array<long>"


def jaccard_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Group documents that are reachable from each other by links.

    Returns one row per input row: the id column, ``n_shingles`` (distinct
    shingles) and ``component_id`` (the smallest id of the group).  Words are
    runs of characters other than ASCII white space, with A-Z lower-cased; a
    text shorter than a shingle is one shingle.  A null, empty or blank text
    has no shingles and is a group of its own, also when others are blank too.
    Repeated ids are separate rows; a null id never names a group that has
    another id.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = materialize(
        rows.mapInArrow(_signer(shingle_words), rows.select("id").schema.add("n_shingles", "long").add("node", "binary")),
        "signatures",
    )
    total = signed.agg(F.sum("n_shingles")).first()[0] or 0
    bits = min(31, max(6, math.ceil(math.log2(total / GROUP_SHINGLES + 1))))
    sets = materialize(_shared_sets(rows.select("text"), shingle_words, min_percent, bits), "shingle-sets")
    links = connected_components(_links(sets, min_percent))

    classes = signed.where("n_shingles > 0").groupBy("node").agg(F.min("id").alias("first_id"))
    classes = classes.join(links, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "component").select("node", "component_id")
    return signed.join(named, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def _text_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Distinct shingles sorted by (text, hash), their texts, set sizes, and a 128-bit signature per set."""
    found, text = shingles(split_words(texts), size)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    found, text = found[new], text[new]
    sizes = np.bincount(text, minlength=len(texts))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    sums = np.zeros((len(texts), 2), np.uint64)
    for k, salted in enumerate((found * np.uint64(0x9E3779B97F4A7C15), (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9))):
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(salted ^ (salted >> np.uint64(32)), dtype=np.uint64)])
        sums[:, k] = running[ends[1:]] - running[ends[:-1]]
    raw = sums.tobytes()
    return found, text, sizes, [raw[16 * i : 16 * i + 16] for i in range(len(texts))]


def _signer(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("id"), batch.column("text")
            for a, b in row_groups(texts):
                _, _, sizes, nodes = _text_sets(texts.slice(a, b - a), size)
                yield pa.RecordBatch.from_arrays([ids.slice(a, b - a), pa.array(sizes), pa.array(nodes, pa.binary())], ["id", "n_shingles", "node"])

    return sign


def _shared_sets(texts: DataFrame, size: int, percent: int, bits: int) -> DataFrame:
    """Shingles that other texts have too, of every text that could have a link, once per distinct set.

    ``rare`` holds the shingles through which the text meets its partners: its
    rarest ones, as many as a partner could lack, plus one.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, k = TaskContext.get().partitionId(), 0
        for batch in batches:
            column = batch.column("text")
            for a, b in row_groups(column):
                for at in range(a, b, 60_000):
                    k += 1
                    yield _packed(column.slice(at, min(b - at, 60_000)), size, bits, (part << 32) + k)

    packed = texts.mapInArrow(pack, "bucket int, pack long, low binary, text binary, about binary")
    counted = packed.groupBy("bucket").applyInArrow(_count_texts, "bucket int, pack long, low binary, text binary, about binary, often binary")
    return counted.groupBy("pack").applyInArrow(lambda t: _survivors(t, percent), _SETS).dropDuplicates(["node"])


def _packed(texts: pa.Array, size: int, bits: int, pack: int) -> pa.RecordBatch:
    """One row per hash bucket: the shingles of a few thousand texts that fall into it."""
    found, text, sizes, nodes = _text_sets(texts, size)
    _, first = np.unique(np.array([int.from_bytes(n, "little") % 2**63 for n in nodes], np.int64), return_index=True)
    once = np.zeros(len(texts), bool)
    once[first] = True
    kept = once[text] if len(text) else np.zeros(0, bool)
    found, text = found[kept], text[kept].astype(np.uint16)
    bucket = (found >> np.uint64(64 - bits)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    low = (found >> np.uint64(32 - bits)).astype(np.uint32)[order]
    text = text[order]
    used, begin = np.unique(bucket[order], return_index=True)
    end = np.append(begin[1:], len(order))[: len(used)]  # texts without words fall into no bucket
    about = np.where(once, sizes, 0).astype(np.uint32).tobytes() + b"".join(nodes)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(used.astype(np.int32)),
            pa.array(np.full(len(used), pack)),
            pa.array([low[i:j].tobytes() for i, j in zip(begin, end, strict=True)], pa.binary()),
            pa.array([text[i:j].tobytes() for i, j in zip(begin, end, strict=True)], pa.binary()),
            pa.array([about if k == pack % max(1, len(used)) else b"" for k in range(len(used))], pa.binary()),
        ],
        ["bucket", "pack", "low", "text", "about"],
    )


def _arrays(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The packed arrays of a column end to end, and the length of each."""
    parts = [np.frombuffer(x.as_buffer(), kind) for x in column]
    return np.concatenate(parts) if parts else np.empty(0, kind), np.array([len(x) for x in parts], np.int64)


def _count_texts(table: pa.Table) -> pa.Table:
    """Count the texts of every shingle in a bucket; shingles of a single text go."""
    low, lengths = _arrays(table["low"], np.uint32)
    text, _ = _arrays(table["text"], np.uint16)
    order = np.argsort(low, kind="stable")
    new = np.ones(len(low), bool)
    new[1:] = low[order][1:] != low[order][:-1]
    runs = np.diff(np.append(np.flatnonzero(new), len(low)))
    often = np.empty(len(low), np.int64)
    often[order] = np.repeat(runs, runs)
    shared = often > 1
    step = np.minimum(255, 8 * np.log2(np.maximum(often, 1))).astype(np.uint8)
    ends = np.cumsum(lengths)
    cut = [(i, j) for i, j in zip(ends - lengths, ends, strict=True)]
    columns = [(low, "low"), (text, "text"), (step, "often")]
    out = {name: pa.array([x[i:j][shared[i:j]].tobytes() for i, j in cut], pa.binary()) for x, name in columns}
    return pa.table({"bucket": table["bucket"], "pack": table["pack"], "low": out["low"], "text": out["text"], "about": table["about"], "often": out["often"]})


def _survivors(table: pa.Table, percent: int) -> pa.Table:
    """The texts of a pack that share enough shingles, with their rarest shared ones."""
    low, lengths = _arrays(table["low"], np.uint32)
    text, _ = _arrays(table["text"], np.uint16)
    often, _ = _arrays(table["often"], np.uint8)
    bucket = np.repeat(table["bucket"].to_numpy().astype(np.uint64), lengths)
    full = (bucket << np.uint64(32)) | low
    about = next(x.as_py() for x in table["about"] if len(x.as_buffer()))
    n_texts = len(about) // 20
    sizes = np.frombuffer(about[: 4 * n_texts], np.uint32).astype(np.int64)
    order = np.lexsort((full, often, text))
    full, text = full[order], text[order]
    shared = np.bincount(text, minlength=n_texts)
    begin = np.cumsum(shared) - shared
    out: dict[str, list] = {"node": [], "n_shingles": [], "hashes": [], "rare": []}
    for i in np.flatnonzero((100 * shared >= percent * sizes) & (sizes > 0)):
        own = full[begin[i] : begin[i] + shared[i]]
        may_lack = int(sizes[i] - -(-percent * sizes[i] // 100))
        out["node"].append(about[4 * n_texts + 16 * i : 4 * n_texts + 16 * i + 16])
        out["n_shingles"].append(int(sizes[i]))
        out["rare"].append(own[: may_lack + 1 - (sizes[i] - shared[i])].astype(np.int64))
        out["hashes"].append(np.sort(own).tobytes())
    return pa.table([pa.array(out["node"], pa.binary()), pa.array(out["n_shingles"], pa.int64()), pa.array(out["hashes"], pa.binary()), pa.array(out["rare"], pa.list_(pa.int64()))], ["node", "n_shingles", "hashes", "rare"])


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between distinct sets, enough of them to connect every group."""
    met = sets.select("node", F.explode("rare").alias("shingle"))
    leader = met.groupBy("shingle").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    blocks = connected_components(met.join(leader, "shingle").where("node != leader").select("node", "leader"))
    blocks = blocks.union(blocks.select(F.col("component").alias("node"), "component").distinct())
    parts = blocks.groupBy("component").agg(F.ceil(F.count("*") / CHUNK_DOCS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), "parts").cast("int")
    return (
        sets.drop("rare")
        .join(blocks.join(parts, "component"), "node")
        .withColumn("part", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "n_shingles", "hashes")
        .groupBy("component", "low", "high")
        .applyInArrow(lambda table: _search(table, percent), "a binary, b binary")
    )


def _search(table: pa.Table, percent: int) -> pa.Table:
    """Link the sets of one block, or of two chunks of it, by T-occurrence queries.

    Sets are queried from the smallest to the largest against the smaller ones.
    Partners that are connected to the query already are not looked at again.
    """
    size = table["n_shingles"].to_numpy()
    table = table.take(np.argsort(size, kind="stable"))
    size, part, nodes = table["n_shingles"].to_numpy(), table["part"].to_numpy(), table["node"].to_pylist()
    across = len(table) > 0 and table["low"][0].as_py() != table["high"][0].as_py()
    n = len(size)
    hashes, lengths = _arrays(table["hashes"], np.uint64)
    owner = np.repeat(np.arange(n), lengths)
    _, entry = np.unique(hashes, return_inverse=True)
    begin = np.cumsum(lengths) - lengths
    postings = np.sort(entry * n + owner)  # every list's sets in ascending order, one list after another
    heads = np.searchsorted(postings, np.arange(entry.max(initial=-1) + 2) * n)
    group = np.arange(n)
    links: list[tuple[int, int]] = []
    for q in range(1, n):
        lists = entry[begin[q] : begin[q] + lengths[q]]
        length = heads[lists + 1] - heads[lists]
        lists, length = lists[np.argsort(length, kind="stable")], np.sort(length)
        need = -(-percent * int(size[q]) // 100)
        if len(lists) < need:
            continue
        n_long = min(need - 1, int(need / (DIVIDE_WEIGHT * math.log2(length[-1] + 1) + 1)))
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        merged = np.concatenate([postings[heads[x] : heads[x + 1]] for x in short]) % n
        merged = merged[(merged < q)]
        merged = merged[group[merged] != group[q]]
        if across:
            merged = merged[part[merged] != part[q]]
        found, count = np.unique(merged, return_counts=True)
        enough = count >= need - n_long
        for at in range(0, int(enough.sum()), 1024):
            some, overlap = found[enough][at : at + 1024], count[enough][at : at + 1024]
            open_ = group[some] != group[q]
            some, overlap = some[open_], overlap[open_]
            if len(long) and len(some):
                wanted = long[:, None] * n + some[None, :]
                place = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
                overlap = overlap + (postings[place] == wanted).sum(axis=0)
            for x in some[100 * overlap >= percent * (size[some] + size[q] - overlap)]:
                if group[x] != group[q]:
                    group[group == group[x]] = group[q]
                    links.append((q, x))
    return pa.table([pa.array([nodes[q] for q, _ in links], pa.binary()), pa.array([nodes[x] for _, x in links], pa.binary())], ["a", "b"])
