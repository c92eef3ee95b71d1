"""Removal of long passages that repeat across documents.

A window is a run of ``window`` consecutive words of one document.  Every word
covered by a window that also stands in a document with a smaller id goes, so
one copy of each passage stays.  Words end at ASCII white space and count
exactly as written.

Windows are compared by Rabin-Karp hashes, which Spark counts.  Most windows of
a corpus occur once and need not travel for that: equal windows also agree in
the smallest hash among their eight-word runs (their anchor), and an anchor is
shared by a score of neighbouring windows.  So anchors are counted first, and
then the windows below anchors that several documents hold.  Documents whose
whole text occurs under a smaller id are settled by one hash of the text.

Windows are told apart by 64-bit hashes: among a billion windows that share an
anchor with another document, a wrong match has a chance of about 3 %.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsmith.llm import tokens
from loadsmith.llm.columns import free_name
from loadsmith.session import materialize

WINDOW = 50
ANCHOR_WORDS = 8


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:])


def _windows(words: tokens.Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, text and anchor of every window that lies within one text."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    inner = min(ANCHOR_WORDS, size)
    anchors = _sliding_min(tokens.window_hashes(words.hashes, inner), size - inner + 1)
    text = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))[:n]
    start = np.flatnonzero(np.arange(n) + size <= words.rows[1:][text])
    return start, text[start], anchors[start]


def _groups(column: pa.Array) -> Iterator[tuple[int, int, tokens.Words]]:
    for first, last in tokens.row_groups(column):
        yield first, last, tokens.split_words(column.slice(first, last - first), cased=True)


def _sketch(size: int):
    """Adds the number of words and the anchors of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in _groups(batch["text"]):
                _, text, anchors = _windows(words, size)
                new = np.ones(len(text), bool)
                new[1:] = (text[1:] != text[:-1]) | (anchors[1:] != anchors[:-1])
                ends = np.searchsorted(text[new], np.arange(last - first + 1)).astype(np.int32)
                held = pa.ListArray.from_arrays(pa.array(ends), pa.array(anchors[new].view(np.int64)))
                part = batch.slice(first, last - first)
                yield pa.record_batch([part["doc"], part["sig"], pa.array(np.diff(words.rows)), held], ["doc", "sig", "n_words", "anchors"])

    return run


def _suspects(size: int):
    """The hashes of all windows whose anchor is among those wanted of their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in _groups(batch["text"]):
                start, text, anchors = _windows(words, size)
                wanted = batch["wanted"].slice(first, last - first).flatten().to_numpy(zero_copy_only=False)
                use = np.isin(anchors.view(np.int64), wanted)
                hashes = tokens.window_hashes(words.hashes, size)[start[use]]
                yield pa.record_batch([batch["doc"].take(pa.array(text[use] + first)), pa.array(hashes.view(np.int64))], ["doc", "hash"])

    return run


def _covered(words: tokens.Words, size: int, removed: np.ndarray) -> np.ndarray:
    """Which words of a group lie in a window whose hash is to go."""
    start, _, _ = _windows(words, size)
    gone = start[np.isin(tokens.window_hashes(words.hashes, size)[start].view(np.int64), removed)]
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, gone, 1)
    np.add.at(edges, gone + size, -1)
    return np.cumsum(edges[:-1]) > 0


def _cut(size: int, text_col: str, hashes_col: str, copied_col: str):
    """Adds what is left of every text, and how many words it had and lost."""

    def one(text: str | None, removed: list | None, copied: bool | None) -> tuple[str, int, int]:
        written = (text or "").encode().split()
        if copied and len(written) >= size:
            return "", len(written), len(written)
        kept = written
        if removed:
            gone = _covered(tokens.split_words(pa.array([text]), cased=True), size, np.array(removed, np.int64))
            kept = list(compress(written, ~gone))
        return b" ".join(kept).decode(), len(written), len(written) - len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in tokens.row_groups(batch[text_col]):
                part = batch.slice(first, last - first)
                rows = [one(t.as_py(), h.as_py(), c.as_py()) for t, h, c in zip(part[text_col], part[hashes_col], part[copied_col], strict=True)]
                kept, n_words, n_removed = zip(*rows, strict=True)
                part = part.drop_columns([hashes_col, copied_col])
                new = [pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
                yield pa.record_batch([*part.columns, *new], [*part.schema.names, "kept_text", "n_words", "n_removed"])

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` with ``kept_text``, ``n_words`` and ``n_removed``.

    ``kept_text`` holds the words that stay, joined by single spaces.  Windows are
    judged on the texts as given, not on what is left of them.  Null and empty
    texts have no words.  Rows that share an id neither remove from each other nor
    need the same text; rows without an id keep all their words and remove none.
    Columns already called like the three new ones are replaced.
    """
    docs = docs.drop("kept_text", "n_words", "n_removed")
    doc = docs[id_col]
    texts = docs.where(doc.isNotNull()).select(doc.alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    sketch = texts.withColumn("sig", F.xxhash64("text")).mapInArrow(_sketch(window), f"doc {kind}, sig long, n_words long, anchors array<long>")
    sketch = materialize(sketch.where(F.col("n_words") >= window), "passages")

    distinct = materialize(sketch.groupBy("sig", "n_words").agg(F.min("doc").alias("first"), F.any_value("anchors").alias("anchors")), "texts")
    copies = sketch.select("doc", "sig", "n_words").join(distinct.drop("anchors"), ["sig", "n_words"]).where(F.col("doc") > F.col("first"))

    held = distinct.select(F.col("first").alias("doc"), F.explode("anchors").alias("anchor"))
    shared = _in_several(held, "anchor")
    wanted = held.join(shared, "anchor").groupBy("doc").agg(F.collect_set("anchor").alias("wanted"))
    windows = materialize(texts.join(wanted, "doc").mapInArrow(_suspects(window), f"doc {kind}, hash long"), "windows")
    later = windows.join(_in_several(windows, "hash"), "hash").where(F.col("doc") > F.col("low"))

    none = F.lit(None).cast("long")
    marks = copies.select("doc", "sig", none.alias("hash")).unionByName(later.select("doc", none.alias("sig"), "hash"))
    names = [free_name(docs, name) for name in ("__doc", "__hashes", "__copied")]
    marks = marks.groupBy(F.col("doc").alias(names[0])).agg(F.collect_set("hash").alias(names[1]), F.collect_set("sig").alias(names[2]))
    marked = docs.join(marks, doc == marks[names[0]], "left").drop(names[0])
    marked = marked.withColumn(names[2], F.array_contains(names[2], F.xxhash64(F.coalesce(text_col, F.lit("")))))
    schema = docs.schema.add("kept_text", "string").add("n_words", "long").add("n_removed", "long")
    return marked.mapInArrow(_cut(window, text_col, names[1], names[2]), schema)


def _in_several(held: DataFrame, key: str) -> DataFrame:
    """The keys that more than one document holds, with the smallest such document as ``low``.

    They are written out: a join with a stored table can split the rows of a frequent
    key over several tasks, which a join with a grouping of the same rows cannot.
    """
    ends = held.groupBy(key).agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
    return materialize(ends.where(F.col("low") < F.col("high")).drop("high"), "shared")
