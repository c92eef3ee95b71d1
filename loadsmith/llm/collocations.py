"""Phrases whose words belong together, mined per language from exact phrase counts.

A phrase is two to four consecutive words of one piece of text; pieces end at
punctuation and line breaks.  Only words and phrases that occur often enough can
be part of a result, so the frequent words get small numbers, and a phrase is
the word numbers packed side by side.

Phrases are counted in counting quotient filters.  A permutation that can be
undone scrambles the packed numbers; the top bits of the outcome (the quotient)
choose a bucket, and the bucket keeps the rest of the bits in sorted order, with
a counter each.  The rest is kept in full, so counts are exact and the words can
be read back from a filter.  Every shard of the text fills filters of its own,
which are merged bucket by bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsmith.llm import tokens
from loadsmith.session import materialize

MAX_WORDS = 4
MIN_COUNT = 30
#: A phrase goes if a longer one holds it in this share (percent) of its places.
HELD_PERCENT = 80
SCORE_SCALE = 2_000_000
NO_LANGUAGE = "und"
#: Phrases of one length that a bucket of the merged filters has to take in, about.
BUCKET_PHRASES = 1 << 20

#: Text in one shard, about; larger ones repeat fewer words and phrases in each other's filters.
SHARD_BYTES = 8 << 20

_BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
_BETWEEN = _BREAKS | np.isin(np.arange(256), [9, 32])


# --- shards: texts as numbers of the words in a vocabulary of their own

def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A shard for each language of each few megabytes of text: its words, how often each occurs, and the text in codes.

    Codes count from 1 in the order of the words; 0 stands between pieces.
    """
    for batch in batches:
        for first, last in tokens.row_groups(batch["text"], SHARD_BYTES):
            part = batch.slice(first, last - first)
            langs = part["lang"].dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                column = part["text"].take(pa.array(np.flatnonzero(langs.indices.to_numpy() == k)))
                words = tokens.split_words(column, _BETWEEN)
                if not len(words.hashes):
                    continue
                _, at, codes, counts = np.unique(words.hashes, return_index=True, return_inverse=True, return_counts=True)
                spelt = [words.data[s:e].tobytes().lower().decode() for s, e in zip(words.starts[at], words.ends[at], strict=True)]
                stops = np.concatenate([[0], np.cumsum(_BREAKS[words.data])])
                new = stops[words.starts[1:]] > stops[words.ends[:-1]]
                edges = words.rows[1:-1]
                new[edges[(edges > 0) & (edges < len(codes))] - 1] = True
                coded = np.insert(codes + 1, np.flatnonzero(new) + 1, 0)
                wide = "<u2" if len(at) < 1 << 16 else "<u4"
                yield pa.record_batch(
                    [pa.array([lang]), pa.array([spelt]), pa.array([counts]), pa.array([coded.astype(wide).tobytes()]), pa.array([np.dtype(wide).itemsize], pa.int32())],
                    ["lang", "words", "counts", "codes", "width"],
                )


# --- counting quotient filters

def _halves(length: int, bits: int) -> tuple[int, int]:
    """Bits of the two numbers that hold a packed phrase."""
    high = (length + 1) // 2
    return high * bits, (length - high) * bits


def _scramble(high: np.ndarray, low: np.ndarray, widths: tuple[int, int], undo: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A permutation of packed phrases: each half in turn is changed by a hash of the other; ``undo`` reverses it."""
    masks = [np.uint64((1 << w) - 1) for w in widths]
    halves = [high, low]
    for step in (2, 1, 0) if undo else (0, 1, 2):
        k = step % 2
        halves[k] = halves[k] ^ (tokens.mix(halves[1 - k] + np.uint64(step + 1)) & masks[k])
    return halves[0], halves[1]


def _pack(words: np.ndarray, length: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``length`` known words (0 is none) as two numbers each."""
    n = max(len(words) - length + 1, 0)
    whole = np.ones(n, bool)
    halves = [np.zeros(n, np.uint64), np.zeros(n, np.uint64)]
    for k in range(length):
        word = words[k : k + n]
        whole &= word > 0
        half = k >= (length + 1) // 2
        halves[half] = (halves[half] << np.uint64(bits)) | word
    return halves[0][whole], halves[1][whole]


def _tally(high: np.ndarray, low: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers in order, each with its count."""
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    new = np.ones(len(high), bool)
    new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    at = np.flatnonzero(new)
    if counts is None:
        return high[at], low[at], np.diff(np.append(at, len(high)))
    return high[at], low[at], np.add.reduceat(counts[order], at) if len(at) else counts


def _bytes_of(values: np.ndarray, width: int) -> bytes:
    """Numbers of ``width`` bits in as few whole bytes as hold them."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-width // 8)].tobytes()


def _numbers(data: bytes, width: int, n: int) -> np.ndarray:
    size = -(-width // 8)
    out = np.zeros((n, 8), np.uint8)
    out[:, :size] = np.frombuffer(data, np.uint8).reshape(n, size)
    return out.view("<u8").ravel().astype(np.uint64)


def _fill(bits: int, quotient: int):
    """The filters of every shard, one row for each phrase length and bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.zeros(row["n_words"] + 1, np.uint64)
                ids[[w["code"] for w in row["known"]]] = [w["id"] for w in row["known"]]
                words = ids[np.frombuffer(row["codes"], f"<u{row['width']}")]
                for length in range(2, MAX_WORDS + 1):
                    widths = _halves(length, bits)
                    high, low, counts = _tally(*_scramble(*_pack(words, length, bits), widths))
                    rest = widths[0] - quotient
                    bucket = (high >> np.uint64(rest)).astype(np.int64)
                    cuts = [*np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket)]
                    high &= np.uint64((1 << rest) - 1)
                    rows = [
                        (length, int(bucket[a]), int(b - a), _bytes_of(high[a:b], rest), _bytes_of(low[a:b], widths[1]), counts[a:b].astype("<u4").tobytes())
                        for a, b in pairwise(cuts)
                    ]
                    columns = zip(*rows, strict=True) if rows else [[]] * 6
                    types = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["length", "bucket", "n", "high", "low", "counts"])

    return run


def _merge(bits: int, quotient: int, min_count: int):
    """The phrases of one bucket, from the filters of all shards, that occur often enough."""

    def run(table: pa.Table) -> pa.Table:
        length, bucket = table["length"][0].as_py(), table["bucket"][0].as_py()
        widths = _halves(length, bits)
        rest = widths[0] - quotient
        parts = [[], [], []]
        for n, high, low, counts in zip(*(table[c].to_pylist() for c in ("n", "high", "low", "counts")), strict=True):
            parts[0].append(_numbers(high, rest, n))
            parts[1].append(_numbers(low, widths[1], n))
            parts[2].append(np.frombuffer(counts, "<u4").astype(np.int64))
        high, low, counts = _tally(*(np.concatenate(p) for p in parts))
        often = counts >= min_count
        high, low = _scramble(high[often] | np.uint64(bucket << rest), low[often], widths, undo=True)
        mask = np.uint64((1 << bits) - 1)
        split = (length + 1) // 2
        words = [high >> np.uint64(bits * (split - 1 - k)) & mask for k in range(split)]
        words += [low >> np.uint64(bits * (length - split - 1 - k)) & mask for k in range(length - split)]
        phrases = pa.array(list(np.stack(words, 1).astype(np.int64)), pa.list_(pa.int64()))
        return pa.table({"ids": phrases, "n": pa.array(counts[often])})

    return run


def count_phrases(shards: DataFrame, vocabulary: DataFrame, min_count: int) -> DataFrame:
    """``ids`` (numbers of the words) and ``n`` of all phrases of two to four words that occur ``min_count`` times.

    ``vocabulary`` has the frequent words: lang, word, id (from 1) and n.
    """
    spark = shards.sparkSession
    top, total = vocabulary.agg(F.max("id"), F.sum("n")).first()
    if not top:
        return spark.createDataFrame([], "ids array<long>, n long")
    bits = int(top).bit_length()
    if bits > 32:
        raise ValueError("more than four billion frequent words")
    quotient = min(max(int(total) // BUCKET_PHRASES, 1).bit_length(), bits)
    own = shards.select("shard", "lang", F.posexplode("words").alias("code", "word"))
    known = own.join(vocabulary.select("lang", "word", "id"), ["lang", "word"]).groupBy("shard").agg(
        F.collect_list(F.struct((F.col("code") + 1).alias("code"), "id")).alias("known")
    )
    filled = shards.select("shard", F.size("words").alias("n_words"), "codes", "width").join(known, "shard").drop("shard")
    filters = filled.mapInArrow(_fill(bits, quotient), "length int, bucket long, n long, high binary, low binary, counts binary")
    return filters.groupBy("length", "bucket").applyInArrow(_merge(bits, quotient, min_count), "ids array<long>, n long")


# --- scores

def _number_words(words: DataFrame) -> DataFrame:
    """Words with an ``id`` from 1: their rank in one of many groups, so that no task numbers all of them."""
    groups = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = words.withColumn("group", F.pmod(F.xxhash64("lang", "word"), F.lit(groups)))
    rank = F.row_number().over(Window.partitionBy("group").orderBy("lang", "word")) - 1
    return words.withColumn("id", rank.cast("long") * groups + F.col("group") + 1).drop("group")


def _part(start: int, size: int) -> Column:
    return F.slice("ids", start + 1, size)


def find_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, limit: int | None = None) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of the phrases of each language, best first.

    ``a`` counts the phrase, ``l`` and ``r`` its first and second part where it is
    cut, ``n`` all words of the language.  The score is ``2000000 * a / (l + r)``
    without its fraction, at the cut where that is lowest (then the first such
    cut).  A phrase of which a longer one holds at least four fifths is left out.
    Equal scores are ordered by ``a``, then by the phrase; ``limit`` keeps only
    the first ranks.  A-Z count as a-z.  Null texts are empty, and texts without
    a language form a group of their own, ``und``.  Other columns are ignored.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    shards = texts.mapInArrow(_shards, "lang string, words array<string>, counts array<long>, codes binary, width int")
    shards = materialize(shards.withColumn("shard", F.monotonically_increasing_id()), "shards")
    counted = shards.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("n"))
    counted = materialize(counted, "words")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    vocabulary = materialize(_number_words(counted.where(F.col("n") >= min_count)), "vocabulary")
    phrases = materialize(count_phrases(shards, vocabulary, min_count), "phrases")

    found = phrases.select("ids", F.col("n").alias("a"))
    parts = phrases.unionByName(vocabulary.select(F.array("id").alias("ids"), "n"))
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.select("ids", "a", "k", F.slice("ids", F.lit(1), F.col("k")).alias("left"), F.slice("ids", F.col("k") + 1, F.size("ids")).alias("right"))
    cuts = cuts.join(parts.select(F.col("ids").alias("left"), F.col("n").alias("l")), "left").join(parts.select(F.col("ids").alias("right"), F.col("n").alias("r")), "right")
    score = F.expr(f"(CAST({SCORE_SCALE} AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0))) div (CAST(l AS DECIMAL(19, 0)) + r)")
    scored = cuts.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = [F.when(F.size("ids") > size + start, _part(start, size)).when((F.size("ids") == size + start) & F.lit(start > 0), _part(start, size)) for size in (2, 3) for start in range(MAX_WORDS - size + 1)]
    holders = found.select("a", F.explode(F.array_compact(F.array(*inner))).alias("ids")).groupBy("ids").agg(F.max("a").alias("longer"))
    scored = scored.join(holders, "ids", "left").where(F.col("longer").isNull() | (F.lit(100).cast("decimal(3,0)") * F.col("longer") < F.lit(HELD_PERCENT).cast("decimal(3,0)") * F.col("a")))

    spelt = scored.select("ids", "a", "cut", F.posexplode("ids").alias("at", "id")).join(vocabulary.select("lang", "word", "id"), "id")
    spelt = spelt.groupBy("ids", "lang", "a", "cut").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    spelt = spelt.select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = spelt.withColumn("rank", rank.cast("long"))
    if limit:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
