"""Removal of repeated passages, compared with a plain walk over all windows.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from loadsmith.llm.repeats import remove_repeats

SEPARATORS = re.compile(r"[\x20\x09-\x0d]+")


def _words(text):
    return [w for w in SEPARATORS.split(text or "") if w]


def _plain(rows, window):
    """Expected (id, kept text, words, removed) by looking at every window of every text."""
    first = {}
    for doc, text in rows:
        words = _words(text)
        for i in range(len(words) - window + 1) if doc is not None else ():
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, text in rows:
        words = _words(text)
        gone = set()
        for i in range(len(words) - window + 1) if doc is not None else ():
            if first[tuple(words[i : i + window])] < doc:
                gone |= set(range(i, i + window))
        out.append((doc, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return out


def _compare(spark, rows, window):
    df = spark.createDataFrame([(d, t, "x", "y") for d, t in rows], "doc_id long, text string, n_words string, sig string")
    got = remove_repeats(df, window=window)
    assert got.columns == ["doc_id", "text", "sig", "kept_text", "n_words", "n_removed"]
    order = lambda r: (r[0] is None, r[0] or 0, r[1], r[2], r[3])
    found = [(r.doc_id, r.kept_text, r.n_words, r.n_removed) for r in got.collect()]
    assert sorted(found, key=order) == sorted(_plain(rows, window), key=order)


def test_equals_a_walk_over_all_windows(spark):
    rng = random.Random(7)
    passages = [[f"w{rng.randrange(40)}" for _ in range(rng.randrange(8, 90))] for _ in range(12)]
    rows = []
    for doc in range(150):
        words = []
        for _ in range(rng.randrange(0, 5)):
            piece = list(rng.choice(passages))
            if rng.random() < 0.3:
                piece[rng.randrange(len(piece))] = "odd"
            words += piece[rng.randrange(3) :] + [f"u{rng.randrange(9999)}" for _ in range(rng.randrange(4))]
        rows.append((doc * 3 % 151, rng.choice([" ", "\n", " \t "]).join(words)))
    _compare(spark, rows, 12)
    _compare(spark, rows, 50)


def test_odd_rows(spark):
    long = " ".join(f"word{i % 977} and{i % 31}" for i in range(6_000))
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [
        (1, None), (2, ""), (3, " \n"), (None, passage), (None, None),
        (4, passage), (4, passage + " more"), (4, passage), (5, passage), (6, passage.upper()), (7, "before " + passage + "\x0bafter\xa0it"),
        (8, long), (9, "𝄞 " + long), (10, " ".join(["same"] * 200)), (11, " ".join(["same"] * 49)), (12, " ".join(["same"] * 51)),
    ]
    _compare(spark, rows, 50)
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
