"""Phrase mining, compared with plain counting in memory.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from loadsmith.llm import collocations


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def _plain(rows, min_count):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", _lower(text or "")):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows))]
    return sorted(out)


def test_equals_plain_counting(spark):
    rng = random.Random(5)
    words = ["New", "york", "the", "of", "états", "𝄞", "a", "Ünit", "x" * 300, "don't"]
    fixed = ["new york city of", "the united nations", "a b c d e", "ad hoc"]
    rows = []
    for _ in range(400):
        text = "".join(rng.choice([*words, *fixed]) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(rng.randrange(40)))
        rows.append((rng.choice(["en", "en", "en", "fr", None, "und"]), text))
    rows += [("en", None), ("de", ""), (None, None), ("es", "too rare"), ("en", "word " * 3000)]
    df = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, word string")
    got = sorted(tuple(r) for r in collocations.find_collocations(df).collect())
    assert got == _plain(rows, 30)
    assert len(got) > 20
    few = collocations.find_collocations(df, limit=3).collect()
    assert sorted(tuple(r) for r in few) == [r for r in got if r[1] <= 3]
    assert collocations.find_collocations(df.limit(0)).collect() == []


def test_permutation_can_be_undone():
    rng = np.random.default_rng(1)
    for bits in (1, 5, 18, 32):
        for length in (2, 3, 4):
            widths = collocations._halves(length, bits)
            high, low = (rng.integers(0, 1 << w, 500, dtype=np.uint64, endpoint=False) if w < 64 else rng.integers(0, 2**64, 500, dtype=np.uint64) for w in widths)
            mixed = collocations._scramble(high, low, widths)
            assert all((m >> np.uint64(w) == 0).all() for m, w in zip(mixed, widths, strict=True) if w < 64)
            back = collocations._scramble(*mixed, widths, undo=True)
            assert (back[0] == high).all() and (back[1] == low).all()
