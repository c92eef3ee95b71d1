"""Toxicity scores from a subsequence string kernel and a support vector machine.

The kernel compares two words by the letter triples they share in order, also
with other letters between them, each gap costing a factor; an insult with
characters put in or left out stays close to itself.  A linear machine is fitted
in the space that a set of landmark words spans (Nyström), on the words of
labelled documents: a clean document has no toxic word, a toxic one has at least
one.  The fitted machine folds into a table of weights per letter triple, so
scoring reads every word of every text once.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents of each class that the machine is fitted on, and their longest text.
TRAIN_DOCS = 3000
TRAIN_CHARS = 6000
#: Weight of every letter that a triple spans, and the most letters it may span.
DECAY = 0.7
SPAN = 7
LANDMARKS = 160
#: Words of clean texts that never count as toxic, the likeliest errors of the machine.
HARMLESS = 3000
#: Longer words are read in windows of this many letters, overlapping by half.
WORD_CHARS = 32
#: The score where toxic and clean texts part, and how steeply it rises there.
CUT_SCORE = 0.3
SLOPE = 6.0
#: Distinct words whose scores a task remembers.
REMEMBERED = 300_000

#: Share of chance finds among the words taken as toxic at first.
CHANCE_SHARE = 0.05
#: Toxic texts that the calibration needs, each scored by a machine not fitted on it.
CALIBRATION_DOCS = 50
FOLDS = 5

_SYMBOLS = 64
#: Marks inside a word are put in to hide it; they go before words are compared.
_MARKS = str.maketrans("", "", string.punctuation)
_SPACED = re.compile(r" \S \S \S(?: \S)*(?!\S)")
#: Letters of scripts that set no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{2,}")
_GAPS = [(a, b) for a in range(1, SPAN) for b in range(1, SPAN - a)]


class Model(NamedTuple):
    """Weights per letter triple, the letters they are for, harmless words, and the calibration of a text's best word."""

    letters: np.ndarray
    weights: np.ndarray
    harmless: frozenset[str]
    slope: float
    shift: float


def _units(text: str) -> set[str]:
    """The distinct words of a text; letters set apart by spaces also count as one word.

    Scripts without spaces are read as all their runs of two and of three letters.
    """
    text = text.lower()
    found = {w if w.isalnum() else w.translate(_MARKS) for w in set(text.split())}
    found.update(m.replace(" ", "").translate(_MARKS) for m in _SPACED.findall(" " + text))
    for word in [w for w in found if not w.isascii() and _UNSPACED.search(w)]:
        found.remove(word)
        found.update(_UNSPACED.sub(" ", word).split())
        found.update(m[k : k + n] for m in _UNSPACED.findall(word) for n in (2, 3) for k in range(len(m) - n + 1))
    found.discard("")
    for word in [w for w in found if len(w) > WORD_CHARS]:
        found.remove(word)
        found.update(word[k : k + WORD_CHARS] for k in range(0, len(word) - WORD_CHARS // 2, WORD_CHARS // 2))
    return found


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as one array of code points, with an edge mark on both sides, and their places."""
    length = np.fromiter(map(len, words), np.int64, len(words))
    for n in np.unique(length):
        at = np.flatnonzero(length == n)
        codes = np.frombuffer("".join(words[i] for i in at).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(at), n)
        yield at, np.pad(codes, ((0, 0), (1, 1)), constant_values=1)


def _letters(words: Iterable[str]) -> np.ndarray:
    """The symbol of every code point up to the last one in the words; 0 for letters they do not have.

    The most frequent letters have a symbol each, the others share these.
    """
    seen = Counter(ord(c) for w in words for c in w)
    table = np.zeros(max(seen, default=1) + 1, np.int32)
    for i, (point, _) in enumerate(sorted(seen.items(), key=lambda x: (-x[1], x[0]))):
        table[point] = 2 + i % (_SYMBOLS - 2)
    table[1] = 1
    return table


def _symbols(codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    return np.where(codes < len(letters), letters[np.minimum(codes, len(letters) - 1)], 0)


def _triples(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Keys of all letter triples of equally long words, by gap, and the weight of that gap."""
    for a, b in _GAPS:
        last = symbols.shape[1] - a - b
        if last > 0:
            yield (symbols[:, :last] * _SYMBOLS + symbols[:, a : a + last]) * _SYMBOLS + symbols[:, a + b :], DECAY ** (a + b - 2)


def _norm(n: int) -> float:
    """Length of a word of n symbols in the kernel's space, were its triples all different."""
    return sum(max(0, n - a - b) * DECAY ** (2 * (a + b - 2)) for a, b in _GAPS) ** 0.5 or 1.0


def _word_scores(words: list[str], letters: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of the triples' weights (one column each) of every word."""
    out = np.zeros((len(words), *weights.shape[1:]), np.float32)
    for at, codes in _by_length(words):
        symbols = _symbols(codes, letters)
        for keys, gap in _triples(symbols):
            out[at] += gap * weights[keys].sum(axis=1)
        out[at] /= _norm(codes.shape[1])
    return out


def _landmark_triples(landmarks: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The landmarks in the kernel's space: a place for every triple they have, and their values there."""
    rows, keys, values = [], [], []
    for at, codes in _by_length(landmarks):
        for key, gap in _triples(_symbols(codes, letters)):
            known = (key // _SYMBOLS**2 > 0) & (key // _SYMBOLS % _SYMBOLS > 0) & (key % _SYMBOLS > 0)
            rows.append(np.broadcast_to(at[:, None], key.shape)[known])
            keys.append(key[known])
            values.append(np.full(known.sum(), gap / _norm(codes.shape[1])))
    used, place = np.unique(np.concatenate(keys), return_inverse=True)
    space = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    np.add.at(space, (place + 1, np.concatenate(rows)), np.concatenate(values))
    where = np.zeros(_SYMBOLS**3, np.int32)
    where[used] = np.arange(1, len(used) + 1)
    return where, space


def _near(words: list[str], landmarks: list[str], letters: np.ndarray) -> np.ndarray:
    """The kernel between words and landmarks."""
    where, space = _landmark_triples(landmarks, letters)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for at, codes in _by_length(words):
        symbols = _symbols(codes, letters)
        for k in range(0, len(at), 2000):
            for keys, gap in _triples(symbols[k : k + 2000]):
                for column in where[keys].T:
                    out[at[k : k + 2000]] += gap * space[column]
        out[at] /= _norm(codes.shape[1])
    return out


def _machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """A linear support vector machine with squared hinge loss on weighted rows, both classes weighing the same."""
    share = weight * np.where(y > 0, 0.5 / weight[y > 0].sum(), 0.5 / weight[y < 0].sum()) * cost * 1000
    w = np.zeros(x.shape[1] + 1)
    for _ in range(30):
        square, right = np.eye(len(w)), np.zeros(len(w))
        for k in range(0, len(x), 2048):  # in blocks, as copies of all rows would take most of the memory
            block = slice(k, k + 2048)
            rows = np.c_[x[block], np.ones(len(x[block]))].astype(np.float64)
            inside = y[block] * (rows @ w) < 1
            own, part = rows[inside], share[block][inside]
            square += (own * part[:, None]).T @ own
            right += own.T @ (part * y[block][inside])
        new = np.linalg.solve(square, right)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _suspects(units: Sequence[Collection[str]], toxic: list[int], bad: Counter, good: Counter) -> list[str]:
    """The first guess at toxic words: never in clean texts, and in more toxic ones than chance explains.

    A word found in n texts has all of them toxic by chance with the toxic
    texts' share of all words to the power of n.
    """
    share = sum(len(u) for u, y in zip(units, toxic, strict=True) if y) / max(1, sum(map(len, units)))
    by_chance, found = Counter(), Counter()
    for w in bad.keys() | good.keys():
        n = bad[w] + good[w]
        by_chance[n] += share**n
        found[n] += w not in good
    least, chance, real = max(found, default=0) + 1, 0.0, 0
    for n in sorted(found, reverse=True):
        chance, real = chance + by_chance[n], real + found[n]
        if chance <= CHANCE_SHARE * real:
            least = n
    only_bad = sorted((w for w in bad if w not in good), key=lambda w: (-bad[w], w))
    return [w for w in only_bad if bad[w] >= least] or only_bad or sorted(bad)


def _fit_words(units: Sequence[Collection[str]], toxic: list[int], letters: np.ndarray, seed: int) -> tuple[np.ndarray, frozenset[str]]:
    """The machine fitted on the words of labelled texts, as a weight for every letter triple.

    With it come the words that it takes for the most toxic ones though more clean
    texts have them than toxic ones, at most ``HARMLESS``.
    """
    bad = Counter(w for u, y in zip(units, toxic, strict=True) if y for w in u)
    good = Counter(w for u, y in zip(units, toxic, strict=True) if not y for w in u)
    rng = np.random.default_rng(seed)
    guess = _suspects(units, toxic, bad, good)
    clean = sorted(good)
    picked = [clean[i] for i in rng.permutation(len(clean))]
    against = picked[:15_000]
    # Clean words much like a suspect one, and others, help to tell them apart.
    landmarks = guess[: LANDMARKS // 2]
    alike = _near(against, landmarks, letters).max(axis=1, initial=0)
    landmarks = landmarks + [against[i] for i in np.argsort(-alike, kind="stable")[: LANDMARKS // 3]] + picked[-LANDMARKS // 6 :]
    landmarks = list(dict.fromkeys(landmarks))
    where, space = _landmark_triples(landmarks, letters)

    values, vectors = np.linalg.eigh(_near(landmarks, landmarks, letters).astype(np.float64))
    whiten = vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3])

    def weights_of(w: np.ndarray) -> np.ndarray:
        """The machine as a weight for every triple."""
        folded = (space @ (whiten @ w[:-1])).astype(np.float32)
        return folded[where]

    positive = guessed = set(guess[:2000])
    w = np.zeros(1)
    for _ in range(4):
        words = sorted(positive) + against
        y = np.r_[np.ones(len(positive)), -np.ones(len(words) - len(positive))]
        often = np.array([good[x] if x in good else 1 for x in words], np.float64)  # a word of many clean texts weighs more
        w = _machine(_near(words, landmarks, letters) @ whiten, y, often)
        table = weights_of(w)
        hard = np.argsort(-_word_scores(picked, letters, table))[:3000]
        against = sorted(set(against[:15_000]) | {picked[i] for i in hard})
        scores = dict(zip(bad, _word_scores(list(bad), letters, table) + w[-1], strict=True))
        # Every toxic text names its most suspicious word, one of the first guess if it has any.
        named = {max(sorted(guessed.intersection(u) or u), key=scores.__getitem__) for u, label in zip(units, toxic, strict=True) if label and u}
        positive = guessed = {x for x in named if x in guessed or (x not in good and scores[x] > 0)} or guessed

    table = weights_of(w)
    hardest = np.argsort(-_word_scores(picked, letters, table), kind="stable")[:HARMLESS]
    return table, frozenset(picked[i] for i in hardest if good[picked[i]] > bad[picked[i]])


def fit(texts: list[str], toxic: list[int], seed: int = 1) -> Model | None:
    """Fit the machine on labelled texts; None if a class is missing.

    The calibration uses scores from machines that were fitted without the
    scored texts: a fifth of the texts at a time, until it has seen
    ``CALIBRATION_DOCS`` toxic ones or all texts.
    """
    n_bad = sum(1 for y in toxic if y)
    if not n_bad or n_bad == len(toxic):
        return None
    one: dict[str, str] = {}  # texts share their words: sets with strings of their own take several times the memory
    units = [tuple([one.setdefault(w, w) for w in _units(t)]) for t in texts]
    letters = _letters(w for u, y in zip(units, toxic, strict=True) if y for w in u)
    labels = {True: 0, False: 0}
    fold = []  # every fold gets its share of both classes
    for y in toxic:
        fold.append(labels[bool(y)] % FOLDS)
        labels[bool(y)] += 1
    weights, harmless = _fit_words(units, toxic, letters, seed)
    kept, tops = [], []
    for k in range(FOLDS):
        apart, rest = [i for i, f in enumerate(fold) if f == k], [i for i, f in enumerate(fold) if f != k]
        if sum(1 for i in kept if toxic[i]) >= CALIBRATION_DOCS or len({bool(toxic[i]) for i in rest}) < 2:
            break
        own = _fit_words([units[i] for i in rest], [toxic[i] for i in rest], letters, seed)
        tops.append(_best([units[i] for i in apart], letters, *own, {}))
        kept += apart
    top = np.concatenate(tops) if tops else _best(units, letters, weights, harmless, {})
    kept = kept or list(range(len(texts)))
    y = np.array([1.0 if toxic[i] else 0.0 for i in kept])
    order = np.argsort(top)
    wrong = np.r_[(y == 0).sum(), (y == 0).sum() + np.cumsum(np.where(y[order] > 0, 1, -1))]
    cuts = np.flatnonzero(wrong == wrong.min())  # of all cuts with the fewest errors, the middle of the widest gap
    edges = np.r_[top[order[0]] - 1, top[order], top[order[-1]] + 1]
    cut = max(cuts, key=lambda k: edges[k + 1] - edges[k])
    middle = float(edges[cut] + edges[cut + 1]) / 2
    return Model(letters, weights, harmless, SLOPE, float(np.log(CUT_SCORE / (1 - CUT_SCORE)) - SLOPE * middle))


def _best(units: Sequence[Collection[str]], letters: np.ndarray, weights: np.ndarray, harmless: frozenset[str], known: dict[str, float]) -> np.ndarray:
    """The highest word score of every text, at least -2 (also for a text without words but harmless ones)."""
    fresh = list(set().union(*units).difference(known))
    if len(known) + len(fresh) > REMEMBERED:
        known.clear()
        fresh = list(set().union(*units))
    for k in range(0, len(fresh), 20_000):
        part = fresh[k : k + 20_000]
        known.update(zip(part, _word_scores(part, letters, weights).tolist(), strict=True))
        known.update(dict.fromkeys(harmless.intersection(part), -2.0))
    return np.array([max(map(known.__getitem__, u), default=-2.0) for u in units]).clip(-2.0)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", use: Column | None = None) -> Model | None:
    """Fit on at most ``TRAIN_DOCS`` labelled documents of each class, picked by a hash of their ids.

    ``use`` says which documents may be learnt from (default: all).  Texts over
    ``TRAIN_CHARS`` characters, null texts and null labels are left out of the
    training; they are scored like any other.
    """
    rows = docs if use is None else docs.where(use)
    known = labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__toxic")).dropna()
    rows = rows.where(F.length(text_col) <= TRAIN_CHARS).select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text"))
    ids = [
        known.where(F.col("__toxic") == label).join(rows.select("__id"), "__id", "left_semi").orderBy(F.xxhash64("__id")).limit(TRAIN_DOCS)
        for label in (0, 1)
    ]
    sample = rows.join(F.broadcast(ids[0].union(ids[1])), "__id").select("__text", "__toxic").orderBy(F.xxhash64("__text"), "__toxic")
    found = sample.limit(3 * TRAIN_DOCS).toArrow()
    return fit(found["__text"].to_pylist(), found["__toxic"].to_pylist())


def score_toxicity(docs: DataFrame, model: Model | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability (0 to 1) that a text is toxic.

    Every word of the whole text is read.  A null or empty text gets the score
    of a text without any toxic word.  Without a model (labels of one class
    only) every score is 0.
    """
    if model is None:
        return docs.withColumn(score_col, F.lit(0.0))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float] = {}
        for texts in batches:
            out = []
            for k in range(0, len(texts), 256):
                units = [_units(t or "") for t in texts.slice(k, 256).to_pylist()]
                best = _best(units, model.letters, model.weights, model.harmless, known)
                out.append(1 / (1 + np.exp(-np.clip(model.slope * best + model.shift, -30, 30))))
            yield pa.array(np.concatenate(out) if out else np.empty(0))

    return docs.withColumn(score_col, score(text_col))
