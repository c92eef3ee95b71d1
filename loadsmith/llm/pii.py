"""Personal data in documents: fixed patterns, completed by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
The random field looks at everything in a text that resembles them.  Neighbours
in the text are linked, and all tokens of a text that repeat each other (the same
last digits, the same mailbox) are linked to one shared node: a phone number
written once in full also marks every place where it stands without its prefix.  The field is trained piece
by piece on what the patterns find in a bounded sample, and labels are inferred
by loopy message passing.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsmith.llm.columns import hash_sample

KINDS = ("email", "ip", "card", "phone")
#: Documents that the field's potentials are estimated from.
TRAIN_DOCS = 2000
#: Message passing ends in a text when none of its messages moves by more than this.
SETTLED = 1e-4
#: Probability from which a token counts as personal data.
MIN_PROBABILITY = 0.9

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_HOST = re.compile(r"@[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?")
_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6,}")
_FEATURES = 64

Span = tuple[int, int, int]  # start, end, place in KINDS


def _emails(text: str, host: re.Pattern = _DOMAIN) -> Iterator[Span]:
    """Mailboxes followed by an @ and a ``host``; both end where their characters do."""
    done, at = 0, text.find("@")
    while at >= 0:
        low = at
        while low > done and text[low - 1] in _MAILBOX_CHARACTERS:
            low -= 1
        if low < at and (found := host.match(text, at)):
            yield low, found.end(), 0
            done = found.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by start and kind; code points, end exclusive."""
    out = list(_emails(text))
    out += [(m.start(), m.end(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                out.append((m.start(), m.end(), 2))
    out += [(m.start(), m.end(), 3) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out, key=lambda s: (s[0], s[2]))


class Nodes(NamedTuple):
    """Tokens of a text that could be personal data."""

    spans: list[tuple[int, int]]
    features: list[int]
    keys: list[str]
    labels: list[int]  # 0: no pattern found it, else 1 + place in KINDS


def _nodes(text: str, found: list[Span]) -> Nodes:
    spans, features, keys, labels = [], [], [], []
    held = 0
    tokens = [m.span() for m in _NUMBER.finditer(text)]
    tokens += [(low, high) for low, high, _ in _emails(text, _HOST)]
    for start, end in sorted(tokens):
        while held < len(found) and found[held][1] <= start:
            held += 1
        label = next((1 + k for a, b, k in found[held : held + 8] if a < end and b > start), 0)
        token = text[start:end]
        digits = "".join(c for c in token if "0" <= c <= "9")
        mail = "@" in token
        spans.append((start, end))
        keys.append(token.split("@")[0].lower() if mail else digits[-7:])
        features.append(63 if mail else min(len(digits), 20) + 21 * min(2, token.count(".")))
        labels.append(label)
    return Nodes(spans, features, keys, labels)


class Graph(NamedTuple):
    """The links of all texts.  Nodes are the tokens of all texts, then a shared node for each repeated key of a text."""

    links: np.ndarray  # node, node, kind: neighbours (0), or a token and the shared node of its key (1)
    owners: np.ndarray  # text of every link
    labels: np.ndarray  # of all nodes; a shared node has that of its first labelled token
    repeats: np.ndarray  # unlabelled tokens with the key of this token in its text, for all tokens


def _graph(texts: list[Nodes]) -> Graph:
    links, owners, shared = [], [], []
    labels = [x for nodes in texts for x in nodes.labels]
    repeats, base = np.ones(len(labels)), 0
    for text, nodes in enumerate(texts):
        places: dict[str, list[int]] = {}
        for i, key in enumerate(nodes.keys):
            if i and nodes.spans[i][0] - nodes.spans[i - 1][1] <= 100:
                links.append((base + i - 1, base + i, 0))
            places.setdefault(key, []).append(base + i)
        for same in places.values():
            if len(same) > 1:
                links += [(i, len(labels) + len(shared), 1) for i in same]
                shared.append(next((labels[i] for i in same if labels[i]), 0))
                repeats[same] = max(1, sum(not labels[i] for i in same))
        owners += [text] * (len(links) - len(owners))
        base += len(nodes.keys)
    return Graph(np.array(links, np.int64).reshape(-1, 3), np.array(owners, np.int64), np.array(labels + shared, np.int64), repeats)


class Field(NamedTuple):
    unary: np.ndarray  # feature, label
    pairs: np.ndarray  # kind of link, label, label


def fit(texts: list[str]) -> Field:
    """Estimate every potential from the counts of its own piece.

    A link between repeated tokens mostly joins equal labels.  What patterns leave
    unlabelled may be what they missed: such a token counts half, and not at all
    if it repeats a labelled one.
    """
    nodes = [_nodes(t, pattern_spans(t)) for t in texts]
    size = len(KINDS) + 1
    unary, pairs = np.full((_FEATURES, size), 0.1), np.full((2, size, size), 0.1)
    features = np.array([x for n in nodes for x in n.features], np.int64)
    links, _, labels, _ = _graph(nodes)
    one_sided = (links[:, 2] == 1) & ((labels[links[:, 0]] > 0) != (labels[links[:, 1]] > 0))
    weight = np.where(labels > 0, 1.0, 0.5)
    weight[[x for x in links[one_sided, :2].ravel() if not labels[x]]] = 0
    np.add.at(unary, (features, labels[: len(features)]), weight[: len(features)])
    links = links[~one_sided]
    np.add.at(pairs, (links[:, 2], labels[links[:, 0]], labels[links[:, 1]]), 1.0)
    pairs[1] += np.eye(size) * (10 + pairs[1].sum() / size)
    pairs += pairs.transpose(0, 2, 1)
    alone = pairs.sum(axis=2, keepdims=True)
    together = np.log(pairs * pairs.sum(axis=(1, 2), keepdims=True) / (alone * alone.transpose(0, 2, 1)))
    return Field(np.log(unary / unary.sum(axis=1, keepdims=True)), np.clip(together, -4, 4))


def infer(field: Field, texts: list[Nodes]) -> np.ndarray:
    """Label probabilities of all tokens by loopy message passing; what a pattern found is certain.

    What the form of a repeated token tells counts once, however often it is
    repeated.  A message that swings back takes smaller steps, so all settle.
    """
    features = np.array([x for n in texts for x in n.features], np.int64)
    links, owners, labels, repeats = _graph(texts)
    own = np.zeros((len(labels), field.unary.shape[1]))
    own[: len(features)] = field.unary[features] / repeats[:, None]
    sure = np.flatnonzero(labels[: len(features)])
    own[sure] = -30.0
    own[sure, labels[sure]] = 0.0
    source, target = np.r_[links[:, 0], links[:, 1]], np.r_[links[:, 1], links[:, 0]]
    back = np.r_[np.arange(len(links), 2 * len(links)), np.arange(len(links))]
    kinds, owners = np.r_[links[:, 2], links[:, 2]], np.r_[owners, owners]
    messages, moved = np.zeros((2, len(source), own.shape[1]))
    steps = np.full(messages.shape, 0.5)
    belief, live = own, np.arange(len(source))
    while len(live):
        sent = (belief[source[live]] - messages[back[live]])[:, :, None] + field.pairs[kinds[live]]
        top = sent.max(axis=1)
        new = top + np.log(np.exp(sent - top[:, None]).sum(axis=1))
        change = new - new.max(axis=1, keepdims=True) - messages[live]
        steps[live] *= np.where(change * moved[live] < 0, 0.7, 1.0)
        change *= steps[live]
        messages[live] += change
        moved[live] = change
        np.add.at(belief, target[live], change)
        # Every text stops by itself: its result does not depend on the others.
        moving = np.zeros(len(texts), bool)
        moving[owners[live[np.abs(change).max(axis=1) > SETTLED]]] = True
        live = live[moving[owners[live]]]
    belief = belief[: len(features)]
    odds = np.exp(belief - belief.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def train(docs: DataFrame, text_col: str = "text") -> Field:
    """Fit on at most ``TRAIN_DOCS`` texts that hold a digit or an @, picked by a hash among those below 20,000 characters."""
    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]") & (F.length("text") < 20_000))
    return fit(sorted(hash_sample(texts, "text", TRAIN_DOCS).toArrow()["text"].to_pylist()))


def _all_spans(texts: list[str], field: Field) -> Iterator[tuple[list[Span], list[Span]]]:
    """For every text what the patterns found, and that with what the field adds."""
    found = [pattern_spans(t) for t in texts]
    nodes = [_nodes(t, f) for t, f in zip(texts, found, strict=True)]
    odds, at = infer(field, nodes), 0
    for base, own in zip(found, nodes, strict=True):
        p = odds[at : at + len(own.keys)]
        at += len(own.keys)
        more = [(*own.spans[i], int(p[i].argmax()) - 1) for i in np.flatnonzero((p[:, 1:].max(axis=1, initial=0) >= MIN_PROBABILITY)) if not own.labels[i]]
        yield base, sorted(base + more, key=lambda s: (s[0], s[2])) if more else base


def _told(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in spans)


def find_pii(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every whole text.

    Returns one row per input row: the id column, the number of pattern matches
    by kind (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``base_spans`` and
    ``spans`` as ``kind:start:end`` in code points, comma-joined, the second with
    what the random field adds.  A null text is empty; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = [f"n_{k}" for k in KINDS]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 512):
                part = batch.slice(k, 512)
                found = list(_all_spans([t or "" for t in part.column("text").to_pylist()], field))
                numbers = [pa.array([sum(s[2] == i for s in base) for base, _ in found], pa.int64()) for i in range(len(KINDS))]
                told = [pa.array([_told(x[i]) for x in found], pa.string()) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *numbers, *told], ["id", *counts, "base_spans", "spans"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(find, f"id {kind}, {', '.join(f'{c} long' for c in counts)}, base_spans string, spans string").withColumnRenamed("id", id_col)


def mask_pii(docs: DataFrame, field: Field, text_col: str = "text") -> DataFrame:
    """Replace personal data by its kind in brackets, such as ``[EMAIL]``; null texts stay null."""

    @F.arrow_udf("string")
    def mask(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            texts = column.to_pylist()
            out = []
            for text, (_, spans) in zip(texts, _all_spans([t or "" for t in texts], field), strict=True):
                parts, done = [], 0
                for a, b, k in spans:
                    if a >= done:
                        parts += [text[done:a], f"[{KINDS[k].upper()}]"]
                    done = max(done, b)
                out.append(text and "".join(parts) + text[done:])
            yield pa.array(out, pa.string())

    return docs.withColumn(text_col, mask(text_col))

