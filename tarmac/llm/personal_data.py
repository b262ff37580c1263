"""Finding personal data by rules and by a skip-chain conditional random field.

Rules find e-mail and IP addresses, card numbers that pass the Luhn check and international phone
numbers.  They miss what is cut short, mistyped or written in another way elsewhere in the text.  The
random field labels every word with a digit or an ``@``; other words carry no sign of these kinds and
count as context.  Its words are tied to their neighbours, and to the last word before them with the
same digits or letters however far away, so labels agree over a whole document: part of a number that
a rule has found is found again where it stands alone.  What the rules find in a sample of documents
teaches the weights.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.text import NOT_SPACE, byte_set, pieces, text_bytes, word_spans
from tarmac.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = r"[A-Za-z0-9._%+-]"
#: Tried where the last address ended, then from the beginning of each run of such letters.
EMAIL_HERE = re.compile(rf"{LOCAL}+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
EMAIL = re.compile(rf"(?<!{LOCAL}){EMAIL_HERE.pattern}")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SIGNS = byte_set((0x30, 0x39), (0x40, 0x40))

#: Hashed features of a word; documents that the weights are learnt from at most, and words of each.
FEATURES, SAMPLE, LARGEST = 4096, 2000, 5000
#: Probability from which on a word is reported.
SURE = 0.9

Spans = list[tuple[int, int, int]]


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[re.Match]:
    found = EMAIL.search(text)
    while found:
        yield found
        found = EMAIL_HERE.match(text, found.end()) or EMAIL.search(text, found.end())


def rule_spans(text: str) -> Spans:
    """(kind, start, end) in code points of what the rules find, by kind and start."""
    found = [(0, m.start(), m.end()) for m in _emails(text)] if "@" in text else []
    found += [(1, m.start(), m.end()) for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) < 256 for x in m[0].split("."))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found += [(2, m.start(), m.end()) for m in CARD.finditer(text) if m.end() - m.start() > 15 and 16 <= len(d := digits(m)) <= 19 and luhn(d)]
    found += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15] if "+" in text else []
    return found


class Field(NamedTuple):
    """The words of some texts that may be labelled, and what ties them: ``beside`` has pairs of
    neighbours and ``again`` pairs of like words, both (earlier, later)."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    beside: np.ndarray
    again: np.ndarray


def _shape(word: str) -> str:
    return re.sub(r"(.)\1+", r"\1+", re.sub(r"[^\W\d_]", "a", re.sub("[0-9]", "0", word[:80])))


def field_of(data: np.ndarray, offsets: np.ndarray) -> Field:
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    signs = np.concatenate([[0], np.cumsum(SIGNS[data])])
    chosen = np.flatnonzero(signs[ends] > signs[starts])
    text = np.searchsorted(first, chosen, side="right") - 1
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    spans, features, again, seen = [], [], [], {}
    word = lambda k: data[starts[k]:ends[k]].tobytes().decode()
    for n, (k, t) in enumerate(zip(chosen.tolist(), text.tolist())):
        whole = word(k)
        left = whole.lstrip("\"'.,;:!?()[]{}<>|#*$%&")
        core = left.rstrip("\"'.,;:!?()[]{}<>|#*$%&") or whole
        begin = int(points[starts[k]] - points[offsets[t]]) + (len(whole) - len(left) if left else 0)
        spans.append((begin, begin + len(core)))
        digits = re.sub("[^0-9]", "", core)
        before = word(k - 1) if k > first[t] else ""
        after = word(k + 1) if k + 1 < first[t + 1] else ""
        facts = ("", f"s{_shape(core)}", f"n{min(len(digits), 20)}", f"l{min(len(core), 40)}", f"c{core[:1]}{'@' in core}", f"b{_shape(before)}", f"a{_shape(after)}", f"w{_shape(whole)}")
        features.append([zlib.crc32(f.encode()) % FEATURES for f in facts])
        key = (t, digits if len(digits) > 4 else core.lower())
        if key in seen:
            again.append((seen[key], n))
        seen[key] = n
    spans = np.array(spans, dtype=np.int64).reshape(-1, 2)
    near = np.flatnonzero((np.diff(chosen) == 1) & (np.diff(text) == 0))
    return Field(text, spans[:, 0], spans[:, 1], np.array(features, dtype=np.int64).reshape(-1, 8),
                 np.stack([near, near + 1], axis=1), np.array(again, dtype=np.int64).reshape(-1, 2))


class Weights(NamedTuple):
    """Log-potentials: of features by label, of neighbours' labels and of like words' labels."""

    word: np.ndarray
    beside: np.ndarray
    again: np.ndarray


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit(features: np.ndarray, labels: np.ndarray, beside: np.ndarray, again: np.ndarray, steps: int = 300, seed: int = 11) -> Weights:
    """Maximise the pseudo-likelihood: every label given its word and the labels it is tied to.  A
    third of the features is hidden at each step, so that the ties learn to stand in for them."""
    random, n = np.random.default_rng(seed), len(KINDS) + 1
    weights = Weights(np.zeros((FEATURES, n)), np.zeros((n, n)), np.zeros((n, n)))
    squares = [np.full_like(w, 1e-8) for w in weights]
    for _ in range(steps):
        shown = random.random(features.shape) > 0.33
        scores = (weights.word[features] * shown[:, :, None]).sum(axis=1)
        for pairs, tie in ((beside, weights.beside), (again, weights.again)):
            np.add.at(scores, pairs[:, 1], tie[labels[pairs[:, 0]]])
            np.add.at(scores, pairs[:, 0], tie.T[labels[pairs[:, 1]]])
        error = _softmax(scores)
        error[np.arange(len(labels)), labels] -= 1
        slopes = [np.zeros_like(w) for w in weights]
        np.add.at(slopes[0], features[shown], np.repeat(error, shown.sum(axis=1), axis=0))
        for pairs, slope in ((beside, slopes[1]), (again, slopes[2])):
            np.add.at(slope, labels[pairs[:, 0]], error[pairs[:, 1]])
            np.add.at(slope.T, labels[pairs[:, 1]], error[pairs[:, 0]])
        for weight, slope, square in zip(weights, slopes, squares):
            slope = slope / max(1, len(labels)) + 1e-5 * weight
            square += slope**2
            weight -= 0.3 * slope / np.sqrt(square)
    return weights


def marginals(field: Field, weights: Weights, rounds: int = 12) -> np.ndarray:
    """Label probabilities of all words by loopy belief propagation; every round sends a message
    both ways along every tie at once."""
    own = weights.word[field.features].sum(axis=1)
    source = np.concatenate([field.beside[:, 0], field.beside[:, 1], field.again[:, 0], field.again[:, 1]])
    target = np.concatenate([field.beside[:, 1], field.beside[:, 0], field.again[:, 1], field.again[:, 0]])
    b, a = len(field.beside), len(field.again)
    back = np.concatenate([np.arange(b) + b, np.arange(b), 2 * b + a + np.arange(a), 2 * b + np.arange(a)])
    tie = np.concatenate([np.broadcast_to(w, (k, *w.shape)) for w, k in ((weights.beside, b), (weights.beside.T, b), (weights.again, a), (weights.again.T, a))])
    sent = np.zeros((len(source), own.shape[1]))
    belief = own
    for _ in range(rounds if len(source) else 0):
        rest = belief[source] - sent[back]
        new = np.logaddexp.reduce(rest[:, :, None] + tie, axis=1)
        sent = 0.5 * sent + 0.5 * (new - new.max(axis=1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, sent)
    return _softmax(belief)


def scan(column: pa.Array) -> Iterator[tuple[list[Spans], Field]]:
    """The whole texts of a column, some at a time: what the rules find in each, and their field."""
    data, offsets = text_bytes(column)
    for i, j in pieces(offsets):
        part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        signs = np.concatenate([[0], np.cumsum(SIGNS[part])])[at]
        yield [rule_spans(part[a:b].tobytes().decode()) if s < e else [] for a, b, s, e in zip(at[:-1], at[1:], signs[:-1], signs[1:])], field_of(part, at)


def learn(docs: DataFrame, sample: int = SAMPLE) -> Weights | None:
    """Weights from up to ``sample`` documents with a digit or ``@``, chosen by a hash of their words;
    those with over LARGEST such words are not among them.  None where there is no such document."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rules, field in scan(batch.column(0)):
                edge = np.searchsorted(field.text, np.arange(len(rules) + 1))
                rows = []
                for t in np.flatnonzero((np.diff(edge) > 0) & (np.diff(edge) <= LARGEST)).tolist():
                    a, b = edge[t], edge[t + 1]
                    label = np.zeros(b - a, dtype=np.int64)
                    for kind, start, end in rules[t]:
                        label[(field.start[a:b] < end) & (field.end[a:b] > start)] = kind + 1
                    tied = [pairs[(pairs[:, 0] >= a) & (pairs[:, 0] < b)] - a for pairs in (field.beside, field.again)]
                    rows.append([x.astype(np.int64).tobytes() for x in (field.features[a:b], label, *tied)])
                yield pa.record_batch([pa.array([r[k] for r in rows], pa.binary()) for k in range(4)], names=["features", "labels", "beside", "again"])

    names = ["features", "labels", "beside", "again"]
    rows = (docs.select("text").mapInArrow(gather, ", ".join(f"{n} binary" for n in names))
            .orderBy(F.xxhash64(*names), *names).limit(sample).collect())
    if not rows:
        return None
    read = {n: [np.frombuffer(r[n], np.int64) for r in rows] for n in names}
    shift = np.cumsum([0, *map(len, read["labels"])])
    tied = [np.concatenate([x.reshape(-1, 2) + s for x, s in zip(read[n], shift)]) for n in names[2:]]
    return fit(np.concatenate(read["features"]).reshape(-1, 8), np.concatenate(read["labels"]), *tied)


def find_spans(column: pa.Array, weights: Weights | None) -> Iterator[tuple[Spans, Spans]]:
    """Per text, what the rules find and what the random field adds: runs of neighbours that surely
    have the same kind, without the words that the rules have found."""
    for rules, field in scan(column):
        added: list[Spans] = [[] for _ in rules]
        if weights is not None and len(field.text):
            chance = marginals(field, weights)
            kind = np.where(chance.max(axis=1) >= SURE, chance.argmax(axis=1), 0)
            edge = np.searchsorted(field.text, np.arange(len(rules) + 1))
            for own, a, b in zip(rules, edge[:-1], edge[1:]):
                for _, start, end in own:
                    kind[a + np.searchsorted(field.end[a:b], start, side="right"):a + np.searchsorted(field.start[a:b], end)] = 0
            joined = np.zeros(len(kind) + 1, dtype=bool)
            joined[field.beside[:, 1]] = kind[field.beside[:, 0]] == kind[field.beside[:, 1]]
            for k in np.flatnonzero((kind > 0) & ~joined[:-1]).tolist():
                last = k
                while joined[last + 1]:
                    last += 1
                added[field.text[k]].append((int(kind[k]) - 1, int(field.start[k]), int(field.end[last])))
        yield from zip(rules, added)


def _named(spans: Spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def personal_data(docs: DataFrame, weights: Weights | None) -> DataFrame:
    """The personal data in every whole text of ``docs`` (``doc_id``, ``text``).

    Returns a row per input row: ``doc_id``; how many spans of each kind the rules found;
    ``base_sha256``, a digest of these; ``spans``, all as ``kind:start:end`` by kind and start;
    ``n_added``, those that the random field added.  Null and empty texts have none.  Repeated rows
    are scanned alike."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(find_spans(batch.column(1), weights))
            yield pa.record_batch(
                [batch.column(0), *(pa.array([sum(x[0] == k for x in rules) for rules, _ in found], pa.int64()) for k in range(4)),
                 pa.array([hashlib.sha256(_named(rules).encode()).hexdigest() for rules, _ in found], pa.string()),
                 pa.array([_named(rules + added) for rules, added in found], pa.string()), pa.array([len(added) for _, added in found], pa.int64())],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every row of ``documents``."""
    docs = read_table(spark, folder, "documents")
    return personal_data(docs, learn(docs))
