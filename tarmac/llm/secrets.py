"""Finding credentials in texts by rules and by the likelihood of their format.

Three rules find what is surely a secret: a value assigned to a name such as ``password``, an access
key id, and a long hexadecimal string.  What they find are labelled examples.  Grammar inference
turns these, and as many ordinary strings, into two probabilistic automata over classes of
characters, and every long unbroken string of every text that is far likelier under the first is
reported as well, with the kind ``format``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.automata import Automaton, infer
from tarmac.llm.text import byte_set, pieces, text_bytes, word_spans
from tarmac.sources.tables import read_table

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Every text with an assignment has one of these, in some case.
NAMES = (b"passw", b"secret", b"token", b"apikey", b"api_key")
_HEX_BYTES = bytes(120 if chr(b) in "0123456789abcdef" else 46 for b in range(256))

#: Classes of characters that the automata read; those of a class are taken to be equally likely.
CLASSES = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "+/=", "_-", ".")
_SYMBOL = np.zeros(256, dtype=np.int64)
for _k, _letters in enumerate(CLASSES):
    _SYMBOL[[ord(c) for c in _letters]] = _k
CANDIDATE = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A)) | np.isin(np.arange(256), [ord(c) for c in "+/=_-."])
SHORTEST = 16
#: Examples of either kind that the automata are learnt from at most, none longer than LONGEST.
EXAMPLES, LONGEST = 1000, 200
#: How much likelier (natural log) a string must be as a credential.
MARGIN = 10.0


def rule_spans(raw: bytes) -> list[tuple[int, int, int]]:
    """(start, kind, end) in code points of what the rules find in a text, in order."""
    lower, found = raw.lower(), []
    named, keyed = any(x in lower for x in NAMES), b"AKIA" in raw
    long = b"x" * 32 in raw.translate(_HEX_BYTES)
    if named or keyed or long:
        text = raw.decode()
        if named:
            found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if keyed else []
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)] if long else []
    return sorted(found)


class Scan(NamedTuple):
    """Some texts (bytes), what the rules find in each, and their long unbroken strings: number of
    the text, start and end in bytes and in code points."""

    data: np.ndarray
    offsets: np.ndarray
    rules: list[list[tuple[int, int, int]]]
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    at: np.ndarray

    def in_rules(self) -> np.ndarray:
        """Which of the strings overlap something that the rules found."""
        return np.array([any(a < t + e - s and t < b for a, _, b in self.rules[k]) if self.rules[k] else False
                         for k, s, e, t in zip(self.text.tolist(), self.starts.tolist(), self.ends.tolist(), self.at.tolist())], dtype=bool)


def scans(column: pa.Array) -> Iterator[Scan]:
    """The whole texts of a column, some at a time."""
    data, offsets = text_bytes(column)
    for i, j in pieces(offsets):
        part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        raw = part.tobytes()
        starts, ends, _ = word_spans(part, at, CANDIDATE)
        long = ends - starts >= SHORTEST
        starts, ends = starts[long], ends[long]
        while len(ends) and (dots := (part[ends - 1] == 46) & (ends > starts + 1)).any():
            ends = ends - dots
        long = ends - starts >= SHORTEST
        starts, ends = starts[long], ends[long]
        text = np.searchsorted(at, starts, side="right") - 1
        points = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
        yield Scan(part, at, [rule_spans(raw[a:b]) for a, b in zip(at[:-1], at[1:])], text, starts, ends, points[starts] - points[at[text]])


def learn(docs: DataFrame, examples: int = EXAMPLES) -> tuple[Automaton, Automaton] | None:
    """Automata of credentials and of ordinary long strings; None where the rules find no credential.

    Reads all texts; takes up to ``examples`` distinct strings of each kind, chosen by hash.  Ordinary strings
    count in capitals and with a capital as well: long words are rarely seen so, and would else be taken for keys."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for scan in scans(batch.column(0)):
                short = scan.ends - scan.starts <= LONGEST
                values = [scan.data[a:b].tobytes().decode() for a, b in zip(scan.starts[short], scan.ends[short])]
                yield pa.record_batch([pa.array(values, pa.string()), pa.array(scan.in_rules()[short])], names=["value", "secret"])

    found = docs.select("text").mapInArrow(gather, "value string, secret boolean")
    least = F.xxhash64("value")
    # a fixed number of the least hashes from each task, then of all: no task or the driver gets more
    both = [found.where(F.col("secret") == kind).select("value", least.alias("h")).distinct().orderBy("h", "value").limit(examples) for kind in (True, False)]
    taken = both[0].withColumn("secret", F.lit(True)).union(both[1].withColumn("secret", F.lit(False))).collect()
    named = lambda kind: [r["value"] for r in sorted(taken) if r["secret"] == kind]
    read = lambda values: [_SYMBOL[np.frombuffer(v.encode(), np.uint8)] for v in values]
    credentials, ordinary = read(named(True)), read([form for v in named(False) for form in (v, v.upper(), v.capitalize())])
    return (infer(credentials, len(CLASSES)), infer(ordinary, len(CLASSES))) if credentials else None


def find_spans(column: pa.Array, automata: tuple[Automaton, Automaton] | None) -> Iterator[list[tuple[int, int, int]]]:
    """Per text the sorted (start, kind, end) of all its secrets, in code points."""
    for scan in scans(column):
        found = scan.rules
        if automata and len(scan.starts):
            symbols = _SYMBOL[scan.data]
            secret, plain = (a.score(symbols, scan.starts, scan.ends) for a in automata)
            for k in np.flatnonzero((secret - plain > MARGIN) & ~scan.in_rules()):
                found[scan.text[k]].append((int(scan.at[k]), 3, int(scan.at[k] + scan.ends[k] - scan.starts[k])))
        yield from map(sorted, found)


def _named(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secrets(docs: DataFrame, automata: tuple[Automaton, Automaton] | None) -> DataFrame:
    """The secrets in every whole text of ``docs`` (``doc_id``, ``text``).

    Returns a row per input row: ``doc_id``; the number of spans of each kind; ``base_sha256``, a
    digest of those that the rules found; ``spans``, all as ``kind:start:end`` in order of start.
    Null and empty texts have none.  Repeated rows are scanned alike."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = list(find_spans(batch.column(1), automata))
            counts = [pa.array([sum(x[1] == k for x in own) for own in spans], pa.int64()) for k in range(len(KINDS))]
            base = [hashlib.sha256(_named([x for x in own if x[1] < 3]).encode()).hexdigest() for own in spans]
            yield pa.record_batch([batch.column(0), *counts[:3], pa.array(base, pa.string()), pa.array(list(map(_named, spans)), pa.string()), counts[3]],
                                  names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_format"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_format long")


def without_secrets(docs: DataFrame, automata: tuple[Automaton, Automaton] | None, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and other columns stay."""
    at = docs.columns.index("text")

    def hide(text: str, spans: list[tuple[int, int, int]]) -> str:
        out, last = [], 0
        for start, _, end in spans:
            if start >= last:
                out += [text[last:start], mask]
            last = max(last, end)
        return "".join([*out, text[last:]])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(at)
            spans = list(find_spans(column, automata))
            bad = np.array([bool(x) for x in spans], dtype=bool)
            if bad.any():
                changed = [hide(t, spans[k]) for k, t in zip(np.flatnonzero(bad), column.filter(pa.array(bad)).to_pylist())]
                column = pc.replace_with_mask(column, pa.array(bad), pa.array(changed, column.type))
            yield pa.RecordBatch.from_arrays([column if k == at else c for k, c in enumerate(batch.columns)], schema=batch.schema)

    return docs.mapInArrow(clean, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every row of ``documents``."""
    docs = read_table(spark, folder, "documents")
    return secrets(docs, learn(docs))
