"""Token counts of texts by greedy longest match, in time linear in the text.

The vocabulary is compiled into a trie with failure links.  Where a word leaves the trie, its state
tells how many tokens greedy matching would have taken from what was read, and from which state to
read on, so no byte is read twice and no piece is ever built.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.text import text_bytes
from tarmac.sources.tables import read_table

#: Words whose counts are remembered at a time, and the longest of them in bytes.
REMEMBERED, LONGEST = 1 << 20, 64


class LongestMatch(dict):
    """Counts of tokens by word (bytes, without the space that is read before each).

    State 0 is the root.  ``to`` maps ``state * 256 + byte`` to the next state; ``fail`` and
    ``taken`` hold each state's failure link (-1 for none) and the tokens taken on following it.
    A byte that begins no token of the vocabulary counts as one token."""

    def __init__(self, vocabulary: Iterable[bytes]):
        super().__init__()
        self.to, whole, parents = {}, [False], [(0, 0)]
        for token in {*vocabulary, *(bytes([b]) for b in range(256))} - {b""}:
            state = 0
            for byte in token:
                key = state * 256 + byte
                if key not in self.to:
                    self.to[key] = len(whole)
                    whole.append(False)
                    parents.append((state, byte))
                state = self.to[key]
            whole[state] = True
        self.fail, self.taken = [-1] * len(whole), [0] * len(whole)
        level = [self.to[b] for b in range(256)]
        below: list[list[int]] = [[] for _ in whole]
        for state, (parent, _) in enumerate(parents[1:], 1):
            below[parent].append(state)
        while level:
            for state in level:
                if whole[state]:
                    self.fail[state], self.taken[state] = 0, 1
                    continue
                parent, byte = parents[state]
                at, taken = self.fail[parent], self.taken[parent]
                while at * 256 + byte not in self.to:
                    at, taken = self.fail[at], taken + self.taken[at]
                self.fail[state], self.taken[state] = self.to[at * 256 + byte], taken
            level = [x for state in level for x in below[state]]

    def count(self, word: bytes) -> int:
        state = total = 0
        to, fail, taken = self.to, self.fail, self.taken
        for byte in word:
            while (after := to.get(state * 256 + byte)) is None:
                total += taken[state]
                state = fail[state]
            state = after
        while state:
            total += taken[state]
            state = fail[state]
        return total

    def __missing__(self, word: bytes) -> int:
        total = self.count(b" " + word)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = total
        return total

    def __reduce__(self):
        return _restored, (self.to, self.fail, self.taken)


def _restored(to: dict, fail: list, taken: list) -> LongestMatch:
    """The compiled automaton alone travels to the tasks; counts are found again there."""
    out = LongestMatch.__new__(LongestMatch)
    out.to, out.fail, out.taken = to, fail, taken
    return out


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank per line), by default the 50k byte-level
    vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def token_counts(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every whole text of ``docs`` (``doc_id``, ``text``).

    Words stand between white space; each is matched with a space before it.  Null and blank texts
    have neither words nor tokens.  Repeated rows are counted alike."""
    shared = docs.sparkSession.sparkContext.broadcast(LongestMatch(vocabulary))  # bounded by the vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            words, tokens = [], []
            for start, end in zip(offsets[:-1], offsets[1:]):
                own = data[start:end].tobytes().split()
                words.append(len(own))
                tokens.append(sum(map(counts.__getitem__, own)))
            yield pa.record_batch([batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], names=["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every row of ``documents``."""
    return token_counts(read_table(spark, folder, "documents"), read_vocabulary())
