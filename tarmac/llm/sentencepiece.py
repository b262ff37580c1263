"""Encoding texts into the pieces of a SentencePiece BPE model, and back, by shortest paths.

The model is compiled into a weighted transducer with three layers: the normaliser (a space before
the text, spaces written as the mark that pieces use), the pieces, and the UTF-8 bytes of characters
that no piece has.  A state is a place in the text and the piece that ends there.  An arc to a next
piece weighs one if merging would have left the two side by side, and infinity if a merge across
their border would have come first.  The path of least weight through a text is then exactly the
model's own encoding, found in one pass and without merging anything.

No piece goes on after a space that follows another character, nor over a character that no piece
has, so texts fall into short strings that are composed with the transducer one by one and whose
paths are remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tarmac.llm.text import text_bytes
from tarmac.sources.tables import read_table

SPACE = "▁"
NEVER = 1 << 40
#: Strings whose paths are remembered at a time, and the longest of them.
REMEMBERED, LONGEST = 1 << 19, 64


class Transducer:
    """The compiled model.  ``lexicon`` has every piece's id and -1 for what only begins pieces;
    ``parts`` the two pieces whose merge makes a piece, and ``rank`` when that merge comes."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.bytes_of = [b""] * size
        self.byte_id = [0] * 256
        self.rank, self.parts, self.lexicon, self.fits = {}, {}, {}, {}
        pieces = []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_id[int(piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
            elif not model.is_control(i) and not model.is_unknown(i):
                self.bytes_of[i] = piece.replace(SPACE, " ").encode()
                pieces.append((piece, i, -model.get_score(i)))
        if any(SPACE in piece.lstrip(SPACE) for piece, _, _ in pieces):
            raise ValueError("this model has pieces that go on after a space")
        self.text = {i: piece for piece, i, _ in pieces}
        for piece, i, _ in pieces:
            if len(piece) == 1:
                self.rank[i], self.lexicon[piece] = -1, i
        for piece, i, order in sorted((x for x in pieces if len(x[0]) > 1), key=lambda x: (x[2], len(x[0]), x[1])):
            made = self._path(piece)
            if len(made) == 2:  # else merging never makes this piece
                self.rank[i], self.parts[i] = order, (made[0], made[1])
                self.lexicon[piece] = i
                for k in range(1, len(piece)):
                    self.lexicon.setdefault(piece[:k], -1)
                self.fits.clear()
        alone = [re.escape(c) for c in "\n\t\r" if not any(c in piece for piece, _, _ in pieces)]
        self.cut = re.compile(f"[{''.join(alone)}]| *[^ {''.join(alone)}]+| +" if alone else " *[^ ]+| +")
        self.paths: dict[str, bytes] = {}

    def _edge(self, piece: int, side: int) -> list[tuple[int, float]]:
        """The pieces that stand at one end of ``piece`` while it is merged, and until when."""
        out, until = [(piece, NEVER)], NEVER
        while piece in self.parts:
            until = self.rank[piece]
            piece = self.parts[piece][side]
            out.append((piece, until))
        return out

    def _fit(self, a: int, b: int) -> bool:
        """Whether merging leaves pieces a and b side by side.  Of equal merges the left one is first."""
        for x, x_until in self._edge(a, 1):
            for y, y_until in self._edge(b, 0):
                made = self.lexicon.get(self.text[x] + self.text[y], -1)
                if made >= 0 and self.rank[made] < x_until and self.rank[made] <= y_until and self.rank[x] <= y_until and self.rank[y] < x_until:
                    return False
        return True

    def _path(self, string: str) -> list[int]:
        """The pieces on the path of least weight; a character without a piece is -1 minus its place."""
        n = len(string)
        weight, last, back = [NEVER] * (n + 1), [-1] * (n + 1), [0] * (n + 1)
        weight[0] = 0
        lexicon, fits = self.lexicon, self.fits
        for start in range(n):
            if weight[start] == NEVER:
                continue
            before, total = last[start], weight[start] + 1
            if lexicon.get(string[start], -1) < 0 and total < weight[start + 1]:
                weight[start + 1], last[start + 1], back[start + 1] = total, -1 - start, start
            for end in range(start + 1, n + 1):
                piece = lexicon.get(string[start:end])
                if piece is None:
                    break
                if piece >= 0 and total < weight[end]:
                    if before >= 0:
                        fit = fits.get((before, piece))
                        if fit is None:
                            fit = fits[before, piece] = self._fit(before, piece)
                        if not fit:
                            continue
                    weight[end], last[end], back[end] = total, piece, start
        out = []
        while n:
            out.append(last[n])
            n = back[n]
        return out[::-1]

    def _ids(self, string: str) -> bytes:
        """The ids of a string cut from a text, as the bytes of 32-bit numbers."""
        ids = []
        for k, part in enumerate(string.split(SPACE)):
            if k:  # the mark itself, standing in a text, goes by its bytes, so that it comes back
                ids += [self.byte_id[b] for b in SPACE.encode()]
            ids += self._spelled(part.replace(" ", SPACE))
        return np.array(ids, dtype=np.int32).tobytes()

    def _spelled(self, string: str) -> list[int]:
        return [i for piece in self._path(string)
                for i in ([piece] if piece >= 0 else [self.byte_id[b] for b in string[-1 - piece].encode()])]

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        paths, out = self.paths, []
        for string in self.cut.findall(" " + text):
            ids = paths.get(string)
            if ids is None:
                ids = self._ids(string)
                if len(string) <= LONGEST:
                    if len(paths) >= REMEMBERED:
                        paths.clear()
                        self.fits.clear()
                    paths[string] = ids
            out.append(ids)
        return b"".join(out)


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of all spans, one after another."""
    return np.arange(int(lengths.sum())) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class Decoder:
    """The transducer read backwards: ids to bytes by look-up."""

    def __init__(self, bytes_of: list[bytes]):
        self.lengths = np.array([len(x) for x in bytes_of], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(bytes_of), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The UTF-8 bytes of a text, without the space that encoding put before it."""
        return self.letters[_spans(self.starts[ids], self.lengths[ids])][1:]


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` tells whether decoding the ids gave back every byte of the text.  An empty text
    has no ids, a null one null ids, no tokens and a true ``round_trip``.  Repeated rows are encoded
    alike.  The model is read here, on the driver; ``model_file`` defaults to the 32k BPE model in
    the folder that TOKENIZER_DIR names."""
    transducer = Transducer(model_file or model_path())
    shared = docs.sparkSession.sparkContext.broadcast(transducer)  # bounded by the vocabulary

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        decoder = Decoder(model.bytes_of)
        for batch in batches:
            column = batch.column(1)
            data, offsets = text_bytes(column)
            for first in range(0, len(column), 256):
                part = column.slice(first, 256)
                coded = [model.encode(t or "") for t in part.to_pylist()]
                same = [np.array_equal(decoder.decode(np.frombuffer(x, np.int32)), data[a:b])
                        for x, a, b in zip(coded, offsets[first:], offsets[first + 1:])]
                ends = np.cumsum([0, *(len(x) // 4 for x in coded)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), np.int32)),
                                               mask=part.is_null() if part.null_count else None)
                yield pa.record_batch([batch.column(0).slice(first, 256), ids, pa.array(np.diff(ends).astype(np.int64)), pa.array(same, pa.bool_())],
                                      names=["doc_id", "ids", "n_tokens", "round_trip"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        spell, "doc_id long, ids array<int>, n_tokens long, round_trip boolean")


def decode(coded: DataFrame, model_file: str | None = None) -> DataFrame:
    """The texts (``doc_id``, ``text``) of encoded rows (``doc_id``, ``ids``); null ids give a null text."""
    decoder = Decoder(Transducer(model_file or model_path()).bytes_of)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else decoder.decode(np.array(x, dtype=np.int64)).tobytes().decode() for x in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return coded.select("doc_id", "ids").mapInArrow(read, "doc_id long, text string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every row of ``documents``."""
    return encode(read_table(spark, folder, "documents"))
