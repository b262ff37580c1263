"""Language identification with a convolutional network over bytes.

Filters of several widths slide over windows of 128 bytes; the highest answer of each filter in the
window (max pooling) feeds one softmax layer.  A filter has a weight per byte value and place, so a
convolution is a sum of table look-ups and needs no embedding step.  The network is trained with
numpy on a bounded, balanced sample of labelled texts; every window of every text is classified,
and the mean of the windows' probabilities decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.text import LOWER, pieces, text_bytes
from tarmac.sources.tables import read_table

LENGTH = 128
UNKNOWN = "und"
#: Most labelled documents that training takes per language, and most windows of each.
SAMPLE, PER_TEXT = 1500, 8


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into rows of ``LENGTH`` bytes in lower case, the last of each filled with
    zeros, and the number of rows of each text (none for an empty one)."""
    lengths = np.diff(offsets)
    rows = -(-lengths // LENGTH)
    out = np.zeros(int(rows.sum()) * LENGTH, dtype=np.uint8)
    shift = np.repeat((np.cumsum(rows) - rows) * LENGTH - offsets[:-1], lengths)
    out[np.arange(len(data)) + shift] = LOWER[data]
    return out.reshape(-1, LENGTH), rows


class ByteNetwork:
    """``tables[w]`` holds, for filters of width w, a weight per place, byte value and filter."""

    def __init__(self, labels: list[str], widths: tuple[int, ...] = (2, 3, 4), filters: int = 16, seed: int = 7):
        random = np.random.default_rng(seed)
        self.labels, self.widths, self.filters = labels, widths, filters
        self.tables = [random.normal(0, 0.3, (w, 256, filters)).astype(np.float32) for w in widths]
        self.out = np.zeros((len(widths) * filters + 1, len(labels)), dtype=np.float32)

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Per window the highest answer of each filter, and where it was."""
        tops, places = [], []
        for w, table in zip(self.widths, self.tables):
            answer = table[0][x[:, :LENGTH - w + 1]]
            for k in range(1, w):
                answer += table[k][x[:, k:LENGTH - w + 1 + k]]
            places.append(answer.argmax(axis=1))
            tops.append(np.take_along_axis(answer, places[-1][:, None, :], axis=1)[:, 0])
        return np.concatenate([*tops, np.ones((len(x), 1), dtype=np.float32)], axis=1), places

    def highest(self, x: np.ndarray) -> np.ndarray:
        """``pooled`` without the places, for use after training."""
        top = np.ones((len(x), len(self.out)), dtype=np.float32)
        for i, (w, table) in enumerate(zip(self.widths, self.tables)):
            answer = table[0].take(x[:, :LENGTH - w + 1], axis=0)
            for k in range(1, w):
                answer += table[k].take(x[:, k:LENGTH - w + 1 + k], axis=0)
            answer.max(axis=1, out=top[:, i * self.filters:(i + 1) * self.filters])
        return top

    def probabilities(self, top: np.ndarray) -> np.ndarray:
        scores = np.tanh(top) @ self.out
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def fit(self, x: np.ndarray, label: np.ndarray, epochs: int = 4, batch: int = 128, rate: float = 0.01, seed: int = 3) -> ByteNetwork:
        """Adam on the cross-entropy; only the place of a filter's highest answer gets a gradient."""
        random = np.random.default_rng(seed)
        weights = [*self.tables, self.out]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            for at in np.array_split(random.permutation(len(x)), max(1, len(x) // batch)):
                top, places = self.pooled(x[at])
                hidden = np.tanh(top)
                error = self.probabilities(top)
                error[np.arange(len(at)), label[at]] -= 1
                error /= max(1, len(at))
                back = (error @ self.out.T) * (1 - hidden**2)
                slopes = []
                for i, (w, place) in enumerate(zip(self.widths, places)):
                    own = back[:, i * self.filters:(i + 1) * self.filters]
                    slope = np.zeros((w, 256, self.filters), dtype=np.float32)
                    for k in range(w):
                        np.add.at(slope[k], (np.take_along_axis(x[at], place + k, axis=1), np.arange(self.filters)[None, :]), own)
                    slopes.append(slope)
                slopes.append(hidden.T @ error)
                step += 1
                for weight, slope, mean, square in zip(weights, slopes, means, squares):
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope**2 - square)
                    weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        return self


def train(labelled: DataFrame, per_language: int = SAMPLE, per_text: int = PER_TEXT) -> ByteNetwork | None:
    """A network for the values of ``lang`` in ``labelled`` (``doc_id``, ``text``, ``lang``); None without any.

    Takes about ``per_language`` texts of each language, chosen by a hash of id and text, and up to
    ``per_text`` windows spread over each."""
    labelled = labelled.where("lang is not null and text is not null").where(_has_letter(F.col("text")))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    labels = sorted(counts)
    share = F.create_map(*(F.lit(x) for k in labels for x in (k, min(1.0, per_language / counts[k]))))
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, many = windows(*text_bytes(batch.column(0)))
            first = np.cumsum(many) - many
            at = [np.unique(np.linspace(a, a + n - 1, min(n, per_text)).astype(int)) for a, n in zip(first, many)]
            langs = batch.column(1).to_pylist()
            yield pa.record_batch([pa.array([rows[i].tobytes() for own in at for i in own], pa.binary()),
                                   pa.array([k for k, own in zip(langs, at) for _ in own], pa.string())], names=["window", "lang"])

    sample = labelled.where(drawn).select("text", "lang").mapInArrow(cut, "window binary, lang string").toArrow().to_pydict()
    order = sorted(range(len(sample["lang"])), key=lambda i: (sample["window"][i], sample["lang"][i]))  # however it was dealt
    x = np.frombuffer(b"".join(sample["window"][i] for i in order), dtype=np.uint8).reshape(-1, LENGTH)
    return ByteNetwork(labels).fit(x, np.array([labels.index(sample["lang"][i]) for i in order], dtype=np.int64))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _classifier(network: ByteNetwork | None):
    """Best language and mean probability of each text of a column."""

    def classify(column: pa.Array) -> tuple[list[str], np.ndarray]:
        best, score = [UNKNOWN] * len(column), np.zeros(len(column))
        if network is None:
            return best, score
        data, offsets = text_bytes(column)
        for i, j in pieces(offsets):
            rows, many = windows(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            chance = np.concatenate([np.zeros((1, len(network.labels)))] + [
                network.probabilities(network.highest(rows[k:k + 64])) for k in range(0, len(rows), 64)])
            sums = np.cumsum(chance, axis=0, dtype=np.float64)
            last = np.cumsum(many)
            mean = (sums[last] - sums[last - many]) / np.maximum(many, 1)[:, None]
            for k in np.flatnonzero(many):
                best[i + k] = network.labels[int(mean[k].argmax())]
            score[i:j] = np.clip(mean.max(axis=1), 0, 1)
        return best, score

    return classify


def languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """The language of every whole text of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``lang_pred`` and ``score``.

    A null text, or one without any letter, is ``und`` with score 0, and so is everything when
    there was nothing to learn from.  Repeated rows are judged alike."""
    classify = _classifier(network)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = classify(batch.column(1))
            yield pa.record_batch([batch.column(0), pa.array(best, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    with_letters = F.when(_has_letter(F.col("text")), F.col("text"))
    return docs.select(F.col("doc_id").cast("long"), with_letters.alias("text")).mapInArrow(
        identify, "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, network: ByteNetwork | None, least: float = 0.4) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is in a language that the network
    knows: it has a letter, and the best language scores ``least`` or more.  Without a network, because
    no text had a language to learn from, every text with a letter stays."""
    if network is None:
        return docs.where(_has_letter(F.col("text")))
    classify, at = _classifier(network), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = classify(batch.column(at))
            yield batch.filter(pa.array((np.array(best, dtype=object) != UNKNOWN) & (score >= least), pa.bool_()))

    return docs.where(_has_letter(F.col("text"))).mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: the CRC-32 of its id modulo 3 is 1; a row without an id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def train_on_documents(docs: DataFrame) -> ByteNetwork | None:
    return train(docs.where("doc_id is not null").where(~held_out()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every row of ``documents``, learnt from the two thirds that are not held out."""
    docs = read_table(spark, folder, "documents")
    found = languages(docs, train_on_documents(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
