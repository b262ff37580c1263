"""Chat transcripts as training text that reads back exactly.

A turn is written as ::

    <turn>assistant:
    its text
    </turn>

and a transcript is its turns one after the other.  Every rendered turn is read again by the
grammar's own parser.  Where the turn found there is not the one written, because its role or text
holds something that the grammar takes for itself, that part gets a backslash before each marker,
and is read again.  All other text stays as it was.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

OPEN, CLOSE = "<turn>", "</turn>"

#: The role whose texts a model learns to write.
LEARNT_ROLE = "assistant"

# What ends a text or a role, with the backslashes before it: none where it is a marker.
_TEXT_MARK, _ROLE_MARK = re.compile(r"(\\*)(</?turn>)"), re.compile(r"(\\*)(</?turn>|\n)")

#: Conversations per batch that ``read_transcripts`` returns.
ROWS_OUT = 10_000


class Turn(NamedTuple):
    """A turn found in rendered text; its text, as rendered, stands at [start, end)."""

    role: str
    text: str
    start: int
    end: int


def _until_mark(rendered: str, at: int, marks: re.Pattern) -> tuple[str, int, str]:
    """What is written from ``at`` to the first marker without a backslash; where that stands, and the marker."""
    parts = []
    for found in marks.finditer(rendered, at):
        parts.append(rendered[at:found.start()])
        if not found[1]:
            return "".join(parts), found.start(), found[2]
        parts.append(found[0][1:])
        at = found.end()
    raise ValueError("a turn does not end")


def read_turns(rendered: str) -> Iterator[Turn]:
    """The turns of rendered text, markers in their texts restored; ``ValueError`` if it breaks the grammar."""
    at = 0
    while at < len(rendered):
        if not rendered.startswith(OPEN, at):
            raise ValueError(f"no turn begins at {at}")
        role, end, mark = _until_mark(rendered, at + len(OPEN), _ROLE_MARK)
        if mark != "\n" or role[-1:] != ":":
            raise ValueError(f"the turn at {at} has no role")
        start = end + 1
        text, end, mark = _until_mark(rendered, start, _TEXT_MARK)
        if mark != CLOSE or text[-1:] != "\n" or rendered[end + len(CLOSE):end + len(CLOSE) + 1] != "\n":
            raise ValueError(f"the turn at {at} is not closed")
        yield Turn(role[:-1], text[:-1], start, end - 1)
        at = end + len(CLOSE) + 1


def render_turn(role: str, text: str) -> tuple[str, Turn]:
    """A turn as training text, and the same turn as read from there."""
    as_role, as_text = role, text
    while True:
        rendered = f"{OPEN}{as_role}:\n{as_text}\n{CLOSE}\n"
        try:
            found = list(read_turns(rendered))
        except ValueError:
            found = []
        if len(found) == 1 and found[0][:2] == (role, text):
            return rendered, found[0]
        if as_role == role and _ROLE_MARK.search(role):
            as_role = _ROLE_MARK.sub(r"\\\g<0>", role)
        else:
            as_text = _TEXT_MARK.sub(r"\\\g<0>", text)


def render_conversations(turns: DataFrame) -> DataFrame:
    """Each row of ``turns`` (conv_id, turn, role, text) as training text.

    Returns ``conv_id``, ``turn``, ``rendered``, and ``loss_start`` and ``loss_end``, the code points
    of ``rendered`` that a model learns to write: the text of an assistant's turn, null for other roles.
    A conversation is its rows' ``rendered`` in order of ``turn`` (null first), then of ``rendered``.  A null
    role or text is empty, repeated rows are turns of their own, and other columns are ignored."""
    kept = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    schema = StructType([kept.schema["conv_id"], kept.schema["turn"], StructField("rendered", StringType()),
                         StructField("loss_start", LongType()), StructField("loss_end", LongType())])

    def render(batches):
        for batch in batches:
            out, starts, ends = [], [], []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                rendered, turn = render_turn(role, text)
                out.append(rendered)
                starts.append(turn.start if role == LEARNT_ROLE else None)
                ends.append(turn.end if role == LEARNT_ROLE else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(out, pa.string()), pa.array(starts, pa.int64()),
                 pa.array(ends, pa.int64())], names=schema.names)

    return kept.mapInArrow(render, schema)


class _Digest:
    """What the rendered turns of one conversation hold, taken up turn by turn."""

    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, rendered: str, loss_start: int | None, loss_end: int | None) -> None:
        for turn in read_turns(rendered):
            self.turns.update(f"{turn.role}\n{turn.text}\n".encode())
            self.n_turns += 1
        if loss_start is not None:
            learnt = _TEXT_MARK.sub(lambda mark: mark[0][1:], rendered[loss_start:loss_end])
            self.loss.update(learnt.encode())
            self.loss_chars += len(learnt)
        self.chars += len(rendered)

    def values(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_transcripts(rendered: DataFrame) -> DataFrame:
    """Per conversation of ``render_conversations``, what a reader of its text and loss spans finds there.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed of each turn),
    ``loss_chars`` and ``loss_sha256`` (of what the spans cover, backslashes before markers taken off)
    and ``formatted_chars``.  Turns pass one by one, so a conversation of any length takes no more memory
    than its longest turn; rows without ``conv_id`` count as one conversation."""
    schema = StructType([rendered.schema["conv_id"], StructField("n_turns", LongType()), StructField("turns_sha256", StringType()),
                         StructField("loss_chars", LongType()), StructField("loss_sha256", StringType()),
                         StructField("formatted_chars", LongType())])

    def read(batches):
        done, current, digest = [], None, None

        def batch_of(rows):
            columns = list(zip(*rows)) if rows else [()] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

        types = None
        for batch in batches:
            types = types or [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            for conv_id, *turn in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "rendered", "loss_start", "loss_end")]):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, *digest.values()))
                    current, digest = conv_id, _Digest()
                digest.add(*turn)
            if len(done) >= ROWS_OUT:
                yield batch_of(done)
                done = []
        if digest is not None:
            yield batch_of([*done, (current, *digest.values())])

    ordered = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "rendered")
    return ordered.mapInArrow(read, schema)
