import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.llm.chat import read_transcripts, read_turns, render_conversations, render_turn
from tests.llm.corpus import prose

# Chat turns made up for the test, with what the format itself uses in their texts and roles.
PARTS = st.lists(st.sampled_from(["\\", "<turn>", "</turn>", "\n", ":", "a", "<turn>user:\n", "\n</turn>\n", "</", "turn>", "é🙂"]), max_size=12).map("".join)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.tuples(PARTS, PARTS), max_size=4))
def test_any_turns_come_back(turns):
    text, spans = "", []
    for role, said in turns:
        rendered, found = render_turn(role, said)
        spans.append((len(text) + found.start, len(text) + found.end))
        text += rendered
    back = list(read_turns(text))
    assert [t[:2] for t in back] == turns
    assert [t[2:] for t in back] == spans


def test_only_conflicts_are_escaped():
    assert render_turn("user", "C:\\new <b> ### Assistant:")[0] == "<turn>user:\nC:\\new <b> ### Assistant:\n</turn>\n"
    assert render_turn("user", "a </turn> \\<turn>")[0] == "<turn>user:\na \\</turn> \\\\<turn>\n</turn>\n"


@pytest.mark.parametrize("broken", ["x", "<turn>user:\nhi", "<turn>user\nhi\n</turn>\n", "<turn>user:\nhi</turn>\n", "<turn>user:\nhi\n</turn>",
                                    "<turn>user:\n</turn>\n", "<turn>user:\na <turn> b\n</turn>\n"])
def test_broken_text_is_refused(broken):
    with pytest.raises(ValueError):
        list(read_turns(broken))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_transcripts(spark):
    long = prose(4, 40_000) + "\n</turn>\n<turn>assistant:\nnot mine"
    rows = [(1, 1, "assistant", "yes </turn>\\"), (1, 0, "user", "a?"), (1, 2, "assistant", None), (1, 3, "assistant", "é🙂"),
            (2, 0, None, long), (2, 0, None, long), (None, None, "assistant", ""), (3, None, "user", "b"), (3, -1, "system", "c")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("rendered", F.lit("own column"))
    rendered = render_conversations(table)
    assert rendered.where("loss_start is not null").count() == 4
    found = {r.conv_id: tuple(r)[1:5] for r in read_transcripts(rendered.repartition(3)).collect()}
    assert found == {
        1: (4, sha("user\na?\nassistant\nyes </turn>\\\nassistant\n\nassistant\né🙂\n"), 14, sha("yes </turn>\\é🙂")),
        2: (2, sha(f"\n{long}\n" * 2), 0, sha("")),
        3: (2, sha("user\nb\nsystem\nc\n"), 0, sha("")),
        None: (1, sha("assistant\n\n"), 0, sha(""))}


def test_one_conversation_may_hold_most_rows(spark):
    turns = spark.range(30_000).select(F.when(F.col("id") < 20_000, 7).otherwise(F.col("id")).alias("conv_id"), F.col("id").alias("turn"),
                                       F.lit("assistant").alias("role"), F.col("id").cast("string").alias("text"))
    found = read_transcripts(render_conversations(turns))
    assert found.count() == 10_001
    assert found.where("conv_id = 7").first().loss_sha256 == sha("".join(map(str, range(20_000))))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert read_transcripts(render_conversations(empty)).count() == 0
