import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tarmac.llm.sentencepiece import Transducer, decode, encode, model_path
from tests.llm.corpus import ODD_TEXTS, documents

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
TEXTS = [*ODD_TEXTS, "aaa aaaaaaa", " " * 37 + "x" + " " * 5, "a▁b ▁", "▁", "\0\0a", "x̀ ﬁ ①  y", "def f(x):\n\treturn x == 1\n\n", "<s></s> <0x41>"]


@pytest.fixture(scope="module")
def transducer():
    return Transducer(model_path())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=model_path())


def ids(transducer, text):
    return memoryview(transducer.encode(text)).cast("i").tolist()


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="abcdehinorst  \n.,ABé1", max_size=60) | st.text(max_size=30))
def test_equals_the_library(transducer, library, text):
    if "▁" not in text:
        assert ids(transducer, text) == library.encode(text)


def test_equals_the_library_on_documents(spark, transducer, library, data_root):
    for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("text").collect():
        assert ids(transducer, r.text or "") == library.encode(r.text or "")


def test_round_trip(spark):
    docs = documents(spark, TEXTS).withColumn("ids", F.lit("own column"))
    coded = encode(docs)
    rows = coded.collect()
    assert all(r.round_trip for r in rows) and all(r.n_tokens == len(r.ids or []) for r in rows)
    assert {r.doc_id: r.text for r in decode(coded).collect()} == dict(enumerate(TEXTS))


def test_empty_table(spark):
    assert encode(documents(spark, [])).count() == 0
