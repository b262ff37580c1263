import os
import pickle

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.llm.token_counts import LongestMatch, read_vocabulary, token_counts
from tests.llm.corpus import ODD_TEXTS, documents


def greedy(word, vocabulary):
    count = 0
    while word:
        word = word[next((n for n in range(len(word), 1, -1) if word[:n] in vocabulary), 1):]
        count += 1
    return count


@settings(max_examples=500, deadline=None)
@given(st.sets(st.binary(min_size=1, max_size=7).map(lambda b: bytes(97 + x % 3 for x in b)), max_size=25), st.lists(st.sampled_from([97, 98, 99]), max_size=40))
def test_equals_greedy_matching(vocabulary, word):
    automaton = LongestMatch(vocabulary)
    assert automaton.count(bytes(word)) == greedy(bytes(word), vocabulary)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_texts(spark):
    vocabulary = set(read_vocabulary())
    docs = documents(spark, ODD_TEXTS).withColumn("n_tokens", F.lit("own column"))
    for r in token_counts(docs, vocabulary).collect():
        words = (ODD_TEXTS[r.doc_id] or "").encode().split()
        assert (r.n_words, r.n_tokens) == (len(words), sum(greedy(b" " + w, vocabulary) for w in words))


def test_travels_and_forgets():
    automaton = LongestMatch([b" ab", b"c"])
    assert automaton[b"abc"] == 2
    copy = pickle.loads(pickle.dumps(automaton))
    assert not copy and copy[b"abc"] == 2


def test_empty_table(spark):
    assert token_counts(documents(spark, []), [b"a"]).count() == 0
