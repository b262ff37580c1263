import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tarmac.llm.ngram_join import DEPTH, RECALL, SIMILARITY, chosen_paths, likely_similar, runs_needed, shingle_sets, similar_texts
from tarmac.llm.text import mix
from tests.llm.corpus import ODD_TEXTS, documents, prose


def shingles(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """Links of every text, and the least position in its group."""
    sets = [shingles(t) for t in texts]
    near = [[j for j, b in enumerate(sets) if i != j and a and 5 * len(a & b) >= 4 * len(a | b)] for i, a in enumerate(sets)]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j in near[i])]) for i in range(len(texts))]
    return {i: (group[i] if sets[i] else None, len(near[i])) for i in range(len(texts))}


def edited(text, seed, changes):
    pick, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def test_equals_brute_force(spark):
    texts = list(ODD_TEXTS)
    for seed in range(12):
        base = prose(seed, 60 + 30 * seed)
        texts += [base, base.upper()] + [edited(base, 100 * seed + k, k) for k in range(1, 8)]
    texts += [prose(0, 200) + " " + prose(k, 150) for k in range(50, 60)]
    found = similar_texts(documents(spark, texts), block=7).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == brute_force(texts)


def test_pairs_exactly_at_the_threshold(spark):
    texts = []
    for k, (shared, every) in enumerate([(4, 5), (12, 15), (24, 30), (28, 35), (84, 105)]):
        words = [f"w{k}x{i}" for i in range(every + 4)]
        texts += [" ".join(words), " ".join(words[:shared + 4])]
    assert [r.n_links for r in similar_texts(documents(spark, texts)).collect()] == [1] * len(texts)


def test_recall_where_one_text_contains_the_other():
    random, pairs = np.random.default_rng(1), 6000
    seeds = mix(np.arange(1, runs_needed(DEPTH, RECALL) + 1, dtype=np.uint64))
    missed = 0
    for _ in range(pairs):
        tokens = random.integers(0, 2**63, 100, dtype=np.uint64)
        whole, part = (set(chosen_paths(x, seeds, DEPTH, SIMILARITY).tolist()) for x in (tokens, tokens[:80]))
        missed += not whole & part
    assert missed < 2 * (1 - RECALL) * pairs


def test_texts_with_a_common_half_are_told_apart(spark):
    half, texts = prose(1, 100), []
    for k in range(150):
        texts += [half + " " + prose(1000 + k, 100)]
    texts += [edited(t, k, 2) for k, t in enumerate(texts[:20])]
    sets = [(k, shingle.tobytes()) for k, shingle in enumerate(shingle_sets(pa.array(texts)))]
    found = likely_similar(spark.createDataFrame(sets, "set_id long, tokens binary"), block=50).collect()
    assert {r.node: r.component for r in found} == {k: k % 150 for k in range(170) if k < 20 or k >= 150}
    found = similar_texts(documents(spark, texts), block=50).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == brute_force(texts)


def test_repeated_and_null_ids(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f", "x y z"])
    docs = docs.union(docs).withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id"))).withColumn("set_id", F.lit("own"))
    assert sorted(r.n_links for r in similar_texts(docs).collect()) == [1, 1, 3, 3, 3, 3]


def test_empty_table(spark):
    assert similar_texts(documents(spark, [])).count() == 0
