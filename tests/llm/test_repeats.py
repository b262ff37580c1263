import random
from collections import Counter

from pyspark.sql import functions as F

from tarmac.llm.repeats import without_repeats
from tests.llm.corpus import ODD_TEXTS, documents, prose


def brute_force(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append((len(t), sum(gone), len(list(filter(None, bytes(gone).split(b"\0")))), bytes(c for c, g in zip(t, gone) if not g)))
    return out


def test_equals_brute_force(spark):
    pick = random.Random(3)
    passages = [prose(k, 40 + 12 * k) for k in range(8)]
    texts = [t for t in ODD_TEXTS if not t or len(t) < 1000]
    for k in range(60):
        a, b = pick.choice(passages), pick.choice(passages)
        texts.append(prose(100 + k, pick.randrange(30)) + a[pick.randrange(80):] + "é" + b[:pick.randrange(100, 900)] + prose(200 + k, pick.randrange(30)))
    texts += [texts[-1], "ab" * 700, "z" * 450, prose(9, 300) * 2, prose(11, 90)[:400], prose(11, 90)[:400], prose(12, 90)[:399], prose(12, 90)[:399]]
    docs = documents(spark, texts).withColumn("key", F.lit("own column")).repartition(5)
    for length, gram in ((400, 32), (60, 12)):
        found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs, length, gram).collect()}
        assert found == dict(enumerate(brute_force(texts, length)))


def test_a_passage_in_very_many_surroundings(spark):
    passage = prose(1, 150)
    texts = [prose(100 + k, 3 + k % 60) + " " + passage[k % 7:] + " " + prose(300 + k, 3 + k % 50) for k in range(80)]
    texts += [prose(100, 3)[-40:] + " " + passage + " " + prose(300, 3)[:30] + "x"] * 2
    expected = dict(enumerate(brute_force(texts, 400)))
    for group in (3, 30, 2000):  # counted string by string, some of them, and all sorted
        found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(documents(spark, texts), group=group).collect()}
        assert found == expected


def test_empty_table(spark):
    assert without_repeats(documents(spark, [])).count() == 0
