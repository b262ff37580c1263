import re

from pyspark.sql import functions as F

from tarmac.llm.decontamination import benchmark_hits
from tests.llm.corpus import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        other = words(item)
        n = min(window, len(other))
        for i in range(len(other) - n + 1 if n else 0):
            for at in range(len(own) - n + 1):
                if own[at:at + n] == other[i:i + n]:
                    hit.update(range(at, at + n))
                    found.add(name)
    return len(own), len(hit), sorted(found), bool(hit)


def test_equals_brute_force(spark):
    items = [(k, prose(k, 8 + 3 * k)) for k in range(12)]
    items += [(12, items[11][1]), (12, items[11][1]), (13, None), (14, ""), (15, "É 7"), (None, "no name here")]
    long = prose(99, 300)
    texts = [*(t for t in ODD_TEXTS if not t or len(t) < 1000), items[5][1], items[11][1].upper().replace(" ", ", "),
             long + " " + items[9][1] + ". " + long, " ".join(items[8][1].split()[3:14]), " ".join(items[8][1].split()[3:12]),
             "é 7 É-7", items[11][1] + " " + items[11][1], long, " ".join(reversed(items[3][1].split())), "so no name here"]
    docs = documents(spark, texts).withColumn("items", F.lit("own column")).repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    named = [(None if k is None else str(k), t) for k, t in items]
    want = {}
    for i, t in enumerate(texts):
        n, hit, _, bad = brute_force(t, named)
        want[i] = (n, hit, brute_force(t, [x for x in named if x[0]])[2], bad)
    for sizes in ({}, {"segment": 500, "block": 300}):
        found = benchmark_hits(docs, benchmark, **sizes).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.items, r.contaminated) for r in found} == want
    assert next(r.n_near for r in found if r.doc_id == len(texts) - 2) == 1, "reversed words stand near each other"


def test_empty_tables(spark):
    docs, items = documents(spark, ["a b"]), spark.createDataFrame([], "item_id long, text string")
    assert benchmark_hits(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in benchmark_hits(docs, items).collect()] == [0]


def test_a_word_repeated_very_often(spark):
    """Every window of the item starts at every place of the text's one word: 4 * 10^8 pairs, of which only one window is new."""
    docs = documents(spark, ["so " * 20_000, "so " * 9, "very " + "so " * 12 + "very"])
    items = spark.createDataFrame([(1, "so " * 20_000), (2, "very " + "so " * 30)], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.items) for r in benchmark_hits(docs, items).collect()}
    assert found == {0: (20_000, 20_000, ["1", "2"]), 1: (9, 0, []), 2: (14, 13, ["1", "2"])}


def test_long_text(spark):
    long = prose(7, 60_000)
    passage = " ".join(long.split()[41_000:41_025])
    row = benchmark_hits(documents(spark, [long]), spark.createDataFrame([(1, passage)], "item_id long, text string")).first()
    assert (row.n_words, row.n_hit, row.items) == (60_000, 25, ["1"])
