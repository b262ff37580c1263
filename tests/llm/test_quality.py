import random
import re

from pyspark.sql import functions as F

from tarmac.llm.quality import host_rates, judged, text_counts
from tests.llm.corpus import ODD_TEXTS, documents, prose

WORD = re.compile("[^\x20\x09-\x0D]+")


def brute_force(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    hit = {k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(i, i + 8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit))


def test_counts_equal_brute_force(spark):
    texts = [t for t in ODD_TEXTS if not t or len(t) < 1000]
    texts += [prose(1, 40) + " " + prose(1, 40), "a " * 30, "x y\nx y\n\n \nx y\nz", " ".join(prose(2, 12) for _ in range(3)), "🙂# <b> é | $5", prose(3, 7), prose(3, 8) + "\n" + prose(3, 8)]
    texts += [prose(k, 200, 3) for k in range(5)]
    found = text_counts(documents(spark, texts), ["doc_id"]).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found} == dict(enumerate(map(brute_force, texts)))


def test_hosts(spark):
    dirty = lambda k: " * ".join(prose(k, 40).split())
    good = documents(spark, [prose(k, 40) for k in range(60)] + [dirty(99)], source="good")
    bad = documents(spark, [dirty(k) for k in range(50)] + [prose(70, 40)], source="bad")
    small = documents(spark, [dirty(80), prose(81, 40), None], source=None)
    docs = good.union(bad).union(small).withColumn("kept", F.lit("own column"))
    rows = judged(docs).groupBy("n_symbols").agg(F.count("*").alias("n"), F.sum(F.col("kept").cast("int")).alias("kept")).collect()
    by = {r.n_symbols > 0: (r.n, r.kept) for r in rows}
    assert by[False] == (63, 62), "only the null text fails"
    assert by[True][1] <= 2, "only hosts with few such documents keep them"
    rates = {r._host: r.symbols_rate for r in host_rates(text_counts(docs, ["source"]), "source").collect()}
    assert rates["good"] < 0.1 < rates[None] < 0.9 < rates["bad"]


def test_own_breach_and_host_weigh_together(spark):
    signs = lambda k, n: prose(k, 100 - n) + " *" * n
    fine = [prose(k, 100) for k in range(40)]
    good = documents(spark, [*fine, signs(50, 12), signs(51, 60)], source="good")
    bad = documents(spark, [*["too short"] * 40, prose(60, 100), signs(61, 12)], source="bad")
    kept = {r.n_symbols: r.kept for r in judged(good).collect()}
    assert kept == {0: True, 12: True, 60: False}, "far beyond the rule fails on any host"
    both = judged(good.union(bad)).where("n_words = 100 and n_symbols = 12").collect()
    assert sorted(r.kept for r in both) == [False, True], "a slight breach fails where most documents break other rules"


def test_hosts_of_one_document_are_judged_together(spark):
    """300 texts, a tenth of them with a slight breach, on one host and on 300: the same verdicts."""
    texts = [prose(k, 88) + " *" * 12 if k % 10 == 0 else prose(k, 100) for k in range(300)]
    together = documents(spark, texts, source="one")
    alone = together.withColumn("source", F.concat(F.lit("host"), "doc_id"))
    verdicts = [{r.doc_id: r.kept for r in judged(docs).collect()} for docs in (together, alone)]
    assert verdicts[0] == verdicts[1] and all(verdicts[0].values())


def test_chance_is_no_difference_between_hosts(spark):
    """Small hosts whose documents fail by chance, a fifth of them, keep near the mean; hosts that do differ keep their own rates."""
    pick = random.Random(3)
    counts = lambda failing: spark.createDataFrame(
        [(f"h{h}", 5 if pick.random() < failing(h) else 50, 0, 0, 1, 0) for h in range(400) for _ in range(4)],
        "site string, n_words int, n_symbols int, n_dup_lines int, n_lines int, n_repeat_words int")
    alike = [r.base_rate for r in host_rates(counts(lambda h: 0.2), "site").collect()]
    assert max(alike) - min(alike) < 0.25 and abs(sum(alike) / 400 - 0.2) < 0.03
    unlike = [r.base_rate for r in host_rates(counts(lambda h: h % 2), "site").collect()]
    assert sum(r < 0.05 for r in unlike) == sum(r > 0.95 for r in unlike) == 200


def test_empty_table(spark):
    assert judged(documents(spark, [])).count() == 0
