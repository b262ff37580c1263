import hashlib
import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.llm.personal_data import KINDS, document_personal_data, learn, personal_data, rule_spans
from tests.llm.corpus import ODD_TEXTS, documents, prose


def valid_card(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def brute_force(text):
    text = text or ""
    digits = lambda m: "".join(c for c in m[0] if c in "0123456789")
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    found += [("card", m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and valid_card(digits(m))]
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in found)


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="01259.@+ -(ab_é", max_size=50))
def test_rules_equal_brute_force(text):
    assert ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in rule_spans(text)) == brute_force(text)


def test_numbers_found_again(spark):
    # All numbers and addresses here are made up for the test.
    texts = [f"{prose(k, 20)} +1 ({200 + k}) 555-{1000 + 37 * k} {prose(k + 500, 30)} version {k % 9}.0 and {k} more" for k in range(150)]
    texts += [f"{prose(k, 9)} someone{k}@mail{k}.example.com é 4111 1111 1111 1111 {prose(k, 9)} 10.0.{k}.7 end" for k in range(100)]
    weights = learn(documents(spark, texts))
    held = ["call +1 (999) 555-7777 or later just 555-7777 please", prose(1, 30) + " version 2.0 and 17 more", *ODD_TEXTS[:7]]
    docs = documents(spark, held).withColumn("spans", F.lit("own column"))
    found = {r.doc_id: r for r in personal_data(docs, weights).collect()}
    assert found[0].spans.startswith("phone:5:22") and found[0].n_phone == 1
    assert found[0].spans == "phone:5:22,phone:37:45", found[0].spans
    assert not any(found[i].spans for i in range(1, len(held)))
    lists = documents(spark, ["call +1 (999) 555-7777, 555-7777 please", "call 555-7777, +1 (999) 555-7777 please"])
    assert [r.spans for r in personal_data(lists, weights).orderBy("doc_id").collect()] == ["phone:5:22,phone:24:32", "phone:5:13,phone:15:32"]


def test_sample_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_personal_data(spark, folder).collect()
    for r in rows:
        assert r.base_sha256 == hashlib.sha256(brute_force(texts[r.doc_id]).encode()).hexdigest()
        assert set(filter(None, brute_force(texts[r.doc_id]).split(","))) <= set(r.spans.split(","))


def test_empty_table(spark):
    docs = documents(spark, [])
    assert learn(docs) is None and personal_data(docs, None).count() == 0
