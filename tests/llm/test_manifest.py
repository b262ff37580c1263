import hashlib

from pyspark.sql import functions as F

from tarmac.llm.manifest import BLOCK, build_manifest, check_documents
from tests.llm.corpus import SCHEMA, prose


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The root over the nodes, and per node the hashes left and right of its way there."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, at in enumerate(where):
            run = nodes[at // 3 * 3:at // 3 * 3 + 3]
            paths[k].append((run[:at % 3], run[at % 3 + 1:]))
            where[k] = at // 3
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def brute_force(rows):
    """leaf, subroot, root and proof of each row, which doc_id, source and leaf put in order."""
    by_source = {}
    for doc_id, text, lang, source, n_chars in rows:
        by_source.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf((doc_id, source, lang, n_chars, text)), doc_id))
    sources = [sorted(by_source[s], key=lambda r: r[:3]) for s in sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))]
    trees = [tree([r[2] for r in members]) for members in sources]
    root, tops = tree([subroot for subroot, _ in trees])
    return sorted((str(doc_id), own, subroot, root, sha(*[h for left, right in path + top for h in left + right]))
                  for members, (subroot, paths), top in zip(sources, trees, tops) for (_, _, own, doc_id), path in zip(members, paths))


def found(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("root", F.lit("own column"))
    checked = check_documents(docs, build_manifest(docs)).collect()
    assert all(r.verified for r in checked)
    return sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in checked)


def test_equals_brute_force(spark):
    """Sources of one row, of exactly one block, of one row more and of many blocks; ids near, far apart and negative."""
    sizes = {None: 2, "": 1, "é": BLOCK, "a": BLOCK + 1, "b": 3 * BLOCK + 7, "z": 1}
    rows, at = [], 0
    for source, n in sizes.items():
        for k in range(n):
            at += 1
            doc_id = at * 977 - 5000 if source != "b" else (at * 0x9E3779B97F4A7C15) % 2**64 - 2**63
            rows.append((doc_id, prose(at, 3) if k % 7 else None, "en" if k % 2 else None, source, k))
    assert found(spark, rows) == brute_force(rows)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a", None, "s", 1), (1, "a", None, "s", 1), (1, "b", None, "s", 1), (2, "c", None, "s", 1), (63, "d", None, "s", 1),
            (64, "e", None, "s", 1), (None, "f", None, "s", 1), (None, "g", None, "s", None), (1, "a", None, None, 1)]
    assert found(spark, rows) == brute_force(rows)


def test_changes_show(spark):
    docs = spark.createDataFrame([(i, prose(i, 5), "en", f"s{i % 3}", i) for i in range(40)], SCHEMA)
    manifest = build_manifest(docs)
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 5, "x").otherwise(F.col("text"))).withColumn(
        "source", F.when(F.col("doc_id") == 6, "s1").otherwise(F.col("source")))
    stranger = spark.createDataFrame([(1000, "new", "en", "s0", 3), (41, "new", "en", "elsewhere", 3)], SCHEMA)
    checked = {r.doc_id: r for r in check_documents(changed.union(stranger), manifest).collect()}
    assert {i for i, r in checked.items() if not r.verified} == {5, 6, 1000, 41}
    assert checked[5].folded_root != checked[5].root and checked[5].leaf is not None
    assert checked[6].leaf is checked[1000].folded_root is checked[41].root is None


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(3, None, None, None, None)], SCHEMA)
    row = check_documents(one, build_manifest(one)).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf((3, None, None, None, None))
    assert row.proof_sha256 == sha("")
    assert check_documents(one.limit(0), build_manifest(one.limit(0))).count() == 0
    assert not check_documents(one, build_manifest(one.limit(0))).first().verified
