"""The Merkle manifest against trees built in one piece."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from beatline.llm.manifest import dataset_manifest, document_manifest, fold

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, node string, id int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """Root, and for each node its siblings as (is left, digest)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            j = i ^ 1
            paths[leaf].append((j < i, nodes[j]) if j < len(nodes) else None)
        at = [i // 2 for i in at]
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def folded(leaf, path):
    for step in path:
        leaf = h(leaf) if step is None else h(step[1], leaf) if step[0] else h(leaf, step[1])
    return leaf


def expected(rows, wrong):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    kept, roots = {}, []
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        kept[lang] = own, *tree([leaf_of(r) for r in own])
        roots.append(kept[lang][1])
    root, tops = tree(roots)
    out = []
    for lang, top in zip(langs, tops):
        own, subroot, paths = kept[lang]
        for r, path in zip(own, paths):
            copy = (*r[:3], r[3] + 1, r[4]) if r[3] is not None and wrong(r[0]) else r
            end = folded(leaf_of(copy), path + top)
            siblings = h(*(s[1] for s in path + top if s))
            out.append((r[0], leaf_of(r), subroot, root, siblings, end, end == root))
    return sorted(out, key=str)


def answered(found):
    columns = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    return sorted((tuple(r) for r in found.select(*columns).collect()), key=str)


ROWS = [(i, f"s{i % 3}", ["en", "de", "é", "", "Z"][i % 19 % 5], i, "text " * (i % 7)) for i in range(-5, 90)]
ROWS += [(7, None, None, None, None), (8, "", "one", 0, ""), (9, "-", "en", 3, "ü語\n"), (None, "x", "en", 1, "no id")]
ROWS += [ROWS[0], ROWS[0], (3, "other", "en", 5, "same id")]


@pytest.mark.parametrize("height", [12, 2, 1])
def test_equals_a_tree_in_one_piece(spark, height):
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in ROWS], SCHEMA)
    n_chars = F.when(F.col("doc_id") % 4 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    got = dataset_manifest(docs, received={"n_chars": n_chars}, height=height)
    assert answered(got) == expected(ROWS, lambda i: i is not None and i % 4 == 0)
    assert all(fold(r.leaf, r.proof) == r.root for r in got.collect())


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(*ROWS[9], 1, "x", 2)], SCHEMA)
    row = dataset_manifest(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf_of(ROWS[9]) and row.verified
    assert row.proof == "" and row.proof_sha256 == h()
    assert dataset_manifest(one.limit(0)).collect() == []


def test_documents(spark, sf001):
    rows = [(r.doc_id, r.source, r.lang, r.n_chars, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    want = expected(rows, lambda i: zlib.crc32(str(i).encode()) % 7 == 0)
    assert answered(document_manifest(spark, sf001)) == want
    assert {r[-1] for r in want} == {True, False}
