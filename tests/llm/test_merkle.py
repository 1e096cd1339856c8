"""The Merkle manifest against a tree built plainly, on rows made up for these tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from mercato.llm import merkle

ROWS = "doc_id long, lang string, text string, tree string, at long, size int, digest string, path string"


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([hashed(*out[-1][i:i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def content(doc_id, text) -> str:
    return hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)])


def expected(rows: list[tuple], changed) -> list[tuple]:
    leaves: dict = {}
    for doc_id, lang, text in rows:
        leaf = content(doc_id, text)
        leaves.setdefault(lang, []).append((doc_id, leaf, content(doc_id, "changed") if changed(doc_id) else leaf))
    order = sorted(leaves, key=lambda k: (k is not None, (k or "").encode()))
    in_order = {k: sorted(leaves[k], key=lambda x: (x[0] is not None, x[0] or 0, x[1])) for k in order}
    trees = {k: levels([leaf for _, leaf, _ in in_order[k]]) for k in order}
    across, out = levels([trees[k][-1][0] for k in order]), []
    for n, k in enumerate(order):
        for i, (doc_id, leaf, received) in enumerate(in_order[k]):
            proof, node = [], received
            for tree, at in ((trees[k], i), (across, n)):
                for level in tree[:-1]:
                    other = level[at ^ 1:(at ^ 1) + 1]
                    proof += other
                    node = hashed(*(other + [node] if at & 1 else [node] + other))
                    at //= 2
            root = across[-1][0]
            out.append((doc_id, leaf, trees[k][-1][0], root, hashed(*proof), node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("bits", [10, 2, 1])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, bits):
    monkeypatch.setattr(merkle, "LEVELS", bits)
    monkeypatch.setattr(merkle, "BLOCK", 1 << bits)
    rows = [(i, ["en", "de", "é", None][i % 7 % 4], [f"text {i}", "", None, "ß漢" * 9][i % 4]) for i in range(75)]
    rows += [rows[3], rows[3], (None, "alone", "x"), (500, "long", "word " * 50_000)]
    docs = spark.createDataFrame([(*r, "a", 1, 2, "b", "c") for r in rows], ROWS)
    changed = lambda doc_id: doc_id is not None and doc_id % 5 == 0
    received = F.when(F.col("doc_id") % 5 == 0, merkle.row_digest(F.col("doc_id"), F.lit("changed")))
    found = merkle.verify_rows(docs, merkle.row_digest(F.col("doc_id"), F.col("text")), received)
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(rows, changed)


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "en", "x")], "doc_id long, lang string, text string")
    digest, same = merkle.row_digest(F.col("text")), F.lit(None).cast("binary")
    row = merkle.verify_rows(docs, digest, same).first()
    assert row.leaf == row.subroot == row.root == row.received_root == hashed("1:x") and row.verified and row.proof == hashed()
    assert merkle.verify_rows(docs.limit(0), digest, same).count() == 0


def test_versions_share_untouched_nodes():
    root = merkle.build([bytes([i]) * 32 for i in range(6)], 3)
    version = merkle.with_leaf(root, 3, 1, b"x" * 32)
    assert version.digest != root.digest and version.below[1] is root.below[1]
    assert version.below[0].below[1] is root.below[0].below[1] and version.below[0].below[0].below[0] is root.below[0].below[0].below[0]
    assert merkle.climb(b"x" * 32, merkle.siblings(root, 3, 1)) == version.digest
