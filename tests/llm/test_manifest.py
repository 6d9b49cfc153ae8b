"""Merkle manifests against a plain tree of digests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import merkle_manifest

COLUMNS = ["doc_id", "lang", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(leaves):
    """Root, and each leaf's siblings from below."""
    proofs, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for k, a in enumerate(at):
            proofs[k] += leaves[a ^ 1 : (a ^ 1) + 1]
        leaves, at = [digest("".join(leaves[i : i + 2])) for i in range(0, len(leaves), 2)], [a // 2 for a in at]
    return leaves[0], proofs


@pytest.mark.parametrize("depth", [2, 10])
def test_manifest_matches_plain_tree(spark, monkeypatch, depth):
    monkeypatch.setattr(merkle_manifest, "LEVELS", merkle_manifest.LEVELS.replace("sequence(1, 10)", f"sequence(1, {depth})"))
    monkeypatch.setattr(merkle_manifest, "DEPTH", depth)
    rows = [(k, "en", f"text {k}") for k in range(37)] + [(k, None, None) for k in range(40, 45)] + [(50, "é", "İ " * 40_000), (51, "de", ""), (51, "de", ""), (None, "de", "x")]
    want, groups = {}, {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = []
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        top, proofs = plain_tree([leaf(r) for r in ordered])
        tops.append(top)
        want |= {(r, tuple(p)): top for r, p in zip(ordered, proofs)}
    root, above = plain_tree(tops)
    want = sorted((leaf(r), top, root, "".join(p) + "".join(above[names.index(r[1])])) for (r, p), top in want.items())
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, lang string, text string, size int, tree string").repartition(5)
    got = merkle_manifest.build_manifest(spark, docs, COLUMNS, carry=("size",))
    assert got.columns == ["doc_id", "lang", "size", "leaf", "subroot", "root", "steps"]
    checked = got.withColumn("proof", merkle_manifest.siblings(F.col("steps"))).withColumn("again", merkle_manifest.folded(F.col("leaf"), F.col("steps")))
    found = checked.collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in found) == want and all(r["again"] == root for r in found)


def test_a_changed_row_does_not_fit(spark):
    docs = spark.createDataFrame([(k, "en", "x") for k in range(5)], "doc_id long, lang string, text string")
    wrong = merkle_manifest.folded(merkle_manifest.row_digest([F.col("doc_id"), F.col("lang"), F.lit("y")]), F.col("steps"))
    assert merkle_manifest.build_manifest(spark, docs, COLUMNS).where(wrong == F.col("root")).count() == 0


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, "en", "x")], "doc_id long, lang string, text string")
    only = merkle_manifest.build_manifest(spark, docs, COLUMNS).first()
    assert only.leaf == only.subroot == only.root == leaf((1, "en", "x")) and only.steps == []
    assert merkle_manifest.build_manifest(spark, docs.limit(0), COLUMNS).count() == 0
