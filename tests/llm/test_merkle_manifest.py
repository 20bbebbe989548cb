"""The manifest against trees built row by row in plain Python, on rows made up here."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reelcast.llm import merkle_manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def root_and_proofs(nodes):
    """Root of a list of nodes and, for each, its siblings on the way up with their side."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, path in enumerate(paths):
            if at[k] ^ 1 < len(nodes):
                path.append((at[k] & 1, nodes[at[k] ^ 1]))
            else:
                path.append((0, ""))
            at[k] //= 2
        nodes = [digest("".join(nodes[k : k + 2])) for k in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected(rows):
    leaves = {}
    for i, lang, text in rows:
        values = [str(i), lang, text]
        leaves.setdefault(lang, []).append((i, digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))))
    trees = {lang: root_and_proofs([leaf for _, leaf in sorted(found)]) for lang, found in leaves.items()}
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, tops = root_and_proofs([trees[lang][0] for lang in order])
    out = []
    for lang, found in leaves.items():
        for (i, leaf), path in zip(sorted(found), trees[lang][1]):
            out.append((i, leaf, trees[lang][0], root, digest("".join(s for _, s in path + tops[order.index(lang)]))))
    return sorted(out)


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_equals_trees_built_row_by_row(spark, levels):
    langs = [None] * 1 + [""] * 2 + ["é"] * 3 + ["en"] * 37 + ["z"] * 8
    rows = [(k * 7 % 1000, lang, None if k % 9 == 0 else "" if k % 9 == 1 else f"ü text {k}" * (k % 4)) for k, lang in enumerate(langs)]
    rows += [(5, "en", "twice"), (5, "en", "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").selectExpr("*", "1 as tree", "2 as node").repartition(3)
    fields = [F.col(c) for c in ("doc_id", "lang", "text")]
    claimed = [*fields[:2], F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))]
    found = merkle_manifest.prove_rows(docs, fields, claimed, levels=levels).collect()
    assert sorted((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found) == expected(rows)
    texts = {i: text for i, _, text in rows}
    for r in found:
        assert r["verified"] == (r["folded_root"] == r["root"]) == (r["doc_id"] % 2 == 1 or texts[r["doc_id"]] is None)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, "en")], "doc_id long, lang string")
    r = merkle_manifest.prove_rows(one, [F.col("doc_id")]).first()
    assert r["leaf"] == r["subroot"] == r["root"] == digest("1:1") and r["proof_sha256"] == digest("") and r["verified"]
    assert merkle_manifest.prove_rows(one.where("false"), [F.col("doc_id")]).count() == 0
