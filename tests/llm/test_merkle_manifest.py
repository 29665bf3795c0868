"""Merkle manifests against trees built one node after another."""

import hashlib
import random

import pytest

from contactflow.llm.merkle_manifest import build_manifest, folded_root, leaf_digest, proof_digest
from tests.llm.texts import DOCUMENTS, ODD_TEXTS

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    values = [row[name] for name in FIELDS]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves, fan_out):
    """Root of ``leaves`` and the siblings of each, as one text."""
    proofs, nodes, under = ["" for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fan_out, len(nodes))) for i in range(0, len(nodes), fan_out)]
        for run in runs:
            for node in run:
                for i in under[node]:
                    proofs[i] += "".join(nodes[other] for other in run if other != node)
        under = [sum((under[node] for node in run), []) for run in runs]
        nodes = [digest("".join(nodes[node] for node in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("fan_out", [2, 3])
def test_manifest_equals_trees_built_by_hand(spark, fan_out):
    rng = random.Random(fan_out)
    langs = [None, "", "de", "en", "en", "en", "fr", "é"]
    rows = [(i, text, rng.choice(langs), None, len(text or "")) for i, text in enumerate(ODD_TEXTS + ["again"] * 40)]
    rows += [(3, "x", "en", None, 1)] * 3 + [(None, None, None, None, None), (99, "alone", "zz", "s", 5)]
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(5)
    docs = docs.withColumn("root", leaf_digest(["text"])).withColumn("tree", docs.doc_id)  # clashing names
    built = build_manifest(docs.withColumn("leaf", leaf_digest(FIELDS)), "lang", "doc_id", fan_out)
    got = built.withColumn("siblings", proof_digest("proof")).withColumn("folded", folded_root("leaf", "proof")).collect()
    assert len(got) == len(rows) and set(built.columns) == {*docs.columns, "leaf", "subroot", "proof"}

    groups = {}
    for row in sorted(got, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.leaf)):
        assert row.leaf == leaf_of(row) and row.tree == row.doc_id
        groups.setdefault(row.lang, []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([r.leaf for r in groups[lang]], fan_out) for lang in order}
    root, above = tree([trees[lang][0] for lang in order], fan_out)
    for lang, upper in zip(order, above):
        subroot, proofs = trees[lang]
        assert {(r.subroot, r.root, r.folded) for r in groups[lang]} == {(subroot, root, root)}
        assert sorted(r.siblings for r in groups[lang]) == sorted(digest(proof + upper) for proof in proofs)


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.createDataFrame([(i, "made up", "en", "s", 7) for i in range(5)], DOCUMENTS)
    changed = leaf_digest(["doc_id", "source", "lang", docs.n_chars + 1, "text"])
    leaves = docs.select("doc_id", "lang", leaf_digest(FIELDS).alias("leaf"), changed.alias("changed"))
    proven = build_manifest(leaves, "lang", "doc_id")
    assert proven.where(folded_root("leaf", "proof") != proven.root).isEmpty()
    assert proven.where(folded_root("changed", "proof") == proven.root).isEmpty()
    assert build_manifest(leaves.where("false"), "lang", "doc_id").isEmpty()
