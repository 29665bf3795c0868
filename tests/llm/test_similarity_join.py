"""The similarity join against comparing every pair of documents."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from contactflow.llm.similarity_join import LEAF, MetricJoin, similar_documents
from tests.llm.texts import ODD_TEXTS, documents, prose


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(sets):
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [*ODD_TEXTS, "a b c", "A B C", "x"]
    for family in range(12):  # copies with more and more words changed, and a shared passage
        base = (prose("en", 80, family) + " " + prose("de", 30, "shared")).split()
        for copy in range(8):
            changed = list(base)
            for _ in range(copy):
                changed[rng.randrange(80)] = f"new{rng.random()}"
            texts.append(" ".join(changed))
    docs = documents(spark, texts).withColumnRenamed("source", "component_id")  # a clashing name
    sets = [_shingles(text) for text in texts]
    expected = {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, _components(sets)))}
    assert {r[0]: (r[1], r[2]) for r in similar_documents(docs).collect()} == expected
    assert similar_documents(docs.where("false")).count() == 0
    repeated = similar_documents(docs.union(docs))  # rows repeated under their ids
    assert {r[0]: (r[1], r[2]) for r in repeated.collect()} == expected and repeated.count() == 2 * len(texts)


@settings(max_examples=15, deadline=None)
@given(st.integers(0, 10_000), st.integers(2, 4))
def test_regions_lose_no_link(seed, families):
    rng = np.random.default_rng(seed)
    sets = []
    for family in range(families):
        base = rng.integers(0, 2**60, 40).astype(np.uint64)
        for _ in range(LEAF):
            keep = rng.random(40) > rng.choice([0.02, 0.15, 0.3])
            sets.append(np.unique(np.concatenate([base[keep], rng.integers(0, 2**60, (~keep).sum()).astype(np.uint64)])))
    got = MetricJoin(sets).run().label
    expected = np.array(_components([set(s.tolist()) for s in sets]))
    assert len(set(zip(got.tolist(), expected.tolist()))) == len(set(got.tolist())) == len(set(expected.tolist()))
