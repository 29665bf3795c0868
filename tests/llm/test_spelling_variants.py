"""Near words and spelling groups against comparing all pairs."""

import itertools
import random
from collections import Counter

import pytest

from contactflow.llm.spelling_variants import count_words, disjoint_pivots, group_spellings, near_words, word_runs
from tests.llm.texts import ODD_TEXTS, documents


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :]


def edited(word, rng):
    """``word`` with up to two random edits."""
    for _ in range(rng.randint(0, 2)):
        at = rng.randint(0, len(word))
        word = word[:at] + rng.choice(["", "a", "é", "x"]) + word[at + rng.randint(0, 1) :]
    return word


@pytest.fixture(scope="module")
def words():
    rng = random.Random(11)
    stems = ["".join(rng.choices("aabcdé", k=rng.randint(0, 12))) for _ in range(40)]
    repeated = ["aaaaaaa", "aaaaaa", "aaaaaaaa", "abababab", "babababa", "", "a", "b", "ab", "😀a", "a" * 3000, "a" * 3001]
    return sorted({edited(rng.choice(stems), rng) for _ in range(700)} | set(repeated))


def test_near_words_equal_comparing_all_pairs(spark, words):
    expected = {(a, b) for a, b in itertools.combinations(words, 2) if one_edit(a, b)}
    given = spark.createDataFrame([(w,) for w in words * 2 + [None]], "word string").repartition(7)
    got = [tuple(row) for row in near_words(given).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 500


def test_groups_follow_the_most_frequent_spelling(spark, words):
    rng = random.Random(2)
    counts = {word: int(10 ** rng.uniform(0, 5)) for word in words}
    counts |= dict.fromkeys(words[:60], 7)  # ties
    near = {word: [other for other in words if one_edit(word, other)] for word in words}

    def form(word):
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        return best if best is not None and counts[best] >= 10 * counts[word] else None

    def root(word):
        return word if form(word) is None else root(form(word))

    rows = spark.createDataFrame([*counts.items(), (None, 3), ("no count", None)], "word string, n long")
    got = group_spellings(rows.withColumn("root", rows.n)).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == {
        w: (form(w), root(w), counts[w], len(near[w]), counts.get(form(w))) for w in words
    }
    assert len(got) == len(words) and any(r.root != r.form for r in got if r.form)
    assert group_spellings(rows.where("false")).isEmpty()


def test_pivots_are_the_cheapest_disjoint_pair():
    rng = random.Random(4)
    for _ in range(200):
        grams = [(position, rng.randint(0, 9)) for position in sorted(rng.sample(range(12), rng.randint(3, 8)))]
        a, b = disjoint_pivots(grams)
        cost = dict(grams)
        pairs = [(i, j) for i, j in itertools.combinations(cost, 2) if j - i >= 2]
        assert b - a >= 2 and cost[a] + cost[b] == min(cost[i] + cost[j] for i, j in pairs)


def test_words_are_counted_over_whole_texts(spark):
    texts = [*ODD_TEXTS, "Straßen STRASSEN Ärzte-Ärztin ärztin", "straßen " * 3, "x" * 200_000]
    counted = {r.word: r.n for r in count_words(word_runs(documents(spark, texts), 6), 6, 1).collect()}
    assert counted == Counter({"straßen": 4, "strassen": 1, "Ärztin": 1, "ärztin": 1, "x" * 200_000: 1})
    assert [r.word for r in count_words(word_runs(documents(spark, texts))).collect()] == ["straßen"]
