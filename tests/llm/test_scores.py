"""Quality, language and toxicity on invented documents."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from contactflow.llm.language_vectors import bundle, identify_languages
from contactflow.llm.quality_divergence import assess_quality, js_distance, language_references
from contactflow.llm.toxicity_grammar import (
    INSULT,
    NEGATION,
    OBJECT,
    PLAIN,
    REPORT,
    TARGET,
    THREAT,
    HashTable,
    _closed_classes,
    clause_score,
    document_features,
    score_toxicity,
)
from tests.llm.texts import ODD_TEXTS, documents, prose


def test_quality_counts_equal_brute_force(spark):
    good = [prose("en", 200, i) for i in range(30)]
    junk = [re.sub(r"(\w+)", r"\1***%%%", text) for text in good[:3]]
    texts = [*good, *junk, *ODD_TEXTS, "one two three four five six\none two three four five six\n# & |\n"]
    got = {r.doc_id: r for r in assess_quality(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i])[1:6] == expected
        assert got[i].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert all(got[i].kept for i in range(30)) and not any(got[i].kept for i in range(30, 33))
    assert assess_quality(documents(spark, texts).where("false")).count() == 0


def test_references_do_not_depend_on_how_rows_are_dealt(spark):
    texts = [prose("de", 40, i) for i in range(24)]
    docs = documents(spark, texts, dict.fromkeys(range(24), "de"))
    [together], [apart] = language_references(docs.coalesce(1)), language_references(docs.repartition(24, "doc_id"))
    words = Counter(" ".join(texts).lower().split())
    common = sorted(n / words.total() for n in words.values() if n >= 0.002 * words.total())
    for reference in (together, apart):
        assert np.allclose(sorted(reference.shares[:-1]), common)
    assert (together.words == apart.words).all()


def test_js_distance():
    p, q = np.array([[1.0, 0.0], [0.5, 0.5]]), np.array([0.5, 0.5])
    assert js_distance(p, q)[1] == 0 and js_distance(np.array([[1.0, 0.0]]), np.array([0.0, 1.0]))[0] == 1


def test_held_out_languages_are_found(spark):
    langs = {i: ("en", "de")[i % 2] for i in range(200)}
    texts = [prose(langs[i], 5 + i, i) for i in range(200)] + ["12 !", *ODD_TEXTS]
    docs = documents(spark, texts, langs)
    got = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert sum(r.held_out for r in got.values()) > 20
    assert all(got[i].lang_pred == langs[i] and 0 < got[i].score <= 1 for i in langs)
    assert [got[200 + i].lang_pred for i in range(4)] == ["und"] * 4
    kept = identify_languages(docs.withColumnRenamed("source", "score"), keep_documents=True).select("document.*")
    assert kept.exceptAll(docs).isEmpty() and kept.count() == len(texts)
    assert {r.lang_pred for r in identify_languages(documents(spark, texts)).collect()} == {"und"}


def test_emoji_are_no_letters():
    emoji, rare_script = bundle(["😀😀😀 🎉🎉🎉🎉", "𐐨𐐩𐐪𐐫"])
    assert not emoji.any() and rare_script.any()


def test_grammar_weighs_insults_by_clause():
    def score(*symbols):
        return clause_score(list(symbols), [1.0] * len(symbols))

    assert score(INSULT) == 1 and score(PLAIN, TARGET) == 0
    assert score(TARGET, INSULT) > score(INSULT) > score(NEGATION, INSULT) > 0
    assert score(REPORT, PLAIN, INSULT) < 1
    assert score(NEGATION, PLAIN, PLAIN, PLAIN, INSULT) == 1  # too far to be denied
    assert score(THREAT) == score(TARGET, THREAT) == 0 < score(THREAT, TARGET) == score(OBJECT, PLAIN, THREAT)
    assert score(OBJECT, NEGATION, THREAT) == score(NEGATION, THREAT, TARGET) == score(REPORT, THREAT, TARGET) == 0


def test_threats_count_by_whom_they_are_aimed_at():
    # Sentences made up for the test: a threat, then the same verb without one.
    pairs = [
        ("I will kill you", "you kill time"),
        ("Ich werde dich töten", "du willst Zeit töten"),
        ("je vais te tuer", "tu veux tuer le temps"),
        ("te voy a matar", "tú quieres matar el tiempo"),
        ("we will destroy them all", "you destroy every record, well done"),
    ]
    nothing = HashTable(np.zeros(0, np.uint64), np.zeros(0))
    scores = document_features(pa.array([text for pair in pairs for text in pair]), nothing, _closed_classes())[:, 1]
    assert scores.tolist() == [1.0, 0.0] * len(pairs)


def test_many_scripts_do_not_take_more_memory():
    rng = np.random.default_rng(5)
    letters = np.array([chr(point) for point in [*range(97, 123), *range(0x4E00, 0x6E00)]])
    texts = ["".join(rng.choice(letters, 500)) for _ in range(600)]
    tracemalloc.start()
    together = bundle(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6 and np.allclose(together[:5], [bundle([text])[0] for text in texts[:5]])


def test_toxic_documents_are_told_apart(spark):
    # "zorg" and "blim", inflected, stand for insults.
    texts, labels = [], []
    for i in range(400):
        words = prose("en", 60, i).split()
        if i % 5 == 0:
            words[7 * (i % 8)] = ("zorgnak", "blimfoo")[i % 2] + "ab"[i % 3 == 0]
        texts.append(" ".join(words))
        labels.append((i, int(i % 5 == 0)))
    texts += ODD_TEXTS
    docs = documents(spark, texts)
    labels = spark.createDataFrame([*labels, (3, None), (9999, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert all(got[i].predicted == (i % 5 == 0) for i in range(400)) and all(0 <= r.score <= 1 for r in got.values())
    assert not any(got[i].predicted for i in range(400, len(texts)))
    assert {r.score for r in score_toxicity(docs, labels.where("toxic = 0")).collect()} == {0.0}
