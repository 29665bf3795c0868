"""BPE with word-end marks against the tokenizer library."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from contactflow.llm import word_bpe
from contactflow.llm.word_bpe import WordBpe, encode_words
from tests.llm.texts import ODD_TEXTS, documents, prose

TEXTS = [
    *ODD_TEXTS,
    "It's THEIR\x1cown\x85 ΣΑΣ İstanbul été x y 12,345.67!!",
    "before<|endoftext|>after <|startoftext|> <|EndOfText|>",
    "k" * 3000 + "ab" * 2000 + " " * 100_000 + "\n",
    "Ᲊ ՘ ﬁ \U0001f469‍\U0001f680 กำ",
    *[prose("de", 700 * i, i) for i in range(5)],
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_text_equal_the_library(spark, path):
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in encode_words(documents(spark, TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert encode_words(documents(spark, TEXTS).where("false"), path).isEmpty()


def test_long_words_merge_like_short_ones(path, monkeypatch):
    bpe, rng = WordBpe(path), random.Random(5)
    words = ["".join(rng.choices("aaabcdeinot", k=rng.randint(1, 60))) for _ in range(300)]
    short = [bpe.merge(word) for word in words]
    monkeypatch.setattr(word_bpe, "SHORT_WORD", 0)
    assert [bpe.merge(word) for word in words] == short


def test_results_do_not_depend_on_what_is_remembered(path, monkeypatch):
    monkeypatch.setattr(word_bpe, "REMEMBERED", 50)
    text = prose("en", 200, 1)
    assert WordBpe(path).encode(text) == WordBpe(path).encode(text + " ")
