"""Byte-level BPE and packing against the tokenizer libraries."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from contactflow.llm.byte_bpe import PerfectHash, encode_documents
from contactflow.llm.packing import Limits, pack_documents, pack_examples
from tests.llm.texts import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def encoded():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = [*ODD_TEXTS, "<|endoftext|> isn't special", *[prose("en", 900 * i, i) for i in range(6)]]
    return texts, [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_bpe_equals_the_library(spark, encoded):
    texts, ids = encoded
    got = {r.doc_id: r for r in encode_documents(documents(spark, texts)).collect()}
    for i, (text, own) in enumerate(zip(texts, ids)):
        joined = " ".join(map(str, own)).encode()
        assert got[i].n_tokens == len(own) and got[i].ids_sha256 == hashlib.sha256(joined).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode_documents(documents(spark, texts).where("false")).count() == 0


def test_perfect_hash_has_a_slot_per_key():
    values = {f"key {i}".encode(): i for i in range(3000)}
    table = PerfectHash(values)
    assert None not in table.slots and all(table.get(key) == value for key, value in values.items())
    assert table.get(b"another") is None and PerfectHash({}).get(b"x") is None


def test_every_token_is_packed_once(spark, encoded):
    texts, ids = encoded
    rows = pack_documents(documents(spark, texts).repartition(3)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_doc[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
    for i, own in enumerate(ids):
        own, at = np.array([*own, 1], "<u4"), 0
        for row in sorted(by_doc[i], key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(own))
            assert row.ids_crc32 == zlib.crc32(own[at : at + row.length].tobytes())
            at += row.length
        assert at == len(own)
    for pieces in by_sequence.values():
        at = 0
        for row in sorted(pieces, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 2048 and at & (at - 1) == 0  # none needs padding


def test_whole_examples_respect_every_limit():
    rng = np.random.default_rng(3)
    tokens = rng.integers(1, 900, 400)
    loss = (tokens * rng.random(400)).astype(int)
    limits = Limits(tokens=1000, segments=5, loss_tokens=450)
    loss = np.minimum(loss, 450)
    used = defaultdict(lambda: np.zeros(3))
    for piece in pack_examples(tokens, loss, limits, cut=False):
        assert (piece.start, piece.length) == (0, tokens[piece.example])
        used[piece.sequence] += piece.length, 1, loss[piece.example]
    assert sum(u[1] for u in used.values()) == 400 and all((u <= (1000, 5, 450)).all() for u in used.values())
    with pytest.raises(ValueError):
        pack_examples(np.array([1001]), np.array([0]), limits, cut=False)


def test_short_documents_and_long_white_space_are_packed_tightly(spark, encoded):
    texts = ["a b"] * 4096 + [" " * 1_000_000 + "x" + "\n" * 1_000_000, "z" * 300_000]
    rows = pack_documents(documents(spark, texts).coalesce(1)).collect()
    lengths = defaultdict(int)
    for row in rows:
        lengths[row.sequence_id] += row.length
    assert all(length & (length - 1) == 0 for length in lengths.values())
    assert sum(lengths.values()) == sum({r.doc_id: r.doc_tokens for r in rows}.values())
    assert len(lengths) <= sum(lengths.values()) // 2048 + 40
