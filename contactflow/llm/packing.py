"""Packing examples into training sequences under several limits at once.

Every sequence has room for so many tokens, segments and loss-bearing tokens.  An
example is a vector of what it takes of each; the packer fills one sequence after
another, always placing the example whose vector has the largest dot product with the
room that is left, so examples go where their shape fits.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.byte_bpe import SPLIT_PATTERN, load_bpe

END_OF_DOCUMENT = 1

#: Documents packed together.  A block ends with one sequence that is not full.
BLOCK_DOCUMENTS = 4096
BLOCK_TOKENS = 8_000_000


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass(frozen=True)
class Piece:
    """A run of an example's tokens and its place in a sequence."""

    example: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_examples(tokens: np.ndarray, loss_tokens: np.ndarray, limits: Limits, cut: bool) -> list[Piece]:
    """Place examples, given by their token and loss-bearing token counts.

    With ``cut``, an example may be split over sequences (its loss-bearing tokens are
    then taken to be spread evenly), so all sequences but the last are full.  Without,
    examples stay whole; one that no empty sequence can hold raises ``ValueError``.
    """
    size = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    left = np.asarray(tokens, np.int64).copy()
    start = np.zeros(len(left), np.int64)
    loss_share = np.asarray(loss_tokens, float) / np.maximum(left, 1)
    pieces: list[Piece] = []
    sequence = 0
    whole = min(limits.tokens, limits.loss_tokens)
    if cut:
        for example in np.flatnonzero(left >= whole).tolist():
            while left[example] >= whole:
                pieces.append(Piece(example, int(start[example]), whole, sequence, 0))
                start[example] += whole
                left[example] -= whole
                sequence += 1
    elif len(left) and (left.max() > limits.tokens or (left * loss_share).max() > limits.loss_tokens + 1e-6):
        raise ValueError("an example exceeds the limits of an empty sequence")

    waiting = np.flatnonzero(left > 0)
    needs = np.stack([left[waiting], np.ones(len(waiting)), left[waiting] * loss_share[waiting]], axis=1) / size
    while len(waiting):
        room, offset = np.ones(3), 0
        placed = np.zeros(len(waiting), bool)
        while True:
            score = np.where((needs <= room + 1e-9).all(axis=1) & ~placed, needs @ room, -1.0)
            best = int(score.argmax())
            if score[best] < 0:
                break
            example = int(waiting[best])
            pieces.append(Piece(example, int(start[example]), int(left[example]), sequence, offset))
            offset += int(left[example])
            room -= needs[best]
            placed[best] = True
        free = limits.tokens - offset
        if cut and free > 0 and room[1] * limits.segments > 0.5 and not placed.all():
            best = int(np.where(placed, -1, left[waiting]).argmax())
            example = int(waiting[best])
            if loss_share[example] > 0:
                free = min(free, int(room[2] * limits.loss_tokens / loss_share[example] + 1e-6))
            if 0 < free < left[example]:
                pieces.append(Piece(example, int(start[example]), free, sequence, offset))
                start[example] += free
                left[example] -= free
                needs[best] = np.array([left[example], 1, left[example] * loss_share[example]]) / size
        waiting, needs = waiting[~placed], needs[~placed]
        sequence += 1
    return pieces


def split_last_sequence(pieces: list[Piece], limits: Limits) -> list[Piece]:
    """Recut a last sequence that is not full into lengths that are powers of two.

    Batches of such lengths need no padding.
    """
    last = max((piece.sequence for piece in pieces), default=0)
    rest = [piece for piece in pieces if piece.sequence == last]
    total = sum(piece.length for piece in rest)
    if total >= limits.tokens:
        return pieces
    done = [piece for piece in pieces if piece.sequence != last]
    sequence, offset = last, 0
    room = 1 << (total.bit_length() - 1) if total else 0
    for piece in sorted(rest, key=lambda piece: piece.offset):
        start, length = piece.start, piece.length
        while length:
            part = min(length, room - offset)
            done.append(Piece(piece.example, start, part, sequence, offset))
            start, length, offset, total = start + part, length - part, offset + part, total - part
            if offset == room and total:
                sequence, offset = sequence + 1, 0
                room = 1 << (total.bit_length() - 1)
    return done


#: White space on which the tokenizer library gives up.
_LONG_SPACE = re.compile(r"\s{10000}")

#: Documents may lie as close together as their tokens allow.
DOCUMENT_LIMITS = Limits(segments=Limits.tokens)


@lru_cache(maxsize=2)
def _encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def _pack_block(doc_ids: list[int], ids: list[np.ndarray], first_sequence: int, limits: Limits) -> pa.RecordBatch:
    counts = np.array([len(own) for own in ids])
    pieces = split_last_sequence(pack_examples(counts, counts, limits, cut=True), limits)
    columns = zip(
        *[
            (
                doc_ids[p.example],
                p.start,
                p.length,
                zlib.crc32(ids[p.example][p.start : p.start + p.length].tobytes()),
                len(ids[p.example]),
                first_sequence + p.sequence,
                p.offset,
            )
            for p in pieces
        ]
    )
    return pa.record_batch([pa.array(column, pa.int64()) for column in columns], _COLUMNS)


def pack_documents(docs: DataFrame, ranks_path: str | None = None, limits: Limits = DOCUMENT_LIMITS) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack them into training sequences.

    Each document is the byte-level BPE ids of its text (null counts as empty) and an
    end-of-document id; all its tokens bear loss.  Documents may be cut, and every id
    lies in exactly one piece.  Returns a row per piece: ``doc_id``, ``start`` and
    ``length`` in the document's ids, ``ids_crc32`` of the ids as little-endian 32-bit
    integers, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    ``ranks_path`` is a file of base64 tokens and ranks that every executor can read;
    by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names there.
    Tasks pack the documents they read in blocks, so no row crosses the network.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        encoding = _encoding(path)
        end = np.array([END_OF_DOCUMENT], np.uint32)
        sequence = TaskContext.get().partitionId() << 36
        doc_ids: list[int] = []
        ids: list[np.ndarray] = []
        waiting = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                encode = load_bpe(path).encode if _LONG_SPACE.search(text) else encoding.encode_ordinary
                own = np.array(encode(text), np.uint32)
                ids.append(np.concatenate([own, end]))
                doc_ids.append(doc_id)
                waiting += len(own) + 1
                if len(ids) == BLOCK_DOCUMENTS or waiting >= BLOCK_TOKENS:
                    packed = _pack_block(doc_ids, ids, sequence, limits)
                    yield packed
                    sequence = packed["sequence_id"].to_numpy().max() + 1
                    doc_ids, ids, waiting = [], [], 0
        if ids:
            yield _pack_block(doc_ids, ids, sequence, limits)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    return rows.mapInArrow(pack, ", ".join(f"{name} long" for name in _COLUMNS))
