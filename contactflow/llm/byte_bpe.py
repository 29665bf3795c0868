"""Byte-level BPE in two tiers.

Text is split into pre-tokens.  One that is a vocabulary entry as a whole is resolved by
a minimal perfect hash; for any other, neighbouring byte runs are merged in order of rank,
with a heap of candidate merges over a linked list of runs.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: How the vocabulary's authors split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pre-tokens a worker remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 400_000


class PerfectHash:
    """Gives each of a fixed set of byte strings its own slot, with no slot left over.

    Keys are dealt into buckets.  From the largest bucket on, a seed is searched that
    sends the bucket's keys to free slots; a bucket of one key names its slot directly.
    """

    def __init__(self, values: dict[bytes, int]):
        self.size = len(values)
        buckets: list[list[bytes]] = [[] for _ in range(self.size // 3 + 1)]
        for key in values:
            buckets[xxh3_64_intdigest(key) % len(buckets)].append(key)
        self.seeds = [0] * len(buckets)
        self.slots: list[tuple[bytes, int] | None] = [None] * self.size
        free = self.size - 1
        for number in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            keys = buckets[number]
            if len(keys) > 1:
                seed = 1
                while True:
                    slots = {xxh3_64_intdigest(key, seed) % self.size for key in keys}
                    if len(slots) == len(keys) and all(self.slots[slot] is None for slot in slots):
                        break
                    seed += 1
                self.seeds[number] = seed
                for key in keys:
                    self.slots[xxh3_64_intdigest(key, seed) % self.size] = (key, values[key])
            elif keys:
                while self.slots[free] is not None:
                    free -= 1
                self.seeds[number] = -free - 1
                self.slots[free] = (keys[0], values[keys[0]])

    def get(self, key: bytes) -> int | None:
        if not self.size:
            return None
        seed = self.seeds[xxh3_64_intdigest(key) % len(self.seeds)]
        entry = self.slots[-seed - 1 if seed < 0 else xxh3_64_intdigest(key, seed) % self.size]
        return entry[1] if entry is not None and entry[0] == key else None


class ByteBpe:
    """Encodes and decodes text by a vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.whole = PerfectHash(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self._known: dict[str, tuple[str, int, bytes]] = {}

    def merge(self, data: bytes) -> list[int]:
        """Ids of ``data`` after merging neighbours, lowest rank first, leftmost on ties."""
        ranks = self.ranks
        size = len(data)
        end = list(range(1, size + 1))  # a run starts at its index; 0 marks one merged away
        before = list(range(-1, size))
        heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(data[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, left, stop = heapq.heappop(heap)
            right = end[left]
            if not right or right >= size or end[right] != stop:
                continue  # one of the two runs has changed since
            end[left], end[right] = stop, 0
            if stop < size:
                before[stop] = left
                if (rank := ranks.get(data[left : end[stop]])) is not None:
                    heapq.heappush(heap, (rank, left, end[stop]))
            if left:
                previous = before[left]
                if (rank := ranks.get(data[previous:stop])) is not None:
                    heapq.heappush(heap, (rank, previous, stop))
        ids, start = [], 0
        while start < size:
            ids.append(ranks[data[start : end[start]]])
            start = end[start]
        return ids

    def encode_word(self, word: str) -> list[int]:
        data = word.encode()
        whole = self.whole.get(data)
        return self.merge(data) if whole is None else [whole]

    def encode(self, text: str) -> list[int]:
        return [token for word in self.split(text) for token in self.encode_word(word)]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join([self.tokens[token] for token in ids])

    def round_trip(self, text: str) -> tuple[str, int, bytes]:
        """Decimal ids of ``text`` joined by spaces, their number, and the bytes they decode to."""
        words, known = self.split(text), self._known
        if not words:
            return "", 0, b""
        for word in set(words).difference(known):
            if len(known) >= REMEMBERED_WORDS:
                known.clear()
            ids = self.encode_word(word)
            known[word] = (" ".join(map(str, ids)), len(ids), self.decode(ids))
        try:
            ids, counts, decoded = zip(*[known[word] for word in words])
        except KeyError:  # the memory was emptied on the way
            encoded = self.encode(text)
            return " ".join(map(str, encoded)), len(encoded), self.decode(encoded)
        return " ".join(ids), sum(counts), b"".join(decoded)


@lru_cache(maxsize=2)
def load_bpe(ranks_path: str) -> ByteBpe:
    """The encoder for a file of base64 tokens and their ranks."""
    with open(ranks_path, "rb") as lines:
        return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode the whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by single
    spaces) and ``decoded_sha256`` (of the bytes the ids decode to).  A null text counts
    as empty and has no ids.  ``ranks_path`` is a file that every executor can read; by
    default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names there.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        for batch in batches:
            counts, ids_sha, decoded_sha = [], [], []
            for text in batch["text"]:
                ids, count, decoded = bpe.round_trip(text.as_py() or "")
                counts.append(count)
                ids_sha.append(hashlib.sha256(ids.encode()).hexdigest())
                decoded_sha.append(hashlib.sha256(decoded).hexdigest())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": pa.array(counts, pa.int64()),
                    "ids_sha256": pa.array(ids_sha, pa.string()),
                    "decoded_sha256": pa.array(decoded_sha, pa.string()),
                }
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
