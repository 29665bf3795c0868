"""BPE over words that carry an end mark, with a contiguous array of ranks per word.

Text is normalised and cut into words as the tokenizer's file says.  A word's part
boundaries and the merge ranks of neighbouring parts lie in two short lists; the lowest
rank is sought again and again, its boundary deleted and the ranks beside it refreshed.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words with more characters than this are merged with a heap, as seeking the lowest rank
#: again for every merge takes quadratic time.
SHORT_WORD = 100

#: Encoded texts that a worker remembers, and their greatest length; the memory is emptied
#: when it is full.
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 50

#: White space that ends a word.  Python's own notion has four control characters more.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


class WordBpe:
    """Encodes and decodes text by a tokenizer file with word-end marks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        self.vocabulary: dict[str, int] = dict(model["vocab"])
        merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
        self.ranks: dict[tuple[str, str], int] = {pair: rank for rank, pair in enumerate(merges)}
        self.unranked = len(merges)
        self.end_mark: str = model["end_of_word_suffix"]
        self.special_tokens = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.vocabulary |= self.special_tokens
        longest_first = sorted(self.special_tokens, key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if longest_first else None
        # Normalising and splitting are the library's own, so that they agree on every character.
        library = Tokenizer.from_file(path)
        self._normalize = library.normalizer.normalize_str
        self._split = library.pre_tokenizer.pre_tokenize_str
        self._known: dict[str, tuple[str, int, str]] = {}
        self._known_words: dict[str, tuple[str, int, str]] = {}

    def merge(self, word: str) -> list[str]:
        """Tokens of a word, given in the vocabulary's characters for bytes."""
        text, rank_of, unranked = word + self.end_mark, self.ranks.get, self.unranked
        if len(word) > SHORT_WORD:
            return self._merge_long(text, len(word))
        bounds = [*range(len(word)), len(text)]
        parts = [*word[:-1], text[len(word) - 1 :]]
        ranks = [rank_of(pair, unranked) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < unranked:
            at = ranks.index(lowest)
            del bounds[at + 1], ranks[at]
            if at:
                a, b, c = bounds[at - 1 : at + 2]
                ranks[at - 1] = rank_of((text[a:b], text[b:c]), unranked)
            if at < len(ranks):
                a, b, c = bounds[at : at + 3]
                ranks[at] = rank_of((text[a:b], text[b:c]), unranked)
        return [text[a:b] for a, b in zip(bounds, bounds[1:])]

    def _merge_long(self, text: str, size: int) -> list[str]:
        end = [*range(1, size), len(text)]  # a part starts at its index; 0 marks one merged away
        before = [*range(-1, size - 1)]
        heap: list[tuple[int, int, int, int]] = []

        def offer(left: int) -> None:
            middle = end[left]
            if middle < size and (rank := self.ranks.get((text[left:middle], text[middle : end[middle]]))) is not None:
                heapq.heappush(heap, (rank, left, middle, end[middle]))

        for left in range(size - 1):
            offer(left)
        while heap:
            _, left, middle, stop = heapq.heappop(heap)
            if end[left] != middle or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[left], end[middle] = stop, 0
            if stop < size:
                before[stop] = left
            offer(left)
            if left:
                offer(before[left])
        parts, start = [], 0
        while start < size:
            parts.append(text[start : end[start]])
            start = end[start]
        return parts

    def _words(self, chunk: str) -> Iterator[str]:
        """Words and special tokens of text without white space."""
        if chunk.isascii() and chunk.isalpha():
            yield chunk.lower()  # what the library makes of it, too
            return
        for at, part in enumerate(self.special.split(chunk) if self.special else [chunk]):
            if at % 2:
                yield part
            elif part:
                yield from [word for word, _ in self._split(self._normalize(part))]

    def _encode_word(self, word: str) -> tuple[str, int, str]:
        tokens = [word] if word in self.special_tokens else self.merge(word)
        return " ".join([str(self.vocabulary[token]) for token in tokens]), len(tokens), " ".join(tokens)

    def _encode_chunk(self, chunk: str) -> tuple[str, int, str]:
        found = []
        for word in self._words(chunk):
            own = self._known_words.get(word)
            if own is None:
                own = self._encode_word(word)
                self._remember(self._known_words, word, own)
            found.append(own)
        if len(found) == 1:
            return found[0]
        return " ".join([f[0] for f in found]), sum([f[1] for f in found]), " ".join([f[2] for f in found])

    def _remember(self, memory: dict[str, tuple[str, int, str]], key: str, found: tuple[str, int, str]) -> None:
        if len(key) > LONGEST_REMEMBERED:
            return
        if len(self._known) + len(self._known_words) >= REMEMBERED:
            self._known.clear()
            self._known_words.clear()
        memory[key] = found

    def encode(self, text: str) -> tuple[str, int, str]:
        """Decimal ids of ``text`` joined by spaces, their number, and the text they decode to.

        Special tokens written out in the text get their ids.  The file names no decoder,
        so decoding joins the tokens themselves by spaces.
        """
        known, found = self._known, []
        for chunk in _WHITE_SPACE.split(text):
            own = known.get(chunk)
            if own is None:
                if not chunk:
                    continue
                own = self._encode_chunk(chunk)
                self._remember(known, chunk, own)
            found.append(own)
        if not found:
            return "", 0, ""
        ids, counts, decoded = zip(*found)
        return " ".join(ids), sum(counts), " ".join(decoded)


@lru_cache(maxsize=2)
def load_word_bpe(path: str) -> WordBpe:
    """The encoder for a tokenizer file, loaded once per worker."""
    return WordBpe(path)


def encode_words(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode the whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by single
    spaces) and ``decoded_sha256`` (of the decoded text in UTF-8).  A null text counts as
    empty and has no ids.  ``tokenizer_path`` is a tokenizer file that every executor can
    read; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names there.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_word_bpe(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        for batch in batches:
            counts, ids_sha, decoded_sha = [], [], []
            for text in batch["text"]:
                ids, count, decoded = bpe.encode(text.as_py() or "")
                counts.append(count)
                ids_sha.append(hashlib.sha256(ids.encode()).hexdigest())
                decoded_sha.append(hashlib.sha256(decoded.encode()).hexdigest())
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
