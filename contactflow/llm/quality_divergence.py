"""Text quality by distance from how each language normally looks.

For every language, the corpus itself gives two references: how often characters of each
class occur, and how often its most common words do.  A document is compared with both by
Jensen-Shannon distance and rejected if it is far from every language.  Repetition and
very short texts are found first, by plain counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.textspans import TextChunk, text_chunks, window_hashes
from contactflow.sources.scratch import Scratch

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

#: Character classes, each listed by its ASCII characters.
CLASSES = ["aeiou", "bcdfghjklmnpqrstvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:?'\"-()", "!", "#*$%&|<>"]
_LETTERS_BEYOND, _OTHER_ASCII, _OTHERS_BEYOND, _CONTINUATION = range(len(CLASSES), len(CLASSES) + 4)
N_CLASSES = _CONTINUATION
_CLASS_OF = np.full(256, _OTHER_ASCII)
for _number, _characters in enumerate(CLASSES):
    _CLASS_OF[[ord(c) for c in _characters]] = _number
_CLASS_OF[0x80:0xC0] = _CONTINUATION
_CLASS_OF[0xC0:0xE0] = _LETTERS_BEYOND  # scripts whose letters take two bytes
_CLASS_OF[0xE0:] = _OTHERS_BEYOND

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[[ord(c) for c in CLASSES[-1]]] = True
_STARTS_CHARACTER = np.ones(256, bool)
_STARTS_CHARACTER[0x80:0xC0] = False

#: Words that make up at least this share of a language's text are its common words.
COMMON_SHARE = 0.002

#: Word counts a task holds before it hands them on, and hands on at once.
MAX_WAITING_WORDS = 1 << 19
PART_ROWS = 1 << 15

#: Shorter texts stray from the reference by chance alone.
MIN_CHARACTERS = 120
MIN_DISTANCE_WORDS = 50

MAX_CLASS_DISTANCE = 0.27
MAX_WORD_DISTANCE = 0.45


@dataclass
class Reference:
    """What is normal for one language."""

    classes: np.ndarray
    words: np.ndarray  # sorted hashes of its common words
    shares: np.ndarray  # of each of them, then of all other words


@dataclass
class Profile:
    """Counts of one chunk, an entry per text."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    classes: np.ndarray
    words: np.ndarray
    first_word: np.ndarray

    @property
    def base_failed(self) -> np.ndarray:
        return (self.n_words < MIN_WORDS) | (100 * self.n_repeat_words > MAX_REPEATED_PERCENT * self.n_words)


def _repeats(hashes: np.ndarray, row: np.ndarray, later_only: bool) -> np.ndarray:
    """Which entries have an equal one in the same row (or, ``later_only``, an earlier one)."""
    keys = hashes ^ (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    if not later_only:
        found[order[:-1][same]] = True
    return found


def profile(chunk: TextChunk) -> Profile:
    """Count words, symbols, repeated lines and repeated words of each text."""
    starts, ends = chunk.words()
    first = chunk.row_starts(starts)
    n_words = np.diff(first)
    row = np.repeat(np.arange(chunk.rows), n_words)
    hashes = chunk.hashes(starts, ends)

    windows = window_hashes(hashes, WINDOW_WORDS)
    inside = np.flatnonzero(row[: len(windows)] == row[WINDOW_WORDS - 1 :])
    repeated = inside[_repeats(windows[inside], row[inside], later_only=False)]
    covered = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + WINDOW_WORDS, -1)
    in_repeat = np.cumsum(covered)[:-1] > 0

    line_starts, line_ends = chunk.runs(chunk.data != ord("\n"))
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_row = np.searchsorted(chunk.bounds, line_starts, "right") - 1
    line_again = _repeats(chunk.hashes(line_starts, line_ends), line_row, later_only=True)

    characters = np.zeros(len(chunk.data) + 1, np.int64)
    np.cumsum(_STARTS_CHARACTER[chunk.data], out=characters[1:])
    word_characters = characters[ends] - characters[starts]
    per_class = _CLASS_OF[chunk.data] + np.repeat(np.arange(chunk.rows) * (N_CLASSES + 1), np.diff(chunk.bounds))
    classes = np.bincount(per_class, minlength=chunk.rows * (N_CLASSES + 1)).reshape(chunk.rows, -1)
    return Profile(
        n_words=n_words,
        word_chars=np.bincount(row, word_characters, chunk.rows).astype(np.int64),
        n_symbols=chunk.row_sums(_IS_SYMBOL[chunk.data]),
        n_dup_lines=np.bincount(line_row[line_again], minlength=chunk.rows),
        n_repeat_words=np.bincount(row[in_repeat], minlength=chunk.rows),
        classes=classes[:, :N_CLASSES].astype(float),
        words=chunk.hashes(starts, ends, fold_case=True),
        first_word=first,
    )


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of ``p`` from the distribution ``q``."""
    middle = (p + q) / 2

    def divergence(a: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(a > 0, a * np.log2(a / middle), 0).sum(axis=-1)

    return np.sqrt(np.clip((divergence(p) + divergence(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def _part(langs: list[str], kinds: list[str], keys: np.ndarray | list[int], values: np.ndarray | list[float]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "lang": pa.array(langs, pa.string()),
            "kind": pa.array(kinds, pa.string()),
            "key": pa.array(keys, pa.int64()),
            "value": pa.array(values, pa.float64()),
        }
    )


def _word_parts(waiting: dict[str, list[tuple[np.ndarray, np.ndarray]]]) -> Iterator[pa.RecordBatch]:
    """Summed counts of the words in ``waiting``, which is emptied."""
    for lang, parts in waiting.items():
        words, place = np.unique(np.concatenate([values for values, _ in parts]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts for _, counts in parts]))
        for begin in range(0, len(words), PART_ROWS):
            part = words[begin : begin + PART_ROWS].view(np.int64)
            yield _part([lang] * len(part), ["word"] * len(part), part, counts[begin : begin + PART_ROWS])
    waiting.clear()


def _reference_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language: summed class shares, words in all, and counts of every word."""
    totals: dict[tuple[str, str, int], float] = defaultdict(float)
    waiting: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
    size = 0
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for chunk in text_chunks(batch["text"]):
            found = profile(chunk)
            own = langs[chunk.first_row : chunk.first_row + chunk.rows]
            usable = ~found.base_failed
            for lang in set(own[usable]):
                rows = usable & (own == lang)
                shares = found.classes[rows] / found.classes[rows].sum(axis=1, keepdims=True)
                for number, share in enumerate(shares.sum(axis=0).tolist()):
                    totals[lang, "class", number] += share
                words = found.words[np.repeat(rows, found.n_words)]
                totals[lang, "words", 0] += len(words)
                waiting[lang].append(np.unique(words, return_counts=True))
                size += len(waiting[lang][-1][0])
            if size >= MAX_WAITING_WORDS:
                yield from _word_parts(waiting)
                size = 0
    yield from _word_parts(waiting)
    langs, kinds, keys = zip(*totals) if totals else ((), (), ())
    yield _part(langs, kinds, keys, list(totals.values()))


def language_references(docs: DataFrame) -> list[Reference]:
    """References of each language in ``docs`` (``text``, ``lang``), over all its rows.

    Texts that fail the counts are left out; those without a language count as one.
    Every word is counted over all rows before the common ones are chosen; what comes back
    is a few hundred numbers per language.
    """
    parts = docs.select("text", F.coalesce("lang", F.lit("")).alias("lang")).mapInArrow(
        _reference_parts, "lang string, kind string, key long, value double"
    )
    scratch = Scratch(docs.sparkSession, "language-references")
    summed = scratch.store(parts.groupBy("lang", "kind", "key").agg(F.sum("value").alias("value")))
    words = summed.where("kind = 'words'").select("lang", F.col("value").alias("all_words"))
    frequent = (F.col("kind") != "word") | (F.col("value") >= COMMON_SHARE * F.col("all_words"))
    by_lang: dict[str, dict[str, dict[int, float]]] = defaultdict(lambda: defaultdict(dict))
    # One row per language, as many as are collected below; words must not be dealt out by language.
    for row in summed.join(F.broadcast(words), "lang").where(frequent).select("lang", "kind", "key", "value").collect():
        by_lang[row["lang"]][row["kind"]][row["key"]] = row["value"]
    references = []
    for lang in sorted(by_lang):
        found = by_lang[lang]
        classes = np.array([found["class"].get(number, 0.0) for number in range(N_CLASSES)])
        hashes = np.array(list(found["word"]), np.int64).view(np.uint64)
        shares = np.array(list(found["word"].values())) / found["words"][0]
        order = np.argsort(hashes)
        shares = np.concatenate([shares[order], [max(0.0, 1 - shares.sum())]])
        references.append(Reference(classes / classes.sum(), hashes[order], shares))
    return references


def distances(found: Profile, references: list[Reference]) -> tuple[np.ndarray, np.ndarray]:
    """Distance of each text's characters, and of its words, from the nearest language."""
    rows = len(found.n_words)
    by_class, by_word = np.ones(rows), np.ones(rows)
    class_shares = found.classes / np.maximum(found.classes.sum(axis=1, keepdims=True), 1)
    row = np.repeat(np.arange(rows), found.n_words)
    for reference in references:
        by_class = np.minimum(by_class, js_distance(class_shares, reference.classes))
        size = len(reference.words)
        place = np.searchsorted(reference.words, found.words)
        if size:
            place[reference.words[np.minimum(place, size - 1)] != found.words] = size
        counts = np.bincount(row * (size + 1) + place, minlength=rows * (size + 1)).reshape(rows, -1)
        by_word = np.minimum(by_word, js_distance(counts / np.maximum(found.n_words, 1)[:, None], reference.shares))
    return by_class, by_word


def assess_quality(docs: DataFrame) -> DataFrame:
    """Judge every document of ``docs`` (``doc_id``, ``text``, ``lang``).

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``class_distance``, ``word_distance`` and
    ``kept``.  A text fails the counts with fewer than 10 words, or when over 20% of its
    words lie in five-word windows found twice.  Others are kept if near to a language in
    characters and, from 50 words on, in common words.  Null counts as empty and fails.
    """
    references = language_references(docs)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                found = profile(chunk)
                by_class, by_word = distances(found, references)
                strange = (found.classes.sum(axis=1) >= MIN_CHARACTERS) & (by_class > MAX_CLASS_DISTANCE)
                strange |= (found.n_words >= MIN_DISTANCE_WORDS) & (by_word > MAX_WORD_DISTANCE)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(chunk.first_row, chunk.rows),
                        "n_words": found.n_words,
                        "word_chars": found.word_chars,
                        "n_symbols": found.n_symbols,
                        "n_dup_lines": found.n_dup_lines,
                        "n_repeat_words": found.n_repeat_words,
                        "base_failed": found.base_failed,
                        "class_distance": by_class,
                        "word_distance": by_word,
                        "kept": ~found.base_failed & ~strange,
                    }
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, class_distance double, word_distance double, kept boolean",
    )
