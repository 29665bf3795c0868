"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is bound into one
vector by rotating each letter's vector according to its place and multiplying them; a
text is the bundle (sum) of its runs.  Texts of one language point in similar directions,
so a document takes the language whose prototype, the bundle of its training texts, has
the highest cosine with the document's own vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.sampling import bounded_sample, is_held_out
from contactflow.llm.scored import document_texts, score_documents, scored_batch

DIMENSIONS = 1024
RUN_LETTERS = 3

#: At most about this many labelled documents are learned from.
MAX_TRAINING_DOCUMENTS = 8000

UNDETERMINED = "und"

#: Letters share this many codes; 0 stands for anything between words.
_CODES = 64
_LETTERS = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (_CODES, DIMENSIONS))
_ROTATED = [np.roll(_LETTERS, place, axis=1) for place in range(RUN_LETTERS)]

#: Characters handled at once; a longer text is taken in parts.
_BLOCK = 1 << 19

#: Distinct runs bound at once, and counts of runs by text held at once; many texts in many
#: scripts would need gigabytes otherwise.
_BOUND_RUNS = 1 << 14
_COUNTS = 1 << 23


def _code_table() -> np.ndarray:
    """Letter code of every character of the basic plane."""
    table = np.zeros(1 << 16, np.int32)
    common = "abcdefghijklmnopqrstuvwxyz"
    for point in range(1 << 16):
        if (letter := chr(point)).isalpha():
            table[point] = common.index(letter) + 1 if letter in common else 27 + point % (_CODES - 27)
    return table


_CODE_OF = _code_table()


def _runs(text: str) -> np.ndarray:
    """Codes of all three-letter runs of a text; words are set apart by one gap."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letters = _CODE_OF[np.minimum(points, (1 << 16) - 1)]
    beyond = points >= 1 << 16
    if beyond.any():  # letters of rare scripts, but also emoji
        found, place = np.unique(points[beyond], return_inverse=True)
        letters[beyond] = np.array([27 if chr(point).isalpha() else 0 for point in found.tolist()])[place]
    letters = np.concatenate([[0], letters, [0]])
    gap = letters == 0
    letters = letters[~(gap & np.concatenate([[False], gap[:-1]]))]
    if len(letters) < RUN_LETTERS:
        return letters[:0]
    runs = np.zeros(len(letters) - RUN_LETTERS + 1, np.int64)
    for place in range(RUN_LETTERS):
        runs = runs * _CODES + letters[place : place + len(runs)]
    return runs


def bind(runs: np.ndarray) -> np.ndarray:
    """The vector of each run: its letters' vectors, rotated by place and multiplied."""
    vectors = np.ones((len(runs), DIMENSIONS), np.int8)
    for place in range(RUN_LETTERS):
        vectors *= _ROTATED[place][(runs // _CODES ** (RUN_LETTERS - 1 - place)) % _CODES]
    return vectors.astype(np.float32)


def bundle(texts: list[str]) -> np.ndarray:
    """The vector of each text.  Texts are taken together so that runs are bound once."""
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    waiting: list[np.ndarray] = []
    owners: list[int] = []
    rank = np.zeros(_CODES**RUN_LETTERS, np.int64)

    def add() -> None:
        runs = np.concatenate(waiting)
        found = np.flatnonzero(np.bincount(runs, minlength=len(rank)))
        rank[found] = np.arange(len(found))
        runs = rank[runs]
        names, rows = np.unique(owners, return_inverse=True)
        rows = np.repeat(rows, [len(part) for part in waiting])
        width = max(1, min(_BOUND_RUNS, _COUNTS // len(names)))
        if len(found) > width:
            order = np.argsort(runs, kind="stable")
            runs, rows = runs[order], rows[order]
        for low in range(0, len(found), width):
            part = found[low : low + width]
            first, last = (0, len(runs)) if len(found) <= width else np.searchsorted(runs, [low, low + width])
            cells = rows[first:last] * len(part) + runs[first:last] - low
            counts = np.bincount(cells, minlength=len(names) * len(part)).reshape(len(names), -1)
            vectors[names] += counts.astype(np.float32) @ bind(part)
        waiting.clear()
        owners.clear()

    size = 0
    for number, text in enumerate(texts):
        for begin in range(0, len(text), _BLOCK):
            runs = _runs(text[begin : begin + _BLOCK])
            if len(runs):
                waiting.append(runs)
                owners.append(number)
                size += len(runs)
            if size >= _BLOCK:
                add()
                size = 0
    if waiting:
        add()
    return vectors


def _bundle_languages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch["lang"].to_pylist()
        for lang, vector in zip(langs, bundle([text or "" for text in batch["text"].to_pylist()])):
            sums[lang] = sums.get(lang, 0) + vector / max(float(np.linalg.norm(vector)), 1.0)
    yield pa.record_batch(
        {
            "lang": pa.array(sums, pa.string()),
            "place": pa.array([list(range(DIMENSIONS))] * len(sums), pa.list_(pa.int32())),
            "value": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64())),
        }
    )


def language_prototypes(docs: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """Unit prototype of each ``lang`` in ``docs``, learned from about ``max_documents`` rows."""
    labelled = bounded_sample(docs.where("lang is not null and text is not null"), "doc_id", max_documents)
    parts = labelled.select("text", "lang").mapInArrow(
        _bundle_languages, "lang string, place array<int>, value array<double>"
    )
    summed = (
        parts.select("lang", F.inline(F.arrays_zip("place", "value")))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias("vector"))
    )
    prototypes = {row["lang"]: np.array(row["vector"], np.float32) for row in summed.collect()}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(prototypes.items()) if np.linalg.norm(v) > 0}


def identify_languages(
    docs: DataFrame, max_training_documents: int = MAX_TRAINING_DOCUMENTS, keep_documents: bool = False
) -> DataFrame:
    """Predict the language of the whole text of every document.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; languages are learned from the rows
    that are not held out.  Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``,
    the cosine with the chosen language's prototype (0 if negative).  A text that is null
    or has no letter is ``und`` with score 0, as is every text when nothing was learned.
    Of equally near languages the first by name is taken.  With ``keep_documents``, a
    struct column ``document`` holds the whole input row.
    """
    prototypes = language_prototypes(docs.where(~is_held_out()), max_training_documents)
    names = list(prototypes)
    directions = np.array(list(prototypes.values()), np.float32).reshape(-1, DIMENSIONS)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = bundle([text or "" for text in document_texts(batch).to_pylist()])
            lengths = np.linalg.norm(vectors, axis=1)
            langs, scores = [UNDETERMINED] * len(vectors), np.zeros(len(vectors))
            if names:
                cosines = vectors @ directions.T / np.maximum(lengths, 1e-9)[:, None]
                best = cosines.argmax(axis=1)
                langs = [names[i] if known else UNDETERMINED for i, known in zip(best.tolist(), lengths > 0)]
                scores = np.where(lengths > 0, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float)
            yield scored_batch(batch, {"lang_pred": pa.array(langs, pa.string()), "score": pa.array(scores)})

    return score_documents(docs, predict, "lang_pred string, score double", keep_documents)
