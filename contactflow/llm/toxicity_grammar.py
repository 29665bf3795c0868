"""Toxicity scored by a weighted finite-state grammar over clauses.

Words become symbols: insults, whose weights are learned from labelled documents, and
short lists of threats, targets, negations and reporting verbs.  One small transducer per
phenomenon rewrites or weighs the symbols of a clause; composed into one machine, they
give each clause a score, so an insult aimed at someone counts more than one that is
negated or quoted.  A logistic model turns the clauses of a document into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.sampling import bounded_sample, is_held_out
from contactflow.llm.scored import document_texts, score_documents, scored_batch
from contactflow.llm.textspans import TextChunk, mix, text_chunks

#: At most about this many labelled documents are learned from.
MAX_TRAINING_DOCUMENTS = 20_000

PREDICTED_FROM = 0.3

#: Words of each kind in English, German, French and Spanish.
THREATS = (
    "kill killing murder hurt beat stab shoot strangle destroy burn töten töte umbringen schlagen schlage erschießen vernichten "
    "verletzen tuer tue tuerai frapper frapperai étrangler détruire brûler matar mataré mato golpear golpearé estrangular destruir quemar"
)
TARGETS = "you your he she they her these those du ihr sie er tu toi vous ils elles lui tú ti usted ellos ellas"
#: Pronouns that are never who acts, so that they can also stand before a threat.
OBJECTS = "him them dich dir euch ihn ihm te os"
NEGATIONS = "not no never nobody isn't aren't kein keine nicht nie niemand pas jamais aucun nunca ningún nadie tampoco"
REPORTS = "said says called calls wrote quoted claims sagte schrieb nannte zitierte dit écrit appelé cité dijo escribió llamó citó"

PLAIN, INSULT, THREAT, TARGET, OBJECT, NEGATION, REPORT, AIMED, DENIED, QUOTED = range(10)
SYMBOLS = range(10)


@dataclass(frozen=True)
class Transducer:
    """Reads symbols, writes symbols and multiplies weights.

    ``steps`` maps (state, symbol) to (next state, symbol written, weight); anything not
    listed keeps state and symbol, at weight one.  Runs start in state 0.
    """

    states: int
    steps: dict[tuple[int, int], tuple[int, int, float]]

    def step(self, state: int, symbol: int) -> tuple[int, int, float]:
        return self.steps.get((state, symbol), (state, symbol, 1.0))

    def then(self, other: Transducer) -> Transducer:
        """The composed machine: what this one writes, ``other`` reads."""
        steps = {}
        for mine, theirs, symbol in product(range(self.states), range(other.states), SYMBOLS):
            next_mine, middle, weight = self.step(mine, symbol)
            next_theirs, written, more = other.step(theirs, middle)
            steps[mine * other.states + theirs, symbol] = (
                next_mine * other.states + next_theirs,
                written,
                weight * more,
            )
        return Transducer(self.states * other.states, steps)


def _within(words: int, openers: set[int], rewritten: dict[int, tuple[int, float]]) -> Transducer:
    """Rewrites symbols that follow one of ``openers`` by at most ``words`` words."""
    steps: dict[tuple[int, int], tuple[int, int, float]] = {}
    for state, symbol in product(range(words + 1), SYMBOLS):
        written, weight = rewritten.get(symbol, (symbol, 1.0)) if state else (symbol, 1.0)
        steps[state, symbol] = (words if symbol in openers else max(0, state - 1), written, weight)
    return Transducer(words + 1, steps)


#: Denial reaches three words, an aim at someone six, a report the rest of the clause.  A
#: threat is aimed at whoever follows within three words, or at an object pronoun before it.
GRAMMAR = (
    _within(3, {NEGATION}, {INSULT: (DENIED, 0.5), THREAT: (PLAIN, 0.0)})
    .then(Transducer(2, {(0, REPORT): (1, REPORT, 1.0), (1, INSULT): (1, QUOTED, 0.5), (1, THREAT): (1, PLAIN, 0.0)}))
    .then(_within(6, {OBJECT}, {THREAT: (AIMED, 1.0)}))
    .then(_within(3, {THREAT}, {TARGET: (AIMED, 1.0), OBJECT: (AIMED, 1.0)}))
    .then(_within(6, {TARGET, OBJECT, AIMED}, {INSULT: (AIMED, 1.25)}))
)
#: What each written symbol adds to its clause; a threat counts only when aimed.
_COUNTS = {INSULT, AIMED, DENIED, QUOTED}


def clause_score(symbols: list[int], strengths: list[float]) -> float:
    """Sum of what the grammar makes of a clause's insults and threats."""
    state, total = 0, 0.0
    for symbol, strength in zip(symbols, strengths):
        state, written, weight = GRAMMAR.step(state, symbol)
        if written in _COUNTS:
            total += weight * strength
    return total


#: Beginnings of words are learned as well, as insults are inflected; lengths in bytes.
STEM_BYTES = (4, 5, 6, 7, 8)

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123), 39, *range(128, 256)]] = True
_ENDS_CLAUSE = np.zeros(256, bool)
_ENDS_CLAUSE[[ord(c) for c in ".!?;:\n"]] = True


def _words(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    return chunk.runs(_IS_LETTER[chunk.data])


def _terms(chunk: TextChunk, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers and hashes: of whole words, then of their beginnings."""
    yield np.arange(len(starts)), chunk.hashes(starts, ends, fold_case=True)
    for size in STEM_BYTES:
        longer = np.flatnonzero(ends - starts > size)
        stems = chunk.hashes(starts[longer], starts[longer] + size, fold_case=True)
        yield longer, stems ^ mix(np.array([size], np.uint64))


class HashTable:
    """Values by 64-bit hash, found for many hashes at once."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], values[order]
        self.possible = np.zeros(1 << 16, bool)
        self.possible[(hashes & np.uint64(0xFFFF)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the hashes that are in the table, and their values."""
        at = np.flatnonzero(self.possible[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        if not len(at) or not len(self.hashes):
            return at[:0], self.values[:0]
        place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[place] == hashes[at]
        return at[same], self.values[place[same]]


def _closed_classes() -> HashTable:
    hashes, kinds = [], []
    for kind, words in ((THREAT, THREATS), (TARGET, TARGETS), (OBJECT, OBJECTS), (NEGATION, NEGATIONS), (REPORT, REPORTS)):
        for chunk in text_chunks(pa.array([words])):
            found = chunk.hashes(*_words(chunk), fold_case=True)
            hashes.append(found)
            kinds.append(np.full(len(found), kind))
    return HashTable(np.concatenate(hashes), np.concatenate(kinds))


def _distinct_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Label and distinct term hashes of each document."""
    for batch in batches:
        labels = batch["toxic"].to_pylist()
        for chunk in text_chunks(batch["text"]):
            starts, ends = _words(chunk)
            first = chunk.row_starts(starts)
            found = [(np.searchsorted(numbers, first), hashes) for numbers, hashes in _terms(chunk, starts, ends)]
            for row in range(chunk.rows):
                own = np.concatenate([hashes[at[row] : at[row + 1]] for at, hashes in found])
                yield labels[chunk.first_row + row], np.unique(own)


def _term_counts(terms: np.ndarray | None):
    """Counts documents with each term, by label; of all terms or of the ones given."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[int, list[np.ndarray]] = {0: [], 1: []}

        def batch(label: int) -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(own[label]), return_counts=True)
            own[label] = []
            return pa.record_batch(
                {"term": found.view(np.int64), "toxic": np.full(len(found), label, np.int32), "docs": counts}
            )

        waiting = 0
        for label, found in _distinct_terms(batches):
            if terms is not None:
                found = found[np.isin(found, terms, assume_unique=True)]
            own[label].append(found)
            waiting += len(found)
            if waiting > 4_000_000:
                yield from (batch(label) for label in own if own[label])
                waiting = 0
        yield from (batch(label) for label in own if own[label])

    return count


_TERM_COUNTS = "term long, toxic int, docs long"


def learn_insults(
    labelled: DataFrame, min_docs: int = 3, min_share: float = 0.005, min_odds: float = 12.0
) -> HashTable:
    """Terms (whole words and beginnings) typical of toxic documents, weighted 0 to 1.

    ``labelled`` has ``text`` and ``toxic``.  A term is learned if at least ``min_docs``
    and ``min_share`` of toxic documents have it, ``min_odds`` times the share of the others.
    """
    sizes = dict(labelled.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    nothing = HashTable(np.zeros(0, np.uint64), np.zeros(0))
    if not toxic:
        return nothing
    rows = labelled.where("toxic = 1").mapInArrow(_term_counts(None), _TERM_COUNTS)
    often = rows.groupBy("term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= max(min_docs, min_share * toxic)).toPandas()
    terms = np.sort(often["term"].to_numpy(np.int64).view(np.uint64))
    others = labelled.where("toxic = 0").mapInArrow(_term_counts(terms), _TERM_COUNTS)
    others = others.groupBy("term").agg(F.sum("docs").alias("others")).toPandas()
    both = often.merge(others, on="term", how="left").fillna({"others": 0})
    odds = ((both["docs"] + 0.5) / (toxic + 1)) / ((both["others"] + 2) / (clean + 4))
    both, odds = both[odds >= min_odds], odds[odds >= min_odds]
    weights = np.minimum(1.0, np.log(odds.to_numpy(float)) / np.log(200))
    return HashTable(both["term"].to_numpy(np.int64).view(np.uint64), weights)


FEATURES = 4


def document_features(texts: pa.Array, insults: HashTable, closed: HashTable) -> np.ndarray:
    """Per text: summed and strongest clause scores, summed scores per word, and length."""
    features = np.zeros((len(texts), FEATURES))
    for chunk in text_chunks(texts):
        starts, ends = _words(chunk)
        strength, kind = np.zeros(len(starts)), np.zeros(len(starts), np.int64)
        for number, (words, hashes) in enumerate(_terms(chunk, starts, ends)):
            if number == 0:
                at, values = closed.find(hashes)
                kind[at] = values
            at, values = insults.find(hashes)
            np.maximum.at(strength, words[at], values)
        insult = (strength > 0) & (kind == PLAIN)
        kind[insult] = INSULT
        strength[np.isin(kind, (THREAT, TARGET, OBJECT))] = 1.0  # for threats; by themselves they count nothing
        first = chunk.row_starts(starts)
        row = np.repeat(np.arange(chunk.rows), np.diff(first))
        breaks = np.flatnonzero(_ENDS_CLAUSE[chunk.data])
        clause = np.searchsorted(breaks, starts) + row
        matters = np.isin(clause, clause[insult | (kind == THREAT)])
        matters = np.flatnonzero(matters)
        own = features[chunk.first_row : chunk.first_row + chunk.rows]
        for part in np.split(matters, np.flatnonzero(np.diff(clause[matters])) + 1) if len(matters) else []:
            score = clause_score(kind[part].tolist(), strength[part].tolist())
            found = own[row[part[0]]]
            found[0] += score
            found[1] = max(found[1], score)
        words = np.diff(first)
        own[:, 2] = 20 * own[:, 0] / np.maximum(words, 20)
        own[:, 3] = np.log1p(words) / 5
        own[:, 0] = np.log1p(own[:, 0])
    return features


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, rounds: int = 50) -> np.ndarray:
    """Weights (bias last) of a logistic model, by Newton's method."""
    inputs = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(inputs.shape[1])
    ridge = penalty * len(inputs) * np.eye(len(weights)) + 1e-6 * np.eye(len(weights))
    for _ in range(rounds):
        chance = logistic(inputs @ weights)
        slope = inputs.T @ (labels - chance) - ridge @ weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + ridge
        change = np.linalg.solve(bend, slope)
        weights += change
        if np.abs(change).max() < 1e-8:
            break
    return weights


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_documents: int = MAX_TRAINING_DOCUMENTS,
    keep_documents: bool = False,
) -> DataFrame:
    """Score the whole text of every document of ``docs`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is ignored); only labels of
    documents that are not held out are used.  Two thirds of them give the insults, the
    rest the logistic model.  Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 from 0.3 on).  A null or empty text gets the score of a text without
    insults; without any toxic label, every score is 0.  With ``keep_documents``, a struct
    column ``document`` holds the whole input row.
    """
    known = labels.where(~is_held_out() & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int"))
    known = bounded_sample(known.dropDuplicates(["doc_id"]), "doc_id", max_training_documents)
    labelled = docs.select("doc_id", "text").join(known, "doc_id")
    for_model = F.pmod(F.xxhash64(F.lit("model"), "doc_id"), F.lit(3)) == 0
    insults, closed = learn_insults(labelled.where(~for_model).select("text", "toxic")), _closed_classes()

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = document_features(batch["text"], insults, closed)
            yield pa.record_batch({"toxic": batch["toxic"], "features": pa.array(features.tolist(), pa.list_(pa.float64()))})

    measured = labelled.where(for_model).select("toxic", "text").mapInArrow(measure, "toxic int, features array<double>")
    measured = measured.toPandas()
    truth = measured["toxic"].to_numpy(float)
    weights = None
    if truth.any():
        weights = fit_logistic(np.array(measured["features"].tolist()), truth)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = np.zeros(batch.num_rows)
            if weights is not None:
                features = document_features(document_texts(batch), insults, closed)
                chance = logistic(features @ weights[:-1] + weights[-1])
            predicted = (chance >= PREDICTED_FROM).astype(np.int32)
            yield scored_batch(batch, {"score": pa.array(chance), "predicted": pa.array(predicted)})

    return score_documents(docs, score, "score double, predicted int", keep_documents)
