"""Documents whose five-word shingles largely agree, joined exactly.

Jaccard distance (one minus shared over all shingles) is a metric, so documents can
be compared through pivots: each falls into the region of its nearest pivot, and the
triangle inequality says which documents of other regions can still be near enough to
matter.  Unrelated documents, however, are all at distance one from every pivot.  The
join therefore works in steps:

1. Documents with equal shingle sets collapse to one.
2. Min-hashes gather documents into families outside which no two documents can link
   (odds of losing a pair at the threshold: about 1e-9).
3. Inside each family, pivots create regions, boundary documents are repeated in every
   region they may matter to, and regions are joined recursively on whole shingle sets.
4. Links found are followed to connected components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.grouped import bounded_groups, runs_of_key
from contactflow.llm.textspans import mix, text_chunks, window_hashes
from contactflow.operators.components import connected_components
from contactflow.sources.scratch import Scratch

SHINGLE_WORDS = 5
#: Share of shingles two linked documents have in common at least, in percent.
MIN_SIMILARITY = 75

#: Min-hashes per document.  Two of them form a band: documents at the threshold agree
#: in none of the 25 bands with odds of 0.4375 ** 25, and in fewer than 62 of 128
#: min-hashes with odds below 1e-9.
MIN_HASHES = 128
BANDS = 25
SKETCH_AGREEMENT = 62
_FACTORS = np.random.default_rng(7).integers(0, 2**63, MIN_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Documents, and shingles, of a group that one task holds at once (twice, for a pair of blocks).
SKETCH_BLOCK = 4096
SHINGLE_BLOCK = 1_500_000

#: Regions of fewer documents are compared directly.
LEAF = 128
PIVOTS = 6


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    Words are runs of anything but white space, A-Z lower-cased.  A text of fewer
    words has its whole word sequence as its one shingle; one without words has none.
    """
    for chunk in text_chunks(texts):
        starts, ends = chunk.words()
        words = chunk.hashes(starts, ends, fold_case=True)
        shingles = window_hashes(words, width)
        first = chunk.row_starts(starts)
        for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
            if end - begin >= width:
                yield np.unique(shingles[begin : end - width + 1])
            else:
                yield window_hashes(words[begin:end], end - begin) if end > begin else shingles[:0]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each of the hash functions over a set of shingles."""
    least = np.full(MIN_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for begin in range(0, len(shingles), 2048):
        block = shingles[begin : begin + 2048]
        np.minimum(least, (_FACTORS[:, None] * block[None, :]).min(axis=1), out=least)
    return least


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salts = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        counts, sums, xors, bands, sketches = [], [], [], [], []
        for shingles in shingle_sets(batch["text"]):
            counts.append(len(shingles))
            sums.append(int(shingles.sum(dtype=np.uint64)))
            xors.append(int(np.bitwise_xor.reduce(shingles)) if len(shingles) else 0)
            least = min_hashes(shingles)
            bands.append(mix(least[: 2 * BANDS : 2] + mix(least[1 : 2 * BANDS : 2] + salts)))
            sketches.append(mix(least).astype(np.uint8).tobytes())
        flat = np.concatenate(bands).view(np.int64) if bands else np.zeros(0, np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(counts, pa.int64()),
                "set_sum": pa.array(np.array(sums, np.uint64).view(np.int64)),
                "set_xor": pa.array(np.array(xors, np.uint64).view(np.int64)),
                "bands": pa.ListArray.from_arrays(
                    pa.array(np.arange(len(bands) + 1) * BANDS, pa.int32()), pa.array(flat)
                ),
                "sketch": pa.array(sketches, pa.binary()),
            }
        )


class Groups:
    """Which members are known to be connected."""

    def __init__(self, size: int):
        self.label = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def link(self, member: int, others: np.ndarray) -> None:
        """Connect ``member`` with each of ``others``, noting the links that were new."""
        labels, where = np.unique(self.label[others], return_index=True)
        own = self.label[member]
        new = labels != own
        if new.any():
            self.links += [(member, other) for other in others[where[new]].tolist()]
            self.label[np.isin(self.label, labels[new])] = own

    def next_untested(self, tested: np.ndarray, members: np.ndarray) -> int | None:
        """A member that may still be linked to another group, or None."""
        left = members[~tested[members]]
        if not len(left):
            return None
        labels, sizes = np.unique(self.label[left], return_counts=True)
        if len(labels) == 1:
            return None
        return int(left[np.argmax(self.label[left] != labels[np.argmax(sizes)])])


def _sketch_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect whatever documents of a region have similar sketches."""
    for region in runs_of_key(batches, "task_key"):
        ids = region["doc_id"].to_numpy()
        sketches = np.frombuffer(b"".join(region["sketch"].to_pylist()), np.uint8).reshape(-1, MIN_HASHES)
        groups, tested, everyone = Groups(len(ids)), np.zeros(len(ids), bool), np.arange(len(ids))
        while (member := groups.next_untested(tested, everyone)) is not None:
            tested[member] = True
            agree = np.count_nonzero(sketches == sketches[member], axis=1)
            groups.link(member, np.flatnonzero(agree >= SKETCH_AGREEMENT))
        yield _link_batch(ids, groups)


def _link_batch(ids: np.ndarray, groups: Groups) -> pa.RecordBatch:
    pairs = np.array(groups.links, np.int64).reshape(-1, 2)
    return pa.record_batch({"left_id": ids[pairs[:, 0]], "right_id": ids[pairs[:, 1]]})


class MetricJoin:
    """Connects the sets of a family that are at least ``min_similarity`` percent alike."""

    def __init__(self, sets: list[np.ndarray], min_similarity: int = MIN_SIMILARITY):
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        _, self.shingles = np.unique(np.concatenate(sets), return_inverse=True)
        self.min_similarity = min_similarity
        self.reach = 1 - min_similarity / 100
        self.groups = Groups(len(sets))

    def run(self) -> Groups:
        self._join(np.arange(len(self.sizes)))
        return self.groups

    def _compare(self, pivot: int, members: np.ndarray, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Distances from ``pivot`` to ``members``; those near enough are linked."""
        mine = np.zeros(self.shingles.max() + 1, bool)
        mine[self.shingles[self.starts[pivot] : self.starts[pivot + 1]]] = True
        shared = np.add.reduceat(mine[shingles], starts, dtype=np.int64)
        either = self.sizes[pivot] + self.sizes[members] - shared
        self.groups.link(pivot, members[100 * shared >= self.min_similarity * either])
        return 1 - shared / either

    def _join(self, members: np.ndarray) -> None:
        shingles = np.concatenate([self.shingles[self.starts[m] : self.starts[m + 1]] for m in members.tolist()])
        starts = np.concatenate([[0], np.cumsum(self.sizes[members])[:-1]])
        tested = np.zeros(len(self.sizes), bool)
        if len(members) > LEAF:
            pivot, distances = int(members[0]), []
            for _ in range(PIVOTS):
                tested[pivot] = True
                distances.append(self._compare(pivot, members, shingles, starts))
                pivot = int(members[np.argmax(np.min(distances, axis=0))])
            if self.groups.next_untested(tested, members) is None:
                return
            distances = np.array(distances)
            # A document within reach of one whose nearest pivot is p is itself no
            # farther from p than from its own nearest pivot plus twice the reach.
            window = distances <= distances.min(axis=0) + 2 * self.reach + 1e-9
            if window.sum(axis=1).max() < 0.7 * len(members):
                for inside in window:
                    if inside.sum() > 1:
                        self._join(members[inside])
                return
        while (pivot := self.groups.next_untested(tested, members)) is not None:
            tested[pivot] = True
            self._compare(pivot, members, shingles, starts)


def _exact_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for family in runs_of_key(batches, "task_key"):
        if family.num_rows > 1:
            sets = [s for part in family["text"].chunks for s in shingle_sets(part)]
            yield _link_batch(family["doc_id"].to_numpy(), MetricJoin(sets).run())


_LINKS = "left_id long, right_id long"


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group documents of ``docs`` (``doc_id``, ``text``) linked by shared shingles.

    Two documents link when at least 75% of the distinct five-word shingles that
    either has are in both.  Returns ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest ``doc_id`` reachable over links.  A null, empty or blank text has no
    shingles and stays alone; rows without a ``doc_id`` come back with a null component.
    """
    scratch = Scratch(docs.sparkSession, "similar-documents")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    described = scratch.store(
        docs.mapInArrow(
            _describe,
            "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>, sketch binary",
        )
    )
    same_set = ["n_shingles", "set_sum", "set_xor"]
    sets = scratch.store(
        described.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))
    )

    # Families: documents that share a band and have similar sketches.
    firsts = described.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    firsts = firsts.dropDuplicates(["doc_id"])
    banded = firsts.select("doc_id", F.explode("bands").alias("region"))
    regions = (
        banded.groupBy("region")
        .agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
        .where("size > 1")
        .groupBy("size", "members")  # the same documents often share several bands
        .agg(F.min("region").alias("region"))
        .drop("members")
    )
    regions = scratch.store(regions)
    members = scratch.store(banded.join(regions, "region"))
    with_sketch = members.join(firsts.select("doc_id", "sketch"), "doc_id")
    blocks = F.ceil(F.col("size") / SKETCH_BLOCK)
    near = scratch.store(
        bounded_groups(with_sketch, "region", blocks, "doc_id")
        .select("task_key", "doc_id", "sketch")
        .mapInArrow(_sketch_links, _LINKS)
        .distinct()
    )
    families = scratch.store(connected_components(near))

    # Exact links inside each family.
    sized = families.join(described.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    family_size = scratch.store(sized.groupBy("component").agg(F.sum("n_shingles").alias("family_shingles")))
    texts = docs.join(families.withColumnRenamed("node", "doc_id"), "doc_id").join(family_size, "component")
    blocks = F.ceil(F.col("family_shingles") / SHINGLE_BLOCK)
    links = scratch.store(
        bounded_groups(texts, "component", blocks, "doc_id")
        .select("task_key", "doc_id", "text")
        .mapInArrow(_exact_links, _LINKS)
    )
    components = scratch.store(connected_components(links).withColumnRenamed("node", "first_id"))

    return (
        described.select("doc_id", *same_set)
        .join(sets, same_set, "left")
        .join(components, "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )
