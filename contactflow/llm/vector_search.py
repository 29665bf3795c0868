"""Nearest neighbours by cosine with multi-index hashing.

Vectors become binary codes: the signs of their components after a learned rotation.
Near vectors have codes that differ in few bits.  Codes are cut into bytes, each indexed
on its own; two codes within a radius of r bits differ in at most r divided by the number
of bytes in at least one of them, so probing every byte that near finds every code within
the radius.  What is found is ranked by exact cosine of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactflow.llm.grouped import runs_of_key
from contactflow.llm.sampling import bounded_sample
from contactflow.sources.scratch import Scratch

#: Vectors, about, from which rotation and radius are learned; all are indexed.
MAX_TRAINING_VECTORS = 4096

#: Share of sampled true neighbours whose codes the radius must cover.
COVERAGE = 0.98

INDEX_BLOCK = 8192
QUERY_BLOCK = 2048

_BITS = np.array([bin(value).count("1") for value in range(256)], np.uint8)


def learn_rotation(vectors: np.ndarray, rounds: int = 30) -> np.ndarray:
    """A rotation after which unit ``vectors`` lie close to the corners of a cube.

    Signs and rotation are fitted to each other in turn.  Columns are added until their
    number is a multiple of eight.
    """
    size = vectors.shape[1]
    width = -(-size // 8) * 8
    start = np.random.default_rng(5).normal(size=(width, width))
    rotation = np.linalg.qr(start)[0][:size]
    for _ in range(rounds):
        corners = np.where(vectors @ rotation > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(vectors.T @ corners, full_matrices=False)
        rotation = left @ right
    return rotation


def binary_codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ rotation > 0, axis=1)


def learn_radius(vectors: np.ndarray, rotation: np.ndarray, neighbours: int) -> int:
    """Bits in which codes of true neighbours differ, for nearly all in the sample."""
    if len(vectors) <= neighbours:
        return 8 * binary_codes(vectors[:1], rotation).shape[1]
    codes = binary_codes(vectors, rotation)
    found = []
    for number in range(0, len(vectors), max(1, len(vectors) // 500)):
        nearness = vectors @ vectors[number]
        nearness[number] = -2
        nearest = np.argpartition(-nearness, neighbours - 1)[:neighbours]
        found.append(_BITS[codes[nearest] ^ codes[number]].sum(axis=1))
    return int(np.quantile(np.concatenate(found), COVERAGE, method="higher"))


class MultiIndex:
    """A block of vectors, indexed by each byte of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        self.lengths = np.sqrt((self.vectors**2).sum(axis=1))
        self.codes = binary_codes(self.vectors, rotation)
        self.members = np.argsort(self.codes, axis=0, kind="stable")
        self.starts = [np.searchsorted(np.sort(column), np.arange(257)) for column in self.codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose codes differ from ``code`` in at most ``radius`` bits."""
        near = np.flatnonzero(_BITS <= radius // len(code))
        found = np.zeros(len(self.ids), bool)
        for place, value in enumerate(code.tolist()):
            starts, members = self.starts[place], self.members[:, place]
            for probe in (near ^ value).tolist():
                found[members[starts[probe] : starts[probe + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[_BITS[self.codes[rows] ^ code].sum(axis=1) <= radius]

    def nearest(self, own_id: int, vector: np.ndarray, code: np.ndarray, radius: int, count: int):
        """Ids and cosines of the ``count`` nearest found, other than ``own_id``.

        The radius is widened until enough are found or all were looked at.
        """
        while True:
            rows = self.within(code, radius)
            rows = rows[self.ids[rows] != own_id]
            if len(rows) >= count or radius >= 8 * len(code):
                break
            radius += len(code)
        # Summed row by row, so that equal vectors get equal scores.
        scores = (self.vectors[rows] * vector).sum(axis=1) / (self.lengths[rows] * np.sqrt((vector**2).sum()))
        best = np.lexsort((self.ids[rows], -scores))[:count]
        return self.ids[rows[best]], scores[best]


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(table), -1)


def nearest_neighbours(vectors: DataFrame, query_every: int = 50, neighbours: int = 5) -> DataFrame:
    """Search ``vectors`` (``vec_id``, ``embedding``) for those nearest to some of them.

    Queries are the rows whose ``vec_id`` is divisible by ``query_every``; every other row
    is a candidate for each.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the cosine; ties go to the smaller ``vec_id``.  Vectors that are null, empty
    or zero, hold a null or non-finite component, or differ in length from most, take no
    part; if none is left, the result is empty.  Rows repeated under one ``vec_id`` count
    once, with the smallest of their vectors if these differ.

    Blocks of queries meet blocks of the index, one pair in a task, so neither needs to
    fit into one place.
    """
    scratch = Scratch(vectors.sparkSession, "vector-search")
    parts = F.col("vector")
    infinite = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = usable.where(F.col("vec_id").isNotNull() & ~infinite & F.exists(parts, lambda x: x != 0))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, vec_id long, score double"
    size, total = sizes or (0, 0)
    usable = usable.where(F.size("vector") == size).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    usable = scratch.store(usable)

    sample = [row["vector"] for row in bounded_sample(usable, "vec_id", MAX_TRAINING_VECTORS).collect()]
    rotation, radius = np.zeros((0, 0)), 0
    if sample:
        units = np.array(sample) / np.linalg.norm(sample, axis=1, keepdims=True)
        rotation = learn_rotation(units)
        radius = learn_radius(units, rotation, neighbours)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs_of_key(batches, "task_key"):
            is_query = block["is_query"].to_numpy()
            ids, rows = block["vec_id"].to_numpy(), _matrix(block)
            if is_query.all():
                continue
            index = MultiIndex(ids[~is_query], rows[~is_query], rotation)
            queries, found, scores = [], [], []
            codes = binary_codes(rows, rotation)
            for number in np.flatnonzero(is_query).tolist():
                near, score = index.nearest(ids[number], rows[number], codes[number], radius, neighbours)
                queries.append(np.full(len(near), ids[number]))
                found.append(near)
                scores.append(score)
            if queries:
                yield pa.record_batch(
                    {
                        "query_id": np.concatenate(queries),
                        "vec_id": np.concatenate(found),
                        "score": np.concatenate(scores),
                    }
                )

    index_blocks = -(-total // INDEX_BLOCK) or 1
    query_blocks = -(-total // (query_every * QUERY_BLOCK)) or 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(index_blocks))
    query_block = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks))
    every_index, every_query = F.sequence(F.lit(0), F.lit(index_blocks - 1)), F.sequence(F.lit(0), F.lit(query_blocks - 1))
    indexed = usable.withColumns({"is_query": F.lit(False), "block": block, "other": F.explode(every_query)})
    queries = usable.where(F.col("vec_id") % query_every == 0).withColumns(
        {"is_query": F.lit(True), "other": query_block, "block": F.explode(every_index)}
    )
    rows = indexed.select("block", "other", "is_query", "vec_id", "vector").unionByName(
        queries.select("block", "other", "is_query", "vec_id", "vector"), allowMissingColumns=False
    )
    rows = rows.select((F.col("block") * query_blocks + F.col("other")).cast("long").alias("task_key"), "is_query", "vec_id", "vector")
    partial = scratch.store(
        rows.repartition("task_key").sortWithinPartitions("task_key").mapInArrow(search, schema)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        partial.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )
