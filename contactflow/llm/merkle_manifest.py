"""Manifest of a data set as Merkle trees, to prove that a row belongs to it unchanged.

Rows are the leaves of one tree per group, and the groups' roots form a tree of their own.
Every level joins its nodes with their siblings by computed positions; the first node of
each run then emits the parent.  Digests are lower-case hexadecimal SHA-256, and a node is
the digest of its children's digests as text, one after another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.operators.keys import assign_dense_ids
from contactflow.sources.scratch import Scratch


def leaf_digest(fields: list[str | Column]) -> Column:
    """Digest of a row's fields: each as its UTF-8 length, a colon and its text, ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hex(digests: str | Column) -> Column:
    return F.lower(F.hex(digests))


def _with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """``nodes`` with the joined digests of their run's nodes ``before`` and ``after`` them.

    A node's run are the up to ``fan_out`` nodes that share its parent.
    """
    slot = F.col("at") % fan_out
    out, before, after = nodes, [], []
    for shift in range(1, fan_out):
        other = (slot + shift) % fan_out
        position = F.col("at").bitwiseXOR(F.lit(1)) if fan_out == 2 else F.col("at") - slot + other
        sibling = nodes.select("tree", F.col("at").alias("sibling_at"), F.col("digest").alias(f"sibling_{shift}"))
        out = out.withColumn("sibling_at", position).join(sibling, ["tree", "sibling_at"], "left").drop("sibling_at")
        found = F.coalesce(f"sibling_{shift}", F.lit(b""))
        before.append(F.when(other < slot, found).otherwise(F.lit(b"")))
        after.append(F.when(other > slot, found).otherwise(F.lit(b"")))
    return out.select(*nodes.columns, F.concat(*before).alias("before"), F.concat(*after).alias("after"))


def _grow(nodes: DataFrame, largest: int, fan_out: int, scratch: Scratch) -> list[DataFrame]:
    """The stored levels of all trees, from ``nodes`` up to where even the ``largest`` has one.

    A node has its ``tree``, its place ``at`` in the level from 0, the number of nodes
    ``size`` its tree has there, and its ``digest``.
    """
    levels = [scratch.store(_with_siblings(nodes, fan_out))]
    while largest > 1:
        first = levels[-1].where((F.col("size") > 1) & (F.col("at") % fan_out == 0))
        parents = first.select(
            "tree",
            F.expr(f"at div {fan_out}").alias("at"),
            F.expr(f"(size + {fan_out - 1}) div {fan_out}").alias("size"),
            F.unhex(F.sha2(_hex(F.concat("digest", "after")), 256)).alias("digest"),
        )
        levels.append(scratch.store(_with_siblings(parents, fan_out)))
        largest = -(-largest // fan_out)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The last node of every tree."""
    found = [level.where("size = 1").select("tree", "digest") for level in levels]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _paths(levels: list[DataFrame], fan_out: int) -> DataFrame:
    """Nodes of the lowest level with the ``path`` of siblings up to the root of their tree."""
    none = F.lit([]).cast("array<struct<before:binary,after:binary>>")
    below = None
    for level in reversed(levels):
        if below is None:
            below = level.withColumn("path", none)
            continue
        above = below.select("tree", F.col("at").alias("up"), F.col("path").alias("rest"))
        step = F.array(F.struct("before", "after"))
        path = F.when(F.col("size") > 1, F.concat(step, F.coalesce("rest", none))).otherwise(none)
        below = (
            level.withColumn("up", F.expr(f"at div {fan_out}"))
            .join(above, ["tree", "up"], "left")
            .select(*level.columns, path.alias("path"))
        )
    return below


def build_manifest(leaves: DataFrame, group: str, order_by: str, fan_out: int = 2) -> DataFrame:
    """Build the trees over ``leaves``, rows with a ``leaf`` digest, and prove every leaf.

    Each value of the column ``group`` (null too) has a tree, whose leaves ascend by
    ``order_by``, equal ones by digest.  Every ``fan_out`` consecutive nodes have a parent,
    the last ones of a level even if they are fewer or one; a tree of one leaf is that leaf.
    The groups' roots, ascending by group with null first, form the last tree likewise.

    Returns all columns of ``leaves`` with ``subroot`` (root of its group), ``root`` and
    ``proof``: per level the digests ``before`` and ``after`` the node in its run, up to
    the root.  Columns of these names are replaced.  An empty table gives an empty result.
    """
    if fan_out < 2:
        raise ValueError("a run needs at least two nodes")
    scratch = Scratch(leaves.sparkSession, "manifest")
    rows = leaves.select(
        F.struct("*").alias("row"), F.col(group).alias("group"), F.col(order_by).alias("key"), F.unhex("leaf").alias("digest")
    )
    rows = scratch.store(assign_dense_ids(scratch.store(rows), ["group", "key", "digest"], "number"))
    # One row per group, stored so that its real size decides how it is joined.
    groups = rows.groupBy("group").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = scratch.store(assign_dense_ids(groups, ["group"], "tree"))
    counted = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()

    placed = rows.join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
    nodes = placed.select("row", "tree", (F.col("number") - F.col("first")).alias("at"), "size", "digest")
    levels = _grow(nodes, counted[1], fan_out, scratch)
    tops = _roots(levels).select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("at"), F.lit(counted[0]).cast("long").alias("size"), "digest"
    )
    top_levels = _grow(tops, counted[0], fan_out, scratch)
    root = _roots(top_levels).select(_hex("digest").alias("root"))
    subroots = scratch.store(
        _paths(top_levels, fan_out)
        .select((F.col("at") + 1).alias("tree"), _hex("digest").alias("subroot"), F.col("path").alias("rest"))
        .join(F.broadcast(root))  # one row
    )
    kept = [F.col(f"row.{name}").alias(name) for name in leaves.columns if name not in ("subroot", "root", "proof")]
    proven = _paths(levels, fan_out).join(subroots, "tree")
    return proven.select(*kept, "subroot", "root", F.concat("path", "rest").alias("proof"))


def proof_digest(proof: str | Column) -> Column:
    """Digest of all sibling digests of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: _hex(F.concat(step["before"], step["after"]))), ""), 256)


def folded_root(leaf: str | Column, proof: str | Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``proof``.

    It equals the manifest's root only if the leaf is the one that was proven.
    """
    first = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(
        proof, first, lambda digest, step: F.sha2(F.concat(_hex(step["before"]), digest, _hex(step["after"])), 256)
    )
