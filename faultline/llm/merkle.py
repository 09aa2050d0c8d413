"""A Merkle manifest of a dataset: one root that pins every row, and a proof for each of them.

The rows of a group, such as a source, are the leaves of a tree; the trees' tops are the
leaves of a last tree, whose top is the root. Digests are lower-case hex SHA-256.

Only every ``stored``-th level of nodes is written. Whoever needs proofs takes the subtrees
between two written levels one by one, works out the missing levels from the nodes stored
below, hands on the siblings and forgets them. No task ever holds more than one subtree.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from faultline.llm.staging import Staging
from faultline.operators.joins import broadcast_if_small

#: For each level from the leaf up, the digests that stand before and after the node in its run.
PROOF = "array<struct<before:string,after:string>>"


@dataclass(frozen=True)
class Tree:
    """Every ``fanout`` consecutive nodes have one parent; one level in ``stored`` is written."""

    fanout: int = 16
    stored: int = 2

    @property
    def span(self) -> int:
        """Nodes of a written level below one node of the next."""
        return self.fanout**self.stored


def digest(*fields: Column | str) -> Column:
    """The digest of a row: every field as ``-`` if it is null, else as its length in bytes, ``:`` and its text."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def _parents(nodes: list[str], fanout: int) -> list[str]:
    return [hashlib.sha256("".join(nodes[i : i + fanout]).encode()).hexdigest() for i in range(0, len(nodes), fanout)]


def _levels(nodes: list[str], leaves: int, below: int, tree: Tree) -> list[list[str]]:
    """The levels of a subtree, from ``nodes`` to its top; a tree of ``leaves`` ends where one node is left."""
    levels = [nodes]
    while len(levels) <= tree.stored and tree.fanout ** (below + len(levels) - 1) < leaves:
        levels.append(_parents(levels[-1], tree.fanout))
    return levels


def _placed(leaves: DataFrame, staging: Staging, name: str) -> DataFrame:
    """``leaves`` with their ``place`` in the group by ``order`` and the number of the group's ``leaves``.

    The rows are sorted over all tasks, so a group may be of any size. Counts of each task's
    rows, a few numbers per task, give the places.
    """
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = leaves.repartitionByRange(parts, "group", "order", "digest").sortWithinPartitions("group", "order", "digest")
    rows = staging.keep(rows.withColumn("serial", F.monotonically_increasing_id()), f"{name}-sorted")
    rows = rows.withColumn("task", F.shiftright("serial", 33))
    runs = rows.groupBy("group", "task").agg(F.count("*").alias("n"), F.min("serial").alias("first"))
    earlier = Window.partitionBy("group").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    runs = runs.withColumn("leaves", F.sum("n").over(Window.partitionBy("group")))
    runs = runs.select("group", "task", "first", "before", "leaves")
    rows = _with_group(rows, runs, "task")
    return rows.withColumn("place", F.col("before") + F.col("serial") - F.col("first")).drop("serial", "task", "first", "before")


def _with_group(rows: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with what the much smaller table ``groups`` says of their group, the null one included."""
    small = broadcast_if_small(groups.withColumnsRenamed({key: f"its_{key}" for key in ("group", *keys)}))
    same = F.col("group").eqNullSafe(F.col("its_group"))
    for key in keys:
        same &= F.col(key) == F.col(f"its_{key}")
    return rows.join(small, same).drop(*[f"its_{key}" for key in ("group", *keys)])


class Forest:
    """The written levels of one tree per group.

    ``leaves`` has ``(group, order, digest)`` and any other columns, which stay with the
    leaves. Leaves ascend by ``order``, nulls first; those of equal order by digest. A null
    group is a group like any other.
    """

    def __init__(self, leaves: DataFrame, staging: Staging, name: str, tree: Tree = Tree()):
        self.tree = tree
        level = staging.keep(_placed(leaves, staging, name), f"{name}-0")
        staging.drop(f"{name}-sorted")
        self.levels = [level]
        most = level.agg(F.max("leaves")).first()[0] or 0
        while tree.span ** (len(self.levels) - 1) < most:
            below = tree.stored * (len(self.levels) - 1)
            level = staging.keep(self._raised(level, below), f"{name}-{len(self.levels)}")
            self.levels.append(level)

    def _subtree(self) -> Column:
        return F.floor(F.col("place") / F.lit(self.tree.span)).alias("subtree")

    def _raised(self, level: DataFrame, below: int) -> DataFrame:
        tree = self.tree

        def top(nodes: pa.Table) -> pa.Table:
            nodes = nodes.sort_by("place")
            levels = _levels(nodes["digest"].to_pylist(), nodes["leaves"][0].as_py(), below, tree)
            return nodes.slice(0, 1).select(["group", "subtree", "leaves"]).append_column("digest", pa.array(levels[-1], pa.string()))

        group = level.schema["group"].dataType.simpleString()
        rows = level.select("group", "place", "leaves", "digest", self._subtree())
        raised = rows.groupBy("group", "subtree").applyInArrow(top, f"group {group}, subtree long, leaves long, digest string")
        return raised.withColumnRenamed("subtree", "place")

    def tops(self) -> DataFrame:
        """``(group, digest)``: the top of every tree."""
        return self.levels[-1].select("group", "digest")

    def proofs(self, above: DataFrame) -> DataFrame:
        """The leaves with all their columns and a ``proof``, which ends with the group's proof in ``above``."""
        above = above.select("group", F.lit(0).cast("long").alias("subtree"), F.col("proof").alias("rest"))
        proof = StructField("proof", above.schema["rest"].dataType)
        for number in reversed(range(len(self.levels))):
            last = number == len(self.levels) - 1
            level = self.levels[number].withColumn("subtree", F.lit(0).cast("long") if last else self._subtree())
            pairs = level.groupBy("group", "subtree").cogroup(above.groupBy("group", "subtree"))
            found = pairs.applyInArrow(_siblings(self.tree, number), StructType([*level.schema.fields, proof]))
            above = found.select("group", F.col("place").alias("subtree"), F.col("proof").alias("rest"))
        return found.drop("subtree", "place", "leaves")


def _siblings(tree: Tree, number: int):
    def prove(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        levels = _levels(nodes["digest"].to_pylist(), nodes["leaves"][0].as_py(), tree.stored * number, tree)
        rest, proofs = above["rest"][0].as_py(), []
        for node in range(len(nodes)):
            steps = []
            for row in levels[:-1]:
                first = node - node % tree.fanout
                steps.append({"before": "".join(row[first:node]), "after": "".join(row[node + 1 : first + tree.fanout])})
                node //= tree.fanout
            proofs.append(steps + rest)
        return nodes.append_column("proof", pa.array(proofs, above["rest"].type))

    return prove


def manifest(leaves: DataFrame, staging: Staging, tree: Tree = Tree()) -> DataFrame:
    """Every leaf with its group's ``subroot``, the ``root`` of all groups and the ``proof`` that leads there.

    ``leaves`` is as in ``Forest``; the names ``place``, ``leaves``, ``subtree``, ``subroot``,
    ``root`` and ``proof`` are taken. Groups ascend by name, the null one first. An empty table has no root and
    gives an empty result.
    """
    groups = Forest(leaves, staging, "leaves", tree)
    tops = groups.tops().select(F.lit(0).alias("group"), F.col("group").alias("order"), "digest")
    whole = Forest(tops, staging, "groups", tree)
    top = whole.tops()
    found = whole.proofs(top.select("group", F.array().cast(PROOF).alias("proof")))
    roots = staging.keep(found.select(F.col("order").alias("group"), F.col("digest").alias("subroot"), "proof"), "roots")
    groups.levels[0] = _with_group(groups.levels[0], roots.select("group", "subroot"))
    root = top.first()
    return groups.proofs(roots).withColumn("root", F.lit(root["digest"] if root else None).cast("string"))
