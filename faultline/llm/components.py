"""Connected components of a graph of links, without gathering any component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.staging import Staging


def _pull(edges: DataFrame, to_larger: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them (or to the node itself).

    ``to_larger`` moves the links to neighbours above the node, otherwise those below it.
    """
    both = edges.union(edges.select("low", "high")).toDF("node", "near") if to_larger else edges.select(
        F.col("high").alias("node"), F.col("low").alias("near")
    )
    least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    pulled = both.join(least, "node")
    moved = pulled.where("near > node").select("near", "least") if to_larger else pulled.select("near", "least").union(
        least.select("node", "least")
    )
    return moved.toDF("high", "low").where("low < high").distinct()


def components(links: DataFrame, staging: Staging, name: str) -> DataFrame:
    """``(id, root)`` for every id in ``links (a, b)``; ``root`` is the component's smallest id.

    Alternates two steps that hang each node on its smallest neighbour until every
    component is a star. Each step is one aggregation and one join, so a node with very
    many links costs no task more than its share. An empty input gives an empty table.
    """
    edges = staging.keep(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("low < high").distinct(),
        f"{name}-0",
    )
    state = F.struct(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    before, step = edges.select(state).first()[0], 0
    while before[0]:
        step += 1
        edges = staging.keep(_pull(_pull(edges, True), False), f"{name}-{step}")
        staging.drop(f"{name}-{step - 1}")
        after = edges.select(state).first()[0]
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("id"), F.col("low").alias("root")).union(
        edges.select("low", "low").distinct()
    )
