"""Nearest neighbours by inner product from an inverted multi-index.

Vectors are cut in two halves, and each half is assigned to the nearest of ``centroids``
points of its own. A pair of points is a cell, so two short lists of points make a fine grid.
A query takes the cells in order of their summed nearness, found with a heap from the two
sorted lists, until they hold ``share`` of all vectors. Every vector in these cells is then
ranked by its exact inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.staging import Staging


@dataclass(frozen=True)
class MultiIndex:
    """``sample`` vectors at most train the points; ``block`` vectors of a cell are ranked together."""

    centroids: int = 8
    share: float = 0.7
    neighbours: int = 20
    sample: int = 20_000
    rounds: int = 12
    block: int = 2048
    seed: int = 3


def train_points(vectors: np.ndarray, params: MultiIndex) -> np.ndarray:
    """K-means points of one half; fewer where there are fewer distinct vectors."""
    rng = np.random.default_rng(params.seed)
    distinct = np.unique(vectors, axis=0)
    points = distinct[rng.permutation(len(distinct))[: params.centroids]]
    for _ in range(params.rounds):
        near = nearest_point(vectors, points)
        for i in np.unique(near):
            points[i] = vectors[near == i].mean(axis=0)
    return points


def nearest_point(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.argmin((points**2).sum(axis=1) - 2 * vectors @ points.T, axis=1)


def cells_in_order(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs ``(i, j)`` from the largest ``first[i] + second[j]`` down, without sorting all pairs."""
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap = [(-(first[a[0]] + second[b[0]]), 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, params: MultiIndex = MultiIndex()) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the largest inner products found for each query.

    Both tables have ``(vec_id, embedding)``. A query is never its own neighbour; ties go to
    the smaller id. A query whose row repeats is searched once; of several vectors under one
    query id, the smallest counts. Vectors that are null, all zero, hold a null or non-finite component or
    differ in length from most take no part. Where vectors repeat, only as many of the
    smallest ids as a result can show are kept. An empty table gives an empty result.
    """
    spark, staging = vectors.sparkSession, Staging(vectors.sparkSession, "vectors")
    fine = lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False))
    usable = F.forall("vector", fine) & F.exists("vector", lambda x: x != 0)
    clean = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(usable)
    entries = clean(vectors)
    length = entries.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, half = length["n"], (length["n"] + 1) // 2
    entries = entries.where(F.size("vector") == size)

    sample = entries.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(params.sample).toPandas()
    sample = np.stack(sample["vector"].to_numpy())
    points = train_points(sample[:, :half], params), train_points(sample[:, half:], params) if half < size else np.zeros((1, 0))
    width = len(points[1])

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["vector"].to_numpy())
                cells = nearest_point(x[:, :half], points[0]) * width + nearest_point(x[:, half:], points[1])
                yield batch.assign(cell=cells)

    kept = params.neighbours + 1  # a query may be among them
    same = entries.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    more = entries.join(same.where("copies > 1").select("vector"), "vector").groupBy("vector", F.pmod(F.xxhash64("vec_id"), F.lit(64)))
    more = more.agg(F.slice(F.array_sort(F.collect_set("vec_id")), 1, kept).alias("ids")).groupBy("vector")
    more = more.agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, kept).alias("ids"))
    distinct = same.join(more, "vector", "left").select("vector", F.coalesce("ids", F.array("vec_id")).alias("ids"))
    indexed = staging.keep(
        distinct.mapInPandas(assign, "vector array<double>, ids array<long>, cell int"), "index"
    )
    held = {row["cell"]: row["count"] for row in indexed.groupBy("cell").count().collect()}  # centroids ** 2 rows at most
    enough = max(params.share * sum(held.values()), kept)
    blocks = {cell: -(-n // params.block) for cell, n in held.items()}

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = []
            for vector in batch["vector"]:
                seen, found = 0, []
                for i, j in cells_in_order(points[0] @ vector[:half], points[1] @ vector[half:]):
                    n = held.get(i * width + j, 0)
                    if n:
                        found.append(i * width + j)
                        seen += n
                    if seen >= enough:
                        break
                cells.append(found)
            yield batch.assign(cells=cells)

    part = F.create_map(*(F.lit(x) for pair in blocks.items() for x in pair))
    asked = clean(queries).where(F.size("vector") == size).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = asked.mapInPandas(visit, "vec_id long, vector array<double>, cells array<int>")
    asked = asked.select("vec_id", "vector", F.explode("cells").alias("cell"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), part[F.col("cell")] - 1)))
    stored = indexed.withColumn("block", F.pmod(F.xxhash64("vector"), part[F.col("cell")]).cast("int"))

    def rank(_: tuple, asking: pd.DataFrame, among: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(among):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = among["ids"].to_numpy()
        x = np.stack(among["vector"].to_numpy())
        out = []
        for query, vector in zip(asking["vec_id"], asking["vector"]):
            scores = x @ vector
            top = min(kept, len(scores))
            least = np.partition(scores, -top)[-top]
            rows = [(-scores[i], int(v)) for i in np.flatnonzero(scores >= least) for v in ids[i] if v != query]
            out += [(query, v, -s) for s, v in heapq.nsmallest(params.neighbours, rows)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    near = asked.groupBy("cell", "block").cogroup(stored.groupBy("cell", "block"))
    near = near.applyInPandas(rank, "query_id long, vec_id long, score double")
    best = near.groupBy("query_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("down"), "vec_id"))), 1, params.neighbours).alias("found")
    )
    return best.select("query_id", F.posexplode("found").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.down")).alias("score")
    )
