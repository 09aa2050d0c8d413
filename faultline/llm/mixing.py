"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix equally often, ``target / source size``
times. Laid end to end in order of size, the expectations form a line; one random offset and
then every whole number on it picks a document. A document so gets the whole number below or
above its expectation, and the words taken from a source stray from its target by no more
than about one document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.staging import Staging

#: Expectations are whole multiples of this fraction, so that sums are exact in any order.
BITS = 32
UNIT = 1 << BITS


@dataclass(frozen=True)
class Mix:
    """Sources in order take ``weights`` in turn and share ``share`` times the size of all documents.

    No source gives more than ``most`` times its size.
    """

    weights: tuple[int, ...] = (3, 1, 2)
    share: float = 1.5
    most: float = 2.0
    seed: int = 11


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row per source.

    Sources are ordered by code point, null last. What a source at its limit cannot take is
    shared among the others by weight. That comes to one level of size per weight that all
    sources below their limit reach: with the sources in order of the level at which they hit
    the limit, it is the first level that stays under the next source's.
    """
    turns = F.array(*(F.lit(w) for w in mix.weights))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sizes.withColumn("weight", turns[place % len(mix.weights)])
    rows = rows.withColumn("full_at", F.col("source_size") * mix.most / F.col("weight"))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    budget = F.sum("source_size").over(everything) * mix.share
    given = F.coalesce(F.sum(F.col("source_size") * mix.most).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (budget - given) / weight_left)
    fits = F.when(F.col("level") <= F.col("full_at"), F.col("level"))
    level = F.first(fits, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    limit = F.col("source_size") * mix.most
    return rows.select(
        "source", "source_size", F.least(limit, F.coalesce(level * F.col("weight"), limit)).alias("target")
    )


def mixed(sizes: DataFrame, mix: Mix, staging: Staging) -> DataFrame:
    """How often each document enters the mix: ``(id, source, size, source_size, target, copies)``.

    ``sizes`` has ``(id, source, size)``; a null source is a source of its own. Documents of
    size 0 are drawn like others and add nothing. The same input gives the same mix.

    A source may hold most of the documents: they are cut into ranges of source and size, and
    only the ranges' totals meet in one place.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = staging.keep(source_targets(totals, mix), "targets")
    rows = sizes.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source"))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.select("id", "d.source", "size", "source_size", "target", F.floor(share * UNIT).alias("expected"))
    # Whole copies are certain, so only what is left of each expectation is laid on the line.
    rows = rows.withColumns({"certain": F.shiftright("expected", BITS), "part": F.pmod("expected", F.lit(UNIT))})
    rows = rows.repartitionByRange("source", "size", "id").withColumn("range", F.spark_partition_id())
    rows = staging.keep(rows, "ranges")

    totals = rows.groupBy("source", "range").agg(F.pmod(F.sum("part"), F.lit(UNIT)).alias("total"))
    offset = F.pmod(F.xxhash64(F.lit(mix.seed), F.coalesce("source", F.lit(""))), F.lit(UNIT))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "source", "range", (F.coalesce(F.sum("total").over(earlier), F.lit(0)) + offset).alias("start")
    )
    rows = rows.alias("d").join(starts.alias("s"), F.expr("d.range = s.range and d.source <=> s.source"))
    along = Window.partitionBy("d.range", "d.source").orderBy("size", "id")
    end = F.col("start") + F.sum("part").over(along.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("end", end).select(
        "id",
        "d.source",
        "size",
        "source_size",
        "target",
        (F.col("certain") + F.shiftright("end", BITS) - F.shiftright(F.col("end") - F.col("part"), BITS)).alias("copies"),
    )
