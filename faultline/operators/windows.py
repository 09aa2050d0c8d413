"""Trailing-window sums over a sparse per-key tick series.

A sliding window of ``width`` ticks, recomputed every tick, is the sum
``S(u) = sum of x(s) for u-width < s <= u``. Exploding every row into the
``width`` windows that contain it costs ``width`` rows per input row and again
per level when windows are stacked. Instead each input row becomes two change
events (``+x`` at ``s`` and ``-x`` at ``s + width``); a running sum over each
key's events gives ``S`` as a piecewise-constant series, and only its non-empty
segments are expanded, once, into one row per tick. A key whose rows come
every minute costs about one output row per tick instead of ``width``.

The events are pre-aggregated per key and tick, so a key holds at most two
events per tick no matter how much traffic it carries; a hot device or server
is bounded by the number of ticks, not by its share of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(events: DataFrame, keys: Sequence[str], values: Sequence[str], until: int | None = None) -> DataFrame:
    """``(keys, start, stop, values)``: running sums over change events ``(keys, at, values)`` and how long they hold.

    Events of one key and tick are added up first. Ticks stop at ``until`` if it is given;
    without it the stretch after a key's last event is open and left out.
    """
    if until is not None:
        events = events.filter(F.col("at") <= F.lit(until))
    events = events.groupBy(*keys, "at").agg(*[F.sum(v).alias(v) for v in values])
    order = Window.partitionBy(*keys).orderBy("at")
    stop = F.lead("at").over(order) - 1
    series = events.select(
        *keys,
        F.col("at").alias("start"),
        (stop if until is None else F.coalesce(stop, F.lit(until))).alias("stop"),
        *[F.sum(v).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(v) for v in values],
    )
    return series.filter(F.col("stop").isNotNull())


def changes(start: Column, stop: Column, **values: Column) -> Column:
    """Events that add ``values`` from tick ``start`` to ``stop``: rows of ``(at, values)`` for ``running``."""
    return F.array(
        F.struct(start.alias("at"), *[v.alias(name) for name, v in values.items()]),
        F.struct((stop + 1).alias("at"), *[(-v).alias(name) for name, v in values.items()]),
    )


def box_spans(
    df: DataFrame,
    keys: Sequence[str],
    width: int,
    values: Sequence[str],
    until: int | None = None,
    partition_by: Sequence[str] | None = None,
    tick: str = "tick",
) -> DataFrame:
    """Trailing ``width``-tick sums as ``(keys, start, stop, values)``: one row for as long as they stay the same.

    ``df`` holds one row per key and tick with non-negative ``values``; the first
    value column decides emptiness (a window is emitted when it is positive).
    Ticks stop at ``until`` when it is given. ``partition_by`` (a subset
    of ``keys``) shuffles the events on that subset first, so a caller can keep
    one partitioning across several steps keyed by it; without it the input's
    own partitioning is used when it already clusters the keys (as the output
    of an earlier step on a subset of the keys does), and Spark adds the
    shuffle otherwise.
    """
    at = F.col(tick)
    events = df.select(*keys, F.inline(changes(at, at + F.lit(width - 1), **{v: F.col(v) for v in values})))
    if until is not None:
        events = events.filter(F.col("at") <= F.lit(until))
    if partition_by:
        # The work after this shuffle may grow with the output (one row per tick a window
        # is open), not with the shuffled input, so the partition count is fixed at the
        # configured shuffle parallelism instead of being shrunk to fit the input size.
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        events = events.repartition(parts, *partition_by)
    return running(events, keys, values, until).filter(F.col(values[0]) > 0)


def box_sum(
    df: DataFrame,
    keys: Sequence[str],
    width: int,
    values: Sequence[str],
    until: int | None = None,
    partition_by: Sequence[str] | None = None,
    tick: str = "tick",
) -> DataFrame:
    """The sums of ``box_spans`` with a row for each key and every tick where the window is non-empty."""
    spans = box_spans(df, keys, width, values, until, partition_by, tick)
    return spans.select(*keys, F.explode(F.sequence("start", "stop")).alias(tick), *values)


def sliding_counts(
    rows: DataFrame,
    keys: Sequence[str],
    width: int,
    until: int | None = None,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Rows and bad rows per key in the window of ``width`` ticks ending at each tick.

    ``rows`` carries ``tick``, the keys and per-tick counts ``n_all`` and ``n_bad``.
    """
    per_tick = rows.groupBy("tick", *keys).agg(F.sum("n_all").alias("n_all"), F.sum("n_bad").alias("n_bad"))
    return box_sum(per_tick, keys, width, ["n_all", "n_bad"], until, partition_by)
