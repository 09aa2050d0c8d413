"""Alert views over the verdict rows: alert rows, episodes, transitions, summaries, cells.

A verdict's *subject* is the blamed thing: the group for room and ISP verdicts
and the member for server and device verdicts. A group blamed through several
members at one tick is one alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.fields import TICK_MS, utc_date_of_ms, utc_text_of_ms
from faultline.operators.cascade import CID, IP, ISP, ROOM

FAMILY = "cf"
# Column qualifier of each alert table's single cell.
QUALIFIERS = {IP: "ip_server", ROOM: "room", CID: "cid", ISP: "isp"}
ALERT_TABLES = [IP, ROOM, CID, ISP]


def subject(kind=None):
    k = F.col("kind") if kind is None else kind
    return F.when(k.isin(ROOM, ISP), F.col("grp")).otherwise(F.col("member"))


def subjects(verdicts: DataFrame) -> DataFrame:
    """Distinct (tick, kind, subject)."""
    return verdicts.select("tick", "kind", subject().alias("subject")).distinct()


def alert_key(tick) -> F.Column:
    """Row key prefix: the tick's end (start of the next tick) as UTC wall-clock text."""
    return utc_text_of_ms((tick + F.lit(1)) * F.lit(TICK_MS))


def alert_rows(verdicts: DataFrame) -> DataFrame:
    """One row per tick, alert table and distinct subject, keyed by time text followed by the subject."""
    s = subjects(verdicts)
    return s.select(
        "tick",
        F.col("kind").alias("alert_table"),
        F.concat(alert_key(F.col("tick")), F.col("subject")).alias("row_key"),
        "subject",
    )


def alert_cells(verdicts: DataFrame) -> DataFrame:
    """Alert rows as wide-column cells (row key, family, qualifier, value)."""
    rows = alert_rows(verdicts)
    qualifier = F.when(F.col("alert_table") == IP, F.lit(QUALIFIERS[IP])).otherwise(F.col("alert_table"))
    cells = rows.select(
        "tick",
        "alert_table",
        "row_key",
        F.lit(FAMILY).alias("family"),
        qualifier.alias("qualifier"),
        F.col("subject").alias("value"),
    )
    return cells.dropDuplicates(["alert_table", "row_key", "qualifier"])


def snapshot(verdicts: DataFrame, tick: int) -> DataFrame:
    """The four alert tables' rows after ``tick`` closes: (alert_table, row_key, subject)."""
    rows = alert_rows(verdicts.filter(F.col("tick") == F.lit(tick)))
    return rows.select("alert_table", "row_key", "subject")


def episodes(verdicts: DataFrame) -> DataFrame:
    """Maximal runs of consecutive blamed ticks per kind and subject (gaps and islands).

    The window runs per subject over its distinct blamed ticks, which are
    bounded by the number of ticks.
    """
    s = subjects(verdicts)
    order = Window.partitionBy("kind", "subject").orderBy("tick")
    island = F.col("tick") - F.row_number().over(order)
    runs = s.withColumn("_island", island).groupBy("kind", "subject", "_island").agg(
        F.min("tick").alias("first_tick"), F.max("tick").alias("last_tick")
    )
    return runs.select(
        "kind", "subject", "first_tick", "last_tick", (F.col("last_tick") - F.col("first_tick") + 1).alias("n_ticks")
    )


def transitions(verdicts: DataFrame, first: int, last: int) -> DataFrame:
    """Alerts raised and cleared per tick within ``first .. last``.

    An episode raises at its first tick and clears the tick after its last one,
    when that tick is still in range; at ``first`` every alert is raised.
    """
    ep = episodes(verdicts)
    raised = ep.select(F.col("first_tick").alias("tick"), "kind", "subject", F.lit("raised").alias("change"))
    cleared = ep.select((F.col("last_tick") + 1).alias("tick"), "kind", "subject", F.lit("cleared").alias("change"))
    out = raised.unionByName(cleared)
    return out.filter((F.col("tick") >= F.lit(first)) & (F.col("tick") <= F.lit(last)))


def alert_log(changes: DataFrame) -> DataFrame:
    """One row per alert with the ticks at which it was raised and cleared; the latter is null while it lasts.

    ``changes`` holds the rows of ``transitions``.
    """
    order = Window.partitionBy("kind", "subject").orderBy("tick")
    ends = changes.withColumn("cleared_tick", F.lead("tick").over(order))
    return ends.filter(F.col("change") == "raised").select("kind", "subject", F.col("tick").alias("raised_tick"), "cleared_tick")


def daily_summary(verdicts: DataFrame) -> DataFrame:
    """Per UTC day and kind: distinct subjects, distinct (tick, subject) pairs and verdict rows."""
    day = utc_date_of_ms(F.col("tick") * F.lit(TICK_MS))
    v = verdicts.select("tick", "kind", subject().alias("subject"), day.alias("day"))
    per_subject_tick = v.groupBy("day", "kind", "subject", "tick").agg(F.count(F.lit(1)).alias("_rows"))
    per_subject = per_subject_tick.groupBy("day", "kind", "subject").agg(
        F.count(F.lit(1)).alias("_ticks"), F.sum("_rows").alias("_rows")
    )
    return per_subject.groupBy("day", "kind").agg(
        F.count(F.lit(1)).alias("n_subjects"),
        F.sum("_ticks").alias("n_subject_ticks"),
        F.sum("_rows").alias("n_rows"),
    )


def room_alert_impact(verdicts: DataFrame, partials: DataFrame) -> DataFrame:
    """For each room episode: devices, rows and bad rows through the room while it lasted.

    Each episode is expanded to its ticks (bounded by rooms x ticks), so the
    traffic joins on (room, tick) by equality; episodes of one room never
    overlap, so each traffic row lands in at most one episode.
    """
    ep = episodes(verdicts.filter(F.col("kind") == ROOM)).select(
        F.col("subject").alias("room"), "first_tick", "last_tick"
    )
    ticks = ep.select(
        "room", "first_tick", F.explode(F.sequence(F.col("first_tick"), F.col("last_tick"))).alias("tick")
    )
    traffic = partials.select(
        F.col("server_machine_room").alias("room"), "tick", "peer_id", "n_all", "n_bad"
    )
    hit = traffic.join(ticks, ["room", "tick"])
    per_device = hit.groupBy("room", "first_tick", "peer_id").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_bad").alias("n_bad")
    )
    per_episode = per_device.groupBy("room", "first_tick").agg(
        F.count(F.lit(1)).alias("n_devices"), F.sum("n_all").alias("n_rows"), F.sum("n_bad").alias("n_bad")
    )
    out = ep.join(per_episode, ["room", "first_tick"], "left")
    return out.select(
        "room",
        "first_tick",
        "last_tick",
        F.coalesce("n_devices", F.lit(0)).cast("long").alias("n_devices"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_bad", F.lit(0)).cast("long").alias("n_bad"),
    )


def preview(verdicts: DataFrame, n: int = 10) -> DataFrame:
    """Per tick and kind, the first ``n`` verdicts by member (a top-k per group)."""
    order = Window.partitionBy("tick", "kind").orderBy("member")
    ranked = verdicts.withColumn("_rank", F.row_number().over(order))
    return ranked.filter(F.col("_rank") <= F.lit(n)).drop("_rank")
