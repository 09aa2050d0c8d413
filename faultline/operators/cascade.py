"""The two-stage fault attribution cascade.

Terms: a *tick* is one minute; ``win(u)`` holds the usable joined rows with
``u-W < tick <= u``. Both stages apply one rule to a per-tick row set ``X(u)``:

* ``n_all(t, m)`` sums member ``m``'s rows in ``X(u)`` over the last ``M`` windows
  ``u = t-M+1 .. t`` (``M = W`` by default, a window over a window, so a row
  counts for ``W + M - 1`` ticks); ``n_bad`` likewise over bad rows;
* the member's group is the smallest label on its rows in those windows;
* ``d_all(t, g)`` and ``d_bad(t, g)`` count the distinct members of ``g`` among
  all, or bad, rows of ``X(t)`` alone, 0 when ``g`` has none there;
* if ``0 < n_bad = n_all`` (no healthy row in the horizon) the group is blamed
  when ``d_bad = d_all`` and the member otherwise.

Stage 1 uses servers in machine rooms with ``X = win``; stage 2 uses devices in
ISP regions, with ``X(u)`` being ``win(u)`` minus the rows whose room or server
has a stage-1 verdict at ``u`` itself.

Everything starts from the per-tick *partials* (one row per tick, device,
region, server and room), so traffic is aggregated map-side before any shuffle
and the cascade never touches raw lines. Stage 2 is keyed by device from its
first step to its last: the window sums, the exclusion (a broadcast anti join
against the size-checked stage-1 verdicts) and the per-device totals all reuse
one hash partitioning by ``peer_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.fields import DAY_MS, TICK_MS, is_bad, isp_region, parse_rate
from faultline.operators.joins import broadcast_if_small
from faultline.operators.windows import box_sum, changes, running

PARTIAL_KEYS = ["tick", "peer_id", "isp_region", "relay_ip", "server_machine_room"]
PARTIAL_COLUMNS = [*PARTIAL_KEYS, "n_all", "n_bad"]
VERDICT_COLUMNS = ["tick", "kind", "member", "grp"]

ROOM, IP, ISP, CID = "room", "ip", "isp", "cid"


@dataclass(frozen=True)
class CascadeConfig:
    """Window length ``W`` (ticks), stacked windows ``M`` and the bad-rate threshold."""

    window: int = 60
    count_windows: int = 60
    threshold: float = 0.5

    @property
    def history(self) -> int:
        """Ticks before ``t`` that can still influence both stages at ``t``: ``W + 2M - 3``."""
        return self.window + 2 * self.count_windows - 3


def stage_rows(joined: DataFrame) -> DataFrame:
    """Joined rows that can take part in the cascade: keyed, on a known server, with a rate."""
    return joined.filter(
        F.col("row_key").isNotNull()
        & F.col("relay_ip").isNotNull()
        & F.col("server_machine_room").isNotNull()
        & F.col("rate").isNotNull()
    )


def tick_partials(joined: DataFrame) -> DataFrame:
    """Per tick, device, region, server and room: rows and bad rows of the usable joined rows.

    Rows multiplied by repeated relay or inventory lines count each time.
    """
    rows = stage_rows(joined)
    return rows.groupBy(*PARTIAL_KEYS).agg(
        F.count(F.lit(1)).alias("n_all"), F.sum(F.col("bad").cast("long")).alias("n_bad")
    )


def partials_by_threshold(joined: DataFrame, thresholds: Iterable[float]) -> tuple[DataFrame, dict[float, str]]:
    """The partials of ``tick_partials`` for several bad-rate thresholds in one pass.

    Returns them with a column of bad rows for each threshold, and the names of those columns.
    """
    names = {limit: f"n_bad_{i}" for i, limit in enumerate(thresholds)}
    bad = [F.count_if(is_bad(F.col("rate"), limit)).alias(name) for limit, name in names.items()]
    return stage_rows(joined).groupBy(*PARTIAL_KEYS).agg(F.count(F.lit(1)).alias("n_all"), *bad), names


def partials_from_detail(detail_rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per-tick partials from stored detail rows (the 42 text fields with tick and key).

    Only the seven columns the partials need are read, so a columnar scan of the
    detail table replaces holding every joined row in memory.
    """
    rate = parse_rate(F.col("send_rate"))
    rows = detail_rows.select(
        "tick",
        "row_key",
        "peer_id",
        isp_region(F.col("public_ip_isp"), F.col("public_ip_prov"), F.col("public_ip_city")).alias("isp_region"),
        "relay_ip",
        "server_machine_room",
        rate.alias("rate"),
        is_bad(rate, threshold).alias("bad"),
    )
    return tick_partials(rows)


def server_windows(partials: DataFrame, cfg: CascadeConfig, until: int) -> DataFrame:
    """Stage 1 ``X(u) = win(u)``: rows and bad rows per server and room in each window."""
    per_server = partials.groupBy("tick", "relay_ip", "server_machine_room").agg(
        F.sum("n_all").alias("y_all"), F.sum("n_bad").alias("y_bad")
    )
    return box_sum(
        per_server, ["relay_ip", "server_machine_room"], cfg.window, ["y_all", "y_bad"], until, ["relay_ip"]
    )


def group_distinct(rows: DataFrame, label: str) -> DataFrame:
    """Distinct members with rows, and with bad rows, per group and tick.

    ``rows`` holds one row per tick, member and label, so the distinct count is a
    plain count and combines map-side even for a hot group.
    """
    return rows.groupBy("tick", label).agg(
        F.count(F.lit(1)).alias("d_all"),
        F.count(F.when(F.col("y_bad") > 0, F.lit(1))).alias("d_bad"),
    )


def member_totals(rows: DataFrame, member: str, label: str, cfg: CascadeConfig, until: int) -> DataFrame:
    """``n_all``, ``n_bad`` over the last ``M`` windows and the smallest label, per tick and member."""
    stacked = box_sum(
        rows.select("tick", member, label, "y_all", "y_bad"),
        [member, label],
        cfg.count_windows,
        ["y_all", "y_bad"],
        until,
        [member],
    )
    return stacked.groupBy("tick", member).agg(
        F.sum("y_all").alias("n_all"), F.sum("y_bad").alias("n_bad"), F.min(label).alias("grp")
    )


def attach_group_counts(totals: DataFrame, distinct: DataFrame, label: str) -> DataFrame:
    """Add the group's distinct counts at the same tick; a silent group reads 0 and 0."""
    d = distinct.withColumnRenamed(label, "grp")
    out = totals.join(d, ["tick", "grp"], "left")
    return out.fillna(0, ["d_all", "d_bad"])


def blame(stats: DataFrame, member: str, member_kind: str, group_kind: str) -> DataFrame:
    """Verdict rows from member statistics."""
    hit = stats.filter((F.col("n_bad") == F.col("n_all")) & (F.col("n_bad") > 0))
    kind = F.when(F.col("d_bad") == F.col("d_all"), F.lit(group_kind)).otherwise(F.lit(member_kind))
    return hit.select("tick", kind.alias("kind"), F.col(member).alias("member"), "grp")


def candidates(totals: DataFrame) -> DataFrame:
    return totals.filter((F.col("n_bad") == F.col("n_all")) & (F.col("n_bad") > 0))


@dataclass
class StageOne:
    windows: DataFrame  # tick, relay_ip, server_machine_room, y_all, y_bad
    totals: DataFrame  # tick, relay_ip, n_all, n_bad, grp
    distinct: DataFrame  # tick, server_machine_room, d_all, d_bad

    def stats(self) -> DataFrame:
        return attach_group_counts(self.totals, self.distinct, "server_machine_room")

    def verdicts(self) -> DataFrame:
        hits = attach_group_counts(candidates(self.totals), self.distinct, "server_machine_room")
        return blame(hits, "relay_ip", IP, ROOM)


@dataclass
class StageTwo:
    windows: DataFrame  # tick, peer_id, isp_region, y_all, y_bad
    totals: DataFrame  # tick, peer_id, n_all, n_bad, grp
    distinct: DataFrame  # tick, isp_region, d_all, d_bad

    def stats(self) -> DataFrame:
        return attach_group_counts(self.totals, self.distinct, "isp_region")

    def verdicts(self) -> DataFrame:
        hits = attach_group_counts(candidates(self.totals), self.distinct, "isp_region")
        return blame(hits, "peer_id", CID, ISP)


def in_range(df: DataFrame, first: int, until: int) -> DataFrame:
    return df.filter((F.col("tick") >= F.lit(first)) & (F.col("tick") <= F.lit(until)))


def identity(df: DataFrame) -> DataFrame:
    return df


def stage_one(
    partials: DataFrame,
    cfg: CascadeConfig,
    first: int,
    until: int,
    materialize: Callable[[DataFrame], DataFrame] = identity,
) -> StageOne:
    """Stage 1; ``materialize`` is applied to the window rows, which feed both the totals and the distinct counts."""
    windows = materialize(server_windows(partials, cfg, until))
    totals = member_totals(windows, "relay_ip", "server_machine_room", cfg, until)
    distinct = group_distinct(windows, "server_machine_room")
    return StageOne(in_range(windows, first, until), in_range(totals, first, until), distinct)


def blamed_rooms(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("kind") == ROOM).select("tick", F.col("grp").alias("server_machine_room")).distinct()


def blamed_servers(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("kind") == IP).select("tick", F.col("member").alias("relay_ip")).distinct()


def device_windows_by_server(partials: DataFrame, cfg: CascadeConfig, until: int) -> DataFrame:
    """``win(u)`` per device, region, server and room: the rows stage 2 filters."""
    rows = partials.select(*PARTIAL_KEYS, F.col("n_all").alias("y_all"), F.col("n_bad").alias("y_bad"))
    return box_sum(
        rows,
        ["peer_id", "isp_region", "relay_ip", "server_machine_room"],
        cfg.window,
        ["y_all", "y_bad"],
        until,
        ["peer_id"],
    )


def exclude_explained(windows: DataFrame, stage_one_verdicts: DataFrame) -> DataFrame:
    """Drop window rows whose room or server has a stage-1 verdict at that very tick."""
    rooms = broadcast_if_small(blamed_rooms(stage_one_verdicts))
    servers = broadcast_if_small(blamed_servers(stage_one_verdicts))
    kept = windows.join(rooms, ["tick", "server_machine_room"], "left_anti")
    return kept.join(servers, ["tick", "relay_ip"], "left_anti")


def stage_two(
    partials: DataFrame,
    stage_one_verdicts: DataFrame,
    cfg: CascadeConfig,
    first: int,
    until: int,
    materialize: Callable[[DataFrame], DataFrame] = identity,
) -> StageTwo:
    """Stage 2; ``materialize`` is applied to the window rows after the exclusions."""
    by_server = device_windows_by_server(partials, cfg, until)
    kept = exclude_explained(by_server, stage_one_verdicts)
    windows = materialize(
        kept.groupBy("tick", "peer_id", "isp_region").agg(F.sum("y_all").alias("y_all"), F.sum("y_bad").alias("y_bad"))
    )
    totals = member_totals(windows, "peer_id", "isp_region", cfg, until)
    distinct = group_distinct(windows, "isp_region")
    return StageTwo(in_range(windows, first, until), in_range(totals, first, until), distinct)


def excluded_spans(partials: DataFrame, stage_one_verdicts: DataFrame) -> DataFrame:
    """Per server and room, the stretches of ticks at which either is blamed, as an array ``cuts``.

    The rows are bounded by servers, rooms and ticks.
    """
    pairs = partials.select("relay_ip", "server_machine_room").distinct()
    ticks = pairs.join(blamed_rooms(stage_one_verdicts), "server_machine_room").select("relay_ip", "server_machine_room", "tick")
    ticks = ticks.unionByName(pairs.join(blamed_servers(stage_one_verdicts), "relay_ip").select(ticks.columns)).distinct()
    order = Window.partitionBy("relay_ip", "server_machine_room").orderBy("tick")
    runs = ticks.withColumn("run", F.col("tick") - F.row_number().over(order)).groupBy("relay_ip", "server_machine_room", "run")
    runs = runs.agg(F.min("tick").alias("start"), F.max("tick").alias("stop"))
    return runs.groupBy("relay_ip", "server_machine_room").agg(F.collect_list(F.struct("start", "stop")).alias("cuts"))


def unexplained_spans(partials: DataFrame, stage_one_verdicts: DataFrame, cfg: CascadeConfig, until: int) -> DataFrame:
    """Stage 2's ``X(u)`` per device and region, one row for as long as its counts stay the same.

    Stretches at which a row's room or server is blamed are cut out by counter-events. Sums
    do not depend on the order of their terms, so the events of all servers are added up at once.
    """
    rows = partials.join(broadcast_if_small(excluded_spans(partials, stage_one_verdicts)), ["relay_ip", "server_machine_room"], "left")
    start, stop, y_all, y_bad = F.col("tick"), F.col("tick") + F.lit(cfg.window - 1), F.col("n_all"), F.col("n_bad")
    hit = F.filter("cuts", lambda cut: (cut["start"] <= stop) & (cut["stop"] >= start))
    less = F.transform(
        hit, lambda cut: changes(F.greatest(cut["start"], start), F.least(cut["stop"], stop), y_all=-y_all, y_bad=-y_bad)
    )
    events = F.concat(changes(start, stop, y_all=y_all, y_bad=y_bad), F.coalesce(F.flatten(less), F.array()))
    events = rows.select("peer_id", "isp_region", F.inline(events)).filter(F.col("at") <= F.lit(until))
    # The later steps per device reuse this partitioning; a fixed count keeps them parallel, as in ``box_spans``.
    parts = int(partials.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = running(events.repartition(parts, "peer_id"), ["peer_id", "isp_region"], ["y_all", "y_bad"], until)
    return kept.filter(F.col("y_all") > 0)


def device_days(spans: DataFrame, cfg: CascadeConfig, first: int, until: int) -> DataFrame:
    """``(tick, grp, member)``: each device and label with rows in stage 2's horizon, once per UTC day, at its first tick.

    ``spans`` are those of ``unexplained_spans``. Only devices with several regions are
    expanded to ticks, to find the smallest region at each.
    """
    day = lambda tick: F.floor(tick / F.lit(DAY_MS // TICK_MS)).cast("long")
    start, last = F.greatest("start", F.lit(first)), F.least(F.col("stop") + F.lit(cfg.count_windows - 1), F.lit(until))
    reach = spans.select("peer_id", "isp_region", start.alias("start"), last.alias("last")).filter("start <= last")
    moved = reach.select("peer_id", "isp_region").distinct().groupBy("peer_id").count().filter("count > 1").select("peer_id")
    ticks = reach.join(moved, "peer_id", "left_semi").select("peer_id", "isp_region", F.explode(F.sequence("start", "last")).alias("tick"))
    ticks = ticks.groupBy("peer_id", "tick").agg(F.min("isp_region").alias("grp")).select(day(F.col("tick")).alias("day"), "grp", "peer_id")
    days = F.explode(F.sequence(day(F.col("start")), day(F.col("last")))).alias("day")
    stayed = reach.join(moved, "peer_id", "left_anti").select(days, F.col("isp_region").alias("grp"), "peer_id")
    found = stayed.unionByName(ticks).distinct()
    return found.select((F.col("day") * F.lit(DAY_MS // TICK_MS)).alias("tick"), "grp", F.col("peer_id").alias("member"))


def stage_two_verdicts(
    partials: DataFrame,
    stage_one_verdicts: DataFrame,
    cfg: CascadeConfig,
    first: int,
    until: int,
    materialize: Callable[[DataFrame], DataFrame] = identity,
) -> DataFrame:
    """The verdicts of ``stage_two`` without its counts; only blamed devices are expanded to ticks."""
    spans = materialize(unexplained_spans(partials, stage_one_verdicts, cfg, until))
    return span_verdicts(spans, cfg, first, until, materialize)


def span_verdicts(
    spans: DataFrame, cfg: CascadeConfig, first: int, until: int, materialize: Callable[[DataFrame], DataFrame] = identity
) -> DataFrame:
    """Region and device verdicts from the ``spans`` of ``unexplained_spans``.

    A device has no healthy row in the horizon exactly when no stretch with healthy rows,
    lengthened by ``M - 1`` ticks, covers the tick, and some stretch with bad rows does.
    """
    start, stop, last = F.col("start"), F.col("stop"), F.col("stop") + F.lit(cfg.count_windows - 1)
    one = lambda condition: F.when(condition, 1).otherwise(0)
    bad, healthy = F.col("y_bad") > 0, F.col("y_bad") < F.col("y_all")

    events = spans.select("peer_id", F.inline(changes(start, last, bad=one(bad), healthy=one(healthy))))
    blamed = running(events, ["peer_id"], ["bad", "healthy"], until).filter((F.col("bad") > 0) & (F.col("healthy") == 0))
    blamed = blamed.select("peer_id", F.greatest("start", F.lit(first)).alias("since"), F.col("stop").alias("till"))
    blamed = materialize(blamed.filter(F.col("since") <= F.col("till")))

    # The label is the smallest region with rows in the horizon.
    own = spans.join(broadcast_if_small(blamed), "peer_id").filter((start <= F.col("till")) & (last >= F.col("since")))
    ticks = F.explode(F.sequence(F.greatest(start, F.col("since")), F.least(last, F.col("till")))).alias("tick")
    hits = own.select("peer_id", "isp_region", ticks).groupBy("peer_id", "tick").agg(F.min("isp_region").alias("grp"))

    counts = running(
        spans.select("isp_region", F.inline(changes(start, stop, d_all=F.lit(1), d_bad=one(bad)))), ["isp_region"], ["d_all", "d_bad"], until
    )
    counts = counts.select("isp_region", F.explode(F.sequence("start", "stop")).alias("tick"), "d_all", "d_bad")
    hits = hits.withColumns({"n_all": F.lit(1), "n_bad": F.lit(1)})
    return blame(attach_group_counts(hits, in_range(counts, first, until), "isp_region"), "peer_id", CID, ISP)


def diagnose_partials(
    partials: DataFrame,
    cfg: CascadeConfig,
    first: int,
    until: int,
    materialize: Callable[[DataFrame], DataFrame] = identity,
) -> DataFrame:
    """Verdict rows ``(tick, kind, member, grp)`` for ticks ``first .. until``.

    ``materialize`` cuts the lineage of what is used twice: each stage's window
    rows (read by the totals and by the distinct counts) and the stage-1
    verdicts (read by the output and by both exclusion joins).
    """
    v1 = materialize(stage_one(partials, cfg, first, until, materialize).verdicts())
    v2 = stage_two_verdicts(partials, v1, cfg, first, until, materialize)
    return v1.unionByName(v2).select(*VERDICT_COLUMNS)
