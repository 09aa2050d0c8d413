"""Named jobs over a folder of input tables.

Every function takes a session and the folder holding ``publish_msgs``,
``relay_msgs`` and ``server_lines`` (Parquet), and returns a DataFrame. Jobs
that write tables write them into a new folder under the session's checkpoint
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.fields import TICK_MS, utc_hour_of_ms
from faultline.operators import alerts, blame, quality, traffic
from faultline.operators.cascade import (
    PARTIAL_KEYS,
    CascadeConfig,
    blamed_rooms,
    blamed_servers,
    device_days,
    partials_by_threshold,
    span_verdicts,
    stage_one,
    stage_rows,
    stage_two,
    unexplained_spans,
)
from faultline.operators.correlate import RECORD, correlate, join_publish_relay, join_relay_server
from faultline.operators.decode import decode_publish, decode_relay, decode_servers
from faultline.operators.joins import broadcast_if_small
from faultline.plans.batch import (
    LogTables,
    backfill,
    joined_rows,
    partials_of,
    run_diagnosis,
    tick_span,
    verdicts_of,
)
from faultline.session import checkpointed, scratch_path
from faultline.sinks.history import HOUR
from faultline.sinks.tables import (
    PARTIALS,
    VERDICTS,
    detail_cells,
    latest_values,
    minute_table,
    read_partials,
    table,
    write_partials,
)
from faultline.sources.logs import source_messages, source_server_lines

DEFAULT = CascadeConfig()
PLAIN_WINDOW = CascadeConfig(count_windows=1)


def _logs(spark: SparkSession, root: str) -> LogTables:
    return LogTables.read(spark, root)


# --- sources and decoding ---------------------------------------------------


def source_publish(spark: SparkSession, root: str) -> DataFrame:
    """The publish topic as typed messages with their arrival minute."""
    return source_messages(_logs(spark, root).publish)


def source_relay(spark: SparkSession, root: str) -> DataFrame:
    """The relay topic as typed messages with their arrival minute."""
    return source_messages(_logs(spark, root).relay)


def source_servers(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every inventory version, exactly as stored."""
    return source_server_lines(_logs(spark, root).servers)


def decoded_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish lines split into the 35 named fields with key, region and rate."""
    return decode_publish(_logs(spark, root).publish)


def decoded_relay(spark: SparkSession, root: str) -> DataFrame:
    """Relay lines with the session key, server, port and return value."""
    return decode_relay(_logs(spark, root).relay)


def decoded_servers(spark: SparkSession, root: str) -> DataFrame:
    """Inventory lines split into server, room, province, city and carrier."""
    return decode_servers(_logs(spark, root).servers)


def bad_rate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Publish lines with a bad upload rate."""
    return traffic.filter_bad_rate(_logs(spark, root).publish)


# --- data quality -----------------------------------------------------------


def malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Messages per log and reason that cannot take part or have an odd layout."""
    logs = _logs(spark, root)
    return quality.malformed_line_report(logs.publish, logs.relay)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write unusable lines with their reason to a quarantine table, for inspection and replay."""
    logs = _logs(spark, root)
    out = table(scratch_path(spark, "quarantine"), "lines")
    quality.quarantine(logs.publish, logs.relay).write.partitionBy("reason").parquet(out)
    return spark.read.parquet(out).select("msg_id", "topic", "arrived_at", "reason", "value")


def redelivered(spark: SparkSession, root: str) -> DataFrame:
    """Lines delivered more than once under different offsets."""
    logs = _logs(spark, root)
    return quality.redelivered_messages(logs.publish, logs.relay)


def arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Hourly arrival lag profile per log, to size watermarks."""
    logs = _logs(spark, root)
    return quality.late_arrival_profile(logs.publish, logs.relay)


def minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per log and arrival minute, empty minutes included."""
    logs = _logs(spark, root)
    return quality.tick_counts(logs.publish, logs.relay)


def minute_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per minute: publish and relay volumes and matched publish lines."""
    logs = _logs(spark, root)
    return traffic.topic_tick_balance(logs.publish, logs.relay)


# --- correlation ------------------------------------------------------------


def correlated(spark: SparkSession, root: str) -> DataFrame:
    """The 42-field joined rows."""
    logs = _logs(spark, root)
    return correlate(logs.publish, logs.relay, logs.servers)


def relay_with_servers(spark: SparkSession, root: str) -> DataFrame:
    """Relay lines enriched from the inventory version in force."""
    logs = _logs(spark, root)
    return join_relay_server(logs.relay, logs.servers)


def publish_relay_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Publish lines paired with the relay lines of their key and minute."""
    logs = _logs(spark, root)
    return join_publish_relay(logs.publish, logs.relay)


def unmatched(spark: SparkSession, root: str) -> DataFrame:
    """Publish lines without a relay line in their minute."""
    logs = _logs(spark, root)
    return traffic.unmatched_publish(logs.publish, logs.relay)


def orphans(spark: SparkSession, root: str) -> DataFrame:
    """Relay lines no publish line of their minute answers."""
    logs = _logs(spark, root)
    return traffic.orphan_relay_lines(logs.publish, logs.relay)


def unknown_relay_servers(spark: SparkSession, root: str) -> DataFrame:
    """Servers with traffic that the inventory in force does not list."""
    logs = _logs(spark, root)
    return traffic.unknown_servers(logs.relay, logs.servers)


def fanout(spark: SparkSession, root: str) -> DataFrame:
    """Publish lines multiplied into several joined rows."""
    return traffic.relay_fanout(joined_rows(_logs(spark, root)))


def key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Session keys shared by several publish lines."""
    return traffic.session_key_collisions(_logs(spark, root).publish)


def region_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Devices seen under more than one ISP region."""
    return traffic.device_region_conflicts(_logs(spark, root).publish)


# --- inventory --------------------------------------------------------------


def server_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of each server's room assignment."""
    return traffic.inventory_history(_logs(spark, root).servers)


def server_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Servers listed more than once in one inventory version."""
    return traffic.inventory_conflicts(_logs(spark, root).servers)


def inventory_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Per minute and relay server: the version in force and its rooms."""
    logs = _logs(spark, root)
    return traffic.inventory_reload(logs.relay, logs.servers)


# --- traffic reports --------------------------------------------------------


def return_codes(spark: SparkSession, root: str) -> DataFrame:
    """Hourly relay return values per server."""
    return traffic.relay_return_codes(_logs(spark, root).relay)


def app_bad_share(spark: SparkSession, root: str) -> DataFrame:
    """Daily bad-upload share per app and client type."""
    return traffic.bad_share_by_app(_logs(spark, root).publish)


def worst_devices(spark: SparkSession, root: str) -> DataFrame:
    """Each day's twenty devices with the most bad uploads."""
    return traffic.top_bad_devices(_logs(spark, root).publish)


def devices_per_region_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily distinct devices per ISP region."""
    return traffic.approx_distinct_devices_per_region(_logs(spark, root).publish)


def hot_devices(spark: SparkSession, root: str) -> DataFrame:
    """Per day, devices carrying at least 1% of publish traffic."""
    return traffic.heavy_devices(_logs(spark, root).publish)


def rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Hourly approximate rate quantiles per machine room."""
    return traffic.send_rate_quantiles(stage_rows(joined_rows(_logs(spark, root))))


def partials_table(spark: SparkSession, root: str) -> DataFrame:
    """Per-tick partials, also written partitioned by tick."""
    partials = partials_of(_logs(spark, root))
    lo, hi = tick_span(partials)
    out = table(scratch_path(spark, "partials"), PARTIALS)
    if lo is not None:
        write_partials(partials, out, lo, hi)
    return partials


def history_upkeep(spark: SparkSession, root: str, keep_hours: int = 24) -> DataFrame:
    """Store the partials minute by minute, pack every hour, drop hours past their retention; what is left, per hour."""
    partials = partials_of(_logs(spark, root))
    lo, hi = tick_span(partials)
    stored = minute_table(spark, table(scratch_path(spark, "history"), PARTIALS), PARTIALS)
    if lo is not None:
        stored.write(partials, lo, hi, live=True)
        hour = hi // HOUR
        stored.pack((hour + 1) * HOUR)
        stored.expire(min((hour - keep_hours) * HOUR, hi - DEFAULT.history))
    ms = F.col("tick") * F.lit(TICK_MS)
    rows = stored.read().select(utc_hour_of_ms(ms).alias("hour"), "tick", "n_all", "n_bad", F.input_file_name().alias("file"))
    return rows.groupBy("hour").agg(
        F.count_distinct("tick").alias("n_ticks"),
        F.count("*").alias("n_rows"),
        F.sum("n_all").alias("n_all"),
        F.sum("n_bad").alias("n_bad"),
        F.count_distinct("file").alias("n_files"),
    )


def room_health(spark: SparkSession, root: str) -> DataFrame:
    """Per minute and room: uploads, bad uploads and their share."""
    return traffic.health_series(partials_of(_logs(spark, root)), "server_machine_room")


def region_health(spark: SparkSession, root: str) -> DataFrame:
    """Per minute and ISP region: uploads, bad uploads and their share."""
    return traffic.health_series(partials_of(_logs(spark, root)), "isp_region")


# --- windows and stage statistics -------------------------------------------


def _stage_one(spark: SparkSession, root: str, until_extra: int = 0):
    partials = partials_of(_logs(spark, root))
    lo, hi = tick_span(partials)
    return partials, lo, hi, stage_one(partials, DEFAULT, lo, hi + until_extra, checkpointed)


def server_sliding_window(spark: SparkSession, root: str) -> DataFrame:
    """Per server, rows and bad rows of the last hour, every minute (to the last tick plus 59)."""
    _, _, _, one = _stage_one(spark, root, DEFAULT.window - 1)
    return one.windows.groupBy("tick", "relay_ip").agg(
        F.sum("y_all").alias("n_all"), F.sum("y_bad").alias("n_bad")
    )


def server_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stage-1 stacked-window counts per server with its room label."""
    _, _, _, one = _stage_one(spark, root)
    return one.totals.select("tick", "relay_ip", F.col("grp").alias("room"), "n_all", "n_bad")


def room_distinct_servers(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct servers, and servers with bad rows, per room and window."""
    _, lo, hi, one = _stage_one(spark, root)
    d = one.distinct.filter((F.col("tick") >= F.lit(lo)) & (F.col("tick") <= F.lit(hi)))
    return d.select("tick", F.col("server_machine_room").alias("room"), "d_all", "d_bad")


def server_stats(spark: SparkSession, root: str) -> DataFrame:
    """Stage-1 member statistics: the input of room and server verdicts."""
    _, _, _, one = _stage_one(spark, root)
    return one.stats().select(
        "tick", F.col("relay_ip").alias("member"), "grp", "n_all", "n_bad", "d_all", "d_bad"
    )


def server_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Room and server verdicts per minute (stage 1 alone)."""
    _, _, _, one = _stage_one(spark, root)
    return one.verdicts()


def _stage_two(spark: SparkSession, root: str):
    partials, lo, hi, one = _stage_one(spark, root)
    v1 = checkpointed(one.verdicts())
    return partials, lo, hi, v1, stage_two(partials, v1, DEFAULT, lo, hi, checkpointed)


def device_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stage-2 stacked-window counts per device after exclusions, with its region label."""
    *_, two = _stage_two(spark, root)
    return two.totals.select("tick", "peer_id", F.col("grp").alias("isp_region"), "n_all", "n_bad")


def region_distinct_devices(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct devices, and devices with bad rows, per ISP region and window after exclusions."""
    _, lo, hi, _, two = _stage_two(spark, root)
    d = two.distinct.filter((F.col("tick") >= F.lit(lo)) & (F.col("tick") <= F.lit(hi)))
    return d.select("tick", "isp_region", "d_all", "d_bad")


def device_stats(spark: SparkSession, root: str) -> DataFrame:
    """Stage-2 member statistics: the input of region and device verdicts."""
    *_, two = _stage_two(spark, root)
    return two.stats().select(
        "tick", F.col("peer_id").alias("member"), "grp", "n_all", "n_bad", "d_all", "d_bad"
    )


def device_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Region and device verdicts per minute, once room and server faults are set aside."""
    *_, two = _stage_two(spark, root)
    return two.verdicts()


def unexplained(spark: SparkSession, root: str) -> DataFrame:
    """Per minute, the window's traffic per device and region that stage 1 does not explain."""
    *_, two = _stage_two(spark, root)
    return two.windows.select("tick", "peer_id", "isp_region", F.col("y_all").alias("n_all"), F.col("y_bad").alias("n_bad"))


def excluded(spark: SparkSession, root: str) -> DataFrame:
    """Per minute, the window's traffic per room and server that stage 1 sets aside."""
    _, _, _, one = _stage_one(spark, root)
    v1 = checkpointed(one.verdicts())
    rooms = blamed_rooms(v1).withColumn("by_room", F.lit(True))
    servers = blamed_servers(v1).withColumn("by_server", F.lit(True))
    w = one.windows.join(broadcast_if_small(rooms), ["tick", "server_machine_room"], "left")
    w = w.join(broadcast_if_small(servers), ["tick", "relay_ip"], "left")
    w = w.withColumn("by_room", F.coalesce("by_room", F.lit(False))).withColumn(
        "by_server", F.coalesce("by_server", F.lit(False))
    )
    hit = w.filter(F.col("by_room") | F.col("by_server"))
    return hit.select(
        "tick",
        "server_machine_room",
        "relay_ip",
        F.col("y_all").alias("n_all"),
        F.col("y_bad").alias("n_bad"),
        "by_room",
        "by_server",
    )


# --- the cascade ------------------------------------------------------------


def diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch job, writing every table; returns the verdicts."""
    return run_diagnosis(spark, _logs(spark, root), scratch_path(spark, "diagnosis"))


def diagnosis_plain_window(spark: SparkSession, root: str) -> DataFrame:
    """The cascade with counts over one plain one-hour window (M = 1)."""
    return verdicts_of(partials_of(_logs(spark, root), PLAIN_WINDOW), PLAIN_WINDOW)


def diagnosis_event_time(spark: SparkSession, root: str) -> DataFrame:
    """The cascade on record time rather than arrival time."""
    return verdicts_of(partials_of(_logs(spark, root), DEFAULT, RECORD))


def diagnosis_backfill(
    spark: SparkSession, root: str, first_tick: int | None = None, last_tick: int | None = None
) -> DataFrame:
    """Recompute the verdicts of ticks ``first_tick .. last_tick`` in tables that a whole run has filled.

    Only that range of the stored verdicts is replaced. Without bounds it is the four hours
    from the midpoint of the data on.
    """
    out = scratch_path(spark, "backfill")
    run_diagnosis(spark, _logs(spark, root), out)
    lo, hi = tick_span(read_partials(spark, table(out, PARTIALS)))
    first = (lo + hi) // 2 if first_tick is None else first_tick
    last = min(hi, first + 239) if last_tick is None else last_tick
    return backfill(spark, table(out, PARTIALS), table(out, VERDICTS), first, last, DEFAULT, table(out, "alerts"))


def diagnosis_until(spark: SparkSession, root: str) -> DataFrame:
    """The cascade run three hours past the last data, so quiet alerts expire."""
    partials = partials_of(_logs(spark, root))
    _, hi = tick_span(partials)
    return verdicts_of(partials, DEFAULT, hi + 180)


def _verdicts(spark: SparkSession, root: str) -> DataFrame:
    return checkpointed(verdicts_of(partials_of(_logs(spark, root))))


def alert_history(spark: SparkSession, root: str) -> DataFrame:
    """Every minute's alert rows for the four alert tables."""
    return alerts.alert_rows(_verdicts(spark, root))


def alert_cell_history(spark: SparkSession, root: str) -> DataFrame:
    """Every minute's alert rows as wide-column cells."""
    return alerts.alert_cells(_verdicts(spark, root))


def alert_runs(spark: SparkSession, root: str) -> DataFrame:
    """Alert episodes: runs of consecutive blamed minutes per subject."""
    return alerts.episodes(_verdicts(spark, root))


def alert_changes(spark: SparkSession, root: str) -> DataFrame:
    """Alerts raised and cleared per minute."""
    partials = partials_of(_logs(spark, root))
    lo, hi = tick_span(partials)
    v = checkpointed(verdicts_of(partials))
    return alerts.transitions(v, lo, hi)


def alert_days(spark: SparkSession, root: str) -> DataFrame:
    """Daily blamed subjects and blamed minutes per verdict kind."""
    return alerts.daily_summary(_verdicts(spark, root))


def room_impact(spark: SparkSession, root: str) -> DataFrame:
    """Devices and uploads through each blamed room while its alert lasted."""
    partials = partials_of(_logs(spark, root))
    v = checkpointed(verdicts_of(partials))
    return alerts.room_alert_impact(v, partials)


def device_blame(spark: SparkSession, root: str) -> DataFrame:
    """Per day and ISP region, the shares of devices blamed alone and with their region."""
    partials, lo, hi, one = _stage_one(spark, root)
    spans = checkpointed(unexplained_spans(partials, checkpointed(one.verdicts()), DEFAULT, hi))
    return blame.device_blame_share(device_days(spans, DEFAULT, lo, hi), span_verdicts(spans, DEFAULT, lo, hi, checkpointed))


def flapping_servers(spark: SparkSession, root: str) -> DataFrame:
    """Servers whose verdicts switch between server and room within an hour."""
    _, _, _, one = _stage_one(spark, root)
    stats = one.stats().select("tick", F.col("relay_ip").alias("member"), "d_all")
    return blame.server_flapping(stats, one.verdicts())


def muted_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Region and device alerts that a room or server alert of the same minute already explains."""
    partials = partials_of(_logs(spark, root))
    return blame.double_alarms(partials, checkpointed(verdicts_of(partials)), DEFAULT.window)


def server_blame_delay(spark: SparkSession, root: str) -> DataFrame:
    """How long servers had carried only bad uploads before they or their rooms were blamed."""
    partials, _, _, one = _stage_one(spark, root)
    return blame.blame_delay(partials, checkpointed(one.verdicts()))


def late_arrival_drift(spark: SparkSession, root: str) -> DataFrame:
    """Alerts that exist, or are missing, only because messages arrived late."""
    return blame.verdict_drift(_verdicts(spark, root), checkpointed(diagnosis_event_time(spark, root)))


def threshold_alerts(
    spark: SparkSession, root: str, thresholds: tuple[float, ...] = (0.4, 0.5, 0.6, 0.8)
) -> DataFrame:
    """How many alerts other bad-rate thresholds would give. The logs are correlated once for all of them."""
    limits = dict.fromkeys([*thresholds, DEFAULT.threshold])
    counts, names = partials_by_threshold(joined_rows(_logs(spark, root)), limits)
    counts = checkpointed(counts)
    at = lambda limit: checkpointed(verdicts_of(counts.select(*PARTIAL_KEYS, "n_all", F.col(names[limit]).alias("n_bad"))))
    found = {limit: at(limit) for limit in limits}
    return blame.threshold_impact({limit: found[limit] for limit in thresholds}, found[DEFAULT.threshold])


def verdict_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first ten verdicts per minute and kind, as the console preview shows them."""
    return alerts.preview(_verdicts(spark, root))


def detail_table(spark: SparkSession, root: str) -> DataFrame:
    """The detail table: one row per session key with the latest non-null values."""
    rows = correlate(*_tables(spark, root))
    return latest_values(rows.filter(F.col("row_key").isNotNull()))


def detail_table_cells(spark: SparkSession, root: str) -> DataFrame:
    """The detail table as wide-column cells."""
    return detail_cells(detail_table(spark, root))


def _tables(spark: SparkSession, root: str):
    logs = _logs(spark, root)
    return logs.publish, logs.relay, logs.servers
