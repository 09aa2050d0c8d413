"""Traffic and inventory reports beside the cascade.

Health series, correlation gaps, inventory checks, daily app and device
rankings and approximate dashboards. Each is a declarative aggregation or join
that Catalyst plans; none passes rows through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.fields import TICK_MS, epoch_ms, field, pieces, tick_of, utc_date_of_ms, utc_hour_of_ms
from faultline.operators.decode import (
    decode_publish,
    decode_relay,
    decode_servers,
    in_force,
    inventory_versions,
    publish_columns,
)
from faultline.operators.joins import broadcast_if_small
from faultline.sources.logs import distinct_messages


def _day(ts_col="arrived_at"):
    return utc_date_of_ms(epoch_ms(F.col(ts_col)))


def filter_bad_rate(publish_msgs: DataFrame) -> DataFrame:
    """Publish lines whose upload rate is bad: strictly above 0.5 as a 32-bit float, NaN excluded."""
    d = decode_publish(publish_msgs)
    return d.filter(F.col("bad")).select("msg_id", "tick", "row_key", "send_rate", "rate")


def _keyed_ticks(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("row_key").isNotNull()).select("row_key", "tick").distinct()


def unmatched_publish(publish_msgs: DataFrame, relay_msgs: DataFrame) -> DataFrame:
    """Keyed publish messages with no relay message of equal key in their minute."""
    pub = decode_publish(publish_msgs).filter(F.col("row_key").isNotNull()).select("msg_id", "tick", "row_key")
    rel = decode_relay(relay_msgs)
    lonely = pub.join(_keyed_ticks(rel), ["row_key", "tick"], "left_anti")
    keys = rel.filter(F.col("row_key").isNotNull()).select("row_key").distinct().withColumn("relay_elsewhere", F.lit(True))
    out = lonely.join(keys, "row_key", "left")
    return out.select("msg_id", "tick", "row_key", F.coalesce("relay_elsewhere", F.lit(False)).alias("relay_elsewhere"))


def orphan_relay_lines(publish_msgs: DataFrame, relay_msgs: DataFrame) -> DataFrame:
    """Keyed relay messages that no publish message of their minute answers."""
    rel = decode_relay(relay_msgs).filter(F.col("row_key").isNotNull()).select("msg_id", "tick", "row_key")
    pub = decode_publish(publish_msgs)
    lonely = rel.join(_keyed_ticks(pub), ["row_key", "tick"], "left_anti")
    keys = pub.filter(F.col("row_key").isNotNull()).select("row_key").distinct().withColumn("publish_elsewhere", F.lit(True))
    out = lonely.join(keys, "row_key", "left")
    return out.select(
        "msg_id", "tick", "row_key", F.coalesce("publish_elsewhere", F.lit(False)).alias("publish_elsewhere")
    )


def unknown_servers(relay_msgs: DataFrame, server_lines: DataFrame) -> DataFrame:
    """Relay servers carrying traffic but missing from the inventory version in force."""
    rel = decode_relay(relay_msgs).filter(F.col("relay_ip").isNotNull()).select("tick", "relay_ip")
    versions = broadcast_if_small(inventory_versions(server_lines).select("file_version", "from_tick", "to_tick"))
    rel = rel.join(versions, in_force(rel["tick"], versions["from_tick"], versions["to_tick"]), "left").select(
        "tick", "relay_ip", "file_version"
    )
    listed = decode_servers(server_lines).select("file_version", "relay_ip").distinct()
    missing = rel.join(broadcast_if_small(listed), ["file_version", "relay_ip"], "left_anti")
    per_server = missing.groupBy("relay_ip").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("tick").alias("first_tick"), F.max("tick").alias("last_tick")
    )
    anywhere = listed.select("relay_ip").distinct().withColumn("in_any_version", F.lit(True))
    out = per_server.join(broadcast_if_small(anywhere), "relay_ip", "left")
    return out.select(
        "relay_ip", "n_messages", "first_tick", "last_tick", F.coalesce("in_any_version", F.lit(False)).alias("in_any_version")
    )


def relay_fanout(joined_rows: DataFrame) -> DataFrame:
    """Publish messages that became two or more joined rows (repeated relay or inventory lines)."""
    per_msg = joined_rows.groupBy("msg_id", "tick", "row_key").agg(
        F.count_distinct("relay_msg_id").alias("n_relay"), F.count(F.lit(1)).alias("n_rows")
    )
    return per_msg.filter(F.col("n_rows") >= 2).select("msg_id", "tick", "row_key", "n_relay", "n_rows")


def session_key_collisions(publish_msgs: DataFrame) -> DataFrame:
    """Session keys carried by several publish messages (the detail table keeps one row per key)."""
    msgs = distinct_messages(publish_msgs)
    rows = msgs.select("value", tick_of(F.col("arrived_at")).alias("tick"), publish_columns(pieces(F.col("value")))[0])
    rows = rows.filter(F.col("row_key").isNotNull())
    per_value = rows.groupBy("row_key", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.min("tick").alias("_lo"), F.max("tick").alias("_hi")
    )
    per_key = per_value.groupBy("row_key").agg(
        F.sum("_n").alias("n_messages"),
        F.count(F.lit(1)).alias("n_values"),
        F.min("_lo").alias("first_tick"),
        F.max("_hi").alias("last_tick"),
    )
    return per_key.filter(F.col("n_messages") >= 2)


def topic_tick_balance(publish_msgs: DataFrame, relay_msgs: DataFrame) -> DataFrame:
    """Per minute: publish and relay volumes and how many publish lines found a relay line."""
    pub = decode_publish(publish_msgs).select("tick", "row_key")
    rel = decode_relay(relay_msgs).select("tick", "row_key")
    n_pub = pub.groupBy("tick").agg(F.count(F.lit(1)).alias("n_publish"))
    n_rel = rel.groupBy("tick").agg(F.count(F.lit(1)).alias("n_relay"))
    matched = pub.filter(F.col("row_key").isNotNull()).join(
        _keyed_ticks(rel), ["row_key", "tick"], "left_semi"
    )
    n_match = matched.groupBy("tick").agg(F.count(F.lit(1)).alias("n_matched"))
    per_tick = n_pub.join(n_rel, "tick", "full")
    span = per_tick.agg(F.min("tick").alias("_lo"), F.max("tick").alias("_hi"))
    grid = span.select(F.explode(F.sequence("_lo", "_hi")).alias("tick"))
    out = grid.join(per_tick, "tick", "left").join(n_match, "tick", "left")
    return out.select(
        "tick",
        F.coalesce("n_publish", F.lit(0)).cast("long").alias("n_publish"),
        F.coalesce("n_relay", F.lit(0)).cast("long").alias("n_relay"),
        F.coalesce("n_matched", F.lit(0)).cast("long").alias("n_matched"),
    )


def device_region_conflicts(publish_msgs: DataFrame) -> DataFrame:
    """Devices reported under two or more ISP regions (exact text comparison)."""
    d = decode_publish(publish_msgs).filter(F.col("peer_id").isNotNull() & F.col("isp_region").isNotNull())
    per_region = d.groupBy("peer_id", "isp_region").agg(F.min("tick").alias("_lo"), F.max("tick").alias("_hi"))
    per_device = per_region.groupBy("peer_id").agg(
        F.count(F.lit(1)).alias("n_regions"),
        F.array_sort(F.collect_list("isp_region")).alias("regions"),
        F.min("_lo").alias("first_tick"),
        F.max("_hi").alias("last_tick"),
    )
    return per_device.filter(F.col("n_regions") >= 2)


def relay_return_codes(relay_msgs: DataFrame) -> DataFrame:
    """Hourly relay return values per server."""
    parts = pieces(F.col("value"))
    d = distinct_messages(
        relay_msgs,
        utc_hour_of_ms(epoch_ms(F.col("arrived_at"))).alias("hour"),
        field(parts, 22).alias("relay_ip"),
        field(parts, 9).alias("returnvalue"),
    )
    return d.groupBy("hour", "relay_ip", "returnvalue").agg(F.count(F.lit(1)).alias("n_messages"))


def _publish_daily(publish_msgs: DataFrame, *names: str) -> DataFrame:
    """The UTC day and the named fields of every publish message."""
    fields = publish_msgs.select("*", F.struct(*publish_columns(pieces(F.col("value")))).alias("line"))
    return distinct_messages(fields, _day().alias("day"), *(F.col(f"line.{name}") for name in names))


def bad_share_by_app(publish_msgs: DataFrame) -> DataFrame:
    """Daily share of bad uploads per app and client type, over messages with a rate."""
    d = _publish_daily(publish_msgs, "app_id", "client_type", "rate", "bad").filter(F.col("rate").isNotNull())
    agg = d.groupBy("day", "app_id", "client_type").agg(
        F.count(F.lit(1)).alias("n_all"), F.count(F.when(F.col("bad"), F.lit(1))).alias("n_bad")
    )
    return agg.withColumn("bad_share", F.col("n_bad") / F.col("n_all"))


def top_bad_devices(publish_msgs: DataFrame, k: int = 20) -> DataFrame:
    """Each day's ``k`` devices with the most bad uploads (ties by device id)."""
    d = _publish_daily(publish_msgs, "peer_id", "rate", "bad").filter(F.col("peer_id").isNotNull())
    per_device = d.groupBy("day", "peer_id").agg(
        F.count(F.when(F.col("bad"), F.lit(1))).alias("n_bad"),
        F.count(F.when(F.col("rate").isNotNull(), F.lit(1))).alias("n_all"),
    ).filter(F.col("n_bad") > 0)
    order = Window.partitionBy("day").orderBy(F.col("n_bad").desc(), F.col("peer_id").asc())
    ranked = per_device.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= F.lit(k)).select("day", "rank", "peer_id", "n_bad", "n_all")


def health_series(partials: DataFrame, key: str) -> DataFrame:
    """Per minute and ``key`` (a room or an ISP region): uploads, bad uploads and their share."""
    agg = partials.groupBy("tick", key).agg(F.sum("n_all").alias("n_all"), F.sum("n_bad").alias("n_bad"))
    return agg.withColumn("bad_share", F.col("n_bad") / F.col("n_all"))


def approx_distinct_devices_per_region(publish_msgs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily distinct devices per ISP region, estimated with HyperLogLog++ (relative error ``rsd``)."""
    d = _publish_daily(publish_msgs, "isp_region", "peer_id").filter(F.col("isp_region").isNotNull())
    return d.groupBy("day", "isp_region").agg(F.approx_count_distinct("peer_id", rsd).alias("n_devices"))


def heavy_devices(publish_msgs: DataFrame, share: float = 0.01) -> DataFrame:
    """Per day, the devices with at least ``share`` of that day's keyed publish messages.

    Counts per device are exact (a grouped count combined map-side), which is
    cheaper than a sketch at this key cardinality and never misses a hot key.
    """
    d = _publish_daily(publish_msgs, "peer_id").filter(F.col("peer_id").isNotNull())
    per_device = d.groupBy("day", "peer_id").agg(F.count(F.lit(1)).alias("n_messages"))
    per_day = per_device.groupBy("day").agg(F.sum("n_messages").alias("_n"))
    out = per_device.join(per_day, "day")
    return out.filter(F.col("n_messages") >= F.col("_n") * F.lit(share)).select("day", "peer_id", "n_messages")


def send_rate_quantiles(joined_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Hourly approximate median, 90th and 99th percentile of the upload rate per machine room."""
    rows = joined_rows.filter(~F.isnan("rate"))
    rows = rows.select(utc_hour_of_ms(F.col("tick") * F.lit(TICK_MS)).alias("hour"), "server_machine_room", "rate")
    agg = rows.groupBy("hour", "server_machine_room").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("rate", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "hour",
        "server_machine_room",
        "n_rows",
        F.col("_q")[0].cast("float").alias("p50"),
        F.col("_q")[1].cast("float").alias("p90"),
        F.col("_q")[2].cast("float").alias("p99"),
    )


def inventory_conflicts(server_lines: DataFrame) -> DataFrame:
    """Servers listed more than once in one inventory version."""
    s = decode_servers(server_lines)
    per_server = s.groupBy("file_version", "relay_ip").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.array_sort(F.collect_set("server_machine_room")).alias("rooms"),
    )
    per_server = per_server.withColumn("n_rooms", F.size("rooms").cast("long"))
    return per_server.filter(F.col("n_lines") >= 2).select("file_version", "relay_ip", "n_lines", "n_rooms", "rooms")


def inventory_history(server_lines: DataFrame) -> DataFrame:
    """Validity intervals of each server's room assignment across the dated versions."""
    versions = inventory_versions(server_lines)
    order = Window.orderBy("valid_from", "file_version")
    versions = versions.select(
        "file_version",
        "valid_from",
        F.row_number().over(order).alias("_seq"),
        F.lead("valid_from").over(order).alias("_next_from"),
    )
    pairs = (
        decode_servers(server_lines)
        .filter(F.col("server_machine_room").isNotNull())
        .select("file_version", "relay_ip", "server_machine_room")
        .distinct()
        .join(broadcast_if_small(versions), "file_version")
    )
    island = Window.partitionBy("relay_ip", "server_machine_room").orderBy("_seq")
    runs = pairs.withColumn("_island", F.col("_seq") - F.row_number().over(island))
    agg = runs.groupBy("relay_ip", "server_machine_room", "_island").agg(
        F.min_by("valid_from", "_seq").alias("valid_from"),
        F.max_by("_next_from", "_seq").alias("valid_to"),
    )
    return agg.select("relay_ip", "server_machine_room", "valid_from", "valid_to")


def inventory_reload(relay_msgs: DataFrame, server_lines: DataFrame) -> DataFrame:
    """Per minute and relay server: the inventory version in force and the rooms it lists."""
    rel = decode_relay(relay_msgs).filter(F.col("relay_ip").isNotNull()).select("tick", "relay_ip").distinct()
    versions = broadcast_if_small(inventory_versions(server_lines).select("file_version", "from_tick", "to_tick"))
    rel = rel.join(versions, in_force(rel["tick"], versions["from_tick"], versions["to_tick"]), "left").select(
        "tick", "relay_ip", "file_version"
    )
    rooms = decode_servers(server_lines).groupBy("file_version", "relay_ip").agg(
        F.array_sort(F.collect_set("server_machine_room")).alias("rooms")
    )
    out = rel.join(broadcast_if_small(rooms), ["file_version", "relay_ip"], "left")
    empty = F.array().cast("array<string>")
    return out.select("tick", "relay_ip", "file_version", F.coalesce("rooms", empty).alias("rooms"))
