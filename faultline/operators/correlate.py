"""Correlate the publish log with the relay log and the server inventory.

``relay ⟕ inventory`` is a stream-to-table enrichment: the inventory is small
(servers x versions) and is broadcast after a size check. ``publish ⟕ relay``
joins two large inputs on (session key, tick); both sides are hash-partitioned
on that key once and de-duplicated inside that partitioning, so the duplicate
removal and the join share one shuffle per side. Publish lines without a key
are salted with their message id, so they spread over all partitions instead of
piling into the partition of the null key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.fields import DETAIL_FIELDS, SERVER_JOINED, piece, pieces, session_key, tick_of
from faultline.operators.decode import (
    decode_servers,
    in_force,
    inventory_versions,
    publish_columns,
    record_tick,
    relay_columns,
    split_lines,
)
from faultline.operators.joins import broadcast_if_small
from faultline.sources.logs import MESSAGE_IDENTITY, distinct_messages

ARRIVAL = "arrival"
RECORD = "record"


def _tick(time: str, record_ts: Column) -> Column:
    if time == ARRIVAL:
        return tick_of(F.col("arrived_at"))
    if time == RECORD:
        return record_tick(record_ts)
    raise ValueError(f"time must be '{ARRIVAL}' or '{RECORD}', got {time!r}")


def attach_inventory(relay: DataFrame, server_lines: DataFrame) -> DataFrame:
    """Left-join relay rows (with ``tick`` and ``relay_ip``) to the inventory version in force.

    Adds ``file_version`` (the version in force, null before the first one) and
    the four server columns; a server listed twice in that version gives two
    rows, and an unknown server leaves the server columns null.
    """
    versions = broadcast_if_small(inventory_versions(server_lines).select("file_version", "from_tick", "to_tick"))
    servers = broadcast_if_small(
        decode_servers(server_lines).select(
            F.col("file_version").alias("_sv"), F.col("relay_ip").alias("_sip"), *SERVER_JOINED
        )
    )
    with_version = relay.join(
        versions, in_force(relay["tick"], versions["from_tick"], versions["to_tick"]), "left"
    ).drop("from_tick", "to_tick")
    joined = with_version.join(
        servers,
        (with_version["file_version"] == servers["_sv"]) & (with_version["relay_ip"] == servers["_sip"]),
        "left",
    )
    return joined.drop("_sv", "_sip")


def _relay_side(relay_msgs: DataFrame, server_lines: DataFrame, time: str) -> DataFrame:
    value = F.col("value")
    raw = relay_msgs.select(
        *MESSAGE_IDENTITY,
        F.col("msg_id").alias("relay_msg_id"),
        "value",
        _tick(time, piece(value, 12)).alias("tick"),
        session_key(piece(value, 0), piece(value, 12)).alias("_jk"),
        F.lit(True).alias("_keyed"),
        # A hash stands for the line, so that repeats are found without shuffling its text.
        F.xxhash64("value").alias("_line"),
    )
    raw = split_lines(raw.filter(F.col("_jk").isNotNull() & F.col("tick").isNotNull()))
    known = [c for c in raw.columns if c != "parts"]
    rows = raw.select(*known, *relay_columns(F.col("parts"))).drop("row_key", "peer_id", "timestamp")
    return attach_inventory(rows.repartition("_jk", "tick").distinct().drop("_line"), server_lines)


def _publish_side(publish_msgs: DataFrame, time: str) -> DataFrame:
    """Each publish line once, still whole, with its join key."""
    value = F.col("value")
    row_key = session_key(piece(value, 0), piece(value, 32))
    raw = publish_msgs.select(
        *MESSAGE_IDENTITY,
        "msg_id",
        "value",
        _tick(time, piece(value, 32)).alias("tick"),
        # keyless lines are salted with their place in the broker (never equal to a relay key: _keyed differs)
        F.coalesce(row_key, F.concat_ws(":", "kafka_partition", "kafka_offset")).alias("_jk"),
        row_key.isNotNull().alias("_keyed"),
    )
    if time == RECORD:
        raw = raw.filter(F.col("tick").isNotNull())
    # Copies of a message are whole-row repeats, so a hash distinct over the raw columns
    # removes them; it groups on the join key too, so it reuses the join's partitioning.
    return raw.repartition("_jk", "tick").distinct()


def _row_key() -> Column:
    """The session key of a publish line from its join key; null for lines without one."""
    return F.when(F.col("_keyed"), F.col("_jk")).alias("row_key")


def correlate_rows(
    publish_msgs: DataFrame,
    relay_msgs: DataFrame,
    server_lines: DataFrame,
    time: str = ARRIVAL,
    threshold: float = 0.5,
) -> DataFrame:
    """All joined rows with the publish extras (rate, bad, isp_region) and the relay message id."""
    pub = _publish_side(publish_msgs, time)
    relay = _relay_side(relay_msgs, server_lines, time).select(
        "_jk", "_keyed", "tick", "relay_msg_id", "file_version", "relay_ip", "relay_port", "returnvalue", *SERVER_JOINED
    )
    # Lines are split after the join, so that it sorts one text a line, not one for each field.
    joined = split_lines(pub.join(relay, ["_jk", "_keyed", "tick"], "left"))
    return joined.select(
        *MESSAGE_IDENTITY,
        "msg_id",
        "tick",
        _row_key(),
        *publish_columns(F.col("parts"), threshold)[1:],
        *[c for c in relay.columns if c not in ("_jk", "_keyed", "tick")],
    )


def correlate(
    publish_msgs: DataFrame,
    relay_msgs: DataFrame,
    server_lines: DataFrame,
    time: str = ARRIVAL,
    threshold: float = 0.5,
) -> DataFrame:
    """The 42-field joined rows: one per publish message and matching relay row.

    A publish message matches the relay messages of equal non-null session key
    and equal tick; k matches give k rows and none gives one row with the relay
    and server columns null. Relay messages with no publish partner vanish.
    """
    rows = correlate_rows(publish_msgs, relay_msgs, server_lines, time, threshold)
    return rows.select("msg_id", "tick", "row_key", *DETAIL_FIELDS)


def join_relay_server(relay_msgs: DataFrame, server_lines: DataFrame) -> DataFrame:
    """Each relay message enriched with its server's room and location from the version in force."""
    msgs = split_lines(distinct_messages(relay_msgs))
    rows = msgs.select("msg_id", tick_of(F.col("arrived_at")).alias("tick"), *relay_columns(F.col("parts")))
    out = attach_inventory(rows, server_lines)
    return out.select(
        "msg_id", "tick", "row_key", "relay_ip", "relay_port", "returnvalue", "file_version", *SERVER_JOINED
    )


def join_publish_relay(publish_msgs: DataFrame, relay_msgs: DataFrame) -> DataFrame:
    """Publish messages paired with the relay messages of equal session key and tick."""
    pub = _publish_side(publish_msgs, ARRIVAL).select("_jk", "_keyed", "tick", "msg_id", _row_key())
    rel = relay_msgs.select(
        *MESSAGE_IDENTITY,
        F.col("msg_id").alias("relay_msg_id"),
        tick_of(F.col("arrived_at")).alias("tick"),
        relay_columns(pieces(F.col("value")))[0],
    ).filter(F.col("row_key").isNotNull())
    rel = rel.select("relay_msg_id", "tick", F.col("row_key").alias("_jk"), F.lit(True).alias("_keyed"), *MESSAGE_IDENTITY)
    rel = rel.repartition("_jk", "tick").dropDuplicates(["_jk", "tick", *MESSAGE_IDENTITY])
    out = pub.join(rel.select("_jk", "_keyed", "tick", "relay_msg_id"), ["_jk", "_keyed", "tick"], "left")
    return out.select(F.col("msg_id").alias("publish_msg_id"), "relay_msg_id", "tick", "row_key")

