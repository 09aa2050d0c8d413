"""Decode broker messages and inventory lines into named columns.

Decoding is a pure projection: one ``split`` per line and positional ``get``
calls, all inside code generation. Nothing is trimmed or re-encoded, the texts
``null`` and the empty string are ordinary values, and a missing piece is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.fields import (
    PUBLISH_FIELDS,
    RELAY_POSITIONS,
    SERVER_FIELDS,
    TICK_MS,
    epoch_ms,
    field,
    is_bad,
    isp_region,
    parse_rate,
    pieces,
    session_key,
    tick_of,
    whole_number,
)
from faultline.sources.logs import distinct_messages


def split_lines(messages: DataFrame) -> DataFrame:
    """Replace the line ``value`` by its ``parts``, so that each line is split once.

    Split within the columns that read it, a line above a distinct would be split anew for every field.
    """
    return messages.withColumn("parts", pieces(F.col("value"))).drop("value")


def publish_columns(parts: Column, threshold: float = 0.5) -> list[Column]:
    """Session key, ISP region, parsed rate, bad flag and the 35 named publish fields of a split line."""
    named = [field(parts, i).alias(name) for i, name in enumerate(PUBLISH_FIELDS)]
    rate = parse_rate(field(parts, 27))
    return [
        session_key(field(parts, 0), field(parts, 32)).alias("row_key"),
        isp_region(field(parts, 23), field(parts, 26), field(parts, 18)).alias("isp_region"),
        rate.alias("rate"),
        is_bad(rate, threshold).alias("bad"),
        *named,
    ]


def relay_columns(parts: Column) -> list[Column]:
    """Session key and the relay fields the correlation reads, of a split line."""
    return [
        session_key(field(parts, 0), field(parts, 12)).alias("row_key"),
        *[field(parts, i).alias(name) for name, i in RELAY_POSITIONS.items()],
    ]


def record_tick(timestamp_text: Column) -> Column:
    """Minute of the record's own timestamp (epoch ms text); null unless a whole number."""
    ms = whole_number(timestamp_text)
    return F.floor(ms / F.lit(TICK_MS)).cast("long")


def decode_publish(messages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per publish message: key, region, rate, bad flag and the 35 fields."""
    msgs = split_lines(distinct_messages(messages))
    return msgs.select("msg_id", tick_of(F.col("arrived_at")).alias("tick"), *publish_columns(F.col("parts"), threshold))


def decode_relay(messages: DataFrame) -> DataFrame:
    """One row per relay message with the session key, server, port and return value."""
    msgs = split_lines(distinct_messages(messages))
    out = msgs.select("msg_id", tick_of(F.col("arrived_at")).alias("tick"), *relay_columns(F.col("parts")))
    return out.select("msg_id", "tick", "row_key", "peer_id", "returnvalue", "timestamp", "relay_ip", "relay_port")


def decode_servers(lines: DataFrame) -> DataFrame:
    """Split inventory lines into their five fields; lines with an empty server field are skipped.

    Comment lines, duplicates and conflicting lines are all kept; a trailing
    carriage return stays in the last piece.
    """
    parts = pieces(F.col("line"))
    out = lines.select(
        "file_version",
        "valid_from",
        "line_no",
        *[field(parts, i).alias(name) for i, name in enumerate(SERVER_FIELDS)],
    )
    return out.filter(F.col("relay_ip") != F.lit(""))


def inventory_versions(lines: DataFrame) -> DataFrame:
    """The dated inventory versions as tick ranges ``[from_tick, to_tick)``.

    A version is in force at a tick when it has the greatest ``valid_from`` not
    after the tick's start, i.e. from ``ceil(valid_from / 60 s)`` up to the next
    version's first tick. The table holds one row per file version (a handful),
    so the unpartitioned window runs over a bounded input.
    """
    versions = lines.groupBy("file_version").agg(F.min("valid_from").alias("valid_from"))
    first = F.ceil(epoch_ms(F.col("valid_from")) / F.lit(TICK_MS)).cast("long")
    versions = versions.withColumn("from_tick", first)
    order = Window.orderBy("valid_from", "file_version")
    return versions.withColumn("to_tick", F.lead("from_tick").over(order))


def in_force(tick: Column, from_tick: Column, to_tick: Column) -> Column:
    return (tick >= from_tick) & (to_tick.isNull() | (tick < to_tick))
