"""Data-quality reports over the raw logs: malformed lines, quarantine, redeliveries, lateness.

They explain why traffic does or does not reach the cascade. All are grouped
aggregations with map-side combining, so a hot value (for example many empty
lines) is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.fields import (
    PUBLISH_PIECES,
    RELAY_PIECES,
    epoch_ms,
    field,
    parse_rate,
    pieces,
    session_key,
    tick_of,
    utc_hour_of_ms,
    whole_number,
)
from faultline.sources.logs import PUBLISH_TOPIC, RELAY_TOPIC, distinct_messages

NO_KEY, NO_RATE, NO_SERVER, FIELD_COUNT = "no_key", "no_rate", "no_server", "field_count"
PUBLISH_REASONS = [NO_KEY, NO_RATE, FIELD_COUNT]
RELAY_REASONS = [NO_KEY, NO_SERVER, FIELD_COUNT]


def _publish_flags() -> list[Column]:
    parts = pieces(F.col("value"))
    return [
        session_key(field(parts, 0), field(parts, 32)).isNull().alias(NO_KEY),
        parse_rate(field(parts, 27)).isNull().alias(NO_RATE),
        (F.size(parts) != F.lit(PUBLISH_PIECES)).alias(FIELD_COUNT),
    ]


def _relay_flags() -> list[Column]:
    parts = pieces(F.col("value"))
    return [
        session_key(field(parts, 0), field(parts, 12)).isNull().alias(NO_KEY),
        field(parts, 22).isNull().alias(NO_SERVER),
        (F.size(parts) != F.lit(RELAY_PIECES)).alias(FIELD_COUNT),
    ]


def _reason_counts(flags: DataFrame, topic: str, reasons: list[str]) -> DataFrame:
    counts = flags.agg(*[F.count(F.when(F.col(r), F.lit(1))).alias(r) for r in reasons])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).cast("long").alias("n_messages")) for r in reasons])
        ).alias("_r")
    )
    return stacked.select(F.lit(topic).alias("topic"), "_r.reason", "_r.n_messages")


def malformed_line_report(publish_msgs: DataFrame, relay_msgs: DataFrame) -> DataFrame:
    """Per log and reason, the messages left out or with an unexpected layout; zero rows included."""
    pub = _reason_counts(distinct_messages(publish_msgs, *_publish_flags()), PUBLISH_TOPIC, PUBLISH_REASONS)
    rel = _reason_counts(distinct_messages(relay_msgs, *_relay_flags()), RELAY_TOPIC, RELAY_REASONS)
    return pub.unionByName(rel)


def quarantine(publish_msgs: DataFrame, relay_msgs: DataFrame) -> DataFrame:
    """Messages that cannot enter either stage, with the first reason that applies."""
    pub = publish_msgs.select("*", *_publish_flags()).withColumn(
        "reason", F.when(F.col(NO_KEY), F.lit(NO_KEY)).when(F.col(NO_RATE), F.lit(NO_RATE))
    )
    rel = relay_msgs.select("*", *_relay_flags()).withColumn(
        "reason", F.when(F.col(NO_KEY), F.lit(NO_KEY)).when(F.col(NO_SERVER), F.lit(NO_SERVER))
    )
    cols = ["msg_id", "topic", "arrived_at", "reason", "value"]
    bad = [distinct_messages(x.filter(F.col("reason").isNotNull()), "msg_id", "arrived_at", "reason", "value") for x in (pub, rel)]
    return bad[0].unionByName(bad[1]).select(*cols)


def redelivered_messages(*logs: DataFrame) -> DataFrame:
    """Lines delivered more than once under different offsets, per topic and exact value."""
    out = None
    for log in logs:
        per_msg = log.groupBy("topic", "value", "kafka_partition", "kafka_offset").agg(
            F.min("arrived_at").alias("arrived_at")
        )
        groups = per_msg.groupBy("topic", "value").agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        groups = groups.filter(F.col("n_messages") >= 2)
        out = groups if out is None else out.unionByName(groups)
    return out


def record_ms(topic_col: Column, value_col: Column) -> Column:
    """The record's own time in epoch ms, from a line of either log."""
    parts = pieces(value_col)
    ts = F.when(topic_col == F.lit(RELAY_TOPIC), field(parts, 12)).otherwise(field(parts, 32))
    return whole_number(ts)


def late_arrival_profile(*logs: DataFrame) -> DataFrame:
    """Per log and arrival hour: how far arrival lags the record's own timestamp."""
    out = None
    for log in logs:
        arrived = epoch_ms(F.col("arrived_at"))
        rows = distinct_messages(
            log,
            utc_hour_of_ms(arrived).alias("hour"),
            (arrived - record_ms(F.col("topic"), F.col("value"))).alias("delay_ms"),
        ).filter(F.col("delay_ms").isNotNull())
        agg = rows.groupBy("topic", "hour").agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count(F.when(F.col("delay_ms") > 60_000, F.lit(1))).alias("n_late_minute"),
            F.count(F.when(F.col("delay_ms") > 3_600_000, F.lit(1))).alias("n_late_hour"),
            F.count(F.when(F.col("delay_ms") < 0, F.lit(1))).alias("n_ahead"),
            F.max("delay_ms").alias("max_delay_ms"),
        )
        out = agg if out is None else out.unionByName(agg)
    return out


def tick_counts(*logs: DataFrame) -> DataFrame:
    """Messages per topic and arrival minute, from each topic's first minute to its last, gaps as zero."""
    out = None
    for log in logs:
        msgs = distinct_messages(log, tick_of(F.col("arrived_at")).alias("tick"))
        per_tick = msgs.groupBy("topic", "tick").agg(
            F.count(F.lit(1)).alias("n_messages")
        )
        span = per_tick.groupBy("topic").agg(F.min("tick").alias("_lo"), F.max("tick").alias("_hi"))
        grid = span.select("topic", F.explode(F.sequence("_lo", "_hi")).alias("tick"))
        dense = grid.join(per_tick, ["topic", "tick"], "left").select(
            "topic", "tick", F.coalesce("n_messages", F.lit(0)).cast("long").alias("n_messages")
        )
        out = dense if out is None else out.unionByName(dense)
    return out

