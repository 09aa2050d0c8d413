"""Builders of small, made-up log lines and message tables for the tests.

All values here are invented for the tests; they only follow the line layouts.
"""

from __future__ import annotations

import datetime as dt

from faultline.functions.fields import PUBLISH_FIELDS, SEPARATOR
from faultline.sources.logs import MESSAGE_SCHEMA, PUBLISH_TOPIC, RELAY_TOPIC, SERVER_LINE_SCHEMA

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
BASE_TICK = 29_000_000


def at(tick: int, second: int = 0) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=tick * 60_000 + second * 1000)


def publish_line(peer_id, ts, rate, isp="isp", prov="prov", city="city", app="app", extra=None, **fields):
    values = {name: "null" for name in PUBLISH_FIELDS}
    values.update(
        peer_id=peer_id, app_id=app, public_ip_isp=isp, public_ip_prov=prov, public_ip_city=city,
        send_rate=rate, timestamp=str(ts), wait_time="",
    )
    values.update(fields)
    pieces = [values[name] for name in PUBLISH_FIELDS]
    if extra is not None:
        pieces.append(extra)
    return SEPARATOR.join(pieces) + SEPARATOR


def relay_line(peer_id, ts, relay_ip, returnvalue="0", port="140100"):
    pieces = ["x"] * 26
    pieces[0] = peer_id
    pieces[9] = returnvalue
    pieces[12] = str(ts)
    pieces[22] = relay_ip
    pieces[23] = port
    return SEPARATOR.join(pieces) + SEPARATOR


def server_line(relay_ip, room, prov="prov", city="city", isp="isp"):
    return SEPARATOR.join([relay_ip, room, prov, city, isp])


class Messages:
    """Accumulates broker messages for both topics with unique offsets."""

    def __init__(self):
        self.rows = {PUBLISH_TOPIC: [], RELAY_TOPIC: []}
        self.next_id = 1

    def add(self, topic, value, arrived, partition=0):
        rows = self.rows[topic]
        row = (self.next_id, topic, partition, len(rows), arrived, None, value)
        self.next_id += 1
        rows.append(row)
        return row

    def copy_last(self, topic):
        self.rows[topic].append(self.rows[topic][-1])

    def frames(self, spark):
        return (
            spark.createDataFrame(self.rows[PUBLISH_TOPIC], MESSAGE_SCHEMA),
            spark.createDataFrame(self.rows[RELAY_TOPIC], MESSAGE_SCHEMA),
        )


def servers_frame(spark, versions):
    """versions: list of (file_version, valid_from datetime, [lines])."""
    rows = []
    line_id = 1
    for version, valid_from, lines in versions:
        for i, line in enumerate(lines, start=1):
            rows.append((line_id, version, valid_from, i, line))
            line_id += 1
    return spark.createDataFrame(rows, SERVER_LINE_SCHEMA)
