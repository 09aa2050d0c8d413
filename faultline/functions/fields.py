"""Column expressions for the positional, U+0001-separated log layouts.

Every log line is plain text split on the control character U+0001. Field ``i``
is piece ``i`` of the split (0-based), or null when the line is shorter; extra
pieces are ignored and text is never trimmed or re-encoded. All helpers here
return built-in Spark column expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "\x01"
TICK_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Publish-log layout: the 35 field names in position order (0-based).
# 'time_toal' is spelled as the log producer spells it.
PUBLISH_FIELDS = [
    "peer_id", "app_id", "beat", "bitrate", "broker", "client_type", "create_at",
    "framerate", "geoip", "host", "input_type", "ip", "log_len", "log_type", "msg_cmd",
    "port", "public_ip_area", "public_ip_cc", "public_ip_city", "public_ip_code",
    "public_ip_continent", "public_ip_country", "public_ip_en", "public_ip_isp",
    "public_ip_latitude", "public_ip_longitude", "public_ip_prov", "send_rate",
    "send_time", "session", "tags", "time_toal", "timestamp", "viewers", "wait_time",
]

# Relay-log positions the correlation reads. Position 23 is read as the port
# although it carries an area code; the layout is kept as the producer writes it.
RELAY_POSITIONS = {
    "peer_id": 0,
    "returnvalue": 9,
    "timestamp": 12,
    "relay_ip": 22,
    "relay_port": 23,
}

# Inventory line layout: server, machine room, province, city, carrier.
SERVER_FIELDS = [
    "relay_ip", "server_machine_room", "server_ip_prov", "server_ip_city", "server_ip_isp",
]

# The joined (detail) row: 35 publish fields, three relay fields, four server fields.
RELAY_JOINED = ["relay_ip", "relay_port", "returnvalue"]
SERVER_JOINED = SERVER_FIELDS[1:]
DETAIL_FIELDS = PUBLISH_FIELDS + RELAY_JOINED + SERVER_JOINED

# Piece counts of well-formed lines: the field count plus one for the trailing separator.
PUBLISH_PIECES = len(PUBLISH_FIELDS) + 1
RELAY_PIECES = 27

_NUMBER = r"^[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*\z"
_WHOLE = r"^-?[0-9]+\z"


def pieces(text: Column) -> Column:
    """Split a line on U+0001, keeping empty trailing pieces."""
    return F.split(text, SEPARATOR, -1)


def field(parts: Column, i: int) -> Column:
    """Piece ``i`` of a split line, null when the line is shorter."""
    return F.get(parts, i)


def piece(text: Column, i: int) -> Column:
    """Piece ``i`` of a line that is not split, for steps that need one or two pieces only."""
    last = F.substring_index(F.substring_index(text, SEPARATOR, i + 1), SEPARATOR, -1)
    return last if i == 0 else F.when(F.substring_index(text, SEPARATOR, i) != text, last)


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def tick_of_ms(ms: Column) -> Column:
    """Minute number ``floor(epoch_ms / 60000)``."""
    return F.floor(ms / F.lit(TICK_MS)).cast("long")


def tick_of(ts: Column) -> Column:
    return tick_of_ms(epoch_ms(ts))


def tick_start(tick: Column) -> Column:
    """The instant a tick starts."""
    return F.timestamp_millis(tick * F.lit(TICK_MS))


def utc_date_of_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value, independent of the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(ms / F.lit(DAY_MS)).cast("int"))


def utc_hour_of_ms(ms: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(HOUR_MS)))


def utc_text_of_ms(ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, independent of the session time zone."""
    secs = F.floor(ms / F.lit(1000)).cast("long")
    day_secs = F.pmod(secs, F.lit(86_400))
    return F.concat(
        F.date_format(utc_date_of_ms(ms), "yyyy-MM-dd"),
        F.lit(" "),
        F.format_string(
            "%02d:%02d:%02d",
            F.floor(day_secs / 3600).cast("int"),
            F.floor(F.pmod(day_secs, F.lit(3600)) / 60).cast("int"),
            F.pmod(day_secs, F.lit(60)).cast("int"),
        ),
    )


def session_key(peer_id: Column, timestamp: Column) -> Column:
    """``device-timestamp``; null when either part is null."""
    return F.concat(peer_id, F.lit("-"), timestamp)


def isp_region(isp: Column, prov: Column, city: Column) -> Column:
    """``carrier-province-city``; null when any part is null, empty parts stay empty."""
    return F.concat(isp, F.lit("-"), prov, F.lit("-"), city)


def parse_rate(text: Column) -> Column:
    """Upload rate as a 32-bit float.

    Decimal or exponent notation with optional surrounding blanks parses; ``NaN``
    gives NaN; anything else (empty, ``null``, ``0,71``) gives null.
    """
    trimmed = F.btrim(text, F.lit(" \t"))
    return (
        F.when(text.rlike(_NUMBER), trimmed.try_cast("float"))
        .when(trimmed == F.lit("NaN"), F.lit(float("nan")).cast("float"))
        .otherwise(F.lit(None).cast("float"))
    )


def is_bad(rate: Column, threshold: float = 0.5) -> Column:
    """A bad upload: rate strictly above the threshold, NaN and null excluded."""
    return F.coalesce((rate > F.lit(threshold).cast("float")) & ~F.isnan(rate), F.lit(False))


def whole_number(text: Column) -> Column:
    """Text read as a whole number (long), null unless it is an integer literal."""
    return F.when(text.rlike(_WHOLE), text.try_cast("long"))
