"""Field decoding, rate parsing, message de-duplication and the correlation joins."""

import math

from pyspark.sql import functions as F

from builders import Messages, at, publish_line, relay_line, server_line, servers_frame
from faultline.functions.fields import SEPARATOR, parse_rate, utc_text_of_ms
from faultline.operators.correlate import correlate, join_publish_relay, join_relay_server
from faultline.operators.decode import decode_publish, decode_relay, decode_servers, inventory_versions
from faultline.sources.logs import PUBLISH_TOPIC, RELAY_TOPIC


def test_rate_parsing(spark):
    texts = ["0.6", "0.5", "0.50000001", "NaN", "", "null", "-1", "0,71", " 0.66", "6.5e-1", ".7", "1e", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", parse_rate(F.col("t")).alias("r")).collect())
    assert abs(got["0.6"] - 0.6) < 1e-6
    assert got["0.5"] == 0.5 and got["0.50000001"] == 0.5
    assert math.isnan(got["NaN"])
    assert got[""] is None and got["null"] is None and got["0,71"] is None and got["1e"] is None
    assert got["-1"] == -1.0
    assert abs(got[" 0.66"] - 0.66) < 1e-6 and abs(got["6.5e-1"] - 0.65) < 1e-6 and abs(got[".7"] - 0.7) < 1e-6


def test_utc_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        row = spark.range(1).select(utc_text_of_ms(F.lit(1778457613291)).alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["s"] == "2026-05-11 00:00:13"


def build_logs(spark):
    m = Messages()
    # odd rows: a truncated line, an empty line, an extra field and an exact copy
    m.add(PUBLISH_TOPIC, publish_line("d1", 1000, "0.6"), at(10, 1))
    m.copy_last(PUBLISH_TOPIC)
    m.add(PUBLISH_TOPIC, publish_line("d2", 2000, "0.1", extra="junk"), at(10, 2))
    m.add(PUBLISH_TOPIC, publish_line("d3", 3000, "NaN"), at(10, 3))
    m.add(PUBLISH_TOPIC, "d4" + SEPARATOR + "app", at(10, 4))
    m.add(PUBLISH_TOPIC, "", at(10, 5))
    m.add(PUBLISH_TOPIC, publish_line("d5", 5000, "0.7"), at(11, 1))
    m.add(RELAY_TOPIC, relay_line("d1", 1000, "10.0.0.1"), at(10, 6))
    m.add(RELAY_TOPIC, relay_line("d1", 1000, "10.0.0.2"), at(10, 7))
    m.add(RELAY_TOPIC, relay_line("d2", 2000, "10.9.9.9"), at(10, 8))
    m.add(RELAY_TOPIC, relay_line("d5", 5000, "10.0.0.1"), at(12, 1))
    m.add(RELAY_TOPIC, relay_line("d7", 7000, "10.0.0.1"), at(10, 9))
    pub, rel = m.frames(spark)
    servers = servers_frame(
        spark,
        [
            (1, at(0), [server_line("10.0.0.1", "r1"), server_line("10.0.0.1", "r1"), server_line("10.0.0.2", "r2"), ""]),
            (2, at(11, 30), [server_line("10.0.0.1", "r3") + "\r", "#comment"]),
        ],
    )
    return pub, rel, servers


def test_decode_publish(spark):
    pub, _, _ = build_logs(spark)
    rows = {r["msg_id"]: r for r in decode_publish(pub).collect()}
    assert len(rows) == 6  # the exact copy counts once
    by_peer = {r["peer_id"]: r for r in rows.values()}
    assert by_peer["d1"]["row_key"] == "d1-1000" and by_peer["d1"]["bad"] is True
    assert by_peer["d1"]["isp_region"] == "isp-prov-city" and by_peer["d1"]["wait_time"] == ""
    assert by_peer["d2"]["wait_time"] == "" and by_peer["d2"]["bad"] is False
    assert math.isnan(by_peer["d3"]["rate"]) and by_peer["d3"]["bad"] is False
    assert by_peer["d4"]["app_id"] == "app" and by_peer["d4"]["row_key"] is None and by_peer["d4"]["beat"] is None
    assert by_peer[""]["row_key"] is None and by_peer[""]["rate"] is None


def test_decode_relay_and_servers(spark):
    _, rel, servers = build_logs(spark)
    relay = decode_relay(rel).collect()
    assert {r["relay_ip"] for r in relay} == {"10.0.0.1", "10.0.0.2", "10.9.9.9"}
    assert all(r["relay_port"] == "140100" for r in relay)
    decoded = decode_servers(servers).collect()
    assert len(decoded) == 5  # the empty line is skipped; the comment line stays
    assert any(r["server_ip_isp"] == "isp\r" for r in decoded)
    versions = {r["file_version"]: (r["from_tick"], r["to_tick"]) for r in inventory_versions(servers).collect()}
    assert versions[1] == (0, 12) and versions[2] == (12, None)


def test_correlation_multiplies_and_keeps_unmatched(spark):
    pub, rel, servers = build_logs(spark)
    rows = correlate(pub, rel, servers).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r["row_key"], []).append(r)
    # two relay lines, one of them on a server listed twice: 3 joined rows
    assert len(by_key["d1-1000"]) == 3
    assert sorted(r["server_machine_room"] for r in by_key["d1-1000"]) == ["r1", "r1", "r2"]
    # unknown server: server columns null, relay columns kept
    (d2,) = by_key["d2-2000"]
    assert d2["relay_ip"] == "10.9.9.9" and d2["server_machine_room"] is None
    # relay line in another minute: no match
    (d5,) = by_key["d5-5000"]
    assert d5["relay_ip"] is None
    # keyless publish lines appear once each; orphan relay lines vanish
    assert len(by_key[None]) == 2 and "d7-7000" not in by_key
    assert len(rows) == 3 + 1 + 1 + 1 + 2


def test_join_publish_relay_and_relay_server(spark):
    pub, rel, servers = build_logs(spark)
    pairs = join_publish_relay(pub, rel).collect()
    assert len(pairs) == 7 and sum(r["relay_msg_id"] is not None for r in pairs) == 3
    enriched = {(r["row_key"], r["relay_ip"], r["server_machine_room"], r["file_version"]) for r in join_relay_server(rel, servers).collect()}
    assert ("d5-5000", "10.0.0.1", "r3", 2) in enriched  # the version reloaded before tick 12
    assert ("d2-2000", "10.9.9.9", None, 1) in enriched


def test_each_line_is_split_once(spark):
    msgs = Messages()
    msgs.add(PUBLISH_TOPIC, publish_line("d1", 1, "0.6"), at(1))
    publish, _ = msgs.frames(spark)
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = decode_publish(publish)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count("split(") == 1
