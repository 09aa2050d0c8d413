"""Reports that compare verdicts, on small made-up verdicts with expected rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from builders import BASE_TICK, Messages, at, publish_line
from faultline.operators.blame import device_blame_share, server_flapping, threshold_impact, verdict_drift
from faultline.plans import queries as q
from faultline.sources.logs import PUBLISH_TOPIC
from faultline.streaming.lateness import messages_in_time, watermark_late_rows

VERDICT = "tick long, kind string, member string, grp string"


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_device_blame_share(spark):
    stats = spark.createDataFrame(
        [(0, "d1", "A"), (1, "d1", "A"), (1, "d2", "A"), (1440, "d1", "A"), (5, "d3", None)], "tick long, member string, grp string"
    )
    verdicts = spark.createDataFrame([(0, "cid", "d1", "A"), (1, "isp", "d1", "A"), (1, "isp", "d2", "A")], VERDICT)
    first, second = dt.date(1970, 1, 1), dt.date(1970, 1, 2)
    assert rows(device_blame_share(stats, verdicts)) == {
        (first, "A", 2, 1, 2, 0.5, 1.0), (second, "A", 1, 0, 0, 0.0, 0.0), (first, None, 1, 0, 0, 0.0, 0.0)
    }


def test_server_flapping(spark):
    kinds = [(1, "ip"), (2, "room"), (62, "ip"), (123, "room"), (124, "room")]  # the last change comes after 61 ticks
    verdicts = spark.createDataFrame([(t, k, "s1", "r") for t, k in kinds] + [(1, "ip", "s2", "r")], VERDICT)
    stats = spark.createDataFrame([(2, "s1", 0), (62, "s1", 3), (1, "s1", 0)], "tick long, member string, d_all long")
    assert rows(server_flapping(stats, verdicts)) == {("s1", 1, 1, 2, 2, 62)}


def test_verdict_drift_counts_subjects_once(spark):
    arrival = spark.createDataFrame([(1, "room", "s1", "r"), (1, "room", "s2", "r"), (2, "room", "s1", "r"), (1, "ip", "s1", "r")], VERDICT)
    record = spark.createDataFrame([(1, "room", "s3", "r"), (3, "room", "s1", "r")], VERDICT)
    assert rows(verdict_drift(arrival, record)) == {("room", "r", 1, 1, 1), ("ip", "s1", 0, 1, 0)}


def test_threshold_impact_lists_every_kind(spark):
    now = spark.createDataFrame([(1, "ip", "s1", "r"), (2, "ip", "s1", "r")], VERDICT)
    other = spark.createDataFrame([(2, "ip", "s1", "r"), (3, "ip", "s2", "r"), (3, "cid", "d", "A")], VERDICT)
    got = rows(threshold_impact({0.4: other, 0.5: now}, now))
    low, usual = Decimal("0.400"), Decimal("0.500")
    assert got == {
        (low, "ip", 2, 2, 1, 1), (low, "cid", 1, 1, 1, 0), (low, "room", 0, 0, 0, 0), (low, "isp", 0, 0, 0, 0),
        (usual, "ip", 1, 2, 0, 0), (usual, "cid", 0, 0, 0, 0), (usual, "room", 0, 0, 0, 0), (usual, "isp", 0, 0, 0, 0),
    }


def test_threshold_of_the_cascade_changes_nothing(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {r["kind"]: r for r in q.threshold_alerts(spark, root, (0.5,)).collect()}
    minutes = {(r["tick"], r["kind"], r["grp"] if r["kind"] in ("room", "isp") else r["member"]) for r in q.diagnosis(spark, root).collect()}
    for kind, row in got.items():
        assert (row["n_alert_minutes"], row["n_added"], row["n_dropped"]) == (sum(m[1] == kind for m in minutes), 0, 0)


def test_watermark_drops_only_late_minutes(spark, scratch):
    m = Messages()
    line = lambda minute: publish_line("d", (BASE_TICK + minute) * 60_000 + 5, "0.1")
    batches = [[line(0), line(30)], [line(31)], [line(18), line(20), line(21), "junk"]]
    for minute, lines in enumerate(batches):
        for text in lines:
            m.add(PUBLISH_TOPIC, text, at(BASE_TICK + 40 + minute))
    log, _ = m.frames(spark)
    for minute in range(len(batches)):
        log.filter(log.arrived_at == at(BASE_TICK + 40 + minute)).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    kept = messages_in_time(spark, f"{scratch}/in", scratch, files_per_trigger=1)
    # the first file ends with minute 30, so the third one loses minutes that end by 21
    got = watermark_late_rows(log, kept).first()
    assert (got["n_messages"], got["n_no_time"]) == (7, 1)
    assert got["n_late"] == 2
