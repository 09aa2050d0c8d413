"""The streaming job equals the batch job, across micro-batch splits and a restart; sinks are idempotent."""

import random

from pyspark.sql import functions as F

from builders import BASE_TICK, Messages, at, publish_line, relay_line, server_line, servers_frame
from faultline.operators.alerts import alert_log, episodes
from faultline.operators.cascade import CascadeConfig, diagnose_partials, tick_partials
from faultline.operators.correlate import correlate_rows
from faultline.sinks.tables import (
    latest_values,
    read_alert_tables,
    read_detail,
    read_partials,
    read_verdicts,
    replace_alert_tables,
    write_verdicts,
)
from faultline.sources.logs import MESSAGE_SCHEMA, PUBLISH_TOPIC, RELAY_TOPIC, SERVER_LINE_SCHEMA, stream_messages
from faultline.streaming.diagnosis import DiagnosisStream
from faultline.streaming.replay import arrival_bounds, slice_of, write_clock

CFG = CascadeConfig(window=5, count_windows=5)
SERVERS = {"10.0.0.1": "r1", "10.0.0.2": "r1", "10.0.0.3": "r2"}


def made_up_logs(seed=7, minutes=40):
    """Invented traffic: a few devices on three servers, with a bad room for a while and odd lines."""
    rng = random.Random(seed)
    m = Messages()
    ts = 1
    for minute in range(minutes):
        for dev in ["d1", "d2", "d3", "d4"]:
            if rng.random() < 0.6:
                continue
            server = rng.choice(list(SERVERS))
            bad = (SERVERS[server] == "r1" and 10 <= minute < 20) or (dev == "d4" and minute >= 30)
            rate = "0.6" if bad else rng.choice(["0.1", "0.2", "NaN"])
            region = "A" if dev in ("d1", "d2") else "B"
            ts += 1
            m.add(PUBLISH_TOPIC, publish_line(dev, ts, rate, isp=region), at(BASE_TICK + minute, rng.randint(0, 50)))
            if rng.random() < 0.1:
                m.copy_last(PUBLISH_TOPIC)
            m.add(RELAY_TOPIC, relay_line(dev, ts, server), at(BASE_TICK + minute, 55))
        m.add(PUBLISH_TOPIC, "junk", at(BASE_TICK + minute, 58))
    return m


def inventory(spark):
    lines = [server_line(ip, room) for ip, room in SERVERS.items()]
    return servers_frame(spark, [(1, at(0), lines)])


def write_in_order(df, folder, n):
    """Append the messages in arrival order as ``n`` files, oldest first."""
    ticks = sorted({r["t"] for r in df.select((F.floor(F.unix_millis("arrived_at") / 60000)).alias("t")).collect()})
    edges = [ticks[int(i * len(ticks) / n)] for i in range(n)] + [ticks[-1] + 1]
    t = F.floor(F.unix_millis("arrived_at") / 60000)
    for lo, hi in zip(edges, edges[1:]):
        df.filter((t >= lo) & (t < hi)).coalesce(1).write.mode("append").parquet(folder)


def batch_result(spark, pub, rel, srv):
    partials = tick_partials(correlate_rows(pub, rel, srv)).cache()
    lo, hi = partials.agg(F.min("tick"), F.max("tick")).first()
    verdicts = {tuple(r) for r in diagnose_partials(partials, CFG, lo, hi).collect()}
    return partials, verdicts, hi


def start_job(spark, scratch, srv_path):
    return DiagnosisStream(
        spark,
        publish_dir=f"{scratch}/in_pub",
        relay_dir=f"{scratch}/in_rel",
        inventory_path=srv_path,
        out=f"{scratch}/out",
        cfg=CFG,
        lateness_ms=0,
        max_files_per_trigger=1,
    )


def test_stream_equals_batch(spark, scratch):
    m = made_up_logs()
    pub, rel = m.frames(spark)
    srv = inventory(spark)
    srv_path = f"{scratch}/servers"
    srv.write.parquet(srv_path)
    partials, verdicts, last = batch_result(spark, pub, rel, srv)
    assert {v[1] for v in verdicts} >= {"room", "cid"}

    job = start_job(spark, scratch, srv_path)
    write_in_order(pub, job.publish_dir, 5)
    write_in_order(rel, job.relay_dir, 5)
    job.run_to_end()

    assert {tuple(r) for r in job.verdicts().collect()} == verdicts
    assert sorted(map(tuple, read_partials(spark, job.path("partials")).collect())) == sorted(map(tuple, partials.collect()))
    alerts = {(r["alert_table"], r["subject"]) for r in read_alert_tables(spark, job.path("alerts")).collect()}
    want = {(k, g if k in ("room", "isp") else mbr) for t, k, mbr, g in verdicts if t == last}
    assert alerts == want
    joined = correlate_rows(pub, rel, srv).filter(F.col("row_key").isNotNull())
    assert sorted(map(tuple, read_detail(spark, job.path("detail")).collect())) == sorted(
        map(tuple, latest_values(joined).collect())
    )


def test_stream_restart_keeps_history(spark, scratch):
    m = made_up_logs(seed=11)
    pub, rel = m.frames(spark)
    srv = inventory(spark)
    srv_path = f"{scratch}/servers"
    srv.write.parquet(srv_path)
    _, verdicts, _ = batch_result(spark, pub, rel, srv)

    job = start_job(spark, scratch, srv_path)
    t = F.floor(F.unix_millis("arrived_at") / 60000)
    cut = BASE_TICK + 17
    write_in_order(pub.filter(t < cut), job.publish_dir, 2)
    write_in_order(rel.filter(t < cut), job.relay_dir, 2)
    first = job.start()
    first.awaitTermination()
    # messages that arrive while the job is stopped
    write_in_order(pub.filter(t >= cut), job.publish_dir, 3)
    write_in_order(rel.filter(t >= cut), job.relay_dir, 3)
    again = start_job(spark, scratch, srv_path)
    again.run_to_end()
    assert {tuple(r) for r in again.verdicts().collect()} == verdicts


def test_lagging_partition_loses_nothing(spark, scratch):
    """One half of each log is read to its end before the other half begins, with a restart in between."""
    pub, rel = made_up_logs(seed=5).frames(spark)
    srv = inventory(spark)
    srv_path = f"{scratch}/servers"
    srv.write.parquet(srv_path)
    partials, verdicts, _ = batch_result(spark, pub, rel, srv)
    job = start_job(spark, scratch, srv_path)
    half = F.col("kafka_offset") % 2
    for part in (0, 1):
        pub.filter(half == part).coalesce(1).write.mode("append").parquet(job.publish_dir)
        rel.filter(half == part).coalesce(1).write.mode("append").parquet(job.relay_dir)
        job.start().awaitTermination()
        job = start_job(spark, scratch, srv_path)
    job.run_to_end()
    assert {tuple(r) for r in job.verdicts().collect()} == verdicts
    assert sorted(map(tuple, read_partials(spark, job.path("partials")).collect())) == sorted(map(tuple, partials.collect()))


def test_alerts_clear_in_a_total_outage(spark, scratch):
    """The clock alone goes on after minute 17; one half of the publish log is only read after that."""
    pub, rel = made_up_logs(seed=3, minutes=17).frames(spark)
    srv = inventory(spark)
    srv.write.parquet(f"{scratch}/servers")
    partials = tick_partials(correlate_rows(pub, rel, srv)).cache()
    lo, hi = partials.agg(F.min("tick"), F.max("tick")).first()
    quiet = CFG.window + CFG.count_windows - 1
    expected = episodes(diagnose_partials(partials, CFG, lo, hi + quiet))
    expected = {(r.kind, r.subject, r.first_tick, r.last_tick + 1) for r in expected.collect()}
    assert max(cleared for *_, cleared in expected) > hi + 1

    half = F.col("kafka_offset") % 2
    for n, part in enumerate((pub.filter(half == 0), pub.filter(half == 1))):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in_pub")
        if n == 0:
            rel.coalesce(1).write.parquet(f"{scratch}/in_rel")
        bounds = ((BASE_TICK + 17 + n * quiet) * 60_000,) * 2
        write_clock(spark, f"{scratch}/clock", bounds, 1, 60_000 * (n * 3))
        job = start_job(spark, scratch, f"{scratch}/servers")
        job.clock = stream_messages(spark, f"{scratch}/clock", 1)
        job.start().awaitTermination()
        open_alerts = alert_log(job.tables["changes"].read()).filter("cleared_tick is null").count()
        assert (open_alerts > 0) is (n == 0)
    assert {tuple(r) for r in alert_log(job.tables["changes"].read()).collect()} == expected
    assert read_alert_tables(spark, job.path("alerts")).count() == 0
    closings = job.tables["closings"].read().agg(F.min("tick"), F.max("tick"), F.count("*"), F.min("work_ms")).first()
    assert closings[:3] == (lo, hi + quiet, hi + quiet - lo + 1) and closings[3] >= 0


def test_verdict_ranges_replace_only_their_ticks(spark, scratch):
    path = f"{scratch}/verdicts"
    rows = [(t, "room", "s1", "r1") for t in range(100, 110)]
    v = spark.createDataFrame(rows, "tick long, kind string, member string, grp string")
    write_verdicts(v, path, 100, 109)
    write_verdicts(v, path, 100, 109)  # a repeated write changes nothing
    assert read_verdicts(spark, path).count() == 10
    empty = spark.createDataFrame([], "tick long, kind string, member string, grp string")
    write_verdicts(empty, path, 103, 105)  # a backfill that finds no verdicts clears its range
    ticks = sorted(r["tick"] for r in read_verdicts(spark, path).collect())
    assert ticks == [100, 101, 102, 106, 107, 108, 109]
    write_verdicts(v.filter(F.col("tick") == 104), path, 104, 104)
    assert sorted(r["tick"] for r in read_verdicts(spark, path).collect()) == [100, 101, 102, 104, 106, 107, 108, 109]


def test_alert_tables_empty_without_alerts(spark, scratch):
    v = spark.createDataFrame([(5, "ip", "s1", "r1"), (6, "cid", "d1", "A")], "tick long, kind string, member string, grp string")
    replace_alert_tables(v, 5, scratch)
    assert {(r[0], r[2]) for r in read_alert_tables(spark, scratch).collect()} == {("ip", "s1")}
    replace_alert_tables(v, 7, scratch)
    assert read_alert_tables(spark, scratch).count() == 0


def test_alerts_are_worked_out_once_for_all_tables(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def counted(row):
        seen.add(1)
        return row

    rows = spark.sparkContext.parallelize([(5, "ip", "s1", "r1"), (5, "room", "s2", "r2"), (5, "cid", "d1", "A")], 1).map(counted)
    replace_alert_tables(spark.createDataFrame(rows, "tick long, kind string, member string, grp string"), 5, scratch)
    assert {(r[0], r[2]) for r in read_alert_tables(spark, scratch).collect()} == {("ip", "s1"), ("room", "r2"), ("cid", "d1")}
    assert seen.value == 3


def test_slices_share_out_the_log_and_skip_what_lies_outside(spark, scratch):
    m = Messages()
    for second in range(10):
        m.add(PUBLISH_TOPIC, "made up", at(BASE_TICK, second))
    m.frames(spark)[0].write.parquet(f"{scratch}/log")
    log = spark.read.parquet(f"{scratch}/log")
    slices = [slice_of(log, arrival_bounds(log), i, 3) for i in range(3)]
    assert [s.count() for s in slices] == [4, 3, 3]
    assert "GreaterThanOrEqual(arrived_at" in slices[1]._jdf.queryExecution().executedPlan().toString()


def test_server_lines_schema_is_declared():
    assert [f.name for f in SERVER_LINE_SCHEMA] == ["line_id", "file_version", "valid_from", "line_no", "line"]


def test_only_a_broker_batch_is_cached(spark, scratch, monkeypatch):
    cached = []
    monkeypatch.setattr(DiagnosisStream, "_land", lambda job, batch, batch_id: cached.append(batch.is_cached))
    monkeypatch.setattr(DiagnosisStream, "_reopen", lambda *args: None)
    line = (1, PUBLISH_TOPIC, 0, 1, at(BASE_TICK), None, "")
    for i, source in enumerate((None, spark.range(1))):
        batch = spark.createDataFrame([line], MESSAGE_SCHEMA)
        DiagnosisStream(spark, None, None, "", f"{scratch}/{i}", source=source).process(batch, 0)
    assert cached == [False, True]
