"""The cascade on hand-sized cases, on random inputs against the brute-force model, and on real tables."""

import random

import pytest
from pyspark.sql import functions as F

from cascade_model import model_verdicts
from faultline.operators.cascade import (
    PARTIAL_COLUMNS,
    CascadeConfig,
    device_days,
    diagnose_partials,
    partials_by_threshold,
    stage_one,
    stage_two,
    tick_partials,
    unexplained_spans,
)
from faultline.operators.correlate import correlate_rows
from faultline.sources.logs import read_messages, read_server_lines, table_path

PARTIAL_SCHEMA = "tick long, peer_id string, isp_region string, relay_ip string, server_machine_room string, n_all long, n_bad long"


def partials_frame(spark, rows):
    """rows: (tick, device, region, server, room, bad) per joined row; aggregated to partials."""
    agg = {}
    for tick, dev, region, server, room, bad in rows:
        key = (tick, dev, region, server, room)
        n_all, n_bad = agg.get(key, (0, 0))
        agg[key] = (n_all + 1, n_bad + int(bad))
    data = [(*k, a, b) for k, (a, b) in agg.items()]
    return spark.createDataFrame(data, PARTIAL_SCHEMA), data


def parse(spec):
    """'d1/A/s1/r1!@70' -> (70, 'd1', 'A', 's1', 'r1', True)."""
    tick = 0
    if "@" in spec:
        spec, t = spec.split("@")
        tick = int(t)
    bad = spec.endswith("!")
    dev, region, server, room = spec.rstrip("!").split("/")
    return (tick, dev, region, server, room, bad)


def expand(kind, members, grp, first, last):
    return {(t, kind, m, grp) for m in members for t in range(first, last + 1)}


CASES = {
    "isp_fault": (
        ["d1/A/s1/r1!", "d2/A/s1/r1!", "d3/A/s1/r1!", "d4/B/s1/r1"],
        {60: [("isp", ["d1", "d2", "d3"], "A", 0, 118)], 1: [("isp", ["d1", "d2", "d3"], "A", 0, 59)]},
    ),
    "room_fault_hides_devices": (
        ["d1/A/s1/r1!", "d2/A/s2/r1!", "d3/A/s3/r2"],
        {60: [("room", ["s1", "s2"], "r1", 0, 118)], 1: [("room", ["s1", "s2"], "r1", 0, 59)]},
    ),
    "server_fault_then_silence": (
        ["d1/A/s1/r1!", "d2/A/s2/r1"],
        {60: [("ip", ["s1"], "r1", 0, 59), ("room", ["s1"], "r1", 60, 118)], 1: [("ip", ["s1"], "r1", 0, 59)]},
    ),
    "device_fault_then_silence": (
        ["d1/A/s1/r1!", "d2/A/s1/r1"],
        {60: [("cid", ["d1"], "A", 0, 59), ("isp", ["d1"], "A", 60, 118)], 1: [("cid", ["d1"], "A", 0, 59)]},
    ),
    "partly_bad_sibling": (
        ["d1/A/s1/r1!", "d2/A/s2/r1!", "d2/A/s2/r1", "d3/B/s2/r1"],
        {60: [("room", ["s1"], "r1", 0, 118)], 1: [("room", ["s1"], "r1", 0, 59)]},
    ),
    "old_healthy_row_delays_alert": (
        ["d1/A/s1/r1", "d1/A/s1/r1!@70"],
        {60: [("room", ["s1"], "r1", 119, 188), ("isp", ["d1"], "A", 119, 177)], 1: [("room", ["s1"], "r1", 70, 129)]},
    ),
    "mixed_traffic": (["d1/A/s1/r1!", "d1/A/s1/r1"], {60: [], 1: []}),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("m", [60, 1])
def test_hand_cases(spark, name, m):
    specs, expected = CASES[name]
    rows = [parse(s) for s in specs]
    # every row gets its own timestamp, so no two rows collapse
    df, data = partials_frame(spark, rows)
    cfg = CascadeConfig(window=60, count_windows=m)
    got = {tuple(r) for r in diagnose_partials(df, cfg, 0, 250).collect()}
    want = set()
    for kind, members, grp, first, last in expected[m]:
        want |= expand(kind, members, grp, first, last)
    assert got == want
    assert got == model_verdicts(data, 60, m, first=0, until=250)


def random_rows(rng, n_rows, span):
    devices = [f"d{i}" for i in range(rng.randint(2, 6))]
    servers = {f"s{i}": f"r{rng.randint(0, 2)}" for i in range(rng.randint(2, 5))}
    regions = ["A", "B", "C"]
    home = {d: rng.choice(regions) for d in devices}
    rows = []
    for _ in range(n_rows):
        d = rng.choice(devices)
        region = home[d] if rng.random() < 0.9 else rng.choice(regions)
        s = rng.choice(list(servers))
        room = servers[s] if rng.random() < 0.95 else "r9"
        rows.append((rng.randint(0, span), d, region, s, room, rng.random() < 0.4))
    return rows


@pytest.mark.parametrize("seed", range(6))
def test_random_inputs_match_model(spark, seed):
    rng = random.Random(seed)
    window = rng.choice([2, 3, 5, 8])
    count_windows = rng.choice([1, 2, window])
    rows = random_rows(rng, rng.randint(10, 60), 40)
    df, data = partials_frame(spark, rows)
    lo = min(r[0] for r in rows)
    hi = max(r[0] for r in rows) + rng.choice([0, 5, 30])
    cfg = CascadeConfig(window=window, count_windows=count_windows)
    got = {tuple(r) for r in diagnose_partials(df, cfg, lo, hi).collect()}
    assert got == model_verdicts(data, window, count_windows, first=lo, until=hi)


def test_real_tables_match_model(spark, data_dir):
    root = f"{data_dir}/odd"
    pub = read_messages(spark, table_path(root, "publish_msgs"))
    rel = read_messages(spark, table_path(root, "relay_msgs"))
    srv = read_server_lines(spark, table_path(root, "server_lines"))
    partials = tick_partials(correlate_rows(pub, rel, srv)).cache()
    data = [tuple(r) for r in partials.select(*PARTIAL_COLUMNS).collect()]
    lo, hi = partials.agg(F.min("tick"), F.max("tick")).first()
    got = {tuple(r) for r in diagnose_partials(partials, CascadeConfig(), lo, hi).collect()}
    want = model_verdicts(data)
    assert got == want
    assert {k for _, k, _, _ in got} == {"room", "ip", "isp", "cid"}


def test_device_days_follow_the_statistics(spark):
    pick = random.Random(5)
    # Some devices change region, and d0 has rows without one.
    rows = [
        (pick.randrange(1400, 1480), f"d{d}", None if d == 0 and pick.random() < 0.5 else pick.choice("AB"[: 1 + d % 2]), f"s{pick.randrange(3)}", "r1", pick.random() < 0.7)
        for d in range(6)
        for _ in range(5)
    ]
    partials, _ = partials_frame(spark, rows)
    cfg, first, until = CascadeConfig(window=7, count_windows=5), 1400, 1480
    found = stage_one(partials, cfg, first, until).verdicts()
    stats = stage_two(partials, found, cfg, first, until).stats().select("tick", "grp", "peer_id").collect()
    days = device_days(unexplained_spans(partials, found, cfg, until), cfg, first, until).collect()
    assert sorted(map(str, {(t // 1440 * 1440, grp, member) for t, grp, member in stats})) == sorted(str(tuple(r)) for r in days)


def test_device_counts_add_up_all_servers_at_once(spark):
    partials, _ = partials_frame(spark, [(t, "d1", "A", f"s{t % 3}", f"r{t % 2}", t % 4 == 0) for t in range(100, 112)])
    cfg = CascadeConfig(window=7, count_windows=5)
    spans = unexplained_spans(partials, stage_one(partials, cfg, 100, 130).verdicts().localCheckpoint(), cfg, 130)
    # One window finds the blamed stretches and one sums the device's rows; none runs per device and server.
    windows = [line for line in spans._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window [" in line]
    assert len(windows) == 2


def test_partials_for_several_thresholds_in_one_pass(spark):
    rates = [0.3, 0.45, 0.5, 0.55, 0.9, float("nan"), None]
    joined = spark.createDataFrame(
        [(1, "k", "d", "A", "s", "r", rate) for rate in rates],
        "tick long, row_key string, peer_id string, isp_region string, relay_ip string, server_machine_room string, rate float",
    )
    counts, names = partials_by_threshold(joined, [0.4, 0.5, 0.8])
    row = counts.first()
    assert (row["n_all"], [row[names[limit]] for limit in (0.4, 0.5, 0.8)]) == (6, [4, 2, 1])
