"""Reports on muted and slow alarms against a tick-by-tick model, on made-up traffic."""

import random
from collections import defaultdict

import pytest

from faultline.operators.blame import blame_delay, double_alarms

PARTIAL = "tick long, peer_id string, isp_region string, relay_ip string, server_machine_room string, n_all long, n_bad long"
VERDICT = "tick long, kind string, member string, grp string"


def model_double_alarms(partials, verdicts, window):
    out = set()
    for tick, kind, member, grp in verdicts:
        if kind not in ("isp", "cid"):
            continue
        bad = [p for p in partials if p[1] == member and p[6] and tick - window < p[0] <= tick]
        rooms = {v[3] for v in verdicts if v[:2] == (tick, "room")} & {p[4] for p in bad}
        servers = {v[2] for v in verdicts if v[:2] == (tick, "ip")} & {p[3] for p in bad}
        if bad and all(p[4] in rooms or p[3] in servers for p in bad):
            out.add((tick, kind, member, grp, sum(p[6] for p in bad), tuple(sorted(rooms)), tuple(sorted(servers))))
    return out


def model_blame_delay(partials, verdicts):
    blamed = defaultdict(dict)
    for tick, kind, member, grp in verdicts:
        if kind in ("ip", "room"):
            blamed[member][tick] = (kind, grp)
    out = set()
    for server, ticks in blamed.items():
        own = [p for p in partials if p[3] == server]
        for first in (t for t in ticks if t - 1 not in ticks):
            last = first
            while last + 1 in ticks:
                last += 1
            healthy = max((p[0] for p in own if p[0] <= first and p[5] > p[6]), default=-1)
            rows = [p for p in own if healthy < p[0] <= first]
            if rows:
                fault = min(p[0] for p in rows)
                counts = (sum(p[5] for p in rows), len({p[1] for p in rows}))
                out.add((server, first, last, *ticks[first], fault, first - fault, *counts))
    return out


@pytest.fixture(scope="module")
def traffic():
    rng = random.Random(8)
    partials = {}
    for _ in range(500):
        key = (rng.randrange(60), f"d{rng.randrange(12)}", rng.choice("AB"), f"s{rng.randrange(5)}", f"r{rng.randrange(3)}")
        n = rng.randrange(1, 4)
        partials[key] = (n, n if rng.random() < 0.8 else 0)
    verdicts = {}
    for tick in range(60):
        for i in range(5):
            if rng.random() < 0.6:
                verdicts[tick, f"s{i}"] = (rng.choice(["ip", "room"]), f"r{rng.randrange(3)}")
        for i in range(12):
            if rng.random() < 0.5:
                verdicts[tick, f"d{i}"] = (rng.choice(["isp", "cid"]), rng.choice("AB"))
    return [(*k, *v) for k, v in partials.items()], [(t, kind, m, grp) for (t, m), (kind, grp) in verdicts.items()]


def test_double_alarms_equal_the_model(spark, traffic):
    partials, verdicts = traffic
    found = double_alarms(spark.createDataFrame(partials, PARTIAL), spark.createDataFrame(verdicts, VERDICT), 5).collect()
    expected = model_double_alarms(partials, verdicts, 5)
    assert len(expected) > 20
    assert {(*row[:5], tuple(row.rooms), tuple(row.servers)) for row in found} == expected and len(found) == len(expected)


def test_blame_delay_equals_the_model(spark, traffic):
    partials, verdicts = traffic
    found = blame_delay(spark.createDataFrame(partials, PARTIAL), spark.createDataFrame(verdicts, VERDICT)).collect()
    expected = model_blame_delay(partials, verdicts)
    assert len(expected) > 20
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_blame_delay_by_hand(spark):
    # s1 is never healthy and changes room; s2 has a healthy row beside a bad one at tick 4
    partials = [
        (2, "d1", "A", "s1", "r1", 1, 1), (5, "d2", "A", "s1", "r2", 2, 2), (9, "d3", "A", "s1", "r2", 1, 1),
        (4, "d1", "A", "s2", "r1", 2, 1), (6, "d1", "A", "s2", "r1", 1, 1),
    ]
    verdicts = [(7, "room", "s1", "r1"), (8, "ip", "s1", "r2"), (6, "ip", "s2", "r1")]
    found = blame_delay(spark.createDataFrame(partials, PARTIAL), spark.createDataFrame(verdicts, VERDICT)).collect()
    assert set(map(tuple, found)) == {("s1", 7, 8, "room", "r1", 2, 5, 3, 2), ("s2", 6, 6, "ip", "r1", 6, 0, 1, 1)}


def test_no_alarms(spark):
    partials, verdicts = spark.createDataFrame([], PARTIAL), spark.createDataFrame([], VERDICT)
    assert double_alarms(partials, verdicts).count() == blame_delay(partials, verdicts).count() == 0
