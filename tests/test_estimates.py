"""Approximate dashboards stay within their stated error against exact DuckDB answers."""

import bisect
import collections
import datetime as dt

import duckdb
import pytest

from faultline.plans import queries as q
from faultline.plans.oracles import statement


@pytest.fixture(scope="module")
def tables(data_dir):
    root = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["publish_msgs", "relay_msgs", "server_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con, root


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def test_distinct_devices_estimate_within_tolerance(spark, tables):
    con, root = tables
    exact = {
        (r[0], r[1]): r[2]
        for r in con.sql(
            "WITH d AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, arrived_at, string_split(value, chr(1)) AS p FROM publish_msgs) "
            "SELECT DATE '1970-01-01' + CAST(epoch_ms(arrived_at) // 86400000 AS INTEGER), p[24] || '-' || p[27] || '-' || p[19], "
            "count(DISTINCT p[1]) FROM d WHERE p[24] || '-' || p[27] || '-' || p[19] IS NOT NULL GROUP BY ALL"
        ).fetchall()
    }
    got = {(r["day"], r["isp_region"]): r["n_devices"] for r in q.devices_per_region_estimate(spark, root).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        tolerance = 1 if n < 20 else 0.05 * n
        assert abs(got[key] - n) <= tolerance, key


def test_rate_quantiles_rank_within_one_percent(spark, tables):
    con, root = tables
    groups = collections.defaultdict(list)
    for hour, room, rate in con.sql(statement("stage_rates")).fetchall():
        groups[(_utc(hour), room)].append(rate)
    got = q.rate_quantiles(spark, root).collect()
    assert {(_utc(r["hour"]), r["server_machine_room"]) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[(_utc(r["hour"]), r["server_machine_room"])])
        n = len(values)
        assert r["n_rows"] == n
        for qq, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = bisect.bisect_left(values, v) + 1
            hi = bisect.bisect_right(values, v)
            assert hi >= lo, "the quantile is one of the rates"
            target = qq * n
            assert min(abs(k - target) for k in (lo, hi, min(max(round(target), lo), hi))) <= max(1, 0.01 * n)


def test_heavy_devices_cover_every_hot_key(spark, tables):
    con, root = tables
    counts = con.sql(
        "WITH d AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, arrived_at, string_split(value, chr(1)) AS p FROM publish_msgs) "
        "SELECT DATE '1970-01-01' + CAST(epoch_ms(arrived_at) // 86400000 AS INTEGER) AS day, p[1], count(*) FROM d "
        "WHERE p[1] IS NOT NULL GROUP BY ALL"
    ).fetchall()
    per_day = collections.Counter()
    for day, _, n in counts:
        per_day[day] += n
    exact = {(day, peer): n for day, peer, n in counts}
    got = {(r["day"], r["peer_id"]): r["n_messages"] for r in q.hot_devices(spark, root).collect()}
    must = {k for k, n in exact.items() if n >= 0.01 * per_day[k[0]]}
    allowed = {k for k, n in exact.items() if n >= 0.005 * per_day[k[0]]}
    assert must <= set(got) <= allowed
    for key, n in got.items():
        assert abs(n - exact[key]) <= 0.001 * per_day[key[0]]
