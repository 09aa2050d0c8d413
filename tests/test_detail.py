"""Latest-value merge of the detail table against a literal model, and its cells."""

from pyspark.sql import functions as F

from faultline.functions.fields import DETAIL_FIELDS
from faultline.sinks.tables import detail_cells, latest_values

SCHEMA = "row_key string, tick long, " + ", ".join(f"{c} string" for c in DETAIL_FIELDS)


def row(key, tick, **values):
    return (key, tick, *[values.get(c) for c in DETAIL_FIELDS])


def model(rows):
    """Per key: each column from the latest row where it is set; latest = tick, then the row's values."""
    def order(r):
        # null lowest, then code-point order, column by column
        return (r[1], tuple((v is not None, v or "") for v in r[2:]))

    out = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=order)
        values = []
        for i in range(len(DETAIL_FIELDS)):
            present = [r[2 + i] for r in mine if r[2 + i] is not None]
            values.append(present[-1] if present else None)
        out[key] = (key, mine[-1][1], *values)
    return out


def test_latest_values_match_model(spark):
    # made-up rows: one key seen twice in a minute and again later, with gaps and a wide-character room
    rows = [
        row("d1-1", 10, peer_id="d1", send_rate="0.6", relay_ip="10.0.0.1", server_machine_room="甲"),
        row("d1-1", 10, peer_id="d1", send_rate="0.7", relay_ip="10.0.0.2"),
        row("d1-1", 12, peer_id="d1", send_rate=None, wait_time=""),
        row("d2-5", 11, peer_id="d2", send_rate="0.1"),
        row("d3-7", 11, peer_id="d3"),
        row("d3-7", 11, peer_id="d3", tags="z"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r[0]: tuple(r) for r in latest_values(df).collect()}
    assert got == model(rows)
    assert got["d1-1"][2 + DETAIL_FIELDS.index("send_rate")] == "0.7"
    assert got["d1-1"][2 + DETAIL_FIELDS.index("server_machine_room")] == "甲"
    assert got["d1-1"][1] == 12


def test_cells_skip_nulls_keep_empty_strings(spark):
    df = spark.createDataFrame([row("k", 1, peer_id="d", wait_time="")], SCHEMA)
    cells = {(r["qualifier"], r["value"]) for r in detail_cells(df).collect()}
    assert cells == {("peer_id", "d"), ("wait_time", "")}
    assert detail_cells(df).filter(F.col("family") != "cf").count() == 0
