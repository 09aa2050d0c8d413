"""Joining both logs: keys of lines that are not split, and repeats found without their text."""

import re

from pyspark.sql import functions as F

from builders import BASE_TICK, Messages, at, publish_line, relay_line, server_line, servers_frame
from faultline.functions.fields import field, piece, pieces
from faultline.operators.correlate import correlate_rows
from faultline.sources.logs import PUBLISH_TOPIC, RELAY_TOPIC


def test_pieces_of_whole_lines_equal_those_of_split_lines(spark):
    lines = [None, "", "a", "\x01", "a\x01", "a\x01b", "\x01\x01\x01", "a\x01\x01c", "甲\x01乙\x01丙\x01丁", "a\x01a\x01a"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    line = F.col("line")
    for i in range(5):
        assert df.filter(~piece(line, i).eqNullSafe(field(pieces(line), i))).count() == 0


def test_relay_repeats_are_found_without_shuffling_their_lines(spark, scratch):
    m = Messages()  # made-up messages: one relay line read twice, then sent again under a new offset
    m.add(PUBLISH_TOPIC, publish_line("d1", 7, "0.6"), at(BASE_TICK))
    m.add(PUBLISH_TOPIC, "short", at(BASE_TICK))
    m.add(RELAY_TOPIC, relay_line("d1", 7, "10.0.0.1"), at(BASE_TICK, 5))
    m.copy_last(RELAY_TOPIC)
    m.add(RELAY_TOPIC, relay_line("d1", 7, "10.0.0.1"), at(BASE_TICK, 9))
    pub, rel = m.frames(spark)
    servers = servers_frame(spark, [(1, at(0), [server_line("10.0.0.1", "r1")])])
    joined = correlate_rows(pub, rel, servers)
    rows = joined.select("row_key", "relay_msg_id", "server_machine_room", "send_rate").collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(
        map(str, [("d1-7", 3, "r1", "0.6"), ("d1-7", 4, "r1", "0.6"), (None, None, None, None)])
    )
    pub.write.parquet(f"{scratch}/pub")
    rel.write.parquet(f"{scratch}/rel")
    stored = correlate_rows(spark.read.parquet(f"{scratch}/pub"), spark.read.parquet(f"{scratch}/rel"), servers)
    plan = stored._jdf.queryExecution().optimizedPlan().toString().splitlines()
    repeats = [line for line in plan if "Aggregate [" in line and "kafka_offset#" in line]
    assert len(repeats) == 2, plan
    assert sum(bool(re.search(r"\bvalue#", line)) for line in repeats) == 1
