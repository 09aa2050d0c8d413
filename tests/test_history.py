"""Tables by minute: exact replacement, packing that may be cut short, and work that does not grow with age."""

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from faultline.sinks.history import PACKED, RECENT, MinuteTable, hour_folders

SCHEMA = StructType().add("tick", LongType()).add("name", StringType())


def rows(spark, ticks, name="a"):
    return spark.createDataFrame([(t, f"{name}{t}") for t in ticks], SCHEMA)


def stored(table, *bounds):
    return sorted((r.tick, r.name) for r in table.read(*bounds).collect())


def named(ticks, name="a"):
    return [(t, f"{name}{t}") for t in ticks]


def test_a_write_replaces_its_minutes_alone(spark, scratch):
    table = MinuteTable(spark, f"{scratch}/t", SCHEMA)
    assert stored(table) == [] and stored(table, 5, 9) == []
    table.write(rows(spark, range(30, 300)), 30, 299)  # a long stretch: packed at once
    table.write(rows(spark, range(300, 303)), 300, 302)  # a live one: minute by minute
    assert hour_folders(spark, f"{scratch}/t/{PACKED}") == [0, 1, 2, 3, 4] and hour_folders(spark, f"{scratch}/t/{RECENT}") == [5]
    table.write(rows(spark, [61, 302], "b"), 61, 62)  # rows outside the stretch are not written
    table.write(rows(spark, []), 301, 301)
    assert stored(table) == named(range(30, 61)) + [(61, "b61")] + named(range(63, 301)) + named([302])
    table.write(rows(spark, range(298, 302), "c"), 298, 301)  # from a packed hour into a live one
    assert stored(table, 290, 302) == named(range(290, 298)) + named(range(298, 302), "c") + named([302])


def test_packing_cut_short_loses_and_doubles_nothing(spark, scratch):
    table = MinuteTable(spark, f"{scratch}/t", SCHEMA)
    for tick in (118, 119, 120):
        table.write(rows(spark, [tick]), tick, tick)
    table._remove = lambda folder: None  # as if the job ended before the minutes were removed
    assert table.pack(120) == [1]
    again = MinuteTable(spark, f"{scratch}/t", SCHEMA)
    assert stored(again) == named([118, 119, 120]) and again.pack(120) == []
    again.write(rows(spark, [118], "late"), 118, 118)
    assert stored(again) == [(118, "late118"), *named([119, 120])]
    again.expire(180)  # written by another run: stays
    assert hour_folders(spark, f"{scratch}/t/{RECENT}") == [1, 2]


def test_reading_opens_the_same_folders_after_days(spark, scratch):
    table = MinuteTable(spark, f"{scratch}/t", SCHEMA)
    opened = []
    for old in (10, 3000):
        last = 6000 + old
        table.write(rows(spark, range(last - old, last)), last - old, last - 1)
        table.write(rows(spark, [last]), last, last)
        found = table.read(last - 5, last)
        opened.append(len({f.rsplit("/", 1)[0] for f in found.inputFiles()}))
        assert found.count() == 6
    assert opened[1] <= opened[0] + 1
    table.pack(9000)
    table.expire(8000)
    assert table.read().agg(F.min("tick")).first()[0] == 7980
