"""Reports on verdicts: how devices are blamed, flapping servers, late data, thresholds, alarms to mute, slow alarms."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.fields import TICK_MS, utc_date_of_ms
from faultline.operators.alerts import subjects
from faultline.operators.cascade import CID, IP, ISP, ROOM, blamed_rooms, blamed_servers
from faultline.operators.joins import broadcast_if_small
from faultline.operators.windows import box_sum


def device_blame_share(stats: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per UTC day and ISP region: devices, and the shares blamed alone and as part of the region.

    ``stats`` and ``verdicts`` are those of the device stage. A device blamed in both ways
    on a day counts in both shares. Rows shrink to one per day, region and device first.
    """
    day = utc_date_of_ms(F.col("tick") * F.lit(TICK_MS)).alias("day")
    seen = stats.select(day, "grp", "member", F.lit(0).alias("alone"), F.lit(0).alias("as_region"))
    kind = lambda name: (F.col("kind") == F.lit(name)).cast("int")
    blamed = verdicts.select(day, "grp", "member", kind(CID).alias("alone"), kind(ISP).alias("as_region"))
    devices = seen.unionByName(blamed).groupBy("day", "grp", "member").agg(
        F.max("alone").alias("alone"), F.max("as_region").alias("as_region")
    )
    regions = devices.groupBy("day", F.col("grp").alias("isp_region")).agg(
        F.count(F.lit(1)).alias("n_devices"), F.sum("alone").alias("n_alone"), F.sum("as_region").alias("n_as_region")
    )
    return regions.withColumns(
        {"alone_share": F.col("n_alone") / F.col("n_devices"), "region_share": F.col("n_as_region") / F.col("n_devices")}
    )


def server_flapping(stats: DataFrame, verdicts: DataFrame, within: int = 60) -> DataFrame:
    """Servers whose successive verdicts change between server and room within ``within`` ticks.

    ``n_silent`` counts the changes whose room was blamed without any active server, which
    is what usually makes a verdict flap. A server has at most one verdict per tick, so its
    window is bounded by the number of ticks.
    """
    quiet = stats.filter(F.col("d_all") == 0).select("tick", "member", F.lit(True).alias("quiet"))
    rows = verdicts.select("tick", "member", "kind").join(quiet, ["tick", "member"], "left")
    order = Window.partitionBy("member").orderBy("tick")
    before = lambda name: F.lag(name).over(order).alias(f"{name}_before")
    steps = rows.select("member", "tick", "kind", "quiet", before("tick"), before("kind"), before("quiet"))
    switches = steps.filter(
        (F.col("kind") != F.col("kind_before")) & (F.col("tick") - F.col("tick_before") <= F.lit(within))
    )
    to_room = F.col("kind") == F.lit(ROOM)
    return switches.groupBy(F.col("member").alias("relay_ip")).agg(
        F.count_if(to_room).alias("n_to_room"),
        F.count_if(F.col("kind") == F.lit(IP)).alias("n_to_server"),
        F.count_if(F.when(to_room, F.col("quiet")).otherwise(F.col("quiet_before"))).alias("n_silent"),
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"),
    )


def double_alarms(partials: DataFrame, verdicts: DataFrame, window: int = 60) -> DataFrame:
    """Region and device verdicts whose bad uploads all went through a room or server blamed at the same tick.

    ``n_bad`` counts the member's bad rows in the window, whatever region they carry; ``rooms`` and
    ``servers`` name what explains them. Only bad rows of blamed devices are expanded to ticks.
    """
    alarms = verdicts.filter(F.col("kind").isin(CID, ISP)).withColumnRenamed("member", "peer_id")
    place = ["peer_id", "relay_ip", "server_machine_room"]
    bad = partials.filter(F.col("n_bad") > 0).join(alarms.select("peer_id").distinct(), "peer_id", "left_semi")
    bad = bad.groupBy("tick", *place).agg(F.sum("n_bad").alias("n_bad"))
    rows = alarms.join(box_sum(bad, place, window, ["n_bad"]), ["tick", "peer_id"])
    rooms = blamed_rooms(verdicts).withColumn("room", F.col("server_machine_room"))
    servers = blamed_servers(verdicts).withColumn("server", F.col("relay_ip"))
    rows = rows.join(broadcast_if_small(rooms), ["tick", "server_machine_room"], "left")
    rows = rows.join(broadcast_if_small(servers), ["tick", "relay_ip"], "left")
    found = rows.groupBy("tick", "kind", F.col("peer_id").alias("member"), "grp").agg(
        F.sum("n_bad").alias("n_bad"),
        F.sort_array(F.collect_set("room")).alias("rooms"),
        F.sort_array(F.collect_set("server")).alias("servers"),
        F.bool_and(F.col("room").isNotNull() | F.col("server").isNotNull()).alias("explained"),
    )
    return found.filter("explained").drop("explained")


def blame_delay(partials: DataFrame, verdicts: DataFrame) -> DataFrame:
    """How long each server had carried only bad uploads when it or its room was blamed.

    One row per run of consecutive blamed ticks of a server. The fault starts with the first bad
    tick after the server's last tick with a healthy row; ``n_rows`` and ``n_devices`` count what
    failed from then until the first verdict. A server that was never healthy is at fault from its first row on.
    """
    order = Window.partitionBy("member").orderBy("tick")
    blamed = verdicts.filter(F.col("kind").isin(IP, ROOM)).withColumn("run", F.col("tick") - F.row_number().over(order))
    first = F.min(F.struct("tick", "kind", "grp")).alias("first")
    runs = blamed.groupBy(F.col("member").alias("relay_ip"), "run").agg(first, F.max("tick").alias("last_tick"))
    runs = runs.select("relay_ip", F.col("first.tick").alias("first_tick"), "last_tick", "first.kind", F.col("first.grp").alias("room"))

    # The last healthy tick is looked up for all ticks of a server and all starts of its runs in one pass.
    healthy = F.max(F.when(F.col("n_all") > F.col("n_bad"), F.col("tick"))).alias("healthy")
    ticks = partials.groupBy("relay_ip", "tick").agg(healthy)
    starts = runs.select("relay_ip", F.col("first_tick").alias("tick"), F.lit(None).cast("long").alias("healthy"))
    marks = ticks.unionByName(starts).groupBy("relay_ip", "tick").agg(F.max("healthy").alias("healthy"))
    before = F.max("healthy").over(Window.partitionBy("relay_ip").orderBy("tick"))
    since = marks.select("relay_ip", "tick", F.coalesce(before, F.lit(-1)).alias("since"))
    runs = runs.join(since.withColumnRenamed("tick", "first_tick"), ["relay_ip", "first_tick"])

    failed = partials.select("relay_ip", "tick", "peer_id", "n_all").join(since, ["relay_ip", "tick"])
    failed = failed.filter(F.col("tick") > F.col("since"))
    hit = runs.join(failed, ["relay_ip", "since"]).filter(F.col("tick") <= F.col("first_tick"))
    devices = hit.groupBy("relay_ip", "first_tick", "last_tick", "kind", "room", "peer_id").agg(
        F.min("tick").alias("tick"), F.sum("n_all").alias("n_all")
    )
    found = devices.groupBy("relay_ip", "first_tick", "last_tick", "kind", "room").agg(
        F.min("tick").alias("fault_tick"), F.sum("n_all").alias("n_rows"), F.count("*").alias("n_devices")
    )
    delay = (F.col("first_tick") - F.col("fault_tick")).alias("delay_ticks")
    return found.select("relay_ip", "first_tick", "last_tick", "kind", "room", "fault_tick", delay, "n_rows", "n_devices")


def _alert_minutes(now: DataFrame, before: DataFrame) -> DataFrame:
    """Every (tick, kind, subject) blamed in either set of verdicts, and in which."""
    tagged = subjects(now).withColumns({"now": F.lit(True), "before": F.lit(False)}).unionByName(
        subjects(before).withColumns({"now": F.lit(False), "before": F.lit(True)})
    )
    return tagged.groupBy("tick", "kind", "subject").agg(F.max("now").alias("now"), F.max("before").alias("before"))


def verdict_drift(by_arrival: DataFrame, by_record: DataFrame) -> DataFrame:
    """Per kind and subject: minutes blamed on both clocks, on arrival time only and on record time only."""
    arrival, record = F.col("now"), F.col("before")
    return _alert_minutes(by_arrival, by_record).groupBy("kind", "subject").agg(
        F.count_if(arrival & record).alias("n_both"),
        F.count_if(arrival & ~record).alias("n_arrival_only"),
        F.count_if(record & ~arrival).alias("n_record_only"),
    )


def threshold_impact(verdicts: dict[float, DataFrame], current: DataFrame) -> DataFrame:
    """Per bad-rate threshold and kind of verdict, the alert minutes and how they differ from the current ones.

    ``verdicts`` holds the verdicts at each threshold. Kinds without a verdict get zeros.
    """
    now, before = F.col("now"), F.col("before")
    out = []
    for threshold, found in verdicts.items():
        per_subject = _alert_minutes(found, current).groupBy("kind", "subject").agg(
            F.count_if(now).alias("minutes"),
            F.count_if(now & ~before).alias("added"),
            F.count_if(before & ~now).alias("dropped"),
        )
        kinds = found.sparkSession.createDataFrame([(kind,) for kind in (ROOM, IP, ISP, CID)], "kind string")
        total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(f"n_{name}")
        impact = kinds.join(per_subject, "kind", "left").groupBy("kind").agg(
            F.count_if(F.col("minutes") > 0).alias("n_subjects"),
            total("minutes").alias("n_alert_minutes"),
            total("added"),
            total("dropped"),
        )
        out.append(impact.select(F.lit(Decimal(str(threshold))).cast("decimal(4,3)").alias("threshold"), "*"))
    return reduce(DataFrame.unionByName, out)
