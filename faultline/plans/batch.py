"""Batch replay of the diagnosis over stored broker logs.

``run_diagnosis`` is the whole job: decode both logs and the inventory,
correlate them, write the detail table and the per-tick partials, run both
stages, append the verdicts, replace the alert tables with the last tick's
alerts and count the lines left out, by reason. The partials are the job's
only materialized history: they are written partitioned by tick and read
back, which cuts the lineage, and a later run over a tick range reads just
the partitions it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.fields import field, pieces, tick_of
from faultline.operators.cascade import CascadeConfig, diagnose_partials, partials_from_detail, tick_partials
from faultline.operators.correlate import ARRIVAL, correlate_rows
from faultline.operators.decode import record_tick
from faultline.operators.quality import malformed_line_report
from faultline.session import checkpointed
from faultline.sinks.tables import (
    ALERTS,
    DETAIL,
    PARTIALS,
    VERDICTS,
    read_detail_rows,
    read_partials,
    read_verdicts,
    replace_alert_tables,
    table,
    write_detail,
    write_partials,
    write_verdicts,
)
from faultline.sources.logs import read_messages, read_server_lines, table_path

LEFT_OUT = "left_out"


@dataclass(frozen=True)
class LogTables:
    """The three inputs: both broker-message tables and the inventory lines."""

    publish: DataFrame
    relay: DataFrame
    servers: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "LogTables":
        """Read ``publish_msgs``, ``relay_msgs`` and ``server_lines`` from a folder of Parquet tables."""
        return cls(
            read_messages(spark, table_path(root, "publish_msgs")),
            read_messages(spark, table_path(root, "relay_msgs")),
            read_server_lines(spark, table_path(root, "server_lines")),
        )


def tick_span(partials: DataFrame) -> tuple[int | None, int | None]:
    """First and last tick with stage rows (two scalars)."""
    row = partials.agg(F.min("tick").alias("lo"), F.max("tick").alias("hi")).first()
    return row["lo"], row["hi"]


def publish_tick_span(logs: LogTables, time: str = ARRIVAL) -> tuple[int | None, int | None]:
    """First and last tick of the publish messages: every joined row falls in between."""
    if time == ARRIVAL:
        ticks = logs.publish.select(tick_of(F.col("arrived_at")).alias("tick"))
    else:
        ticks = logs.publish.select(record_tick(field(pieces(F.col("value")), 32)).alias("tick"))
    return tick_span(ticks)


def joined_rows(logs: LogTables, cfg: CascadeConfig = CascadeConfig(), time: str = ARRIVAL) -> DataFrame:
    return correlate_rows(logs.publish, logs.relay, logs.servers, time, cfg.threshold)


def partials_of(logs: LogTables, cfg: CascadeConfig = CascadeConfig(), time: str = ARRIVAL) -> DataFrame:
    """Per-tick partials, materialized in the checkpoint folder."""
    return checkpointed(tick_partials(joined_rows(logs, cfg, time)))


def verdicts_of(partials: DataFrame, cfg: CascadeConfig = CascadeConfig(), until: int | None = None) -> DataFrame:
    """Verdict rows from the first tick with stage rows to ``until`` (default: the last one)."""
    lo, hi = tick_span(partials)
    if lo is None:
        return _empty_verdicts(partials.sparkSession)
    last = hi if until is None else until
    return diagnose_partials(partials, cfg, lo, last, checkpointed)


def _empty_verdicts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "tick bigint, kind string, member string, grp string")


def run_diagnosis(
    spark: SparkSession,
    logs: LogTables,
    out: str,
    cfg: CascadeConfig = CascadeConfig(),
    time: str = ARRIVAL,
    until: int | None = None,
) -> DataFrame:
    """The whole batch job; returns the stored verdict rows.

    Tables written under ``out``: ``detail``, ``partials``, ``verdicts``, the
    four alert tables under ``alerts`` and the left-out line counts.
    """
    first, last_publish = publish_tick_span(logs, time)
    if first is None:
        return _empty_verdicts(spark)
    # The joined rows are written once, to the detail table; the partials are then
    # derived from a column-pruned scan of it instead of keeping the rows in memory.
    write_detail(joined_rows(logs, cfg, time), table(out, DETAIL), first, last_publish)
    detail = read_detail_rows(spark, table(out, DETAIL), first, last_publish)
    write_partials(partials_from_detail(detail, cfg.threshold), table(out, PARTIALS), first, last_publish)
    malformed_line_report(logs.publish, logs.relay).coalesce(1).write.mode("overwrite").parquet(table(out, LEFT_OUT))

    partials = read_partials(spark, table(out, PARTIALS))
    lo, hi = tick_span(partials)
    if lo is None:
        return _empty_verdicts(spark)
    last = hi if until is None else until
    verdicts = diagnose_partials(partials, cfg, lo, last, checkpointed)
    write_verdicts(verdicts, table(out, VERDICTS), lo, last)
    stored = read_verdicts(spark, table(out, VERDICTS))
    replace_alert_tables(stored, last, table(out, ALERTS))
    return stored


def backfill(
    spark: SparkSession,
    partials_path: str,
    verdicts_path: str,
    first_tick: int,
    last_tick: int,
    cfg: CascadeConfig = CascadeConfig(),
    alerts_root: str | None = None,
) -> DataFrame:
    """Recompute and replace the stored verdicts of ticks ``first_tick .. last_tick`` only.

    Reads only the partial partitions that can influence the range (the
    ``W + 2M - 3`` ticks of history before it), so the cost follows the range,
    not the whole history. When the range reaches the latest stored tick the
    alert tables are refreshed too.
    """
    if first_tick > last_tick:
        raise ValueError("first_tick must not be after last_tick")
    history = read_partials(spark, partials_path, first_tick - cfg.history, last_tick)
    lo, _ = tick_span(history)
    if lo is None:
        verdicts = _empty_verdicts(spark)
    else:
        start = max(lo, first_tick - (cfg.count_windows - 1))
        verdicts = diagnose_partials(history, cfg, start, last_tick, checkpointed)
        verdicts = verdicts.filter(F.col("tick") >= F.lit(first_tick))
    write_verdicts(verdicts, verdicts_path, first_tick, last_tick)
    stored = read_verdicts(spark, verdicts_path)
    if alerts_root is not None:
        latest = tick_span(read_partials(spark, partials_path))[1]
        if latest is not None and last_tick >= latest:
            replace_alert_tables(stored, last_tick, alerts_root)
    return stored.filter((F.col("tick") >= F.lit(first_tick)) & (F.col("tick") <= F.lit(last_tick)))
