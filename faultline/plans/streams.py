"""Named streaming jobs over a folder of input tables.

Each job replays the stored topics through the streaming diagnosis, in arrival
order and in several micro-batches, reads them to their end and returns one of
the tables the stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.fields import TICK_MS, tick_start
from faultline.operators.alerts import alert_log
from faultline.plans.batch import LogTables
from faultline.session import scratch_path
from faultline.sinks.tables import CHANGES, CLOSINGS, PARTIALS, read_alert_tables, read_detail, read_partials, table
from faultline.sources.logs import stream_messages, table_path
from faultline.streaming.diagnosis import DiagnosisStream
from faultline.streaming.lateness import messages_in_time, watermark_late_rows
from faultline.streaming.replay import arrival_bounds, slice_files, write_clock, write_slices

SLICES = 3
LATENESS_SLICES = 12


def _stream(spark: SparkSession, root: str, slices: int = SLICES) -> tuple[DiagnosisStream, LogTables, tuple[int, int]]:
    logs = LogTables.read(spark, root)
    work = scratch_path(spark, "stream")
    job = DiagnosisStream(
        spark,
        publish_dir=table(work, "in_publish"),
        relay_dir=table(work, "in_relay"),
        inventory_path=table_path(root, "server_lines"),
        out=table(work, "out"),
        max_files_per_trigger=slice_files(spark),
    )
    return job, logs, arrival_bounds(logs.publish, logs.relay)


def _replayed(spark: SparkSession, root: str) -> DiagnosisStream:
    job, logs, bounds = _stream(spark, root)
    write_slices(logs.publish, job.publish_dir, bounds, 0, SLICES - 1, SLICES)
    write_slices(logs.relay, job.relay_dir, bounds, 0, SLICES - 1, SLICES)
    job.run_to_end()
    return job


def stream_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts emitted by the streaming diagnosis over both topics."""
    return _replayed(spark, root).verdicts()


def stream_partials(spark: SparkSession, root: str) -> DataFrame:
    """The per-tick partials the stream appends once per closed tick."""
    job = _replayed(spark, root)
    return read_partials(spark, job.path(PARTIALS))


def stream_detail(spark: SparkSession, root: str) -> DataFrame:
    """The detail table the stream keeps: one row per session key, latest values."""
    job = _replayed(spark, root)
    return read_detail(spark, job.path("detail"))


def stream_alert_tables(spark: SparkSession, root: str) -> DataFrame:
    """The four alert tables as the stream leaves them."""
    job = _replayed(spark, root)
    return read_alert_tables(spark, job.path("alerts"))


def stream_alert_log(spark: SparkSession, root: str) -> DataFrame:
    """When each alert was raised and cleared; the clock runs on after the last message until all have cleared."""
    job, logs, bounds = _stream(spark, root)
    quiet = (job.cfg.window + job.cfg.count_windows + 1) * TICK_MS + job.lateness_ms
    clock = table(job.out, "in_clock")
    write_clock(spark, clock, bounds, SLICES, quiet)
    job.clock = stream_messages(spark, clock, 1)
    write_slices(logs.publish, job.publish_dir, bounds, 0, SLICES - 1, SLICES)
    write_slices(logs.relay, job.relay_dir, bounds, 0, SLICES - 1, SLICES)
    job.run_to_end()
    return alert_log(job.tables[CHANGES].read())


def stream_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per minute, how long after its end, and after its micro-batch began, the stream had stored its verdicts."""
    closings = _replayed(spark, root).tables[CLOSINGS].read()
    end = tick_start(F.col("tick") + 1)
    lag = F.unix_millis("written_at") - F.unix_millis(end)
    return closings.select("tick", end.alias("tick_end"), "n_verdicts", "written_at", lag.alias("lag_ms"), "work_ms")


def restarted_stream_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Stop the stream half-way, let more messages arrive, restart it from its checkpoint."""
    job, logs, bounds = _stream(spark, root)
    half = SLICES // 2
    write_slices(logs.publish, job.publish_dir, bounds, 0, half - 1, SLICES)
    write_slices(logs.relay, job.relay_dir, bounds, 0, half - 1, SLICES)
    first = job.start(available_now=True)
    first.awaitTermination()
    write_slices(logs.publish, job.publish_dir, bounds, half, SLICES - 1, SLICES)
    write_slices(logs.relay, job.relay_dir, bounds, half, SLICES - 1, SLICES)
    restarted = DiagnosisStream(
        spark, job.publish_dir, job.relay_dir, job.inventory_path, job.out, max_files_per_trigger=slice_files(spark)
    )
    restarted.run_to_end()
    return restarted.verdicts().filter(F.col("tick").isNotNull())


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that a watermarked stream drops as too late for their minute, per log."""
    logs = LogTables.read(spark, root)
    bounds = arrival_bounds(logs.publish, logs.relay)
    reports = []
    for log in (logs.publish, logs.relay):
        work = scratch_path(spark, "lateness")
        write_slices(log, table(work, "in"), bounds, 0, LATENESS_SLICES - 1, LATENESS_SLICES)
        kept = messages_in_time(spark, table(work, "in"), work, files_per_trigger=slice_files(spark))
        reports.append(watermark_late_rows(log, kept))
    return reports[0].unionByName(reports[1])
