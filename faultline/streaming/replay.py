"""Replay stored broker messages through the streaming job.

To re-run history through the live job (after a fix, or to rebuild its
tables), the stored messages are written back as a sequence of files in
arrival order, one slice of arrival time after the other, into the folders the
file-stream source watches. A slice has ``slice_files`` files, one per writing task,
and a stream that reads as many files per micro-batch takes up about one slice each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.fields import epoch_ms
from faultline.sources.logs import CLOCK_TOPIC, MESSAGE_SCHEMA


def arrival_bounds(*logs: DataFrame) -> tuple[int, int]:
    """Earliest and latest arrival (epoch ms) over all logs."""
    lo, hi = None, None
    for log in logs:
        row = log.agg(F.min(epoch_ms(F.col("arrived_at"))), F.max(epoch_ms(F.col("arrived_at")))).first()
        if row[0] is None:
            continue
        lo = row[0] if lo is None else min(lo, row[0])
        hi = row[1] if hi is None else max(hi, row[1])
    if lo is None:
        raise ValueError("no messages to replay")
    return lo, hi


def write_clock(spark: SparkSession, folder: str, bounds: tuple[int, int], slices: int, quiet_ms: int) -> None:
    """The clock of a replay: one file per slice with the time at its end, which runs on for ``quiet_ms`` in the last."""
    lo, hi = bounds
    for i in range(1, slices + 1):
        now = lo + (hi - lo + 1) * i // slices + (quiet_ms if i == slices else 0)
        known = {"topic": F.lit(CLOCK_TOPIC), "arrived_at": F.timestamp_millis(F.lit(now))}
        row = spark.range(1).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA.fields])
        row.coalesce(1).write.mode("append").parquet(folder)


def slice_files(spark: SparkSession) -> int:
    """Files per slice: as many as tasks can write at once."""
    return spark.sparkContext.defaultParallelism


def slice_of(log: DataFrame, bounds: tuple[int, int], i: int, slices: int) -> DataFrame:
    """Slice ``i`` of ``slices`` equal stretches of arrival time.

    Plain bounds on the arrival time let the reader skip the parts of the files outside the slice.
    """
    lo, hi = bounds
    first, after = (F.timestamp_millis(F.lit(lo - -(hi - lo + 1) * n // slices)) for n in (i, i + 1))
    return log.filter((F.col("arrived_at") >= first) & (F.col("arrived_at") < after))


def write_slices(log: DataFrame, folder: str, bounds: tuple[int, int], first: int, last: int, slices: int) -> None:
    """Append arrival-time slices ``first .. last`` (of ``slices``) of ``log`` to ``folder``, one write per slice."""
    for i in range(first, last + 1):
        # Dealt by their place in the log, messages need not be sorted to land in the same file on a retry.
        part = slice_of(log, bounds, i, slices).repartition(slice_files(log.sparkSession), "kafka_partition", "kafka_offset")
        part.write.mode("append").parquet(folder)
