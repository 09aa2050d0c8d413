"""What a watermark costs: logs read by a watermarked stream, and the rows it drops as too late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.fields import TICK_MS
from faultline.operators.quality import record_ms
from faultline.sources.logs import MESSAGE_IDENTITY, distinct_messages, stream_messages


def messages_in_time(
    spark: SparkSession, folder: str, out: str, delay_ms: int = 600_000, files_per_trigger: int | None = None
) -> DataFrame:
    """Read the message files of ``folder`` under a watermark; returns the messages that are kept.

    A message is dropped once the end of its minute, by record time, lies behind the
    watermark: the newest such end, less ``delay_ms``, up to the micro-batch before the
    last one, since Spark drops late rows by a watermark that is one micro-batch old.
    """
    minute_end = F.timestamp_millis((F.floor(record_ms(F.col("topic"), F.col("value")) / TICK_MS) + 1) * TICK_MS)
    rows = stream_messages(spark, folder, files_per_trigger).select(*MESSAGE_IDENTITY, minute_end.alias("minute_end"))
    rows = rows.filter(F.col("minute_end").isNotNull()).withWatermark("minute_end", f"{delay_ms} milliseconds")
    query = (
        rows.dropDuplicates([*MESSAGE_IDENTITY, "minute_end"])
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{out}/kept")
    )
    query.awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{out}/kept")


def watermark_late_rows(log: DataFrame, kept: DataFrame, delay_ms: int = 600_000) -> DataFrame:
    """Per topic: messages, those dropped as too late, and those without a record time."""
    timed = record_ms(F.col("topic"), F.col("value")).isNotNull().alias("timed")
    totals = distinct_messages(log, timed).groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("timed")).alias("n_timed")
    )
    in_time = kept.groupBy("topic").agg(F.count(F.lit(1)).alias("n_kept"))
    n_late = F.col("n_timed") - F.coalesce("n_kept", F.lit(0))
    return totals.join(in_time, "topic", "left").select(
        "topic",
        F.lit(delay_ms).cast("long").alias("delay_ms"),
        "n_messages",
        n_late.alias("n_late"),
        (F.col("n_messages") - F.col("n_timed")).alias("n_no_time"),
        (n_late / F.col("n_messages")).alias("late_share"),
    )
