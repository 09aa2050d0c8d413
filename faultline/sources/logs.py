"""Readers for the two broker topics and the relay-server inventory.

Both topics land as tables of broker messages (one row per message) with the
same seven columns. The same schema serves the batch reader, the streaming file
reader and the Kafka reader, so every downstream operator is shared between
batch replay and Structured Streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from faultline.functions.fields import tick_of

PUBLISH_TOPIC = "rtmp_publish"
RELAY_TOPIC = "request_relay"
CLOCK_TOPIC = "clock"

MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("arrived_at", TimestampType()),
        StructField("msg_key", StringType()),
        StructField("value", StringType()),
    ]
)

SERVER_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_version", IntegerType()),
        StructField("valid_from", TimestampType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

MESSAGE_IDENTITY = ["topic", "kafka_partition", "kafka_offset"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a broker-message table with its declared schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of broker-message files (one micro-batch per new files)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: str, starting_offsets: str = "earliest") -> DataFrame:
    """Streaming read from Kafka, shaped like the message tables.

    ``topics`` is a comma-separated list. Needs the Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.lit(None).cast("long").alias("msg_id"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def clock_messages(spark: SparkSession) -> DataFrame:
    """A message a second that carries nothing but the time, so that a stream goes on while both logs are silent."""
    now = spark.readStream.format("rate").option("rowsPerSecond", "1").load().select("timestamp")
    known = {"topic": F.lit(CLOCK_TOPIC), "arrived_at": F.col("timestamp")}
    return now.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA.fields])


def distinct_messages(messages: DataFrame, *columns: Column) -> DataFrame:
    """One row per message (topic, partition, offset): whole-row repeats collapse.

    Lines resent under a new offset stay separate messages. Reports name the ``columns``
    they need, so that only those are shuffled to find the repeats, not the raw lines.
    """
    return messages.select(*MESSAGE_IDENTITY, *(columns or ("msg_id", "arrived_at", "value"))).distinct()


def with_tick(messages: DataFrame) -> DataFrame:
    """Add the arrival minute ``tick = floor(epoch_ms(arrived_at) / 60000)``."""
    return messages.withColumn("tick", tick_of(F.col("arrived_at")))


def source_messages(messages: DataFrame) -> DataFrame:
    """Typed messages with their arrival minute; the value is returned unchanged."""
    return with_tick(distinct_messages(messages)).select(
        "msg_id", "kafka_partition", "kafka_offset", "arrived_at", "tick", "value"
    )


def read_server_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every version of the inventory file, exactly as stored."""
    return spark.read.schema(SERVER_LINE_SCHEMA).parquet(path)


def source_server_lines(lines: DataFrame) -> DataFrame:
    return lines.select("file_version", "valid_from", "line_no", "line")

