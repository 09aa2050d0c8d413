"""Output tables of the diagnosis, written so that repeating a write changes nothing.

* ``partials``, ``detail``, ``verdicts``, ``changes`` and ``closings`` hold rows by minute (see
  ``history``). Any stretch of minutes can be written again, as after late messages or in a
  backfill.
* ``detail`` is merge-on-read: the table is read as one row per session key
  holding the latest non-null value of each column.
* the four alert tables are replaced as a whole (static overwrite) each tick,
  so an empty result empties the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultline.functions.fields import DETAIL_FIELDS
from faultline.operators.alerts import ALERT_TABLES, FAMILY, snapshot
from faultline.operators.cascade import PARTIAL_COLUMNS, VERDICT_COLUMNS
from faultline.sinks.history import MinuteTable

PARTIALS, VERDICTS, DETAIL, ALERTS = "partials", "verdicts", "detail", "alerts"
CHANGES, CLOSINGS = "changes", "closings"

SCHEMAS = {
    PARTIALS: "tick long, peer_id string, isp_region string, relay_ip string, server_machine_room string, n_all long, n_bad long",
    VERDICTS: "tick long, kind string, member string, grp string",
    DETAIL: ", ".join(["tick long", "row_key string", *[f"`{name}` string" for name in DETAIL_FIELDS]]),
    CHANGES: "tick long, kind string, subject string, change string",
    CLOSINGS: "tick long, n_verdicts long, written_at timestamp, work_ms long",
}


def table(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def minute_table(spark: SparkSession, path: str, name: str) -> MinuteTable:
    """The table of minutes at ``path`` with the columns of table ``name``."""
    return MinuteTable(spark, path, StructType.fromDDL(SCHEMAS[name]))


def write_partials(partials: DataFrame, path: str, first: int, last: int) -> None:
    """Replace the stored partials of the closed ticks ``first .. last``."""
    minute_table(partials.sparkSession, path, PARTIALS).write(partials, first, last)


def read_partials(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Partials of ticks ``first .. last``; only the folders of their hours are read."""
    return minute_table(spark, path, PARTIALS).read(first, last).select(*PARTIAL_COLUMNS)


def write_verdicts(verdicts: DataFrame, path: str, first: int, last: int) -> None:
    """Replace the stored verdicts of ticks ``first .. last`` (and only those)."""
    minute_table(verdicts.sparkSession, path, VERDICTS).write(verdicts, first, last)


def read_verdicts(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    return minute_table(spark, path, VERDICTS).read(first, last).select(*VERDICT_COLUMNS)


def replace_alert_tables(verdicts: DataFrame, tick: int, root: str) -> None:
    """Replace each of the four alert tables with the alerts of ``tick`` alone."""
    rows = snapshot(verdicts, tick).persist()
    try:
        for name in ALERT_TABLES:
            part = rows.filter(F.col("alert_table") == F.lit(name)).select("row_key", "subject")
            part.write.mode("overwrite").parquet(table(root, name))
    finally:
        rows.unpersist()


def read_alert_tables(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for name in ALERT_TABLES:
        part = spark.read.parquet(table(root, name)).select(F.lit(name).alias("alert_table"), "row_key", "subject")
        out = part if out is None else out.unionByName(part)
    return out


def write_detail(joined: DataFrame, path: str, first: int, last: int) -> None:
    """Record the keyed joined rows of the closed ticks ``first .. last`` in the detail table."""
    minute_table(joined.sparkSession, path, DETAIL).write(joined.filter(F.col("row_key").isNotNull()), first, last)


def latest_values(rows: DataFrame) -> DataFrame:
    """One row per session key: each column's value from the latest row where it is not null.

    Latest means the highest tick, then the greatest row comparing the 42
    values in column order (byte order of UTF-8, which is code-point order;
    null lowest). Rows are shuffled by key and sorted once; the last row of a key then
    carries every column's last value.
    """
    order = Window.partitionBy("row_key").orderBy("tick", *DETAIL_FIELDS)
    latest = [F.last(c, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in DETAIL_FIELDS]
    merged = rows.select("row_key", "tick", *latest, F.lead(F.lit(1)).over(order).alias("_later"))
    return merged.filter(F.col("_later").isNull()).drop("_later")


def read_detail_rows(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Stored detail rows of ticks ``first .. last``, before merging by key."""
    return minute_table(spark, path, DETAIL).read(first, last).select("row_key", "tick", *DETAIL_FIELDS)


def read_detail(spark: SparkSession, path: str) -> DataFrame:
    """The detail table as stored rows merged to one row per key."""
    return latest_values(read_detail_rows(spark, path))


def detail_cells(detail: DataFrame) -> DataFrame:
    """Detail rows as wide-column cells; null values give no cell, empty strings do."""
    cells = detail.unpivot("row_key", list(DETAIL_FIELDS), "qualifier", "value")
    return cells.filter(F.col("value").isNotNull()).select(
        "row_key", F.lit(FAMILY).alias("family"), "qualifier", "value"
    )
