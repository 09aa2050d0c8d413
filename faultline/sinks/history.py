"""Tables of rows by minute that stay fast however long a stream runs.

A live stream stores every closed minute in a folder of its own, inside the folder of its
hour. Once the hour is over it is packed: its rows are written again as a few files, and from
then on only those are read. A run over a long stretch writes packed hours at once.

* Reading a stretch of minutes opens the folders of its hours and no others, so a
  micro-batch does the same work after ten minutes as after a year.
* A write replaces exactly the minutes it names. In a packed hour that rewrites this one hour.
* Repeating a write changes nothing. If packing is cut short, the minutes are still there and
  are read until the packed hour is complete; no row is lost or counted twice.

Every written folder also holds a row without a minute, so that writing no rows empties it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from faultline.session import checkpointed

HOUR = 60
PACKED, RECENT = "packed", "recent"
ROWS_PER_FILE = 1_000_000


def _hadoop(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written; any failure other than a missing path is raised."""
    system, place = _hadoop(spark, path)
    return system.exists(place)


def hour_folders(spark: SparkSession, root: str, column: str = "hour") -> list[int]:
    """The hours that have a folder ``<column>=<hour>`` under ``root``."""
    if not exists(spark, root):
        return []
    system, place = _hadoop(spark, root)
    names = [status.getPath().getName() for status in system.listStatus(place)]
    return sorted(int(name.split("=")[1]) for name in names if name.startswith(f"{column}="))


class MinuteTable:
    """One stored table; ``schema`` includes the column ``tick``, the minute."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._made: set[str] = set()

    def _folder(self, kind: str, hour: int) -> str:
        return f"{self.path}/{kind}/hour={hour}"

    def _has(self, kind: str, hour: int) -> bool:
        return exists(self.spark, self._folder(kind, hour))

    # --- reading -------------------------------------------------------------

    def _read(self, kind: str, hours: list[int]) -> DataFrame:
        reader = self.spark.read.schema(StructType([*self.schema.fields, StructField("hour", LongType())]))
        rows = reader.option("basePath", f"{self.path}/{kind}").parquet(*[self._folder(kind, hour) for hour in hours])
        return rows.select(self.schema.fieldNames()).filter(F.col("tick").isNotNull())

    def read(self, first: int | None = None, last: int | None = None) -> DataFrame:
        """The rows of minutes ``first .. last``."""
        if first is None or last is None:
            packed = hour_folders(self.spark, f"{self.path}/{PACKED}")
            recent = hour_folders(self.spark, f"{self.path}/{RECENT}")
            low, high = (None if x is None else x // HOUR for x in (first, last))
            inside = lambda hour: (low is None or hour >= low) and (high is None or hour <= high)
            packed = list(filter(inside, packed))
            recent = [hour for hour in filter(inside, recent) if hour not in set(packed)]
        else:
            hours = range(first // HOUR, last // HOUR + 1)
            packed = [hour for hour in hours if self._has(PACKED, hour)]
            recent = [hour for hour in hours if hour not in packed and self._has(RECENT, hour)]
        rows = self.spark.createDataFrame([], self.schema)
        parts = [self._read(kind, hours) for kind, hours in ((PACKED, packed), (RECENT, recent)) if hours]
        if parts:
            rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        if first is not None:
            rows = rows.filter(F.col("tick") >= F.lit(first))
        return rows if last is None else rows.filter(F.col("tick") <= F.lit(last))

    # --- writing -------------------------------------------------------------

    def _marks(self, ticks: range, step: int) -> DataFrame:
        """Rows without a minute for the folders of ``ticks``."""
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        at = F.col("id")
        return self.spark.range(ticks.start, ticks.stop, step, 1).select(
            *empty, F.floor(at / F.lit(HOUR)).cast("long").alias("hour"), at.alias("minute")
        )

    def _overwrite(self, rows: DataFrame, kind: str, *by: str) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*by).parquet(f"{self.path}/{kind}")

    def write(self, rows: DataFrame, first: int, last: int, live: bool | None = None) -> None:
        """Replace the stored rows of minutes ``first .. last``, and only those.

        A ``live`` write, by default one of up to an hour, gives each minute a folder of its own
        unless the hour has been packed. Rows are dealt by folder first, so that there are few
        files; Spark splits folders that are large.
        """
        live = last - first < HOUR if live is None else live
        tick = F.col("tick")
        rows = rows.select(self.schema.fieldNames()).filter((tick >= F.lit(first)) & (tick <= F.lit(last)))
        rows = rows.withColumns({"hour": F.floor(tick / F.lit(HOUR)).cast("long"), "minute": tick})
        hours = range(first // HOUR, last // HOUR + 1)
        packed = [hour for hour in hours if self._has(PACKED, hour)] if live else list(hours)
        if len(packed) < len(hours):
            fresh = rows.filter(~F.col("hour").isin(packed)) if packed else rows
            marks = self._marks(range(first, last + 1), 1)
            fresh = fresh.unionByName(marks.filter(~F.col("hour").isin(packed)) if packed else marks)
            self._overwrite(fresh.hint("rebalance", F.col("hour"), F.col("minute")), RECENT, "hour", "minute")
            self._made.update(self._folder(RECENT, hour) for hour in hours if hour not in packed)
        if packed:
            inside = F.col("hour").between(packed[0], packed[-1])
            rows = rows.filter(inside).drop("minute")
            marks = self._marks(range(packed[0] * HOUR, packed[-1] * HOUR + 1), HOUR).drop("minute")
            around = [(packed[0] * HOUR, first - 1), (last + 1, packed[-1] * HOUR + HOUR - 1)]
            kept = [self.read(a, z) for a, z in around if a <= z and (self._has(PACKED, a // HOUR) or self._has(RECENT, a // HOUR))]
            for part in kept:
                # Only what stays of the first and last hour is read from the files that are replaced.
                rows = rows.unionByName(checkpointed(part.withColumn("hour", F.floor(tick / F.lit(HOUR)).cast("long"))))
            rows = rows.unionByName(marks).hint("rebalance", F.col("hour")).sortWithinPartitions("hour", "tick")
            self._overwrite(rows, PACKED, "hour")
            self._made.update(self._folder(PACKED, hour) for hour in packed)

    # --- upkeep --------------------------------------------------------------

    def pack(self, before: int) -> list[int]:
        """Pack the hours that ended before minute ``before``; returns them.

        The folders of their minutes are removed if this object has written them. Others stay,
        unread.
        """
        over = [hour for hour in hour_folders(self.spark, f"{self.path}/{RECENT}") if (hour + 1) * HOUR <= before]
        loose = [hour for hour in over if not self._has(PACKED, hour)]
        if loose:
            hour = F.floor(F.col("tick") / F.lit(HOUR)).cast("long")
            rows = self._read(RECENT, loose).withColumn("hour", hour)
            sizes = {r["hour"]: -(-r["count"] // ROWS_PER_FILE) for r in rows.groupBy("hour").count().collect()}
            files = F.create_map(*[F.lit(x) for h in loose for x in (h, sizes.get(h, 1))])[F.col("hour")]
            marks = self._marks(range(loose[0] * HOUR, loose[-1] * HOUR + 1), HOUR).drop("minute").filter(F.col("hour").isin(loose))
            whole = rows.unionByName(marks).withColumn("file", F.pmod(F.xxhash64(*self.schema.fieldNames()), files))
            whole = whole.repartition(sum(sizes.values()) or 1, "hour", "file").drop("file")
            self._overwrite(whole.sortWithinPartitions("hour", "tick"), PACKED, "hour")
            self._made.update(self._folder(PACKED, h) for h in loose)
        for h in over:
            self._remove(self._folder(RECENT, h))
        return loose

    def expire(self, before: int) -> None:
        """Remove the hours that ended before minute ``before``, as far as this object has written them."""
        for kind in (RECENT, PACKED):
            for hour in hour_folders(self.spark, f"{self.path}/{kind}"):
                if (hour + 1) * HOUR <= before:
                    self._remove(self._folder(kind, hour))

    def _remove(self, folder: str) -> None:
        if folder in self._made:
            system, place = _hadoop(self.spark, folder)
            system.delete(place, True)
            self._made.discard(folder)
