"""Tables that a running job writes to the cluster's shared folder and reads back."""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faultline.session import scratch_path


class Staging:
    """A folder of intermediate Parquet tables that belongs to one run of one job.

    A written table cuts the lineage and survives lost executors. ``drop`` removes tables
    that are no longer read; what a returned DataFrame still reads stays until the Python
    process ends.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = scratch_path(spark, job)
        self._made: set[str] = set()
        atexit.register(self._clear)

    def folder(self, name: str) -> str:
        """The path of a new folder for files that the job writes itself."""
        path = f"{self.root}/{name}"
        self._made.add(name)
        return path

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return it as read from there."""
        df.write.parquet(self.folder(name))
        return self.table(name, df.schema)

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """A table that this run has written."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables that this run has written."""
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        for name in self._made.intersection(names):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(conf).delete(path, True)
            self._made.discard(name)

    def _clear(self) -> None:
        try:
            self.drop(*list(self._made))
        except Exception:  # the session's JVM has ended before Python did
            self._made.clear()
