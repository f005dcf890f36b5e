"""A table with one row per key that a stream keeps up to date on disk.

Rows are dealt to buckets by their key. A micro-batch reads the buckets that its
keys fall into, merges them with its own rows and writes them as a new version,
numbered by the batch: ``<path>/bucket=<b>/version=<batch id>``. Buckets without
a key of the batch stay as they are.

A batch builds on versions below its own number only. When Spark repeats one
after a failure, it finds the same rows as the first time and writes the same
result over it, so nothing is lost or merged twice. No executor remembers keys
between batches; what a task holds is one part of a bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PLACE = ("bucket", "version")


class KeyedTable:
    """The table at ``path``, with columns ``schema`` and one row per ``key``.

    The number of ``buckets`` is fixed when the table is first written; about
    one per few hundred megabytes of rows keeps batches cheap.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int = 16):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path.rstrip("/"), schema, key, buckets
        self._written: dict[int, list[int]] = {}  # versions that this object made

    def _versions(self, below: int | None = None) -> dict[int, int]:
        """The newest version of each bucket, or the newest ``below`` a number."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/bucket=*/version=*")
        files = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        newest: dict[int, int] = {}
        for found in files.globStatus(pattern) or []:
            bucket, version = (int(part.split("=")[1]) for part in found.getPath().toString().split("/")[-2:])
            if below is None or version < below:
                newest[bucket] = max(version, newest.get(bucket, version))
        return newest

    def _rows(self, versions: dict[int, int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.path}/bucket={b}/version={v}" for b, v in versions.items()]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        """The current rows. A bucket's version stays readable until the second
        batch after it."""
        return self._rows(self._versions())

    def merge(self, rows: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Merge the ``rows`` of a batch into the table.

        ``combine`` makes one row per key of the old and new rows together; it
        must not depend on their order.
        """
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        rows = combine(rows.select(*self.schema.names)).persist()
        touched = [r["bucket"] for r in rows.select(bucket.alias("bucket")).distinct().collect()]
        if touched:
            before = {b: v for b, v in self._versions(below=batch_id).items() if b in touched}
            merged = combine(self._rows(before).unionByName(rows)).select(*self.schema.names)
            placed = merged.select("*", bucket.alias("bucket"), F.lit(batch_id).cast("long").alias("version"))
            writer = placed.repartition("bucket").write.partitionBy(*_PLACE).mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
            self._forget(touched, batch_id)
        rows.unpersist()

    def _forget(self, buckets: list[int], batch_id: int) -> None:
        """Delete what this object wrote two or more versions ago."""
        for bucket in buckets:
            made = self._written.setdefault(bucket, [])
            made += [batch_id] * (batch_id not in made)
            while len(made) > 2:
                old = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/bucket={bucket}/version={made.pop(0)}")
                old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
