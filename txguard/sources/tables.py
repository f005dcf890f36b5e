"""Parquet tables: reading a named table from a folder, replacing outputs, and
tables stored by UTC date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.functions.time import epoch_second, utc_date

DATE = "utc_date"  # the folder column of a table by date


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    The schema comes from the Parquet footer; filters and column selections
    applied later are pushed into the scan by Catalyst.
    """
    return spark.read.parquet(table_path(data_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is at ``path``, on any storage Spark can read."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet at ``path``, replacing the previous output."""
    df.write.mode("overwrite").parquet(path)
    return path


def append_parquet(df: DataFrame, path: str) -> str:
    """Append ``df`` to the Parquet table at ``path``; earlier rows stay."""
    df.write.mode("append").parquet(path)
    return path


def write_by_date(df: DataFrame, path: str, time: str = "ts", append: bool = False) -> str:
    """Store ``df`` at ``path`` with one folder per UTC date of ``time``.

    The dates in ``df`` are replaced, or added to with ``append``; the files of
    other dates are not touched. ``df`` must not read from the dates it replaces:
    store it first. Reading the table gives one more column, ``utc_date``, and a
    filter on it opens only the folders it needs.
    """
    dated = df.withColumn(DATE, utc_date(epoch_second(time))).repartition(DATE, F.pmod(F.xxhash64(*df.columns[:1]), F.lit(8)))
    writer = dated.write.partitionBy(DATE).option("compression", "zstd")
    if append:
        writer.mode("append").parquet(path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return path
