"""Row selection and profiling: time ranges, splits, ordering, samples, counts.

Ranges are inclusive on both ends and given as UTC text; a bare date means
its midnight, so a range ending on a date keeps only that date's first
second. Ranges filter feature rows after the windows are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard import schemas as S
from txguard.functions import time as tf
from txguard.session import materialize


def in_range(col: str, start: str, end: str):
    return F.col(col).between(tf.parse_utc(start), tf.parse_utc(end))


def filter_time_range(df: DataFrame, start: str = S.VALIDATION_RANGE[0], end: str = S.VALIDATION_RANGE[1], col: str = "ts") -> DataFrame:
    """Rows with ``start <= col <= end``."""
    return df.where(in_range(col, start, end))


def split_train_test(df: DataFrame, train=S.TRAIN_RANGE, test=S.TEST_RANGE, col: str = "ts") -> DataFrame:
    """Add ``split`` ('train' or 'test'); rows in neither range are dropped."""
    split = F.when(in_range(col, *train), F.lit("train")).when(in_range(col, *test), F.lit("test"))
    return df.withColumn("split", split).where(F.col("split").isNotNull())


def known_fraud_records(df: DataFrame) -> DataFrame:
    """Rows labelled fraud."""
    return df.where(F.col("tx_fraud") == 1)


def first_rows(df: DataFrame, n: int = 10, order=("ts", "transaction_id")) -> DataFrame:
    """The first ``min(n, count)`` rows in ``order`` (a distributed top-k)."""
    return df.orderBy(*order).limit(n)


def sample_rows(df: DataFrame, n: int = 10, seed: int = 42, key: str = "transaction_id") -> DataFrame:
    """Exactly ``min(n, count)`` distinct rows, each equally likely.

    Rows are ranked by a seeded 64-bit hash of their key and the ``n`` lowest
    are kept: a top-k with no count pass, the same choice for the same seed,
    and no failure on empty or small inputs.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(n)


def order_by_time(df: DataFrame, order=("ts", "transaction_id"), partitions: int | None = None) -> DataFrame:
    """All rows in ``order`` with ``position``, their 1-based rank.

    A global row number without a single-partition window: rows are range
    partitioned on ``order`` and sorted within each part, the sorted table is
    checkpointed (so every later read sees the same parts), the parts are
    counted, and each row's position is its part's offset plus its index in
    the part. Only one count per part reaches the driver; the output is then
    range-sorted on the position.
    """
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = materialize(
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    # One row per part (the part count bounds it): its first row id and the
    # number of rows in the parts before it, broadcast to every part.
    counts = sorted(
        (r["_part"], r["n"], r["first"])
        for r in parts.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("first")).collect()
    )
    offsets, before = [], 0
    for part, n, first in counts:
        offsets.append((part, before, first))
        before += n
    spark = df.sparkSession
    table = spark.createDataFrame(offsets, "_part int, _before long, _first long")
    ranked = parts.join(F.broadcast(table), "_part").select(
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("long").alias("position"), *df.columns
    )
    # Reading the stored parts back does not keep their order; a range sort
    # on the position restores it without gathering rows in one task.
    return ranked.orderBy("position")


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows"))


def class_counts(df: DataFrame, by: str = "tx_fraud") -> DataFrame:
    """Rows per label value."""
    return df.groupBy(by).agg(F.count(F.lit(1)).cast("long").alias("rows"))


def time_span_profile(df: DataFrame) -> DataFrame:
    """Earliest and latest event time and elapsed day, and the row count."""
    return df.agg(
        F.min("tx_datetime").alias("min_datetime"),
        F.max("tx_datetime").alias("max_datetime"),
        F.min("tx_time_days").alias("min_days"),
        F.max("tx_time_days").alias("max_days"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )


def daily_class_counts(df: DataFrame) -> DataFrame:
    """Rows, frauds and genuine rows per UTC date of the event time."""
    return (
        df.select(tf.utc_date(tf.epoch_second("tx_datetime")).alias("tx_date"), "tx_fraud")
        .groupBy("tx_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_if(F.col("tx_fraud") == 1).cast("long").alias("frauds"),
            F.count_if(F.col("tx_fraud") == 0).cast("long").alias("genuine"),
        )
    )


def fraud_rate_by_split(df: DataFrame, ranges: dict[str, tuple[str, str]] | None = None, col: str = "ts") -> DataFrame:
    """Rows, frauds and fraud rate per named range, in one scan (a row may
    fall in several ranges)."""
    ranges = ranges or {"train": S.TRAIN_RANGE, "test": S.TEST_RANGE, "validate": S.VALIDATION_RANGE}
    aggs = []
    for name, (lo, hi) in ranges.items():
        inside = in_range(col, lo, hi)
        aggs += [F.count_if(inside).alias(f"{name}_rows"), F.count_if(inside & (F.col("tx_fraud") == 1)).alias(f"{name}_frauds")]
    totals = df.agg(*aggs)
    per_split = [
        F.struct(
            F.lit(name).alias("split"),
            F.col(f"{name}_rows").cast("long").alias("rows"),
            F.col(f"{name}_frauds").cast("long").alias("frauds"),
        )
        for name in ranges
    ]
    return totals.select(F.inline(F.array(*per_split))).select(
        "*", F.try_divide(F.col("frauds").cast("double"), F.col("rows").cast("double")).alias("fraud_rate")
    )


__all__ = [
    "class_counts",
    "daily_class_counts",
    "filter_time_range",
    "first_rows",
    "fraud_rate_by_split",
    "known_fraud_records",
    "order_by_time",
    "row_count",
    "sample_rows",
    "split_train_test",
    "time_span_profile",
]
