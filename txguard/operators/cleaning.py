"""Cleaning raw transactions: validity filters, one row per id, quarantine.

The rules, in order:

1. complete        -- no null column and an amount that is not NaN
                      (Infinity and negative amounts pass this step);
2. positive amount -- ``tx_amount > 0``;
3. valid customer  -- ``customer_id > 0`` (terminal ids are not checked);
4. unique id       -- one row per ``transaction_id``.

Filters run before deduplication, so a copy that fails a rule can never
displace a valid one. Among valid copies of an id the survivor is the least
row by (time, then the remaining columns): deterministic under any
partitioning, so a rerun gives the same table. Deduplication is a
``min(struct)`` aggregate, which Spark combines map-side before the shuffle;
an id copied a billion times costs one row per map task, not one hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard.schemas import RAW_COLUMNS

# Columns compared, in order, to pick the surviving copy of an id.
SURVIVOR_ORDER = [c for c in RAW_COLUMNS if c != "transaction_id"]
SURVIVOR_ORDER.remove("tx_datetime")
SURVIVOR_ORDER.insert(0, "tx_datetime")

STEP_NAMES = ["input", "complete", "positive_amount", "valid_customer", "unique_id"]


def is_complete(columns=RAW_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond & ~F.isnan(F.col("tx_amount"))


def has_positive_amount() -> Column:
    # NaN compares above every number in Spark, so this relies on is_complete.
    return F.col("tx_amount") > 0


def has_valid_customer() -> Column:
    return F.col("customer_id") > 0


def is_valid() -> Column:
    return is_complete() & has_positive_amount() & has_valid_customer()


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with any null column or a NaN amount."""
    return df.where(is_complete(df.columns))


def keep_positive_amount(df: DataFrame) -> DataFrame:
    """Keep complete rows whose amount is above zero (Infinity is kept)."""
    return drop_incomplete(df).where(has_positive_amount())


def keep_valid_customer(df: DataFrame) -> DataFrame:
    """Keep complete, positive-amount rows whose customer id is above zero."""
    return keep_positive_amount(df).where(has_valid_customer())


def dedup_transactions(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Keep one whole input row per ``key`` (a null key is one group).

    The survivor is the least row by ``SURVIVOR_ORDER``; exact copies count
    once. No validity rule is applied here.
    """
    rest = [c for c in SURVIVOR_ORDER if c in df.columns and c != key]
    rest += [c for c in df.columns if c not in rest and c != key]
    picked = df.groupBy(key).agg(F.min(F.struct(*rest)).alias("_row"))
    return picked.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in df.columns])


def clean_transactions(df: DataFrame) -> DataFrame:
    """Valid rows only, one per transaction id, values unchanged."""
    return dedup_transactions(df.select(*RAW_COLUMNS).where(is_valid()))


def reject_reason() -> Column:
    """The first cleaning rule a row fails, or null when it passes all."""
    return (
        F.when(~is_complete(), F.lit("incomplete"))
        .when(~has_positive_amount(), F.lit("non_positive_amount"))
        .when(~has_valid_customer(), F.lit("invalid_customer"))
    )


def rejected_rows(df: DataFrame) -> DataFrame:
    """Rows the validity rules remove, each with the first rule it fails."""
    return (
        df.select(*RAW_COLUMNS)
        .withColumn("reason", reject_reason())
        .where(F.col("reason").isNotNull())
    )


def cleaning_step_counts(df: DataFrame) -> DataFrame:
    """Rows remaining after each cleaning step, in one scan plus one shuffle.

    The first four counts are conditional counts of a single pass; the last
    is the number of distinct ids among valid rows, computed by a grouped
    aggregate that Spark pre-combines per map task.
    """
    flags = df.select(
        "transaction_id",
        is_complete().alias("c1"),
        (is_complete() & has_positive_amount()).alias("c2"),
        is_valid().alias("c3"),
    )
    per_id = flags.groupBy("transaction_id", "c3").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("c1").alias("n1"),
        F.count_if("c2").alias("n2"),
    )
    totals = per_id.agg(
        F.sum("n").alias("input"),
        F.sum("n1").alias("complete"),
        F.sum("n2").alias("positive_amount"),
        F.sum(F.when(F.col("c3"), F.col("n"))).alias("valid_customer"),
        F.count_if(F.col("c3")).alias("unique_id"),
    )
    counts = [F.coalesce(F.col(name), F.lit(0)).cast("long") for name in STEP_NAMES]
    steps = [
        F.struct(
            F.lit(i + 1).alias("step_no"),
            F.lit(name).alias("step"),
            counts[i].alias("rows"),
            (counts[i - 1] - counts[i] if i else F.lit(0).cast("long")).alias("dropped"),
        )
        for i, name in enumerate(STEP_NAMES)
    ]
    return totals.select(F.inline(F.array(*steps)))


def duplicate_id_counts(df: DataFrame) -> DataFrame:
    """Ids with two or more valid rows: copies, and distinct versions among them.

    Two aggregates: exact copies collapse map-side into (id, version) counts,
    then versions are counted per id, again pre-combined per map task.
    """
    versions = (
        df.select(*RAW_COLUMNS)
        .where(is_valid())
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        versions.groupBy("transaction_id")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") >= 2)
        .select("transaction_id", F.col("copies").cast("long"), F.col("versions").cast("long"))
    )
