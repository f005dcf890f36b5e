"""Cleaning and profiling jobs over a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that
write a table (the clean table, the quarantine, the table cleaned from CSV
files) write below the session's shared folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txguard.functions import time as tf
from txguard.operators import cleaning, features, selection
from txguard.plans import jobs
from txguard.plans.common import raw_transactions
from txguard.session import use_utc, output_path
from txguard.sources import csv as csv_source
from txguard.sources.tables import read_table, write_parquet


def _csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "tx_csv_lines")


def parse_transaction_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of the CSV files, parsed into the nine typed columns."""
    return csv_source.parse_csv_lines(_csv_lines(spark, data_dir), "line", keep=("line_id",))


def _clean_lines(spark: SparkSession, data_dir: str, repair: bool, name: str) -> DataFrame:
    parsed = csv_source.parse_csv_lines(_csv_lines(spark, data_dir), "line", repair_hour_24_times=repair)
    out = output_path(spark, data_dir, name)
    write_parquet(cleaning.clean_transactions(parsed), out)
    return spark.read.parquet(out)


def clean_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV lines, clean them, write the clean table (replaced)."""
    return _clean_lines(spark, data_dir, repair=False, name="clean_csv_files")


def repair_hour_24_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`clean_csv_files`, reading hour 24 as hour 00 of the same date."""
    return _clean_lines(spark, data_dir, repair=True, name="repair_hour_24_times")


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions with no null column and an amount that is not NaN (repeats kept)."""
    return cleaning.drop_incomplete(raw_transactions(spark, data_dir))


def keep_positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete raw transactions whose amount is above zero (Infinity kept)."""
    return cleaning.keep_positive_amount(raw_transactions(spark, data_dir))


def keep_valid_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, positive-amount raw transactions whose customer id is above zero."""
    return cleaning.keep_valid_customer(raw_transactions(spark, data_dir))


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole raw row per transaction id, before any validity rule."""
    return cleaning.dedup_transactions(raw_transactions(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ``tx_raw``, write the clean table and its quarantine, return the table."""
    out = output_path(spark, data_dir, "clean_transactions")
    jobs.clean_job(spark, raw_transactions(spark, data_dir), out)
    return spark.read.parquet(out)


def rejected_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined rows, as written beside the clean table."""
    out = output_path(spark, data_dir, "quarantine", "clean_transactions")
    jobs.clean_job(spark, raw_transactions(spark, data_dir), out)
    return spark.read.parquet(jobs.rejected_path(out))


def cleaning_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows remaining, and rows dropped, after each cleaning step."""
    return cleaning.cleaning_step_counts(raw_transactions(spark, data_dir))


def duplicate_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with several valid rows: how many copies and how many distinct versions."""
    return cleaning.duplicate_id_counts(raw_transactions(spark, data_dir))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows without a checkpoint, for single-pass reports."""
    return cleaning.clean_transactions(raw_transactions(spark, data_dir))


def time_span_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest event time and elapsed day of the clean transactions."""
    return selection.time_span_profile(_clean(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions per fraud label."""
    return selection.class_counts(_clean(spark, data_dir))


def daily_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions, frauds and genuine ones per UTC date."""
    return selection.daily_class_counts(_clean(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the feature table: one per clean transaction id."""
    return selection.row_count(_clean(spark, data_dir))


def normalize_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean transaction's event time cut to the whole second."""
    return _clean(spark, data_dir).select("transaction_id", "tx_datetime", tf.cut_to_second("tx_datetime").alias("ts"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC year, month and day of each clean transaction."""
    timed = features.add_time_columns(_clean(spark, data_dir))
    return timed.select("transaction_id", "ts", "year", "month", "day")


def weekend_night_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC weekend and night (00:00 to 06:59:59) flags of each clean transaction."""
    timed = features.add_time_columns(_clean(spark, data_dir))
    return timed.select("transaction_id", "ts", "is_weekend", "is_night")


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch second and epoch hour of each clean transaction."""
    return features.time_buckets(_clean(spark, data_dir)).select("transaction_id", "epoch_second", "epoch_hour")


def order_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions in time order, ties by id, with their 1-based position."""
    timed = _clean(spark, data_dir).select("transaction_id", tf.cut_to_second("tx_datetime").alias("ts"))
    return selection.order_by_time(timed).select("position", "transaction_id", "ts")


def first_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` clean transactions in time order, ties by id."""
    timed = _clean(spark, data_dir).select(
        "transaction_id", tf.cut_to_second("tx_datetime").alias("ts"), "tx_amount"
    )
    return selection.first_rows(timed, n)


def fraud_rate_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, frauds and fraud rate in the training, test and validation ranges."""
    timed = _clean(spark, data_dir).select(tf.cut_to_second("tx_datetime").alias("ts"), "tx_fraud")
    return selection.fraud_rate_by_split(timed)

