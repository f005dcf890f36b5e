"""Feature jobs over a data folder: windows, the feature table, scoring
records and the selections made from them.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Windows
are always computed over every clean transaction before any time range is
applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txguard import schemas as S
from txguard.operators import features, models, selection
from txguard.plans import jobs
from txguard.plans.common import clean_table, feature_table, range_features, raw_transactions, stored_clean_table
from txguard.session import output_path


def customer_spend_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer transaction count and mean amount over 1, 7 and 30 days."""
    clean = stored_clean_table(spark, data_dir)
    cols = ["transaction_id", "customer_id"]
    for w in S.WINDOW_DAYS:
        cols += [S.customer_count_col(w), S.customer_avg_col(w)]
    return features.customer_spend_windows(clean).select(*cols)


def _terminal(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    clean = stored_clean_table(spark, data_dir).select("transaction_id", "terminal_id", "tx_datetime", "tx_fraud")
    out = features.terminal_windows(clean, kind)
    added = [c for c in out.columns if c not in clean.columns]
    return out.select("transaction_id", "terminal_id", *added)


def terminal_recent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frauds and transactions at the terminal over the 168-hour label delay."""
    return _terminal(spark, data_dir, "recent")


def terminal_extended_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frauds and transactions at the terminal over the delay plus 1, 7 and 30 days."""
    return _terminal(spark, data_dir, "extended")


def terminal_delayed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and frauds at the terminal in the 1, 7 and 30 days before the delay."""
    return _terminal(spark, data_dir, "delayed")


def terminal_risk_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminal transaction counts and fraud shares before the label delay (0.0 when empty)."""
    return _terminal(spark, data_dir, "risk")


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ``tx_raw``, build the feature table, write it (replaced), return it."""
    clean_path = output_path(spark, data_dir, "feature_job", "clean")
    out = output_path(spark, data_dir, "feature_job", "features")
    jobs.clean_job(spark, raw_transactions(spark, data_dir), clean_path, write_rejects=False)
    jobs.feature_job(spark, clean_path, out)
    return spark.read.parquet(out)


def scoring_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18-field scoring record of every clean transaction."""
    return features.scoring_records(feature_table(spark, data_dir, persist=False))


def known_fraud_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring records of the transactions labelled fraud, for re-scoring."""
    return selection.known_fraud_records(scoring_records(spark, data_dir))


def filter_time_range(
    spark: SparkSession,
    data_dir: str,
    start: str = S.VALIDATION_RANGE[0],
    end: str = S.VALIDATION_RANGE[1],
) -> DataFrame:
    """Feature rows with ``start <= ts <= end`` (default the validation week)."""
    return range_features(spark, data_dir, start, end)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions of the out-of-time training and test ranges, with their split."""
    timed = features.add_time_columns(clean_table(spark, data_dir))
    return selection.split_train_test(timed).select("transaction_id", "ts", "tx_fraud", "split")


def features_for_date_range(
    spark: SparkSession,
    data_dir: str,
    start: str = S.TEST_RANGE[0],
    end: str = S.TEST_RANGE[1],
) -> DataFrame:
    """Feature rows of ``[start, end]`` from a stored clean table, reading
    only the history their windows can reach."""
    return range_features(spark, data_dir, start, end)


def sample_scoring_rows(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """A seeded sample of ``n`` scoring records, each equally likely."""
    return features.features_of_sample(stored_clean_table(spark, data_dir), n, seed).select(
        "transaction_id", "ts", "tx_amount", "tx_fraud", "terminal_id_risk_30"
    )


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 model inputs of each feature row as one vector, in model order."""
    return models.assemble_features(feature_table(spark, data_dir, persist=False))


def terminal_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and frauds per terminal and UTC hour: the table every
    terminal risk window is computed from, for watching terminals."""
    return features.terminal_hour_report(stored_clean_table(spark, data_dir))
