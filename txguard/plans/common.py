"""Shared steps of the jobs: load the tables of a data folder, clean, build
features, load model versions.

A data folder holds one Parquet table per name (``tx_raw.parquet``,
``model_versions.parquet`` and so on). A feature table that is scanned
several times (model fitting, several metrics) is written to the shared
folder first, which cuts its lineage: a lost executor re-reads the table
instead of redoing the deduplication and window shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txguard import schemas as S
from txguard.functions.scoring import LinearModel
from txguard.operators import cleaning, features, models
from txguard.session import materialize, use_utc
from txguard.sources.tables import read_table


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's raw transactions, in a UTC session."""
    use_utc(spark)
    return read_table(spark, data_dir, "tx_raw").select(*S.RAW_COLUMNS)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions of ``tx_raw``."""
    return cleaning.clean_transactions(raw_transactions(spark, data_dir))


def stored_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions written to the shared folder and read back.

    The feature build reads the clean rows three times (customer blocks,
    ghost rows, hourly terminal totals); a stored table makes the
    deduplication run once, as the clean job's output does in production.
    """
    return materialize(clean_table(spark, data_dir), "clean", compression="zstd")


def feature_table(spark: SparkSession, data_dir: str, persist: bool = False) -> DataFrame:
    """The feature table of ``tx_raw``; written to the shared folder and read
    back when ``persist`` (for callers that scan it several times)."""
    feats = features.build_features(stored_clean_table(spark, data_dir))
    return materialize(feats, "features") if persist else feats


def range_features(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    """Feature rows with ``start <= ts <= end``, equal to those of the whole
    feature table, computed from the stored clean table's rows that windows
    of the range can reach (the time filter is pushed into its scan)."""
    return features.features_for_date_range(stored_clean_table(spark, data_dir), start, end)


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's registry of model versions."""
    return read_table(spark, data_dir, "model_versions")


def registered_model(spark: SparkSession, data_dir: str, version: int) -> LinearModel:
    """One registered version's frozen weights."""
    return models.model_version(model_versions(spark, data_dir), version)


def all_registered_models(spark: SparkSession, data_dir: str) -> list[LinearModel]:
    """Every registered version of the fraud model, by version."""
    found = models.models_from_registry(model_versions(spark, data_dir))
    return [found[v] for v in sorted(found)]
