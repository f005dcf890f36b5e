"""Scoring records on the wire: encode, decode, validate, count rejects.

The same functions serve batch tables and streaming DataFrames: each is a
projection (plus, for reject counts, one small aggregate), so a stream of
messages is decoded and judged exactly like a table of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.functions import json as J
from txguard.schemas import SCORING_FIELDS


def encode_scoring_messages(records: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One keyed message per record: key is the id as text, value the JSON
    object of the 18 fields with ISO-8601 UTC times (milliseconds, ``Z``)."""
    return records.select(
        F.col(key).cast("string").alias("key"),
        J.encode_json(SCORING_FIELDS, J.MESSAGE_TIME_FORMAT).alias("value"),
    )


def format_request_bodies(records: DataFrame) -> DataFrame:
    """Request bodies: the 18 fields as JSON, time as ``yyyy-MM-dd HH:mm:ss``."""
    return records.select(
        "transaction_id", J.encode_json(SCORING_FIELDS, J.REQUEST_TIME_FORMAT).alias("body")
    )


def decode_records(df: DataFrame, value: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``keep`` followed by the 18 decoded scoring fields."""
    return df.select(*keep, J.judge_scoring_json(value).alias("_r")).select(
        *keep, *[F.col(f"_r.{f}").alias(f) for f in SCORING_FIELDS]
    )


def validate_records(
    df: DataFrame,
    value: str,
    keep: tuple[str, ...] = (),
    required: tuple[str, ...] = tuple(SCORING_FIELDS),
    loose: bool = False,
) -> DataFrame:
    """Decode and judge each value: ``keep`` columns, the 18 fields, ``valid``
    and ``reasons`` (``[]`` when valid, ``['malformed']`` for a value that is
    not a JSON object, else the missing or mistyped ``required`` fields in
    wire order). ``loose`` also takes the number types that a scoring service
    does, see :func:`txguard.functions.json.judge_scoring_json`."""
    judged = df.select(*keep, J.judge_scoring_json(value, required, loose).alias("_r"))
    return judged.select(
        *keep,
        *[F.col(f"_r.{f}").alias(f) for f in SCORING_FIELDS],
        (F.size("_r.reasons") == 0).alias("valid"),
        F.col("_r.reasons").alias("reasons"),
    )


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records, rejects) of :func:`validate_records`."""
    return validated.where(F.col("valid")), validated.where(~F.col("valid"))


def rejected_reason_counts(validated: DataFrame) -> DataFrame:
    """Rejected messages per reason; a message with two reasons counts twice."""
    return (
        validated.where(~F.col("valid"))
        .select(F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def encode_predictions(scored: DataFrame) -> DataFrame:
    """Keyed prediction messages: id, time, label, probability vector and
    prediction, from rows carrying ``p_fraud`` and ``prediction``."""
    value = F.to_json(
        F.struct(
            "transaction_id",
            "ts",
            "tx_fraud",
            J.probability_vector("p_fraud").alias("probability"),
            "prediction",
        ),
        {"timestampFormat": J.MESSAGE_TIME_FORMAT, "timeZone": "UTC"},
    )
    return scored.select(F.col("transaction_id").cast("string").alias("key"), value.alias("value"))


def lateness_by_hour(decoded: DataFrame, received: str = "msg_timestamp") -> DataFrame:
    """Per UTC hour of arrival: messages, those with an event time, and how
    late they arrived after it (mean and largest, in seconds, and how many
    over an hour). Sizes stream triggers and alerting on late data."""
    late = F.unix_seconds(F.col(received)) - F.unix_seconds(F.col("ts"))
    hour = F.unix_seconds(F.col(received)) - F.pmod(F.unix_seconds(F.col(received)), F.lit(3600))
    return (
        decoded.select(F.timestamp_seconds(hour).alias("hour_start"), late.alias("late"))
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count("late").alias("with_time"),
            F.avg("late").alias("mean_lateness_s"),
            F.max("late").alias("max_lateness_s"),
            F.count_if(F.col("late") > 3600).alias("over_one_hour"),
        )
    )
