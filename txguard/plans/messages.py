"""Message and request jobs over a data folder: encode and decode scoring
records, judge messages and request bodies, score requests, publish.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard import schemas as S
from txguard.operators import features, messages, selection
from txguard.plans import jobs
from txguard.plans.common import feature_table, registered_model, stored_clean_table
from txguard.session import fresh_path, materialize, output_path, use_utc
from txguard.sources.tables import read_table, write_parquet
from txguard.sources.topics import Topic, publish, read_topic
from txguard.streaming.scoring import score_messages


def _score_messages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "score_messages")


def _score_requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "score_requests")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.scoring_records(feature_table(spark, data_dir, persist=False))


def encode_scoring_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring record as a keyed JSON message."""
    return messages.encode_scoring_messages(_records(spark, data_dir))


def format_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring record as a request body, time as 'yyyy-MM-dd HH:mm:ss'."""
    return messages.format_request_bodies(_records(spark, data_dir))


def replay_known_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction labelled fraud, rendered as a scoring request body."""
    return messages.format_request_bodies(selection.known_fraud_records(_records(spark, data_dir)))


def decode_score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 typed fields of every scoring message, null where absent or mistyped."""
    return messages.decode_records(_score_messages_table(spark, data_dir), "msg_value", keep=("record_id",))


def validate_score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each scoring message is valid, and the reasons when it is not.

    Valid records and rejects are written to two tables, ``valid`` with the 18
    fields and ``rejects`` with the reasons and the message.
    """
    judged = messages.validate_records(_score_messages_table(spark, data_dir), "msg_value", keep=("record_id", "msg_value"))
    valid, rejects = messages.split_valid(judged)
    out = output_path(spark, data_dir, "validate_score_messages")
    write_parquet(valid.select("record_id", *S.SCORING_FIELDS), f"{out}/valid")
    write_parquet(rejects.select("record_id", "reasons", "msg_value"), f"{out}/rejects")
    none = F.array().cast("array<string>").alias("reasons")
    valid = spark.read.parquet(f"{out}/valid").select("record_id", F.lit(True).alias("valid"), none)
    return valid.union(spark.read.parquet(f"{out}/rejects").select("record_id", F.lit(False), "reasons"))


def recover_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages read again with looser number types: predictions of
    version 2 for those that become valid, the reasons for the rest.

    Predictions go to the prediction topic, the others with their reasons to the
    topic of rejects (folder topics below the shared folder).
    """
    model = registered_model(spark, data_dir, S.STAGING_VERSION)
    judged = messages.validate_records(_score_messages_table(spark, data_dir), "msg_value", keep=("record_id", "msg_value"))
    _, rejects = messages.split_valid(judged)
    read_again = score_messages(rejects.select("record_id", "msg_value"), model, "msg_value", loose=True)
    scored = materialize(read_again, "read_again")
    folder = fresh_path(spark, "topics")
    publish(scored.where("valid").select("key", "value"), Topic("tx-predictions", format="parquet", path=folder))
    kept = scored.where("NOT valid").select("key", F.to_json(F.struct("reasons", "message")).alias("value"))
    publish(kept, Topic("tx-predictions-rejected", format="parquet", path=folder))
    recovered = F.when(F.col("valid"), F.col("transaction_id")).alias("transaction_id")
    return scored.select("record_id", F.col("valid").alias("recovered"), "reasons", recovered, "p_fraud", "prediction")


def rejected_message_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected scoring messages per reason."""
    judged = messages.validate_records(_score_messages_table(spark, data_dir), "msg_value", keep=("record_id",))
    return messages.rejected_reason_counts(judged)


def encode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid scoring messages scored with version 2, as keyed prediction messages."""
    model = registered_model(spark, data_dir, S.STAGING_VERSION)
    scored = score_messages(_score_messages_table(spark, data_dir), model, "msg_value", keep=("record_id",))
    valid = scored.where(F.col("valid"))
    return valid.select("record_id", "key", "value")


def validate_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each request body is valid, and the reasons when it is not."""
    judged = messages.validate_records(_score_requests_table(spark, data_dir), "body", keep=("request_id",))
    return judged.select("request_id", "valid", "reasons")


def _scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    model = registered_model(spark, data_dir, S.STAGING_VERSION)
    return score_messages(_score_requests_table(spark, data_dir), model, "body", keep=("request_id",))


def score_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests scored with version 2; see :func:`request_rejects` for
    the rest and :func:`predicted_fraud_count` for the count."""
    scored = _scored_requests(spark, data_dir)
    return scored.where(F.col("valid")).select("request_id", "transaction_id", "p_fraud", "prediction")


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected requests with the names of missing or mistyped fields, or 'malformed'."""
    scored = _scored_requests(spark, data_dir)
    return scored.where(~F.col("valid")).select("request_id", "reasons", F.col("message").alias("body"))


def predicted_fraud_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid scoring requests, and those version 2 predicts fraud."""
    scored = _scored_requests(spark, data_dir).where(F.col("valid"))
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("requests"),
        F.count_if(F.col("prediction") == 1.0).cast("long").alias("predicted_fraud"),
    )


def publish_scoring_sample(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Publish up to ``n`` sampled feature rows to the input topic (a folder
    topic below the shared folder) and return the messages written."""
    topic = Topic("tx-features", format="parquet", path=fresh_path(spark, "topics"))
    jobs.publish_job(features.features_of_sample(stored_clean_table(spark, data_dir), n, seed), topic, n, seed)
    return read_topic(spark, topic)


def publish_messages_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every encoded scoring record to a topic and read it back."""
    # Messages repeat their field names, which zstd packs far better than Spark's default.
    topic = Topic("tx-features", format="parquet", path=fresh_path(spark, "topics"), options={"compression": "zstd"})
    publish(messages.encode_scoring_messages(_records(spark, data_dir)), topic)
    return read_topic(spark, topic)


def message_lateness_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many scoring messages arrive per broker hour and how late they are
    after their event time."""
    table = _score_messages_table(spark, data_dir)
    decoded = messages.decode_records(table, "msg_value", keep=("msg_timestamp",))
    return messages.lateness_by_hour(decoded)
