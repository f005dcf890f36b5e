"""A current table of predictions, one per transaction, from a message stream.

Messages may come late, repeated and in any order. A transaction's row shows its
newest valid message by the broker's time; older ones that come afterwards only
count as deliveries. So the table depends on the messages alone, not on how they
were ordered or cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txguard.sources.keyed_table import KeyedTable

_NEWEST = ("last_received", "record_id", "ts", "tx_fraud", "p_fraud", "prediction")
SCHEMA = (
    T.StructType()
    .add("transaction_id", "long")
    .add("last_received", "timestamp")
    .add("record_id", "long")
    .add("ts", "timestamp")
    .add("tx_fraud", "long")
    .add("p_fraud", "double")
    .add("prediction", "double")
    .add("deliveries", "long")
)


def newest_predictions(rows: DataFrame) -> DataFrame:
    """One row per transaction: its newest message and the sum of deliveries."""
    newest = F.max(F.struct(*_NEWEST)).alias("newest")
    return rows.groupBy("transaction_id").agg(newest, F.sum("deliveries").alias("deliveries")).select("transaction_id", "newest.*", "deliveries")


def prediction_table(spark: SparkSession, path: str, buckets: int = 16) -> KeyedTable:
    return KeyedTable(spark, path, SCHEMA, "transaction_id", buckets)


def start_prediction_table(scored: DataFrame, table: KeyedTable, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``table`` current from a stream of scored messages, which have
    ``msg_timestamp`` besides the columns of ``score_messages``. Invalid ones
    change nothing. A restart goes on after the last finished batch."""
    rows = scored.where("valid").withColumn("last_received", F.col("msg_timestamp")).withColumn("deliveries", F.lit(1).cast("long"))
    writer = rows.select(*SCHEMA.names).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: table.merge(batch, batch_id, newest_predictions))
    return (writer.trigger(**trigger) if trigger else writer).start()
