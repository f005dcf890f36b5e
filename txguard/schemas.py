"""Column lists and schemas shared by every stage.

The scoring record is generated from one ordered list so that the feature
vector, the message schema and the request schema can never drift apart.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of a raw transaction, in file order.
RAW_COLUMNS = [
    "transaction_id",
    "tx_datetime",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_time_seconds",
    "tx_time_days",
    "tx_fraud",
    "tx_fraud_scenario",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("tx_datetime", T.TimestampType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("terminal_id", T.LongType()),
        T.StructField("tx_amount", T.DoubleType()),
        T.StructField("tx_time_seconds", T.LongType()),
        T.StructField("tx_time_days", T.LongType()),
        T.StructField("tx_fraud", T.LongType()),
        T.StructField("tx_fraud_scenario", T.LongType()),
    ]
)


def ddl(schema: T.StructType) -> str:
    """A struct schema as DDL text, e.g. for from_csv and from_json."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


RAW_DDL = ddl(RAW_SCHEMA)

# Trailing windows, in days, used for customer spending and terminal risk.
WINDOW_DAYS = (1, 7, 30)

# Days between a transaction and the moment its label is trusted.
LABEL_DELAY_DAYS = 7


def customer_count_col(days: int) -> str:
    return f"customer_id_nb_tx_{days}"


def customer_avg_col(days: int) -> str:
    return f"customer_id_avg_amount_{days}"


def terminal_count_col(days: int) -> str:
    return f"terminal_id_nb_tx_{days}"


def terminal_risk_col(days: int) -> str:
    return f"terminal_id_risk_{days}"


def model_features(window_days=WINDOW_DAYS) -> list[str]:
    """The model inputs, in vector order."""
    names = ["tx_amount", "is_weekend", "is_night"]
    for w in window_days:
        names += [customer_count_col(w), customer_avg_col(w)]
    for w in window_days:
        names += [terminal_count_col(w), terminal_risk_col(w)]
    return names


MODEL_FEATURES = model_features()

# The scoring record, in wire order: id, time, the 15 model inputs, label.
SCORING_FIELDS = ["transaction_id", "ts", *MODEL_FEATURES, "tx_fraud"]

_FLAG_FIELDS = {"is_weekend", "is_night"}


def scoring_field_type(name: str) -> T.DataType:
    if name == "ts":
        return T.TimestampType()
    if name in _FLAG_FIELDS:
        return T.IntegerType()
    if name in ("transaction_id", "tx_fraud") or "_nb_tx_" in name:
        return T.LongType()
    return T.DoubleType()


SCORING_SCHEMA = T.StructType(
    [T.StructField(name, scoring_field_type(name)) for name in SCORING_FIELDS]
)

# Calendar and window columns of the feature table, after the raw columns.
FEATURE_TABLE_COLUMNS = [
    *RAW_COLUMNS,
    "ts",
    "year",
    "month",
    "day",
    "is_weekend",
    "is_night",
    *[c for w in WINDOW_DAYS for c in (customer_count_col(w), customer_avg_col(w))],
    *[c for w in WINDOW_DAYS for c in (terminal_count_col(w), terminal_risk_col(w))],
]

# Out-of-time ranges for training, testing and validation; inclusive, UTC.
TRAIN_RANGE = ("2022-10-05 00:00:00", "2022-11-04 00:00:00")
TEST_RANGE = ("2022-11-05 00:00:00", "2022-12-04 00:00:00")
VALIDATION_RANGE = ("2022-11-26 00:00:00", "2022-12-03 00:00:00")

MODEL_NAME = "fraud_classifier"
LATEST_VERSION = 3
STAGING_VERSION = 2
