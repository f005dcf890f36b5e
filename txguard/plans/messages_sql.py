"""Reference SQL for decoding, judging and scoring scoring messages and
request bodies, in DuckDB's dialect.

A field is read only from the JSON type it must have: integers from JSON
integers in range, doubles from JSON numbers, the time from a string. A
value that is null or not a JSON object decodes to all nulls and is judged
'malformed'.
"""

from txguard.plans.models_sql import margin_sql
from txguard.schemas import SCORING_FIELDS, scoring_field_type

_ZONED = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def _field(value: str, name: str) -> str:
    path = f"'$.\"{name}\"'"
    kind = scoring_field_type(name).simpleString()
    jtype = f"json_type({value}, {path})"
    text = f"json_extract_string({value}, {path})"
    if name == "ts":
        return (
            f"CASE WHEN {jtype} = 'VARCHAR' THEN CASE WHEN regexp_matches({text}, '{_ZONED}') "
            f"THEN TRY_CAST({text} AS TIMESTAMPTZ) "
            f"ELSE timezone('UTC', TRY_CAST({text} AS TIMESTAMP)) END END"
        )
    if kind in ("bigint", "int"):
        target = "BIGINT" if kind == "bigint" else "INTEGER"
        return f"CASE WHEN {jtype} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS {target}) END"
    return f"CASE WHEN {jtype} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({text} AS DOUBLE) END"


def decoded(table: str, value: str, key: str) -> str:
    """CTEs ``source`` (with ``is_object``) and ``decoded`` over ``table``."""
    fields = ",\n           ".join(f"{_field('_json', f)} AS {f}" for f in SCORING_FIELDS)
    reasons = ", ".join(f"CASE WHEN {f} IS NULL THEN '{f}' END" for f in SCORING_FIELDS)
    return f"""checked AS (
    SELECT {key}, {value},
           coalesce(json_valid({value}), FALSE) AS is_json
    FROM {table}
),
source AS (
    SELECT *, CASE WHEN is_json THEN {value} END AS _valid_json FROM checked
),
objects AS (
    SELECT *, coalesce(json_type(_valid_json) = 'OBJECT', FALSE) AS is_object FROM source
),
decoded AS (
    SELECT {key}, {value}, is_object,
           {fields}
    FROM (SELECT *, CASE WHEN is_object THEN _valid_json END AS _json FROM objects)
),
judged AS (
    SELECT *,
           CASE WHEN NOT is_object THEN ['malformed']
                ELSE list_filter([{reasons}], lambda x: x IS NOT NULL) END AS reasons
    FROM decoded
)"""


def _margin(version: int) -> str:
    return f"""scored AS (
    SELECT j.*, {margin_sql('j', 'm')} AS margin, m.threshold
    FROM judged j, (SELECT * FROM model_versions WHERE version = {version}) m
    WHERE len(j.reasons) = 0
),
predicted AS (
    SELECT *, 1.0 / (1.0 + exp(-margin)) AS p_fraud,
           CASE WHEN 1.0 / (1.0 + exp(-margin)) > threshold THEN 1.0 ELSE 0.0 END AS prediction
    FROM scored
)"""


_FIELDS = ", ".join(SCORING_FIELDS)

DECODE_SCORE_MESSAGES = f"""WITH {decoded('score_messages', 'msg_value', 'record_id')}
SELECT record_id, {_FIELDS} FROM decoded"""

VALIDATE_SCORE_MESSAGES = f"""WITH {decoded('score_messages', 'msg_value', 'record_id')}
SELECT record_id, len(reasons) = 0 AS valid, reasons FROM judged"""

STREAM_VALIDATE_MESSAGES = f"""WITH {decoded('score_messages', 'msg_value', 'record_id')}
SELECT record_id, transaction_id, len(reasons) = 0 AS valid, reasons FROM judged"""

REJECTED_MESSAGE_REASONS = f"""WITH {decoded('score_messages', 'msg_value', 'record_id')}
SELECT reason, CAST(count(*) AS BIGINT) AS messages
FROM (SELECT unnest(reasons) AS reason FROM judged WHERE len(reasons) > 0)
GROUP BY reason"""

VALIDATE_REQUEST_BODIES = f"""WITH {decoded('score_requests', 'body', 'request_id')}
SELECT request_id, len(reasons) = 0 AS valid, reasons FROM judged"""

SCORE_REQUEST_BODIES = f"""WITH {decoded('score_requests', 'body', 'request_id')},
{_margin(2)}
SELECT request_id, transaction_id, p_fraud, prediction FROM predicted"""

PREDICTED_FRAUD_COUNT = f"""WITH {decoded('score_requests', 'body', 'request_id')},
{_margin(2)}
SELECT CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE prediction = 1.0) AS BIGINT) AS predicted_fraud
FROM predicted"""

SCORE_MESSAGE_STREAM = f"""WITH {decoded('score_messages', 'msg_value', 'record_id')},
{_margin(2)}
SELECT record_id, CAST(transaction_id AS VARCHAR) AS key, transaction_id, ts, tx_fraud, p_fraud, prediction
FROM predicted"""

STREAM_PREDICTED_FRAUD_COUNT = f"""WITH {decoded('score_messages', 'msg_value', 'record_id')},
{_margin(2)}
SELECT CAST(count(*) AS BIGINT) AS scored,
       CAST(count(*) FILTER (WHERE prediction = 1.0) AS BIGINT) AS predicted_fraud
FROM predicted"""

PREDICTION_TABLE_STREAM = f"""WITH {decoded('score_messages', 'msg_value', 'record_id')},
{_margin(2)},
received AS (
    SELECT p.*, m.msg_timestamp,
           row_number() OVER (PARTITION BY p.transaction_id ORDER BY m.msg_timestamp DESC, record_id DESC) AS age,
           count(*) OVER (PARTITION BY p.transaction_id) AS deliveries
    FROM predicted p JOIN score_messages m USING (record_id)
)
SELECT transaction_id, ts, tx_fraud, p_fraud, prediction, msg_timestamp AS last_received,
       CAST(deliveries AS BIGINT) AS deliveries
FROM received WHERE age = 1"""

MESSAGE_LATENESS_BY_HOUR = f"""WITH {decoded('score_messages', 'msg_value', 'record_id')},
timed AS (
    SELECT d.ts, m.msg_timestamp,
           CAST(floor(epoch_us(m.msg_timestamp) / 1000000.0) AS BIGINT) AS received_s,
           CAST(floor(epoch_us(d.ts) / 1000000.0) AS BIGINT) AS event_s
    FROM decoded d JOIN score_messages m USING (record_id)
)
SELECT to_timestamp(received_s - ((received_s % 3600) + 3600) % 3600) AS hour_start,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(count(event_s) AS BIGINT) AS with_time,
       avg(received_s - event_s) AS mean_lateness_s,
       max(received_s - event_s) AS max_lateness_s,
       CAST(count(*) FILTER (WHERE received_s - event_s > 3600) AS BIGINT) AS over_one_hour
FROM timed GROUP BY 1"""
