"""Reference SQL for the cleaning and profiling jobs, in DuckDB's dialect.

Each constant states, over the tables of a data folder registered as views
under their names, exactly what the job of the same name returns. The tests
run both and compare. Times are handled as epoch microseconds so that no
statement depends on the session time zone.
"""

import calendar
import time

from txguard.schemas import TEST_RANGE, TRAIN_RANGE, VALIDATION_RANGE

# Rows passing the three validity rules (complete, amount > 0, customer > 0).
VALID_ROWS = """
valid AS (
    SELECT transaction_id, tx_datetime, customer_id, terminal_id, tx_amount,
           tx_time_seconds, tx_time_days, tx_fraud, tx_fraud_scenario
    FROM tx_raw
    WHERE transaction_id IS NOT NULL AND tx_datetime IS NOT NULL
      AND customer_id IS NOT NULL AND terminal_id IS NOT NULL
      AND tx_amount IS NOT NULL AND tx_time_seconds IS NOT NULL
      AND tx_time_days IS NOT NULL AND tx_fraud IS NOT NULL
      AND tx_fraud_scenario IS NOT NULL AND NOT isnan(tx_amount)
      AND tx_amount > 0 AND customer_id > 0
)"""

# The survivor of each id: the least row by time, then the other columns.
SURVIVOR_ORDER = """tx_datetime NULLS FIRST, customer_id NULLS FIRST, terminal_id NULLS FIRST,
    tx_amount NULLS FIRST, tx_time_seconds NULLS FIRST, tx_time_days NULLS FIRST,
    tx_fraud NULLS FIRST, tx_fraud_scenario NULLS FIRST"""

CLEAN_ROWS = f"""
{VALID_ROWS},
clean AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {SURVIVOR_ORDER}) = 1
)"""

# Epoch second of the time cut to the second (rounded toward the past).
EPOCH_SECOND = "CAST(floor(epoch_us(tx_datetime) / 1000000.0) AS BIGINT)"

DROP_INCOMPLETE_ROWS = """
SELECT * FROM tx_raw
WHERE transaction_id IS NOT NULL AND tx_datetime IS NOT NULL AND customer_id IS NOT NULL
  AND terminal_id IS NOT NULL AND tx_amount IS NOT NULL AND tx_time_seconds IS NOT NULL
  AND tx_time_days IS NOT NULL AND tx_fraud IS NOT NULL AND tx_fraud_scenario IS NOT NULL
  AND NOT isnan(tx_amount)
"""

KEEP_POSITIVE_AMOUNT = DROP_INCOMPLETE_ROWS + "  AND tx_amount > 0\n"

KEEP_VALID_CUSTOMER = KEEP_POSITIVE_AMOUNT + "  AND customer_id > 0\n"

DEDUP_TRANSACTIONS = f"""
SELECT * FROM tx_raw
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {SURVIVOR_ORDER}) = 1
"""

CLEAN_TRANSACTIONS = f"WITH {CLEAN_ROWS}\nSELECT * FROM clean"

CLEANING_STEP_COUNTS = f"""
WITH flags AS (
    SELECT transaction_id,
           (transaction_id IS NOT NULL AND tx_datetime IS NOT NULL AND customer_id IS NOT NULL
            AND terminal_id IS NOT NULL AND tx_amount IS NOT NULL AND tx_time_seconds IS NOT NULL
            AND tx_time_days IS NOT NULL AND tx_fraud IS NOT NULL AND tx_fraud_scenario IS NOT NULL
            AND NOT isnan(tx_amount)) AS complete,
           tx_amount, customer_id
    FROM tx_raw
),
counts AS (
    SELECT count(*) AS input,
           count(*) FILTER (WHERE complete) AS complete,
           count(*) FILTER (WHERE complete AND tx_amount > 0) AS positive_amount,
           count(*) FILTER (WHERE complete AND tx_amount > 0 AND customer_id > 0) AS valid_customer,
           count(DISTINCT transaction_id) FILTER (WHERE complete AND tx_amount > 0 AND customer_id > 0) AS unique_id
    FROM flags
)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(rows AS BIGINT) AS rows,
       CAST(coalesce(lag(rows) OVER (ORDER BY step_no) - rows, 0) AS BIGINT) AS dropped
FROM (
    SELECT 1 AS step_no, 'input' AS step, input AS rows FROM counts
    UNION ALL SELECT 2, 'complete', complete FROM counts
    UNION ALL SELECT 3, 'positive_amount', positive_amount FROM counts
    UNION ALL SELECT 4, 'valid_customer', valid_customer FROM counts
    UNION ALL SELECT 5, 'unique_id', unique_id FROM counts
)
"""

REJECTED_TRANSACTION_ROWS = """
SELECT * FROM (
    SELECT *,
        CASE
            WHEN transaction_id IS NULL OR tx_datetime IS NULL OR customer_id IS NULL
              OR terminal_id IS NULL OR tx_amount IS NULL OR tx_time_seconds IS NULL
              OR tx_time_days IS NULL OR tx_fraud IS NULL OR tx_fraud_scenario IS NULL
              OR isnan(tx_amount) THEN 'incomplete'
            WHEN tx_amount <= 0 THEN 'non_positive_amount'
            WHEN customer_id <= 0 THEN 'invalid_customer'
        END AS reason
    FROM tx_raw
) WHERE reason IS NOT NULL
"""

DUPLICATE_ID_COUNTS = f"""
WITH {VALID_ROWS}
SELECT transaction_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds,
                            tx_time_days, tx_fraud, tx_fraud_scenario)) AS BIGINT) AS versions
FROM valid GROUP BY transaction_id HAVING count(*) >= 2
"""

TIME_SPAN_PROFILE = f"""
WITH {CLEAN_ROWS}
SELECT min(tx_datetime) AS min_datetime, max(tx_datetime) AS max_datetime,
       min(tx_time_days) AS min_days, max(tx_time_days) AS max_days,
       CAST(count(*) AS BIGINT) AS rows
FROM clean
"""

NORMALIZE_TIMESTAMP = f"""
WITH {CLEAN_ROWS}
SELECT transaction_id, tx_datetime, to_timestamp({EPOCH_SECOND}) AS ts FROM clean
"""

_UTC_PARTS = f"""
WITH {CLEAN_ROWS},
parts AS (SELECT transaction_id, {EPOCH_SECOND} AS t, tx_fraud FROM clean),
utc AS (SELECT *, make_timestamp(t * 1000000) AS local_ts FROM parts)
"""

CALENDAR_PARTS = _UTC_PARTS + """
SELECT transaction_id, to_timestamp(t) AS ts, CAST(year(local_ts) AS INTEGER) AS year,
       CAST(month(local_ts) AS INTEGER) AS month, CAST(day(local_ts) AS INTEGER) AS day
FROM utc
"""

WEEKEND_NIGHT_FLAGS = _UTC_PARTS + """
SELECT transaction_id, to_timestamp(t) AS ts,
       CAST(dayofweek(local_ts) IN (0, 6) AS INTEGER) AS is_weekend,
       CAST(hour(local_ts) <= 6 AS INTEGER) AS is_night
FROM utc
"""

TIME_BUCKETS = _UTC_PARTS + """
SELECT transaction_id, t AS epoch_second, CAST(floor(t / 3600.0) AS BIGINT) AS epoch_hour FROM utc
"""

DAILY_CLASS_COUNTS = _UTC_PARTS + """
SELECT CAST(local_ts AS DATE) AS tx_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE tx_fraud = 1) AS BIGINT) AS frauds,
       CAST(count(*) FILTER (WHERE tx_fraud = 0) AS BIGINT) AS genuine
FROM utc GROUP BY 1
"""

ROW_COUNT = f"WITH {CLEAN_ROWS}\nSELECT CAST(count(*) AS BIGINT) AS rows FROM clean"

CLASS_COUNTS = f"""
WITH {CLEAN_ROWS}
SELECT tx_fraud, CAST(count(*) AS BIGINT) AS rows FROM clean GROUP BY tx_fraud
"""

ORDER_BY_TIME = f"""
WITH {CLEAN_ROWS},
timed AS (SELECT transaction_id, to_timestamp({EPOCH_SECOND}) AS ts FROM clean)
SELECT CAST(row_number() OVER (ORDER BY ts, transaction_id) AS BIGINT) AS position, transaction_id, ts
FROM timed ORDER BY position
"""

FIRST_ROWS = f"""
WITH {CLEAN_ROWS}
SELECT transaction_id, to_timestamp({EPOCH_SECOND}) AS ts, tx_amount
FROM clean ORDER BY ts, transaction_id LIMIT 10
"""


def _epoch(text: str) -> int:
    return calendar.timegm(time.strptime(text, "%Y-%m-%d %H:%M:%S"))


# The training, test and validation ranges (inclusive, UTC), as epoch seconds.
TRAIN_FROM, TRAIN_TO = (_epoch(t) for t in TRAIN_RANGE)
TEST_FROM, TEST_TO = (_epoch(t) for t in TEST_RANGE)
VALIDATE_FROM, VALIDATE_TO = (_epoch(t) for t in VALIDATION_RANGE)

FRAUD_RATE_BY_SPLIT = f"""
WITH {CLEAN_ROWS},
timed AS (SELECT {EPOCH_SECOND} AS t, tx_fraud FROM clean),
ranges AS (
    SELECT 'train' AS split, {TRAIN_FROM} AS lo, {TRAIN_TO} AS hi
    UNION ALL SELECT 'test', {TEST_FROM}, {TEST_TO}
    UNION ALL SELECT 'validate', {VALIDATE_FROM}, {VALIDATE_TO}
)
SELECT r.split, CAST(count(t.t) AS BIGINT) AS rows,
       CAST(count(t.t) FILTER (WHERE t.tx_fraud = 1) AS BIGINT) AS frauds,
       CASE WHEN count(t.t) = 0 THEN NULL
            ELSE count(t.t) FILTER (WHERE t.tx_fraud = 1) / count(t.t) END AS fraud_rate
FROM ranges r LEFT JOIN timed t ON t.t BETWEEN r.lo AND r.hi
GROUP BY r.split
"""

# Strict text parsing of the CSV lines: splits at commas, a trailing CR is
# dropped, other white space stays (and makes a number unparseable).
_FIELD = "NULLIF(f[{i}], '')"
_INT = "CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN TRY_CAST({f} AS BIGINT) END"
_AMOUNT = (
    "CASE WHEN {f} = 'NaN' THEN CAST('nan' AS DOUBLE) WHEN {f} = 'Inf' THEN CAST('inf' AS DOUBLE) "
    "WHEN {f} = '-Inf' THEN CAST('-inf' AS DOUBLE) "
    "WHEN regexp_full_match({f}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({f} AS DOUBLE) END"
)
_TIME = (
    "CASE WHEN regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]{{1,6}})?') "
    "THEN timezone('UTC', TRY_CAST({f} AS TIMESTAMP)) END"
)


def _parsed_lines(repair_hour_24: bool) -> str:
    text = "regexp_replace(line, '\\r$', '')"
    if repair_hour_24:
        text = f"regexp_replace({text}, '^([^,]*,[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} )24:', '\\100:')"
    cols = [
        ("transaction_id", _INT),
        ("tx_datetime", _TIME),
        ("customer_id", _INT),
        ("terminal_id", _INT),
        ("tx_amount", _AMOUNT),
        ("tx_time_seconds", _INT),
        ("tx_time_days", _INT),
        ("tx_fraud", _INT),
        ("tx_fraud_scenario", _INT),
    ]
    fields = ",\n           ".join(
        f"{template.format(f=_FIELD.format(i=i + 1))} AS {name}" for i, (name, template) in enumerate(cols)
    )
    return f"""
lines AS (
    SELECT line_id, {text} AS text FROM tx_csv_lines
),
split AS (
    SELECT line_id, string_split(text, ',') AS f FROM lines
    WHERE trim(text) <> '' AND NOT starts_with(text, '#')
),
parsed AS (
    SELECT line_id,
           {fields}
    FROM split
)"""


PARSE_TRANSACTION_CSV = f"WITH {_parsed_lines(False)}\nSELECT * FROM parsed"

_CLEAN_PARSED = f"""
valid AS (
    SELECT * EXCLUDE (line_id) FROM parsed
    WHERE transaction_id IS NOT NULL AND tx_datetime IS NOT NULL AND customer_id IS NOT NULL
      AND terminal_id IS NOT NULL AND tx_amount IS NOT NULL AND tx_time_seconds IS NOT NULL
      AND tx_time_days IS NOT NULL AND tx_fraud IS NOT NULL AND tx_fraud_scenario IS NOT NULL
      AND NOT isnan(tx_amount) AND tx_amount > 0 AND customer_id > 0
)
SELECT * FROM valid
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {SURVIVOR_ORDER}) = 1
"""

CLEAN_CSV_FILES = f"WITH {_parsed_lines(False)},\n{_CLEAN_PARSED}"

REPAIR_HOUR_24_TIMES = f"WITH {_parsed_lines(True)},\n{_CLEAN_PARSED}"
