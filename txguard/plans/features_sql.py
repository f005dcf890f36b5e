"""Reference SQL for the feature jobs, in DuckDB's dialect.

Every window is written the direct way, a ``RANGE`` frame per key over all
clean rows, which is what the distributed computation must reproduce.
"""

from txguard.plans.cleaning_sql import (
    CLEAN_ROWS,
    EPOCH_SECOND,
    TEST_FROM,
    TEST_TO,
    TRAIN_FROM,
    TRAIN_TO,
    VALIDATE_FROM,
    VALIDATE_TO,
)

_DAY = 86400


def _customer(w: int) -> str:
    frame = f"PARTITION BY customer_id ORDER BY t RANGE BETWEEN {_DAY * w} PRECEDING AND CURRENT ROW"
    return (
        f"count(*) OVER ({frame}) AS customer_id_nb_tx_{w},\n"
        f"           avg(tx_amount) OVER ({frame}) AS customer_id_avg_amount_{w}"
    )


def _terminal_frame(lo: int, hi: int) -> str:
    upper = "CURRENT ROW" if hi == 0 else f"{-hi} PRECEDING"
    return f"PARTITION BY terminal_id ORDER BY h RANGE BETWEEN {-lo} PRECEDING AND {upper}"


def _delayed(w: int) -> str:
    frame = _terminal_frame(-24 * (7 + w), -169)
    return (
        f"count(*) OVER ({frame}) AS terminal_id_nb_tx_{w},\n"
        f"           CAST(coalesce(sum(tx_fraud) OVER ({frame}), 0) AS BIGINT) AS nb_fraud_window_{w}"
    )


WINDOWED_ROWS = f"""
{CLEAN_ROWS},
timed AS (
    SELECT *, {EPOCH_SECOND} AS t FROM clean
),
hours AS (
    SELECT *, CAST(floor(t / 3600.0) AS BIGINT) AS h, make_timestamp(t * 1000000) AS local_ts FROM timed
),
windowed AS (
    SELECT *,
           {_customer(1)},
           {_customer(7)},
           {_customer(30)},
           {_delayed(1)},
           {_delayed(7)},
           {_delayed(30)}
    FROM hours
),
features AS (
    SELECT transaction_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds,
           tx_time_days, tx_fraud, tx_fraud_scenario,
           to_timestamp(t) AS ts,
           CAST(year(local_ts) AS INTEGER) AS year,
           CAST(month(local_ts) AS INTEGER) AS month,
           CAST(day(local_ts) AS INTEGER) AS day,
           CAST(dayofweek(local_ts) IN (0, 6) AS INTEGER) AS is_weekend,
           CAST(hour(local_ts) <= 6 AS INTEGER) AS is_night,
           customer_id_nb_tx_1, customer_id_avg_amount_1,
           customer_id_nb_tx_7, customer_id_avg_amount_7,
           customer_id_nb_tx_30, customer_id_avg_amount_30,
           terminal_id_nb_tx_1,
           CASE WHEN terminal_id_nb_tx_1 > 0 THEN nb_fraud_window_1 / terminal_id_nb_tx_1 ELSE 0.0 END AS terminal_id_risk_1,
           terminal_id_nb_tx_7,
           CASE WHEN terminal_id_nb_tx_7 > 0 THEN nb_fraud_window_7 / terminal_id_nb_tx_7 ELSE 0.0 END AS terminal_id_risk_7,
           terminal_id_nb_tx_30,
           CASE WHEN terminal_id_nb_tx_30 > 0 THEN nb_fraud_window_30 / terminal_id_nb_tx_30 ELSE 0.0 END AS terminal_id_risk_30,
           t
    FROM windowed
)"""

SCORING_COLUMNS = """transaction_id, ts, tx_amount, is_weekend, is_night,
       customer_id_nb_tx_1, customer_id_avg_amount_1, customer_id_nb_tx_7, customer_id_avg_amount_7,
       customer_id_nb_tx_30, customer_id_avg_amount_30, terminal_id_nb_tx_1, terminal_id_risk_1,
       terminal_id_nb_tx_7, terminal_id_risk_7, terminal_id_nb_tx_30, terminal_id_risk_30, tx_fraud"""

BUILD_FEATURE_TABLE = f"WITH {WINDOWED_ROWS}\nSELECT * EXCLUDE (t) FROM features"

SCORING_RECORDS = f"WITH {WINDOWED_ROWS}\nSELECT {SCORING_COLUMNS} FROM features"

KNOWN_FRAUD_RECORDS = SCORING_RECORDS + "\nWHERE tx_fraud = 1"

CUSTOMER_SPEND_WINDOWS = f"""WITH {WINDOWED_ROWS}
SELECT transaction_id, customer_id,
       customer_id_nb_tx_1, customer_id_avg_amount_1, customer_id_nb_tx_7, customer_id_avg_amount_7,
       customer_id_nb_tx_30, customer_id_avg_amount_30
FROM features"""

TERMINAL_RISK_WINDOWS = f"""WITH {WINDOWED_ROWS}
SELECT transaction_id, terminal_id, terminal_id_nb_tx_1, terminal_id_risk_1,
       terminal_id_nb_tx_7, terminal_id_risk_7, terminal_id_nb_tx_30, terminal_id_risk_30
FROM features"""

TERMINAL_DELAYED_COUNTS = f"""WITH {WINDOWED_ROWS}
SELECT transaction_id, terminal_id, terminal_id_nb_tx_1, nb_fraud_window_1,
       terminal_id_nb_tx_7, nb_fraud_window_7, terminal_id_nb_tx_30, nb_fraud_window_30
FROM windowed"""


def _totals(name_f: str, name_n: str, lo: int) -> str:
    frame = _terminal_frame(lo, 0)
    return (
        f"CAST(sum(tx_fraud) OVER ({frame}) AS BIGINT) AS {name_f},\n"
        f"       count(*) OVER ({frame}) AS {name_n}"
    )


TERMINAL_RECENT_TOTALS = f"""WITH {WINDOWED_ROWS}
SELECT transaction_id, terminal_id,
       {_totals('nb_fraud_delay', 'nb_tx_delay', -168)}
FROM hours"""

TERMINAL_EXTENDED_TOTALS = f"""WITH {WINDOWED_ROWS}
SELECT transaction_id, terminal_id,
       {_totals('nb_fraud_delay_window_1', 'nb_tx_delay_window_1', -192)},
       {_totals('nb_fraud_delay_window_7', 'nb_tx_delay_window_7', -336)},
       {_totals('nb_fraud_delay_window_30', 'nb_tx_delay_window_30', -888)}
FROM hours"""

FILTER_TIME_RANGE = BUILD_FEATURE_TABLE + f"\nWHERE t BETWEEN {VALIDATE_FROM} AND {VALIDATE_TO}"

SPLIT_TRAIN_TEST = f"""WITH {WINDOWED_ROWS}
SELECT transaction_id, ts, tx_fraud,
       CASE WHEN t BETWEEN {TRAIN_FROM} AND {TRAIN_TO} THEN 'train' ELSE 'test' END AS split
FROM features
WHERE t BETWEEN {TRAIN_FROM} AND {TRAIN_TO} OR t BETWEEN {TEST_FROM} AND {TEST_TO}"""

FEATURES_FOR_DATE_RANGE = BUILD_FEATURE_TABLE + f"\nWHERE t BETWEEN {TEST_FROM} AND {TEST_TO}"

ASSEMBLE_FEATURE_VECTORS = f"""WITH {WINDOWED_ROWS}
SELECT transaction_id,
       [CAST(tx_amount AS DOUBLE), is_weekend, is_night, customer_id_nb_tx_1, customer_id_avg_amount_1,
        customer_id_nb_tx_7, customer_id_avg_amount_7, customer_id_nb_tx_30, customer_id_avg_amount_30,
        terminal_id_nb_tx_1, terminal_id_risk_1, terminal_id_nb_tx_7, terminal_id_risk_7,
        terminal_id_nb_tx_30, terminal_id_risk_30]::DOUBLE[] AS features
FROM features"""


TERMINAL_HOUR_TOTALS = f"""WITH {CLEAN_ROWS},
hours AS (SELECT terminal_id, CAST(floor({EPOCH_SECOND} / 3600.0) AS BIGINT) AS h, tx_fraud FROM clean)
SELECT terminal_id, to_timestamp(h * 3600) AS hour_start, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(tx_fraud) AS BIGINT) AS frauds
FROM hours GROUP BY terminal_id, h"""
