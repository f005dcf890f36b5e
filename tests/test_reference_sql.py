"""Each job with an exact answer equals its reference SQL run in DuckDB, on
the smallest scale and on the copy with nulls, repeated rows and keys."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from txguard.plans import cleaning, cleaning_sql, features, features_sql, messages, messages_sql, models, models_sql

# name: (job, reference SQL, key columns or None for a multiset, ordered)
CASES = {
    "parse_transaction_csv": (cleaning.parse_transaction_csv, cleaning_sql.PARSE_TRANSACTION_CSV, ["line_id"], False),
    "clean_csv_files": (cleaning.clean_csv_files, cleaning_sql.CLEAN_CSV_FILES, ["transaction_id"], False),
    "repair_hour_24_times": (cleaning.repair_hour_24_times, cleaning_sql.REPAIR_HOUR_24_TIMES, ["transaction_id"], False),
    "drop_incomplete_rows": (cleaning.drop_incomplete_rows, cleaning_sql.DROP_INCOMPLETE_ROWS, None, False),
    "keep_positive_amount": (cleaning.keep_positive_amount, cleaning_sql.KEEP_POSITIVE_AMOUNT, None, False),
    "keep_valid_customer": (cleaning.keep_valid_customer, cleaning_sql.KEEP_VALID_CUSTOMER, None, False),
    "dedup_transactions": (cleaning.dedup_transactions, cleaning_sql.DEDUP_TRANSACTIONS, ["transaction_id"], False),
    "clean_transactions": (cleaning.clean_transactions, cleaning_sql.CLEAN_TRANSACTIONS, ["transaction_id"], False),
    "cleaning_step_counts": (cleaning.cleaning_step_counts, cleaning_sql.CLEANING_STEP_COUNTS, ["step_no"], False),
    "rejected_transaction_rows": (cleaning.rejected_transaction_rows, cleaning_sql.REJECTED_TRANSACTION_ROWS, None, False),
    "duplicate_id_counts": (cleaning.duplicate_id_counts, cleaning_sql.DUPLICATE_ID_COUNTS, ["transaction_id"], False),
    "time_span_profile": (cleaning.time_span_profile, cleaning_sql.TIME_SPAN_PROFILE, None, False),
    "normalize_timestamp": (cleaning.normalize_timestamp, cleaning_sql.NORMALIZE_TIMESTAMP, ["transaction_id"], False),
    "calendar_parts": (cleaning.calendar_parts, cleaning_sql.CALENDAR_PARTS, ["transaction_id"], False),
    "weekend_night_flags": (cleaning.weekend_night_flags, cleaning_sql.WEEKEND_NIGHT_FLAGS, ["transaction_id"], False),
    "time_buckets": (cleaning.time_buckets, cleaning_sql.TIME_BUCKETS, ["transaction_id"], False),
    "daily_class_counts": (cleaning.daily_class_counts, cleaning_sql.DAILY_CLASS_COUNTS, ["tx_date"], False),
    "row_count": (cleaning.row_count, cleaning_sql.ROW_COUNT, None, False),
    "class_counts": (cleaning.class_counts, cleaning_sql.CLASS_COUNTS, ["tx_fraud"], False),
    "order_by_time": (cleaning.order_by_time, cleaning_sql.ORDER_BY_TIME, None, True),
    "first_rows": (cleaning.first_rows, cleaning_sql.FIRST_ROWS, ["transaction_id"], False),
    "fraud_rate_by_split": (cleaning.fraud_rate_by_split, cleaning_sql.FRAUD_RATE_BY_SPLIT, ["split"], False),
    "customer_spend_windows": (features.customer_spend_windows, features_sql.CUSTOMER_SPEND_WINDOWS, ["transaction_id"], False),
    "terminal_recent_totals": (features.terminal_recent_totals, features_sql.TERMINAL_RECENT_TOTALS, ["transaction_id"], False),
    "terminal_extended_totals": (features.terminal_extended_totals, features_sql.TERMINAL_EXTENDED_TOTALS, ["transaction_id"], False),
    "terminal_delayed_counts": (features.terminal_delayed_counts, features_sql.TERMINAL_DELAYED_COUNTS, ["transaction_id"], False),
    "terminal_risk_windows": (features.terminal_risk_windows, features_sql.TERMINAL_RISK_WINDOWS, ["transaction_id"], False),
    "scoring_records": (features.scoring_records, features_sql.SCORING_RECORDS, ["transaction_id"], False),
    "build_feature_table": (features.build_feature_table, features_sql.BUILD_FEATURE_TABLE, ["transaction_id"], False),
    "known_fraud_records": (features.known_fraud_records, features_sql.KNOWN_FRAUD_RECORDS, ["transaction_id"], False),
    "filter_time_range": (features.filter_time_range, features_sql.FILTER_TIME_RANGE, ["transaction_id"], False),
    "split_train_test": (features.split_train_test, features_sql.SPLIT_TRAIN_TEST, ["transaction_id"], False),
    "features_for_date_range": (features.features_for_date_range, features_sql.FEATURES_FOR_DATE_RANGE, ["transaction_id"], False),
    "assemble_feature_vectors": (features.assemble_feature_vectors, features_sql.ASSEMBLE_FEATURE_VECTORS, ["transaction_id"], False),
    "score_feature_rows": (models.score_feature_rows, models_sql.SCORE_FEATURE_ROWS, ["transaction_id"], False),
    "true_positive_flags": (models.true_positive_flags, models_sql.TRUE_POSITIVE_FLAGS, ["transaction_id"], False),
    "confusion_counts": (models.confusion_counts, models_sql.CONFUSION_COUNTS, ["version"], False),
    "compare_model_versions": (models.compare_model_versions, models_sql.COMPARE_MODEL_VERSIONS, ["version"], False),
    "validate_model_versions": (models.validate_model_versions, models_sql.VALIDATE_MODEL_VERSIONS, ["model"], False),
    "fraud_recall": (models.fraud_recall, models_sql.FRAUD_RECALL, None, False),
    "roc_auc_hard": (models.roc_auc_hard, models_sql.ROC_AUC_HARD, None, False),
    "roc_auc_probability": (models.roc_auc_probability, models_sql.ROC_AUC_PROBABILITY, None, False),
    "model_promotion_check": (models.model_promotion_check, models_sql.MODEL_PROMOTION_CHECK, ["version"], False),
    "alert_threshold_table": (models.alert_threshold_table, models_sql.ALERT_THRESHOLD_TABLE, ["threshold_pct"], False),
    "decode_score_messages": (messages.decode_score_messages, messages_sql.DECODE_SCORE_MESSAGES, ["record_id"], False),
    "validate_score_messages": (messages.validate_score_messages, messages_sql.VALIDATE_SCORE_MESSAGES, ["record_id"], False),
    "rejected_message_reasons": (messages.rejected_message_reasons, messages_sql.REJECTED_MESSAGE_REASONS, ["reason"], False),
    "validate_request_bodies": (messages.validate_request_bodies, messages_sql.VALIDATE_REQUEST_BODIES, ["request_id"], False),
    "score_request_bodies": (messages.score_request_bodies, messages_sql.SCORE_REQUEST_BODIES, ["request_id"], False),
    "predicted_fraud_count": (messages.predicted_fraud_count, messages_sql.PREDICTED_FRAUD_COUNT, None, False),
    "terminal_hour_totals": (features.terminal_hour_totals, features_sql.TERMINAL_HOUR_TOTALS, ["terminal_id", "hour_start"], False),
    "message_lateness_by_hour": (messages.message_lateness_by_hour, messages_sql.MESSAGE_LATENESS_BY_HOUR, ["hour_start"], False),
}

SCALES = [s for s in os.environ.get("TXGUARD_TEST_SCALES", "sf0.001,odd").split(",") if s]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql, key, ordered = CASES[name]
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), folder, sql, ordered=ordered, key=key)
