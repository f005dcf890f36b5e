"""Reference SQL for scoring with registered model versions and for the
metrics over the scores, in DuckDB's dialect.

A version's margin is its intercept plus, for each model feature, the
coefficient found at that feature's position in ``feature_names`` times the
feature read as a double.
"""

from txguard.plans.cleaning_sql import TEST_FROM, TEST_TO, VALIDATE_FROM, VALIDATE_TO
from txguard.plans.features_sql import WINDOWED_ROWS
from txguard.schemas import MODEL_FEATURES


def margin_sql(features: str = "f", model: str = "m") -> str:
    """The margin of the model row ``model`` for the feature row ``features``."""
    terms = [f"{model}.intercept"]
    for name in MODEL_FEATURES:
        weight = f"coalesce({model}.coefficients[list_position({model}.feature_names, '{name}')], 0.0)"
        terms.append(f"CASE WHEN {weight} = 0 THEN 0.0 ELSE {weight} * CAST({features}.{name} AS DOUBLE) END")
    return "\n           + ".join(terms)


def _scored(where: str, versions: str) -> str:
    return f"""WITH {WINDOWED_ROWS},
scored AS (
    SELECT f.transaction_id, f.tx_fraud, m.version, m.threshold,
           {margin_sql()} AS margin
    FROM features f, (SELECT * FROM model_versions WHERE {versions}) m
    WHERE {where}
),
predicted AS (
    SELECT *, 1.0 / (1.0 + exp(-margin)) AS p_fraud,
           CASE WHEN 1.0 / (1.0 + exp(-margin)) > threshold THEN 1.0 ELSE 0.0 END AS prediction
    FROM scored
)"""


_IN_VALIDATION = f"f.t BETWEEN {VALIDATE_FROM} AND {VALIDATE_TO}"
_IN_TEST = f"f.t BETWEEN {TEST_FROM} AND {TEST_TO}"

_CONFUSION = """
    CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE tx_fraud = 1) AS BIGINT) AS frauds,
    CAST(count(*) FILTER (WHERE prediction = 1 AND tx_fraud = 1) AS BIGINT) AS tp,
    CAST(count(*) FILTER (WHERE prediction = 1 AND tx_fraud = 0) AS BIGINT) AS fp,
    CAST(count(*) FILTER (WHERE prediction = 0 AND tx_fraud = 1) AS BIGINT) AS fn,
    CAST(count(*) FILTER (WHERE prediction = 0 AND tx_fraud = 0) AS BIGINT) AS tn"""

_RATES = """
    (CASE WHEN tp + fn = 0 OR tn + fp = 0 THEN NULL
          ELSE (tp / (tp + fn) + tn / (tn + fp)) / 2 END) AS auc_hard,
    (CASE WHEN frauds = 0 THEN NULL ELSE 100.0 * tp / frauds END) AS recall_pct"""

SCORE_FEATURE_ROWS = _scored("TRUE", "version = 3") + """
SELECT transaction_id, tx_fraud, margin, p_fraud, prediction FROM predicted"""

TRUE_POSITIVE_FLAGS = _scored(_IN_VALIDATION, "version = 3") + """
SELECT transaction_id, tx_fraud, prediction,
       CAST(tx_fraud = 1 AND prediction = 1 AS INTEGER) AS is_tp
FROM predicted"""

CONFUSION_COUNTS = _scored(_IN_VALIDATION, "TRUE") + f"""
SELECT version, tp, fp, fn, tn FROM (
    SELECT version, {_CONFUSION} FROM predicted GROUP BY version
)"""

COMPARE_MODEL_VERSIONS = _scored(_IN_VALIDATION, "TRUE") + f"""
SELECT version, {_RATES} FROM (
    SELECT version, {_CONFUSION} FROM predicted GROUP BY version
)"""

VALIDATE_MODEL_VERSIONS = _scored(_IN_VALIDATION, "version IN (2, 3)") + f"""
SELECT CASE WHEN version = 3 THEN 'latest' ELSE 'staging' END AS model, version,
       rows, frauds, tp, fp, fn, tn, {_RATES}
FROM (SELECT version, {_CONFUSION} FROM predicted GROUP BY version)"""

FRAUD_RECALL = _scored(_IN_TEST, "version = 3") + f"""
SELECT frauds, tp, recall_pct FROM (
    SELECT *, {_RATES} FROM (SELECT {_CONFUSION} FROM predicted)
)"""

ROC_AUC_HARD = _scored(_IN_TEST, "version = 3") + f"""
SELECT auc_hard AS auc FROM (
    SELECT *, {_RATES} FROM (SELECT {_CONFUSION} FROM predicted)
)"""

ROC_AUC_PROBABILITY = _scored(_IN_TEST, "version = 3") + """,
by_score AS (
    SELECT margin AS s, count(*) FILTER (WHERE tx_fraud = 1) AS pos,
           count(*) FILTER (WHERE tx_fraud = 0) AS neg
    FROM predicted WHERE tx_fraud IN (0, 1) GROUP BY margin
),
ranked AS (
    SELECT *, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM by_score
)
SELECT CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE CAST(sum(pos * (2 * below + neg)) AS DOUBLE) / (2.0 * sum(pos) * sum(neg)) END AS auc
FROM ranked"""

MODEL_PROMOTION_CHECK = _scored(_IN_VALIDATION, "TRUE") + """,
gains AS (
    SELECT o.version, o.tx_fraud,
           CASE WHEN o.tx_fraud = 1 THEN 1 ELSE -1 END * (o.prediction - l.prediction) AS d
    FROM predicted o JOIN predicted l USING (transaction_id)
    WHERE l.version = (SELECT max(version) FROM model_versions WHERE stage = 'production') AND o.version != l.version
),
classes AS (
    SELECT version, tx_fraud, count(*) AS n, avg(d) AS mean, var_samp(d) AS var
    FROM gains WHERE tx_fraud IN (0, 1) GROUP BY version, tx_fraud
),
compared AS (
    SELECT m.version, (f.mean + g.mean) / 2 AS auc_diff, sqrt(f.var / f.n + g.var / g.n) / 2 AS std_error
    FROM (SELECT version FROM model_versions WHERE stage != 'production') m
    LEFT JOIN classes f ON f.version = m.version AND f.tx_fraud = 1 AND f.n > 1
    LEFT JOIN classes g ON g.version = m.version AND g.tx_fraud = 0 AND g.n > 1
)
SELECT version, auc_diff, CASE WHEN auc_diff IS NOT NULL THEN std_error END AS std_error,
       auc_diff - 1.96 * std_error AS low, auc_diff + 1.96 * std_error AS high,
       CASE WHEN auc_diff - 1.96 * std_error > 0 THEN 'better'
            WHEN auc_diff + 1.96 * std_error < 0 THEN 'worse' ELSE 'unclear' END AS verdict
FROM compared"""

ALERT_THRESHOLD_TABLE = _scored(_IN_TEST, "stage = 'production'").replace("f.tx_fraud,", "f.tx_fraud, f.tx_amount,") + """
SELECT CAST(t.pct AS INTEGER) AS threshold_pct,
       count(*) FILTER (WHERE p_fraud > t.pct / 100.0::DOUBLE) AS alerts,
       count(*) FILTER (WHERE p_fraud > t.pct / 100.0::DOUBLE AND tx_fraud = 1) AS tp,
       CASE WHEN alerts > 0 THEN tp / alerts END AS precision,
       CASE WHEN count(*) FILTER (WHERE tx_fraud = 1) > 0
            THEN 100.0::DOUBLE * tp / count(*) FILTER (WHERE tx_fraud = 1) END AS recall_pct,
       coalesce(sum(tx_amount) FILTER (WHERE p_fraud > t.pct / 100.0::DOUBLE AND tx_fraud = 1), 0.0) AS caught_amount
FROM range(1, 100) t(pct) LEFT JOIN predicted ON TRUE
GROUP BY t.pct"""
