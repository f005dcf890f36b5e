"""The pipeline's jobs, with every input and output an explicit path.

=================  =====================================================
``clean_job``      CSV files (or a raw Parquet table) -> clean Parquet
                   table, plus the quarantined rows beside it
``feature_job``    clean table -> feature table
``train_job``      feature table -> fitted model version, train and test
                   metrics appended to a metrics table
``tune_job``       feature table -> log-loss per penalty on later weeks; the
                   best is refitted and registered
``validate_job``   feature table + registry -> latest vs staging metrics
``refresh_job``    new clean rows -> stored feature table by date, brought up
                   to date
``score_new_job``  new clean rows + stored history -> stored predictions
``publish_job``    feature table -> sample of keyed scoring messages
``stream_job``     message topic -> prediction topic and dead letters
=================  =====================================================

Outputs written with "replace" semantics overwrite the previous output at
the same path; metric and registry tables are appended to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txguard import schemas as S
from txguard.functions import time as tf
from txguard.functions.scoring import LinearModel
from txguard.operators import cleaning, features, messages, metrics, models, selection, upkeep
from txguard.session import materialize, use_utc
from txguard.sources import csv as csv_source
from txguard.sources.tables import DATE, append_parquet, path_exists, write_by_date, write_parquet
from txguard.sources.topics import Topic, publish, read_topic_stream
from txguard.streaming import scoring as stream_scoring

SPLIT_SUMMARY_SCHEMA = (
    "split string, rows bigint, frauds bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
    "auc_hard double, recall_pct double"
)


def rejected_path(clean_path: str) -> str:
    return clean_path.rstrip("/") + "_rejected"


def clean_job(spark: SparkSession, raw: DataFrame, output_path: str, write_rejects: bool = True) -> str:
    """Clean ``raw`` transactions into ``output_path`` (replaced), and write
    the rows the rules remove, with their reason, beside it."""
    use_utc(spark)
    write_parquet(cleaning.clean_transactions(raw), output_path)
    if write_rejects:
        write_parquet(cleaning.rejected_rows(raw), rejected_path(output_path))
    return output_path


def clean_csv_job(spark: SparkSession, csv_path: str, output_path: str, repair_hour_24_times: bool = False) -> str:
    """Read headerless CSV files and run :func:`clean_job` on them."""
    raw = csv_source.read_csv_files(spark, csv_path, repair_hour_24_times)
    return clean_job(spark, raw, output_path)


def feature_job(spark: SparkSession, clean_path: str, output_path: str) -> str:
    """Build the feature table from a stored clean table and replace ``output_path``."""
    use_utc(spark)
    clean = spark.read.parquet(clean_path)
    write_parquet(features.build_features(clean), output_path)
    return output_path


def refresh_job(spark: SparkSession, landed: DataFrame, features_path: str) -> DataFrame:
    """Bring the feature table by date at ``features_path`` up to date with
    clean ``landed`` transactions; return the rows added or changed.

    Ids that the table has already are passed over, so the same files again
    change nothing. Only dates with an added or changed row are written.
    """
    use_utc(spark)
    table = spark.read.parquet(features_path)
    new = materialize(upkeep.new_rows(landed, table), "new_rows")
    reach = upkeep.reach_days()
    dates = upkeep.around(upkeep.dates_of(new), after=reach)
    history = table.where(F.col(DATE).isin(upkeep.around(dates, before=reach)))
    refreshed = materialize(upkeep.refreshed_features(history, new, dates), "refreshed", compression="zstd")
    changes = refreshed.where("change IS NOT NULL")
    touched = tf.utc_date(tf.epoch_second("ts")).isin(upkeep.dates_of(changes, "ts"))
    if dates:
        write_by_date(refreshed.where(touched).drop("change"), features_path)
    return changes


def score_new_job(spark: SparkSession, landed: DataFrame, history: DataFrame, model: LinearModel, predictions_path: str) -> DataFrame:
    """Score clean ``landed`` transactions that aren't in the clean ``history``
    and store the predictions by date; return those of the landed rows.

    A prediction that is stored already is not stored again, so the job can be
    rerun on the same files.
    """
    use_utc(spark)
    new = materialize(upkeep.new_rows(landed, history), "new_rows")
    dates = upkeep.around(upkeep.dates_of(new), before=upkeep.reach_days())
    reached = history.where(tf.utc_date(tf.epoch_second("tx_datetime")).isin(dates))
    scored = models.score(upkeep.features_of_new(reached, new), model)
    ids = ("transaction_id", "ts", "customer_id", "terminal_id", "tx_amount")
    scored = materialize(scored.select(*ids, F.lit(model.version).alias("version"), "p_fraud", "prediction"), "predictions")
    stored = spark.read.schema(scored.schema).parquet(predictions_path) if path_exists(spark, predictions_path) else scored.limit(0)
    write_by_date(upkeep.new_rows(scored, stored), predictions_path, append=True)
    return scored


def train_job(
    spark: SparkSession,
    feats: DataFrame,
    model_root: str,
    metrics_path: str,
    known_versions: DataFrame | None = None,
    run_name: str | None = None,
) -> tuple[LinearModel, DataFrame, DataFrame]:
    """Fit on the training range, evaluate on both ranges, save and register
    the model, append ``ROC-*`` and ``Acc-*`` metrics of a new run.

    Returns the registered model, the per-split summary and the metric rows.
    """
    labelled = selection.split_train_test(feats)
    train = materialize(labelled.where(F.col("split") == "train").select(*S.MODEL_FEATURES, "tx_fraud"), "train")
    fitted = models.fit_classifier(train)
    registered = models.save_model(spark, fitted, model_root, S.MODEL_NAME, known_versions)
    scored = models.score(labelled, registered)
    # Two rows, one per split: read once to the driver, then every output is
    # built from them instead of rescanning the scores.
    summary_rows = (
        scored.groupBy("split")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("tx_fraud") == 1).alias("frauds"),
            F.count_if((F.col("prediction") == 1) & (F.col("tx_fraud") == 1)).alias("tp"),
            F.count_if((F.col("prediction") == 1) & (F.col("tx_fraud") == 0)).alias("fp"),
            F.count_if((F.col("prediction") == 0) & (F.col("tx_fraud") == 1)).alias("fn"),
            F.count_if((F.col("prediction") == 0) & (F.col("tx_fraud") == 0)).alias("tn"),
        )
        .select(
            "split",
            *[F.col(c).cast("long").alias(c) for c in ("rows", "frauds", "tp", "fp", "fn", "tn")],
            metrics.auc_hard(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")).alias("auc_hard"),
            metrics.recall_pct(F.col("tp"), F.col("frauds")).alias("recall_pct"),
        )
        .collect()
    )
    by_split = {r["split"]: r for r in summary_rows}
    nothing = (0, 0, 0, 0, 0, 0, None, None)  # of a split without rows
    summary = spark.createDataFrame([by_split.get(s, (s, *nothing)) for s in ("train", "test")], SPLIT_SUMMARY_SCHEMA)
    values = {}
    for split in ("train", "test"):
        row = by_split.get(split)
        values[f"ROC-{split}"] = None if row is None else row["auc_hard"]
        values[f"Acc-{split}"] = None if row is None else row["recall_pct"]
    rows = metrics.metric_table(spark, "Fraud", values, run_name)
    append_parquet(rows, metrics_path)
    return registered, summary, rows


def tune_job(
    spark: SparkSession,
    feats: DataFrame,
    model_root: str,
    metrics_path: str,
    penalties: tuple[float, ...] = (0.0, 0.001, 0.01, 0.1),
    weeks: tuple[str, ...] = ("2022-10-14", "2022-10-21", "2022-10-28"),
    known_versions: DataFrame | None = None,
) -> tuple[LinearModel | None, DataFrame]:
    """Choose the fit's penalty by its log-loss on weeks after the fitted rows,
    of the training range from its start.

    The penalty of the least loss (the smallest of equal ones) is fitted again to
    the whole range, saved and registered as a new version, and every loss is
    recorded as a metric of one run. Rows with an infinite feature are left out.
    Returns the version and one row per penalty; without any row to predict
    losses are null and no version is made.
    """
    finite = F.forall(F.array(*[F.col(f).cast("double") for f in S.MODEL_FEATURES]), lambda x: F.abs(x) < float("inf"))
    rows = selection.filter_time_range(feats, *S.TRAIN_RANGE).where(finite)
    rows = materialize(rows.select("ts", "tx_fraud", *S.MODEL_FEATURES), "tuning")
    found = []
    for penalty in sorted(penalties):
        total = models.later_losses(rows, penalty, list(weeks)).agg(F.sum("rows"), F.sum("frauds"), F.sum("loss")).first()
        found.append((float(penalty), total[0] or 0, total[1] or 0, total[2] / total[0] if total[0] else None))
    best = min((f for f in found if f[3] is not None), key=lambda f: (f[3], f[0]), default=None)
    registered = None
    if best:
        registered = models.save_model(spark, models.fit_classifier(rows, penalty=best[0]), model_root, S.MODEL_NAME, known_versions)
    append_parquet(metrics.metric_table(spark, "Fraud_Tune", {f"LogLoss-{f[0]}": f[3] for f in found}), metrics_path)
    report = [(*f, f is best) for f in found]
    return registered, spark.createDataFrame(report, "penalty double, eval_rows long, eval_frauds long, log_loss double, chosen boolean")


def validate_job(
    spark: SparkSession,
    feats: DataFrame,
    registry: DataFrame,
    metrics_path: str,
    latest: int = S.LATEST_VERSION,
    staging: int = S.STAGING_VERSION,
    start: str = S.VALIDATION_RANGE[0],
    end: str = S.VALIDATION_RANGE[1],
    run_name: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Score the validation range with two pinned versions, report AUC on the
    hard prediction and recall for each, append the four metrics of a new
    run of experiment ``Fraud_Validate``. Nothing is promoted."""
    versions = models.models_from_registry(registry)
    pair = [versions[latest], versions[staging]]
    week = selection.filter_time_range(feats, start, end)
    compared = metrics.compare_models(week, pair)
    role = F.when(F.col("version") == latest, F.lit("latest")).otherwise(F.lit("staging"))
    # One row per model: read once, then both outputs are built from them.
    report_rows = compared.select(role.alias("model"), "*").collect()
    report = spark.createDataFrame(report_rows, compared.select(role.alias("model"), "*").schema)
    values = {}
    for r in report_rows:
        values[f"ROC-{r['model']}"] = r["auc_hard"]
        values[f"Acc-{r['model']}"] = r["recall_pct"]
    ordered = {k: values.get(k) for k in ("ROC-latest", "Acc-latest", "ROC-staging", "Acc-staging")}
    rows = metrics.metric_table(spark, "Fraud_Validate", ordered, run_name)
    append_parquet(rows, metrics_path)
    return report, rows


def publish_job(feats: DataFrame, topic: Topic, n: int = 10, seed: int = 42) -> DataFrame:
    """Sample ``min(n, rows)`` feature rows and publish them as keyed JSON
    scoring messages; returns the messages written."""
    sample = materialize(features.scoring_records(selection.sample_rows(feats, n, seed)))
    msgs = messages.encode_scoring_messages(sample)
    publish(msgs, topic)
    return msgs


def stream_job(
    spark: SparkSession,
    source: Topic,
    model: LinearModel,
    predictions: Topic,
    rejects: Topic,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Score messages from ``source`` with a model loaded once, publish keyed
    predictions and send invalid messages, with reasons, to ``rejects``."""
    use_utc(spark)
    stream = read_topic_stream(spark, source).withColumnRenamed("value", "msg_value")
    scored = stream_scoring.score_messages(stream, model, "msg_value", keep=())
    return stream_scoring.start_prediction_publisher(scored, predictions, rejects, checkpoint, trigger)
