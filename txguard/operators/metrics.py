"""Classifier metrics as DataFrames.

* Confusion counts for any number of model versions come from one scan:
  each version adds a prediction column and four conditional counts.
* ``auc_hard`` is the area under the ROC curve of the 0/1 prediction, which
  equals balanced accuracy ``(TPR + TNR) / 2``; it is the figure recorded for
  every model run.
* :func:`roc_auc` is the exact area for a continuous score (ties count one
  half), computed in parallel: scores are cut into quantile ranges, each range
  is ordered on its own executor, and the ranges are chained by the counts of
  the ranges below them. :func:`roc_auc_binned` stops at the ranges, for very
  large inputs where a bounded error is fine.
* Metric rows ``(experiment, run_name, metric, value)`` are appended to a
  table, one run per call.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txguard.functions.scoring import LinearModel, true_positive_flag
from txguard.session import materialize


def auc_hard(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """(TPR + TNR) / 2; null when either class is absent."""
    tpr = F.try_divide(tp.cast("double"), (tp + fn).cast("double"))
    tnr = F.try_divide(tn.cast("double"), (tn + fp).cast("double"))
    return (tpr + tnr) / F.lit(2.0)


def recall_pct(tp: Column, frauds: Column) -> Column:
    """100 * tp / frauds; 0 when there is no true positive, null with no fraud."""
    return F.when(frauds == 0, F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * tp.cast("double") / frauds.cast("double")
    )


def _confusion_aggs(label: Column, pred: Column, prefix: str) -> list[Column]:
    return [
        F.count_if((pred == 1) & (label == 1)).alias(f"{prefix}tp"),
        F.count_if((pred == 1) & (label == 0)).alias(f"{prefix}fp"),
        F.count_if((pred == 0) & (label == 1)).alias(f"{prefix}fn"),
        F.count_if((pred == 0) & (label == 0)).alias(f"{prefix}tn"),
    ]


def compare_models(df: DataFrame, models: list[LinearModel], label: str = "tx_fraud") -> DataFrame:
    """One row per model version, all on the same rows of ``df``:
    version, rows, frauds, tp, fp, fn, tn, auc_hard, recall_pct."""
    y = F.col(label)
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(y == 1).alias("frauds")]
    for m in models:
        aggs += _confusion_aggs(y, m.prediction(), f"v{m.version}_")
    totals = df.agg(*aggs)
    per_model = [
        F.struct(
            F.lit(m.version).cast("int").alias("version"),
            F.col("rows").cast("long").alias("rows"),
            F.col("frauds").cast("long").alias("frauds"),
            *[F.col(f"v{m.version}_{k}").cast("long").alias(k) for k in ("tp", "fp", "fn", "tn")],
        )
        for m in models
    ]
    rows = totals.select(F.inline(F.array(*per_model)))
    return rows.select(
        "*",
        auc_hard(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")).alias("auc_hard"),
        recall_pct(F.col("tp"), F.col("frauds")).alias("recall_pct"),
    )


def prediction_summary(scored: DataFrame, label: str = "tx_fraud", prediction: str = "prediction") -> DataFrame:
    """rows, frauds, tp, fp, fn, tn, auc_hard and recall_pct of one prediction column."""
    y, p = F.col(label), F.col(prediction)
    totals = scored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(y == 1).alias("frauds"), *_confusion_aggs(y, p, ""))
    return totals.select(
        *[F.col(c).cast("long").alias(c) for c in ("rows", "frauds", "tp", "fp", "fn", "tn")],
        auc_hard(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")).alias("auc_hard"),
        recall_pct(F.col("tp"), F.col("frauds")).alias("recall_pct"),
    )


def true_positive_flags(scored: DataFrame, label: str = "tx_fraud", prediction: str = "prediction") -> DataFrame:
    return scored.select("transaction_id", label, prediction, true_positive_flag(label, prediction).alias("is_tp"))


def promotion_check(df: DataFrame, latest: LinearModel, others: list[LinearModel], label: str = "tx_fraud") -> DataFrame:
    """Whether each of ``others`` beats ``latest`` on the rows of ``df`` by more
    than chance: version, auc_diff, std_error, low, high, verdict.

    Both models predict the same rows, so the error comes from the rows on
    which they differ. The interval covers 95 %; the numbers are null, and the
    verdict 'unclear', where a class has fewer than two rows.
    """
    y, aggs = F.col(label), []
    for m in others:
        gain = m.prediction() - latest.prediction()
        for kind, d in (("fraud", F.when(y == 1, gain)), ("genuine", F.when(y == 0, -gain))):
            stats = F.struct(F.count(d).alias("n"), F.avg(d).alias("mean"), F.var_samp(d).alias("var"))
            aggs.append(stats.alias(f"v{m.version}_{kind}"))
    if not others:
        return df.sparkSession.createDataFrame([], "version int, auc_diff double, std_error double, low double, high double, verdict string")
    versions = [F.struct(F.lit(m.version).cast("int").alias("version"), *[F.col(f"v{m.version}_{k}").alias(k) for k in ("fraud", "genuine")]) for m in others]
    rows = df.agg(*aggs).select(F.inline(F.array(*versions)))
    enough = (F.col("fraud.n") > 1) & (F.col("genuine.n") > 1)
    error = F.sqrt(F.try_divide("fraud.var", "fraud.n") + F.try_divide("genuine.var", "genuine.n")) / 2
    rows = rows.select("version", F.when(enough, (F.col("fraud.mean") + F.col("genuine.mean")) / 2).alias("auc_diff"), F.when(enough, error).alias("std_error"))
    rows = rows.select("*", (F.col("auc_diff") - 1.96 * F.col("std_error")).alias("low"), (F.col("auc_diff") + 1.96 * F.col("std_error")).alias("high"))
    return rows.withColumn("verdict", F.when(F.col("low") > 0, "better").when(F.col("high") < 0, "worse").otherwise("unclear"))


def alert_thresholds(scored: DataFrame, label: str = "tx_fraud") -> DataFrame:
    """What an alert above each whole percentage of ``p_fraud`` from 1 to 99
    costs and catches: threshold_pct, alerts, tp, precision, recall_pct and
    caught_amount. One pass totals the rows by the highest percentage that
    they exceed."""
    p, fraud = F.col("p_fraud"), F.col(label) == 1
    near = F.floor(p * 100).cast("int")
    # Rounding may put the product on the wrong side of a whole number.
    level = F.when(F.isnan(p), 99).when(p > (near + 1) / 100, near + 1).when(p > near / 100, near).otherwise(near - 1)
    levels = scored.groupBy(F.greatest(F.lit(0), F.least(F.lit(99), level)).alias("level")).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(fraud).alias("tp"), F.sum(F.when(fraud, F.col("tx_amount"))).alias("caught")
    )
    none = scored.sparkSession.range(100).select(F.col("id").cast("int").alias("pct"), F.lit(0).alias("alerts"), F.lit(0).alias("tp"), F.lit(0.0).alias("caught"))
    reached = levels.select(F.explode(F.sequence(F.lit(0), "level")).alias("pct"), "alerts", "tp", "caught").union(none)
    table = reached.groupBy("pct").agg(*[F.sum(c).alias(c) for c in ("alerts", "tp", "caught")])
    frauds = F.max("tp").over(Window.partitionBy())  # 100 rows; all frauds are at 0
    return table.withColumn("frauds", frauds).filter("pct > 0").select(
        F.col("pct").alias("threshold_pct"),
        "alerts",
        "tp",
        F.try_divide("tp", "alerts").alias("precision"),
        F.try_divide(F.col("tp") * 100.0, F.col("frauds").cast("double")).alias("recall_pct"),
        F.col("caught").alias("caught_amount"),
    )


def _score_ranges(data: DataFrame, bins: int, rel_err: float) -> DataFrame:
    """Add ``bucket``: the quantile range of the score, 0 .. bins - 1."""
    probs = [i / bins for i in range(1, bins)]
    edges = data.approxQuantile("s", probs, rel_err) if bins > 1 else []
    splits = [float("-inf")]
    for e in edges:
        if e is not None and e == e and e > splits[-1] and e != float("inf"):
            splits.append(float(e))
    splits.append(float("inf"))
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    return Bucketizer(splits=splits, inputCol="s", outputCol="bucket", handleInvalid="keep").transform(data)


def _labelled_scores(scored: DataFrame, score: str, label: str) -> DataFrame:
    return scored.select(F.col(score).cast("double").alias("s"), F.col(label).alias("y")).where(
        F.col("s").isNotNull() & F.col("y").isin(0, 1)
    )


def _range_offsets(per_range: DataFrame) -> tuple[DataFrame, int, int]:
    """Negatives below each range as a small table ``(bucket, below)``, plus the
    totals of positives and negatives. ``per_range`` has one row per range of
    scores; these rows reach the driver and come back as a broadcast table."""
    rows = sorted((int(r["bucket"]), int(r["pos"]), int(r["neg"])) for r in per_range.collect())
    offsets, below, positives = [], 0, 0
    for bucket, pos, neg in rows:
        offsets.append((float(bucket), below))
        below += neg
        positives += pos
    table = per_range.sparkSession.createDataFrame(offsets, "bucket double, below long")
    return F.broadcast(table), positives, below


def roc_auc(scored: DataFrame, score: str = "margin", label: str = "tx_fraud", partitions: int | None = None) -> DataFrame:
    """Exact ROC AUC of ``score`` against a 0/1 label: the chance that a random
    positive scores above a random negative, ties counting one half. One row
    ``auc``; null when a class is absent.

    Rows are totalled per score, and the totals are range partitioned and
    stored. Each part is ordered in its own task; one row per part reaches the
    driver. ``partitions`` (by default the session's shuffle partitions) only
    spreads the work.
    """
    parts = partitions or int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_score = _labelled_scores(scored, score, label).groupBy("s").agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")
    )
    per_score = materialize(per_score.repartitionByRange(parts, "s").withColumn("bucket", F.spark_partition_id()), "scores")
    per_range = per_score.groupBy("bucket").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    offsets, positives, negatives = _range_offsets(per_range)
    in_range = Window.partitionBy("bucket").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(in_range), F.lit(0)) + F.col("below")
    # Twice the count of (positive, negative) pairs won, ties counting one.
    doubled = F.col("pos").cast("decimal(38,0)") * (F.lit(2) * below + F.col("neg")).cast("decimal(38,0)")
    total = per_score.join(offsets, "bucket").select(doubled.alias("w")).agg(F.sum("w").alias("w"))
    denom = 2.0 * positives * negatives
    auc = F.lit(None).cast("double") if denom == 0 else (F.col("w").cast("double") / F.lit(denom))
    return total.select(auc.alias("auc"))


def roc_auc_binned(scored: DataFrame, score: str = "margin", label: str = "tx_fraud", bins: int = 1000, rel_err: float = 1e-3) -> DataFrame:
    """ROC AUC from at most ``bins`` quantile ranges of the score, pairs within
    a range counting one half. Two scans and a ``bins``-row aggregate."""
    data = _score_ranges(_labelled_scores(scored, score, label), bins, rel_err)
    per_range = data.groupBy("bucket").agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")
    )
    offsets, positives, negatives = _range_offsets(per_range)
    doubled = F.col("pos").cast("decimal(38,0)") * (F.lit(2) * F.col("below") + F.col("neg")).cast("decimal(38,0)")
    total = per_range.join(offsets, "bucket").select(doubled.alias("w")).agg(F.sum("w").alias("w"))
    denom = 2.0 * positives * negatives
    auc = F.lit(None).cast("double") if denom == 0 else (F.col("w").cast("double") / F.lit(denom))
    return total.select(auc.alias("auc"))


METRIC_SCHEMA = "experiment string, run_name string, metric string, value double"


def default_run_name(experiment: str) -> str:
    """The experiment, the time and a random part, so that no two runs share a name."""
    return f"{experiment} {_dt.datetime.now(_dt.timezone.utc).isoformat(timespec='seconds')} {uuid.uuid4().hex[:8]}"


def metric_table(spark: SparkSession, experiment: str, values: dict[str, float | None], run_name: str | None = None) -> DataFrame:
    """Metric rows of one run from a few named values computed already."""
    run = run_name or default_run_name(experiment)
    rows = [(experiment, run, name, None if v is None else float(v)) for name, v in values.items()]
    return spark.createDataFrame(rows, METRIC_SCHEMA)
