"""How far the inputs of a model have moved between two sets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.session import materialize


def drift_report(train: DataFrame, live: DataFrame, features: list[str]) -> DataFrame:
    """For each of ``features`` the rows and means of both sides and ``ks``, the
    greatest difference between their shares of rows at or below any value.

    ``ks`` is exact. Rows are totalled per feature and value first, so that equal
    values meet before the shuffle. The totals of all features are then sorted
    into ranges together; each range is one task, and starts from the sums of the
    ranges before it, one row per range and feature. An empty side gives null
    means and ``ks``.
    """
    sides = [side.select(F.lit(n).alias("live"), *[F.col(f).cast("double").alias(f) for f in features]) for n, side in enumerate((train, live))]
    named = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f).alias("value")) for n, f in enumerate(features)]))
    each = sides[0].unionByName(sides[1]).select("live", named.alias("_")).select("live", "_.*")
    counts = [F.count(F.when(F.col("live") == n, 1)).alias(side) for n, side in enumerate(("train", "recent"))]
    totals = each.groupBy("feature", "value").agg(*counts).repartitionByRange("feature", "value")
    totals = materialize(totals.withColumn("part", F.spark_partition_id()), "value_totals")

    sums = [F.sum(c).alias(c) for c in ("train", "recent")]
    weighted = [F.sum(F.when(F.col(c) > 0, F.col("value") * F.col(c))).alias(f"{c}_sum") for c in ("train", "recent")]
    parts = totals.groupBy("feature", "part").agg(*sums)
    before = parts.selectExpr(
        "feature", "part",
        *[f"coalesce(sum({c}) OVER (PARTITION BY feature ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS {c}_before" for c in ("train", "recent")],
        *[f"sum({c}) OVER (PARTITION BY feature) AS {c}_rows" for c in ("train", "recent")],
    )
    running = totals.selectExpr("*", *[f"sum({c}) OVER (PARTITION BY part, feature ORDER BY value) AS {c}_here" for c in ("train", "recent")])
    share = [(F.col(f"{c}_before") + F.col(f"{c}_here")) / F.nullif(F.col(f"{c}_rows"), F.lit(0)) for c in ("train", "recent")]
    distance = running.join(before, ["feature", "part"]).groupBy("feature").agg(F.max(F.abs(share[0] - share[1])).alias("ks"))

    names = train.sparkSession.createDataFrame(list(enumerate(features)), "number int, name string")
    found = totals.groupBy("feature").agg(*sums, *weighted).join(distance, "feature")
    rows = F.broadcast(names).join(found, F.col("number") == F.col("feature"), "left")
    number = {c: F.coalesce(c, F.lit(0)) for c in ("train", "recent")}
    return rows.select(
        F.col("name").alias("feature"),
        number["train"].alias("train_rows"),
        number["recent"].alias("live_rows"),
        (F.col("train_sum") / F.nullif(F.col("train"), F.lit(0))).alias("train_mean"),
        (F.col("recent_sum") / F.nullif(F.col("recent"), F.lit(0))).alias("live_mean"),
        "ks",
    )
