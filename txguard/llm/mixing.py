"""Mix sources to target weights by Poisson replication.

A source that holds ``m`` characters and should make up a share ``w`` of a
mix of ``M`` characters has the mean repetition rate ``w * M / m``. Every
document of it is written ``k`` times, ``k`` drawn from the Poisson
distribution of that mean by inverting its cumulative distribution at a
uniform number hashed from the seed and the document. The draw depends on
nothing but the row, so reruns and lost tasks give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard.session import materialize

#: Larger means are drawn as sums of Poisson numbers of at most this mean.
_MEAN_PER_DRAW = 32.0


def _uniform(*parts: Column) -> Column:
    """A uniform double in [0, 1) from the hash of ``parts``: its upper 53 bits."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def _cumulative(mean: Column) -> Column:
    """P(K <= k) for k = 0, 1, ... of a Poisson number of ``mean``, until the
    rest is below the resolution of the uniform numbers."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), last),
        start,
        lambda a, k: F.struct(
            (a["p"] * mean / k).alias("p"),
            F.concat(a["sums"], F.array(F.element_at(a["sums"], -1) + a["p"] * mean / k)).alias("sums"),
        ),
        lambda a: a["sums"],
    )


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, power: float = 0.5) -> DataFrame:
    """One row per source: ``source``, ``size`` in characters and ``rate``,
    the mean number of copies of each of its documents.

    ``weights`` are relative target shares by source; sources that it leaves
    out get none. Without it a source's target is its own size to ``power``:
    1 keeps the proportions, 0 makes all sources equal. The mix is as large
    as the input. A source without characters keeps its documents once.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("long")).alias("size"))
    if weights is None:
        target = F.pow(F.col("size").cast("double"), F.lit(power))
    else:
        if not weights or min(weights.values()) < 0:
            raise ValueError("weights must name a source and may not be negative")
        target = F.lit(0.0)
        for name, weight in weights.items():
            target = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(target)
    sizes = sizes.withColumn("_target", F.when(F.col("size") > 0, target).otherwise(F.lit(0.0)))
    stored = materialize(sizes, "sources")
    total = stored.agg(F.sum("size").alias("size"), F.sum("_target").alias("target")).first()
    scale = (total["size"] or 0) / (total["target"] or 1.0)
    rate = F.when(F.col("size") > 0, F.col("_target") * scale / F.col("size")).otherwise(F.lit(1.0))
    return stored.select("source", "size", rate.alias("rate"))


def mix_sources(
    docs: DataFrame, weights: dict[str | None, float] | None = None, power: float = 0.5, seed: int = 29
) -> DataFrame:
    """The documents, each repeated by its draw, in a random global order.

    Returns the columns of ``docs`` and ``copy_no`` (int, from 1; an input
    column of that name is replaced). Null sources are a source of their own;
    null and empty texts take the rate of their source; identical rows draw
    the same number of copies, which leaves the mean as it is.
    """
    docs = docs.drop("copy_no")
    rates = repetition_rates(docs, weights, power).select(F.col("source").alias("_source"), "rate")
    draws = F.greatest(F.ceil(F.col("rate") / _MEAN_PER_DRAW), F.lit(1)).cast("int")
    tables = rates.select("_source", draws.alias("_draws"), _cumulative(F.col("rate") / draws).alias("_sums"))
    row = F.xxhash64(F.lit(seed), *[F.col(c) for c in docs.columns if c in ("doc_id", "text", "source")])
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("_draws")),
        F.lit(0),
        lambda n, i: n + F.size(F.filter("_sums", lambda below: below <= _uniform(F.col("_row"), i))),
    )
    own = [F.col(f"`{c}`") for c in docs.columns]
    repeated = (
        docs.withColumn("_row", row)
        .join(tables, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies)
        .filter("_copies > 0")
        .select(*own, "_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy_no"))
    )
    place = F.xxhash64(F.lit(seed + 1), "_row", "copy_no")
    return repeated.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place", "_row")
