"""Trailing-window totals that stay balanced when one key is huge.

A plain ``Window.partitionBy(key).orderBy(t).rangeBetween(-L, 0)`` sends all
rows of a key to one task and re-aggregates the whole frame for every row.
With a terminal or customer holding a large share of all transactions, that
task becomes the job. The two primitives here avoid both problems:

:func:`bucket_frame_sums`
    Frame sums over a table that already has one row per (key, bucket), such
    as hourly totals per terminal. A key then has at most one row per bucket
    of the event span, whatever its transaction count. Frames are computed as
    differences of running totals, ``S(b + hi) - S(b + lo - 1)``, which Spark
    evaluates in one streaming pass per partition; the measures are integers,
    so the difference is exact.

:func:`trailing_totals`
    Count and sum over ``[t - L, t]`` at the grain of the input (seconds),
    for lookbacks ``L`` that are multiples of a block (an hour by default).
    Most keys have few rows in a frame; plain range windows sum them, within long
    eras that also get the last rows of the era before. For busy keys, a frame is
    split into

    * the end block, rows of the row's own block up to ``t``: a running sum
      within (key, block);
    * the full blocks strictly between: a bounded frame over per-(key, block)
      totals, at most one row per block and key;
    * the start block, rows of block ``b - L/block`` at or after ``t - L``:
      each row is also emitted as a "ghost" shifted forward by ``L``, into the
      block whose frames it starts, where a running sum picks the ghosts at or
      after ``t``.

    Their shuffles are keyed by (key, block), so a hot key is spread over the
    blocks of its time span. Sums are only ever added up, never subtracted, so
    a large amount leaves no trace in frames that it is not in.

Window expressions are written as SQL text: one parse per expression
instead of a chain of column calls, which keeps planning time small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard.functions.time import floor_div

_ERA = 12  # longest lookbacks that plain windows sum together


def _running(measure: str, partition: str, order: str, upper: str) -> str:
    """``coalesce(sum(measure) OVER (... RANGE UNBOUNDED PRECEDING .. upper), 0)``."""
    return (
        f"coalesce(sum({measure}) OVER (PARTITION BY {partition} ORDER BY {order} "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {upper}), 0)"
    )


def _bound(offset: int) -> str:
    if offset == 0:
        return "CURRENT ROW"
    return f"{-offset} PRECEDING" if offset < 0 else f"{offset} FOLLOWING"


def bucket_frame_sums(
    buckets: DataFrame,
    key: str,
    order: str,
    measures: list[str],
    frames: dict[str, tuple[int, int]],
) -> DataFrame:
    """Add, for each frame label and measure, the sum over ``[o + lo, o + hi]``.

    ``buckets`` has one row per (key, order). Output columns are named
    ``<label>_<measure>``; an empty frame sums to 0. Frames sharing an end
    share its running total: each distinct end is summed once.
    """
    ends = sorted({hi for _, hi in frames.values()} | {lo - 1 for lo, _ in frames.values()})
    running = [
        f"{_running(m, key, order, _bound(end))} AS {_running_name(m, end)}" for end in ends for m in measures
    ]
    totals = buckets.selectExpr("*", *running)
    frame_cols = [
        f"CAST({_running_name(m, hi)} - {_running_name(m, lo - 1)} AS BIGINT) AS {label}_{m}"
        for label, (lo, hi) in frames.items()
        for m in measures
    ]
    kept = [f"`{c}`" for c in buckets.columns]
    return totals.selectExpr(*kept, *frame_cols)


def _running_name(measure: str, end: int) -> str:
    return f"_s_{measure}_{'m' if end < 0 else 'p'}{abs(end)}"


def _payload_type(df: DataFrame) -> str:
    """The DDL type of a struct holding every column of ``df``."""
    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in df.schema.fields)
    return f"STRUCT<{fields}>"


def trailing_totals(
    df: DataFrame,
    key: str,
    time: str,
    value: str,
    lookbacks: dict[str, int],
    block: int = 3600,
    busy: int = 1000,
) -> DataFrame:
    """For each row: row count and sum of ``value`` over the rows of the same
    ``key`` with ``time`` in ``[t - L, t]`` (both ends included, so the row
    and its same-time peers count).

    ``time`` is an integer column (e.g. epoch seconds); every lookback ``L``
    must be a positive multiple of ``block``. Adds ``<label>_n`` (long) and
    ``<label>_sum`` (double; infinite when an infinite value is in the frame)
    for each label of ``lookbacks``; all input columns are kept. Values are
    expected to be finite or positive infinity (amounts after cleaning).

    Keys with more than ``busy`` rows in one stretch of the longest lookback are
    summed by blocks, the others by plain windows, with the same result. ``df``
    is read several times, so it should be a stored table.
    """
    for label, lookback in lookbacks.items():
        if lookback <= 0 or lookback % block:
            raise ValueError(f"lookback {label}={lookback} is not a positive multiple of {block}")
    stretch = floor_div(F.col(time), max(lookbacks.values())).alias("_stretch")
    crowded = df.groupBy(F.col(key).alias("_key"), stretch).count().where(F.col("count") > busy)
    crowded = F.broadcast(crowded.select("_key"))
    same = F.col(key) == F.col("_key")
    plain = _plain_totals(df.join(crowded, same, "left_anti"), key, time, value, lookbacks)
    return plain.unionByName(_block_totals(df.join(crowded, same, "left_semi"), key, time, value, lookbacks, block))


def _era_of(time: str, longest: int) -> Column:
    return floor_div(F.col(time), _ERA * longest).cast("long")


def _by_era(df: DataFrame, key: str, time: str, value: str, longest: int) -> DataFrame:
    """Each row of ``df`` with its ``_era`` of ``_ERA`` lookbacks; rows that frames
    of the next era can reach are there once more, with the three columns only."""
    era = _era_of(time, longest)
    reached = F.col(time).cast("long") + longest >= (era + 1) * (_ERA * longest)
    rows = df.select("*", F.explode(F.when(reached, F.array(era, era + 1)).otherwise(F.array(era))).alias("_era"))
    own = F.col("_era") == era
    return rows.select(*[F.col(c) if c in (key, time, value) else F.when(own, F.col(c)).alias(c) for c in df.columns], "_era")


def _plain_totals(df: DataFrame, key: str, time: str, value: str, lookbacks: dict[str, int]) -> DataFrame:
    """:func:`trailing_totals` for keys with few rows in a frame.

    The columns stay apart, not in a struct, so that Spark shuffles only those
    that are used later.
    """
    longest = max(lookbacks.values())
    number = value if dict(df.dtypes)[value] == "double" else f"CAST({value} AS DOUBLE)"
    totals = []
    for label, lookback in lookbacks.items():
        frame = f"(PARTITION BY {key}, _era ORDER BY {time} RANGE BETWEEN {lookback} PRECEDING AND CURRENT ROW)"
        totals.append(f"count(1) OVER {frame} AS {label}_n")
        totals.append(f"coalesce(sum({number}) OVER {frame}, 0D) AS {label}_sum")
    summed = _by_era(df, key, time, value, longest).selectExpr("*", *totals)
    return summed.where(F.col("_era") == _era_of(time, longest)).drop("_era")


def _block_totals(df: DataFrame, key: str, time: str, value: str, lookbacks: dict[str, int], block: int) -> DataFrame:
    """:func:`trailing_totals` for keys of any size, by blocks and ghosts."""
    labels = list(lookbacks)
    cols = df.columns
    payload = _payload_type(df)

    base = df.select(
        F.col(key).alias("_key"),
        floor_div(F.col(time), block).alias("_b"),
        F.col(time).cast("long").alias("_t"),
        F.col(value).cast("double").alias("_x"),
        F.struct(*cols).alias("_p"),
    )

    # Real rows (kind 0) and one ghost per lookback (kind k), shifted by L,
    # generated from a single scan; ghosts carry no payload. A ghost at g
    # sorts at -2g and a real row at t at -2t + 1: before a real row lie the
    # ghosts at or after t (the start partial), and in the opposite order the
    # real rows up to t (the end partial).
    copies = ["named_struct('_k', 0, '_b', _b, '_o', -2 * _t + 1, '_p', _p)"]
    for k, label in enumerate(labels, start=1):
        shift = lookbacks[label]
        copies.append(
            f"named_struct('_k', {k}, '_b', _b + {shift // block}, '_o', -2 * (_t + {shift}), "
            f"'_p', CAST(NULL AS {payload}))"
        )
    union = base.selectExpr("_key", "_x", f"inline(array({', '.join(copies)}))")

    part = "_key, _b"
    partials = [
        f"{_running('CASE WHEN _k = 0 THEN 1 END', part, '-_o', 'CURRENT ROW')} AS _end_n",
        f"CAST({_running('CASE WHEN _k = 0 THEN _x END', part, '-_o', 'CURRENT ROW')} AS DOUBLE) AS _end_s",
    ]
    for k, label in enumerate(labels, start=1):
        partials.append(f"{_running(f'CASE WHEN _k = {k} THEN 1 END', part, '_o', '1 PRECEDING')} AS _start_{label}_n")
        partials.append(
            f"CAST({_running(f'CASE WHEN _k = {k} THEN _x END', part, '_o', '1 PRECEDING')} AS DOUBLE) AS _start_{label}_s"
        )
    real = union.selectExpr("_key", "_b", "_k", "_p", *partials).where("_k = 0")

    # Full blocks strictly between the start and the end block: blocks
    # b - span + 1 to b - 1 of the per-(key, block) totals.
    blocks = base.groupBy("_key", "_b").agg(F.count(F.lit(1)).alias("n"), F.sum("_x").alias("s"))
    middle = ["_key", "_b"]
    for label in labels:
        span = lookbacks[label] // block
        for m, kind in (("n", "BIGINT"), ("s", "DOUBLE")):
            frame = f"(PARTITION BY _key ORDER BY _b RANGE BETWEEN {span - 1} PRECEDING AND 1 PRECEDING)"
            value = f"coalesce(sum({m}) OVER {frame}, 0)" if span > 1 else "0"
            middle.append(f"CAST({value} AS {kind}) AS _mid_{label}_{m}")
    mids = blocks.selectExpr(*middle)

    joined = real.join(mids, ["_key", "_b"], "inner")
    out = [f"_p.`{c}` AS `{c}`" for c in cols]
    for label in labels:
        n = f"_end_n + _start_{label}_n + _mid_{label}_n"
        total = f"_end_s + _start_{label}_s + _mid_{label}_s"
        out.append(f"CAST({n} AS BIGINT) AS {label}_n")
        out.append(f"CAST({total} AS DOUBLE) AS {label}_sum")
    return joined.selectExpr(*out)
