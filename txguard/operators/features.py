"""Per-transaction features: calendar flags, customer spending, terminal risk.

For a clean transaction at epoch second ``t`` (its time cut to the second)
and hour ``h = floor(t / 3600)``, and for each window of ``w`` days:

* ``customer_id_nb_tx_w`` / ``customer_id_avg_amount_w`` -- count and mean
  amount of the customer's transactions with ``t'`` in ``[t - 86400 w, t]``;
* ``terminal_id_nb_tx_w`` / ``terminal_id_risk_w`` -- count and fraud share of
  the terminal's transactions with ``h'`` in ``[h - 24 (d + w), h - 24 d - 1]``
  where ``d`` is the label delay (7 days): labels of the last ``24 d`` hours,
  the row's own included, are not known yet and never leak into a feature.
  The share is 0.0 when the frame is empty.

Windows range over every row of the input, whatever its time; filter after,
never before (see :func:`features_for_date_range` for the exact way to
compute a date range only).

Terminal frames are computed on hourly totals per terminal and joined back:
broadcast when the hourly table is small, a shuffle join otherwise.
Customer frames use :func:`txguard.operators.windows.trailing_totals`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard import schemas as S
from txguard.functions import time as tf
from txguard.operators.selection import sample_rows
from txguard.operators.windows import bucket_frame_sums, trailing_totals


def add_time_columns(df: DataFrame, ts_from: str = "tx_datetime") -> DataFrame:
    """Add ``ts`` (cut to the second), calendar parts and the two flags."""
    sec = tf.epoch_second(ts_from)
    cal = tf.calendar_columns(sec)
    return df.select(
        "*",
        tf.cut_to_second(ts_from).alias("ts"),
        cal["year"].alias("year"),
        cal["month"].alias("month"),
        cal["day"].alias("day"),
        tf.weekend_flag(sec).alias("is_weekend"),
        tf.night_flag(sec).alias("is_night"),
    )


def time_buckets(df: DataFrame, ts_from: str = "tx_datetime") -> DataFrame:
    """Epoch second and epoch hour: the orderings of the two kinds of window."""
    sec = tf.epoch_second(ts_from)
    return df.select("*", sec.alias("epoch_second"), tf.epoch_hour(sec).alias("epoch_hour"))


def customer_spend_windows(
    df: DataFrame, window_days=S.WINDOW_DAYS, block_seconds: int = 3600
) -> DataFrame:
    """Add trailing count and mean amount per customer for each window."""
    with_t = df.select("*", tf.epoch_second("tx_datetime").alias("_t"))
    lookbacks = {f"c{w}": w * tf.SECONDS_PER_DAY for w in window_days}
    totals = trailing_totals(with_t, "customer_id", "_t", "tx_amount", lookbacks, block_seconds)
    cols = [F.col(c) for c in df.columns]
    for w in window_days:
        n, s = F.col(f"c{w}_n"), F.col(f"c{w}_sum")
        mean = s / n
        cols += [n.alias(S.customer_count_col(w)), mean.alias(S.customer_avg_col(w))]
    return totals.select(*cols)


def terminal_hour_totals(df: DataFrame) -> DataFrame:
    """Transactions and frauds per (terminal, epoch hour)."""
    return (
        df.select(
            "terminal_id",
            tf.epoch_hour(tf.epoch_second("tx_datetime")).alias("_h"),
            "tx_fraud",
        )
        .groupBy("terminal_id", "_h")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("tx_fraud").alias("f"))
    )


def terminal_hour_report(df: DataFrame) -> DataFrame:
    """Transactions and frauds per terminal and UTC hour, with the hour's start."""
    hourly = terminal_hour_totals(df)
    return hourly.select(
        "terminal_id",
        F.timestamp_seconds(F.col("_h") * 3600).alias("hour_start"),
        F.col("n").cast("long").alias("transactions"),
        F.col("f").cast("long").alias("frauds"),
    )


def terminal_frames(
    hourly: DataFrame, window_days=S.WINDOW_DAYS, delay_days: int = S.LABEL_DELAY_DAYS
) -> DataFrame:
    """Frame totals over hourly terminal totals.

    ``recent``        -- hours ``[h - 24 d, h]``: the label-delay period;
    ``extended<w>``   -- hours ``[h - 24 (d + w), h]``;
    ``delayed<w>``    -- hours ``[h - 24 (d + w), h - 24 d - 1]``.
    """
    frames = {"recent": (-24 * delay_days, 0)}
    for w in window_days:
        frames[f"extended{w}"] = (-24 * (delay_days + w), 0)
        frames[f"delayed{w}"] = (-24 * (delay_days + w), -24 * delay_days - 1)
    return bucket_frame_sums(hourly, "terminal_id", "_h", ["n", "f"], frames)


def _terminal_columns(window_days, kind: str) -> list[Column]:
    if kind == "recent":
        return [F.col("recent_f").alias("nb_fraud_delay"), F.col("recent_n").alias("nb_tx_delay")]
    cols = []
    for w in window_days:
        if kind == "extended":
            cols += [
                F.col(f"extended{w}_f").alias(f"nb_fraud_delay_window_{w}"),
                F.col(f"extended{w}_n").alias(f"nb_tx_delay_window_{w}"),
            ]
        elif kind == "delayed":
            cols += [
                F.col(f"delayed{w}_n").alias(S.terminal_count_col(w)),
                F.col(f"delayed{w}_f").alias(f"nb_fraud_window_{w}"),
            ]
        elif kind == "risk":
            n, f = F.col(f"delayed{w}_n"), F.col(f"delayed{w}_f")
            cols += [
                n.alias(S.terminal_count_col(w)),
                F.when(n > 0, f / n).otherwise(F.lit(0.0)).alias(S.terminal_risk_col(w)),
            ]
    return cols


def terminal_risk_by_hour(hourly: DataFrame, window_days=S.WINDOW_DAYS, delay_days: int = S.LABEL_DELAY_DAYS) -> DataFrame:
    """Delayed counts and fraud shares per terminal and hour, from hourly totals."""
    frames = terminal_frames(hourly, window_days, delay_days)
    return frames.select("terminal_id", "_h", *_terminal_columns(window_days, "risk"))


def join_hourly(df: DataFrame, hourly: DataFrame) -> DataFrame:
    """Attach hourly terminal columns to each transaction of that hour.

    The join key (terminal, hour) splits even the busiest terminal into one
    part per hour. Catalyst broadcasts the hourly table when its estimated
    size is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
    execution re-checks with the measured size of the aggregate; above the
    threshold both sides are shuffled on the key instead.
    """
    keyed = df.select("*", tf.epoch_hour(tf.epoch_second("tx_datetime")).alias("_h"))
    return keyed.join(hourly, ["terminal_id", "_h"], "inner").drop("_h")


def terminal_windows(
    df: DataFrame,
    kind: str = "risk",
    window_days=S.WINDOW_DAYS,
    delay_days: int = S.LABEL_DELAY_DAYS,
) -> DataFrame:
    """Add terminal frame columns of one ``kind`` to each transaction.

    ``kind`` is ``recent`` (frauds and rows over the label delay),
    ``extended`` (delay plus each window), ``delayed`` (each window before the
    delay: counts and frauds) or ``risk`` (counts and fraud shares).
    """
    frames = terminal_frames(terminal_hour_totals(df), window_days, delay_days)
    hourly = frames.select("terminal_id", "_h", *_terminal_columns(window_days, kind))
    return join_hourly(df, hourly)


def build_features(
    clean: DataFrame,
    window_days=S.WINDOW_DAYS,
    delay_days: int = S.LABEL_DELAY_DAYS,
    block_seconds: int = 3600,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The feature table: the nine clean columns, time parts and 12 windows,
    then the columns ``keep`` of ``clean`` as they are.

    ``clean`` feeds the customer windows and the hourly terminal totals, so it
    should be a stored table.
    """
    # Only the nine raw columns (and those to keep) travel through the window
    # shuffles; the time columns are cheap projections, added afterwards.
    spend = customer_spend_windows(clean.select(*S.RAW_COLUMNS, *keep), window_days, block_seconds)
    risk = add_time_columns(terminal_windows(spend, "risk", window_days, delay_days))
    columns = [*S.RAW_COLUMNS, "ts", "year", "month", "day", "is_weekend", "is_night"]
    columns += [c for w in window_days for c in (S.customer_count_col(w), S.customer_avg_col(w))]
    columns += [c for w in window_days for c in (S.terminal_count_col(w), S.terminal_risk_col(w))]
    return risk.select(*columns, *keep)


def scoring_records(features: DataFrame) -> DataFrame:
    """The 18 scoring fields in wire order."""
    return features.select(*S.SCORING_FIELDS)


def history_start(start: str, window_days=S.WINDOW_DAYS, delay_days: int = S.LABEL_DELAY_DAYS) -> Column:
    """Earliest time any window of a row at or after ``start`` can reach."""
    start_sec = tf.epoch_second(tf.parse_utc(start))
    customer_from = start_sec - F.lit(max(window_days) * tf.SECONDS_PER_DAY)
    terminal_from = (tf.epoch_hour(start_sec) - F.lit(24 * (delay_days + max(window_days)))) * 3600
    return F.timestamp_seconds(F.least(customer_from, terminal_from))


def features_for_date_range(
    clean: DataFrame,
    start: str = S.TEST_RANGE[0],
    end: str = S.TEST_RANGE[1],
    window_days=S.WINDOW_DAYS,
    delay_days: int = S.LABEL_DELAY_DAYS,
    block_seconds: int = 3600,
) -> DataFrame:
    """Feature rows with ``start <= ts <= end``, reading only needed history.

    Windows only look back, at most ``max(window_days)`` days for customers
    and ``24 (delay + max(window_days))`` hours before the row's hour for
    terminals, so rows before that point or after ``end`` cannot change any
    value in the range. ``clean`` must already be cleaned over the whole
    table (one row per id is a global property); the time filter on it is
    pushed into the Parquet scan when ``clean`` is a stored table.
    """
    lo = history_start(start, window_days, delay_days)
    end_ts = tf.parse_utc(end)
    needed = clean.where(
        (F.col("tx_datetime") >= lo) & (F.col("tx_datetime") < end_ts + F.expr("INTERVAL 1 SECOND"))
    )
    feats = build_features(needed, window_days, delay_days, block_seconds)
    return feats.where(F.col("ts").between(tf.parse_utc(start), end_ts))


def features_of_sample(clean: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """The feature rows of ``n`` sampled transactions (see ``sample_rows``),
    computed from the transactions of their customers and terminals only.

    ``n`` rows reach the driver and become filters on the scan of ``clean``,
    which should be a stored table.
    """
    chosen = sample_rows(clean.select("transaction_id", "customer_id", "terminal_id"), n, seed).collect()
    ids, customers, terminals = ([r[i] for r in chosen] for i in range(3))
    history = clean.where(F.col("customer_id").isin(customers) | F.col("terminal_id").isin(terminals))
    return build_features(history).where(F.col("transaction_id").isin(ids))
