"""Monitoring aggregates over scored tables.

All are hash aggregates: Spark computes partial results per input partition
before the shuffle, so a hot user or merchant costs one partial row per
partition, never a hot reducer.  Windowed series count per time step first
and only then fan out to windows, so no row is copied once per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.envelope import utc_date, utc_floor
from payscope.functions.instants import MICROS, ts_lit
from payscope.functions.numeric import ratio_half_up
from payscope.operators.scoring import trailing_window

def _flagged():
    return F.col("is_anomaly") == F.lit(True)


def anomaly_stats(df: DataFrame) -> DataFrame:
    """One row: ``total_count`` and ``anomaly_count`` (null flag = normal); 0 on empty."""
    return df.agg(F.count(F.lit(1)).alias("total_count"),
                  F.count_if(_flagged()).alias("anomaly_count"))


def anomaly_rate(df: DataFrame, digits: int = 2) -> DataFrame:
    """:func:`anomaly_stats` plus ``anomaly_rate_pct``, half up on the exact quotient."""
    stats = anomaly_stats(df)
    return stats.withColumn("anomaly_rate_pct", ratio_half_up(
        F.col("anomaly_count"), F.col("total_count"), digits, factor=100))


def throughput(df: DataFrame, as_of: int, seconds: int = 60, inclusive: bool = False,
               include_future: bool = True, date_col: str | None = None) -> DataFrame:
    """One row: ``row_count`` in the trailing window and rows per second (2 decimals)."""
    rows = trailing_window(df, as_of, seconds, inclusive, include_future, date_col=date_col)
    counted = rows.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.withColumn("throughput", ratio_half_up(F.col("row_count"), seconds, 2))


def mean_latency(df: DataFrame, as_of: int, seconds: int = 60) -> DataFrame:
    """One row: rows in ``[as_of - seconds, as_of]`` and their mean ``latency_ms``."""
    rows = trailing_window(df, as_of, seconds, inclusive=True, include_future=False)
    return rows.agg(F.count(F.lit(1)).alias("row_count"),
                    F.coalesce(F.round(F.avg("latency_ms"), 3), F.lit(0.0)).alias("latency_ms"))


def metrics_snapshot(df: DataFrame, as_of: int | None = None, seconds: int = 60) -> DataFrame:
    """Windowed throughput and latency beside lifetime totals.

    One pass over the table counts the totals and finds the latest event
    time, which is "now" unless ``as_of`` is given; after it only the
    window's rows are read.
    """
    total, flagged, latest = df.agg(F.count(F.lit(1)), F.count_if(_flagged()),
                                    F.max(F.unix_micros("timestamp"))).first()
    now = (latest or 0) if as_of is None else as_of
    recent = trailing_window(df, now, seconds, inclusive=True, include_future=False).agg(
        F.count(F.lit(1)).alias("_window_rows"), F.avg("latency_ms").alias("_latency"))
    return recent.select(ratio_half_up(F.col("_window_rows"), seconds, 2).alias("throughput"),
                         F.coalesce(F.round("_latency", 3), F.lit(0.0)).alias("latency_ms"),
                         F.lit(total).cast("long").alias("total_processed"),
                         F.lit(flagged).cast("long").alias("total_anomalies"))


def throughput_series(df: DataFrame, as_of: int, seconds: int = 60, step: int = 2,
                      points: int = 20) -> DataFrame:
    """Trailing-window throughput sampled at ``points`` ticks ``step`` seconds apart.

    Tick ``j`` (0 = newest) ends at ``as_of - step*j`` and counts rows in
    ``(end - seconds, end]``.  Rows are first counted per step-sized age
    bucket (a handful of groups), then each bucket is added to the ticks it
    falls in, and a spine of all ticks keeps empty ticks as zeros.
    """
    spark = df.sparkSession
    horizon = step * (points - 1) + seconds
    age = F.lit(int(as_of)) - F.unix_micros(F.col("timestamp"))
    recent = df.where((F.col("timestamp") <= ts_lit(as_of))
                      & (F.col("timestamp") > ts_lit(as_of - horizon * MICROS)))
    step_us = step * MICROS
    if seconds % step == 0:
        per_step = seconds // step
        buckets = (recent.select(F.floor(age / F.lit(step_us)).cast("int").alias("d"))
                   .groupBy("d").agg(F.count(F.lit(1)).alias("n")))
        lo = F.greatest(F.col("d") - F.lit(per_step - 1), F.lit(0))
        hi = F.least(F.col("d"), F.lit(points - 1))
        fanned = buckets.select(F.explode(F.sequence(lo, hi)).alias("j"), "n")
    else:
        a = recent.select(age.alias("a"))
        lo = F.greatest(F.floor((F.col("a") - F.lit(seconds * MICROS)) / F.lit(step_us)) + 1,
                        F.lit(0)).cast("int")
        hi = F.least(F.floor(F.col("a") / F.lit(step_us)), F.lit(points - 1)).cast("int")
        fanned = a.select(F.explode(F.sequence(lo, hi)).alias("j"), F.lit(1).alias("n"))
    counts = fanned.groupBy("j").agg(F.sum("n").alias("row_count"))
    spine = spark.range(points).select(F.col("id").cast("int").alias("j"))
    series = spine.join(counts, "j", "left")
    row_count = F.coalesce(F.col("row_count"), F.lit(0)).cast("long")
    tick = F.timestamp_micros(F.lit(int(as_of)) - F.col("j").cast("long") * F.lit(step_us))
    return (series.select(tick.alias("tick"), row_count.alias("row_count"))
            .withColumn("throughput", ratio_half_up(F.col("row_count"), seconds, 2))
            .orderBy("tick"))


def sliding_window_metrics(df: DataFrame, seconds: int = 60, step: int = 2) -> DataFrame:
    """Throughput and mean latency for every window ``(e - seconds, e]``, ``e`` a step multiple.

    Rows are pre-aggregated per first window end (count, latency sum and
    count), and each of those small groups fans out to its
    ``seconds / step`` windows; only non-empty windows appear.
    """
    if seconds % step:
        raise ValueError("seconds must be a whole multiple of step")
    step_us = step * MICROS
    micros = F.unix_micros(F.col("timestamp"))
    first_end = (micros + F.pmod(F.lit(step_us) - F.pmod(micros, F.lit(step_us)), F.lit(step_us)))
    base = (df.where(F.col("timestamp").isNotNull())
            .groupBy(first_end.alias("e0"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("latency_ms").alias("lat_sum"),
                 F.count("latency_ms").alias("lat_n")))
    offsets = F.sequence(F.lit(0), F.lit(seconds // step - 1))
    fanned = (base.select("e0", F.explode(offsets).alias("k"), "n", "lat_sum", "lat_n")
              .select((F.col("e0") + F.col("k").cast("long") * F.lit(step_us)).alias("e"),
                      "n", "lat_sum", "lat_n"))
    windows = fanned.groupBy("e").agg(F.sum("n").alias("row_count"),
                                      F.sum("lat_sum").alias("lat_sum"),
                                      F.sum("lat_n").alias("lat_n"))
    return windows.select(
        F.timestamp_micros(F.col("e")).alias("window_end"),
        F.col("row_count").cast("long").alias("row_count"),
        ratio_half_up(F.col("row_count"), seconds, 2).alias("throughput"),
        F.round(F.col("lat_sum") / F.col("lat_n"), 3).alias("latency_ms"))


def throughput_per_minute(df: DataFrame) -> DataFrame:
    """Rows, anomalies and rows per second for every non-empty UTC minute."""
    grouped = df.groupBy(utc_floor(F.col("timestamp"), 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(_flagged()).alias("anomaly_count"))
    return grouped.withColumn("throughput", ratio_half_up(F.col("row_count"), 60, 2))


def daily_anomaly_rates(df: DataFrame) -> DataFrame:
    """Rows, anomalies and anomaly percentage per UTC date."""
    grouped = df.groupBy(utc_date(F.col("timestamp")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("total_count"), F.count_if(_flagged()).alias("anomaly_count"))
    return grouped.withColumn("anomaly_rate_pct", ratio_half_up(
        F.col("anomaly_count"), F.col("total_count"), 2, factor=100))


def user_anomaly_counts(df: DataFrame) -> DataFrame:
    """Per exact user id: rows, anomalies and latest activity time."""
    return df.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_count"),
                                     F.count_if(_flagged()).alias("anomaly_count"),
                                     F.max("timestamp").alias("last_seen"))


def merchant_anomaly_counts(df: DataFrame) -> DataFrame:
    """Per exact merchant id: rows, anomalies and the exact flagged amount total."""
    flagged_amount = F.sum(F.when(_flagged(), F.col("amount")))
    return df.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("total_count"), F.count_if(_flagged()).alias("anomaly_count"),
        F.coalesce(flagged_amount, F.lit(0)).cast("decimal(25,2)").alias("anomaly_amount"))


def location_anomaly_counts(df: DataFrame) -> DataFrame:
    """Per exact location (null is one group): rows, anomalies, mean stored score."""
    return df.groupBy("location").agg(F.count(F.lit(1)).alias("total_count"),
                                      F.count_if(_flagged()).alias("anomaly_count"),
                                      F.avg("anomaly_score").alias("mean_score"))


def common_purchase_points(df: DataFrame) -> DataFrame:
    """Per merchant: its users, and those who paid there before their first flagged payment anywhere.

    Many such users at one merchant hint that card data was stolen there.
    Payments are reduced to the first one per merchant and user before users
    meet their first flag, so a busy user costs one row per merchant.  Rows
    without a user count for no one.
    """
    first_flag = df.where(_flagged()).groupBy("user_id").agg(F.min("timestamp").alias("first_flag"))
    first_paid = df.groupBy("merchant_id", "user_id").agg(F.min("timestamp").alias("first_paid"))
    return (first_paid.join(first_flag, "user_id", "left").groupBy("merchant_id")
            .agg(F.count("user_id").alias("user_count"),
                 F.count_if(F.col("first_paid") < F.col("first_flag")).alias("exposed_count"))
            .withColumn("exposed_share", F.try_divide("exposed_count", "user_count")))


def user_rate_profile(df: DataFrame) -> DataFrame:
    """Per exact user id and UTC hour with rows: rows and amount, beside the user's means over all hours.

    The history runs from the hour of the earliest row to that of the latest,
    hours without rows included.  The means come from the hourly figures, of
    which a user has no more than the history has hours.  Rows without a time
    are left out.
    """
    timed = df.where(F.col("timestamp").isNotNull())
    hour = F.floor(F.unix_seconds("timestamp") / F.lit(3600))
    first, last = timed.agg(F.min(hour), F.max(hour)).first()
    hours = F.lit(1 if first is None else last - first + 1)
    user = Window.partitionBy("user_id")
    return (timed.groupBy("user_id", utc_floor(F.col("timestamp"), 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(25,2)").alias("amount_total"))
            .withColumn("mean_row_count", F.sum("row_count").over(user) / hours)
            .withColumn("mean_amount", F.sum("amount_total").over(user).cast("double") / hours))
