"""Threshold scoring, flagging and flag-based selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.instants import MICROS, ts_lit, utc_date_of


def threshold_score(df: DataFrame, threshold: float = 1000.0, amount: str = "amount",
                    out: str = "anomaly_score") -> DataFrame:
    """``anomaly_score`` = 1.0 when the amount is strictly above ``threshold``.

    Null and NaN give 0.0 (Spark orders NaN above every number, so the NaN
    guard is required); infinity gives 1.0.  A native expression, so it stays
    inside whole-stage code generation and works on streams.
    """
    a = F.col(amount)
    hit = a.isNotNull() & ~F.isnan(a) & (a > F.lit(threshold))
    return df.withColumn(out, F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0)))


def flag_by_score(df: DataFrame, cutoff: float = 0.5, score: str = "anomaly_score",
                  out: str = "is_anomaly") -> DataFrame:
    """``is_anomaly`` = score above ``cutoff``; null and NaN scores give false."""
    s = F.col(score)
    return df.withColumn(out, F.coalesce(~F.isnan(s) & (s > F.lit(cutoff)), F.lit(False)))


def filter_anomalies(df: DataFrame, flag: str = "is_anomaly") -> DataFrame:
    """Rows whose flag is true; false and null are dropped."""
    return df.where(F.col(flag) == F.lit(True))


def trailing_window(df: DataFrame, as_of: int, seconds: int = 60, inclusive: bool = False,
                    include_future: bool = True, ts: str = "timestamp",
                    date_col: str | None = None) -> DataFrame:
    """Rows of the trailing ``seconds`` before ``as_of`` (epoch microseconds).

    Default ``(as_of - seconds, +inf)``: a row exactly ``seconds`` old is
    out and rows after ``as_of`` count.  ``inclusive`` admits the row exactly
    ``seconds`` old; ``include_future=False`` caps the window at ``as_of``.
    The bounds are literals, so Parquet scans push them down; with
    ``date_col`` (a date partition column) the matching date range is added
    so that a date-partitioned store prunes whole dates.
    """
    start = as_of - seconds * MICROS
    t = F.col(ts)
    cond = (t >= ts_lit(start)) if inclusive else (t > ts_lit(start))
    if not include_future:
        cond = cond & (t <= ts_lit(as_of))
    if date_col:
        cond = cond & (F.col(date_col) >= F.lit(utc_date_of(start)))
        if not include_future:
            cond = cond & (F.col(date_col) <= F.lit(utc_date_of(as_of)))
    return df.where(cond)
