"""Newest-first reads: recent rows, alert polls, per-user history.

Global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each partition keeps its own k best rows and
only those reach the final merge.  Per-key top-k uses ``row_number() <= k``,
which Spark plans with a partial ``WindowGroupLimit`` before the shuffle, so
a hot user sends at most k rows per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.instants import ts_lit
from payscope.operators.scoring import filter_anomalies


def newest_first(ts: str = "timestamp", tie: str = "id") -> list[Column]:
    """Order: timestamp descending (nulls last), then id descending."""
    return [F.col(ts).desc_nulls_last(), F.col(tie).desc_nulls_last()]


def _check_limit(limit: int) -> None:
    if limit < 0:
        raise ValueError("limit must not be negative")


def ranked_newest(df: DataFrame, limit: int, ts: str = "timestamp", tie: str = "id") -> DataFrame:
    """The ``limit`` newest rows with ``rank`` 1..limit in front of the columns."""
    _check_limit(limit)
    order = newest_first(ts, tie)
    top = df.orderBy(*order).limit(limit)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *[F.col(c) for c in df.columns])


def recent_anomalies(df: DataFrame, limit: int = 20) -> DataFrame:
    """Newest flagged rows, all columns, ranked."""
    return ranked_newest(filter_anomalies(df), limit)


def recent_transactions(df: DataFrame, limit: int = 100) -> DataFrame:
    """Newest rows, flagged or not, ranked."""
    return ranked_newest(df, limit)


def alerts_since(df: DataFrame, cursor: int, limit: int = 10) -> DataFrame:
    """Newest flagged rows strictly after ``cursor`` (epoch microseconds), as the poll reads them."""
    _check_limit(limit)
    rows = filter_anomalies(df).where(F.col("timestamp") > ts_lit(cursor))
    top = rows.orderBy(*newest_first()).limit(limit)
    return top.select("id", "user_id", F.col("amount").cast("double").alias("amount"), "timestamp")


def user_history(df: DataFrame, limit: int = 10, user_id: str | None = None) -> DataFrame:
    """Each user's ``limit`` newest rows with ``rank`` 1..limit (exact user ids)."""
    _check_limit(limit)
    if user_id is not None:
        df = df.where(F.col("user_id") == F.lit(user_id))
    by_user = Window.partitionBy("user_id").orderBy(*newest_first())
    ranked = df.withColumn("rank", F.row_number().over(by_user).cast("int"))
    return ranked.where(F.col("rank") <= limit).select("rank", *df.columns)


def amount_pulse(df: DataFrame, points: int = 110, floor: float = 550.0,
                 by: str | None = None) -> DataFrame:
    """The newest ``points`` amounts, oldest first, scaled by ``max(largest, floor)``.

    With ``by`` (e.g. ``"user_id"``) the pulse is computed per group: each
    group's newest ``points`` rows (a per-key top-k, limited map-side), with
    positions and scale per group.
    """
    _check_limit(points)
    amount = F.col("amount").cast("double")
    if by is None:
        top = df.orderBy(*newest_first()).limit(points)
        groups: list[str] = []
    else:
        newest = Window.partitionBy(by).orderBy(*newest_first())
        top = df.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= points)
        groups = [by]
    oldest_first = Window.partitionBy(*groups).orderBy(F.col("timestamp").asc_nulls_first(),
                                                        F.col("id").asc_nulls_first())
    scale = F.greatest(F.max(amount).over(Window.partitionBy(*groups)), F.lit(floor))
    return top.select(*groups, F.row_number().over(oldest_first).cast("int").alias("position"),
                      "id", "timestamp", amount.alias("amount"),
                      (amount / scale).alias("relative"), "is_anomaly")
