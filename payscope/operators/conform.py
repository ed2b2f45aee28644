"""Giving accepted records the stored tables' types and defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.numeric import to_cents


def conform_merchant(scored: DataFrame, event_time: str = "event_time",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted, scored merchant records in the merchant table's types.

    The score was computed on the unrounded amount; the amount is now rounded
    to cents, so 1000.004 is stored as 1000.00 yet stays flagged.
    ``amount_raw`` keeps the unrounded double for tie-breaking.  A missing
    flag becomes false.  ``keep`` lists extra columns to carry along.
    """
    return scored.select(
        *[F.col(c) for c in keep],
        F.col("id"), F.col("user_id"),
        to_cents(F.col("amount")).alias("amount"),
        F.col("merchant_id"),
        F.col(event_time).alias("timestamp"),
        F.col("anomaly_score").cast("double").alias("anomaly_score"),
        F.coalesce(F.col("is_anomaly"), F.lit(False)).alias("is_anomaly"),
        F.col("amount").alias("amount_raw"),
    )


def conform_location(scored: DataFrame, event_time: str = "event_time",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Scored location records in the location table's types (nulls allowed)."""
    return scored.select(
        *[F.col(c) for c in keep],
        F.col("user_id"), F.col("amount").cast("double").alias("amount"), F.col("location"),
        F.col(event_time).alias("timestamp"),
        F.col("anomaly_score").cast("double").alias("anomaly_score"),
        F.coalesce(F.col("is_anomaly"), F.lit(False)).alias("is_anomaly"),
    )
