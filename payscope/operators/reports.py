"""Reports over messages and scored rows: quarantine, delivery, lag, formatting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.envelope import envelope, time_of_day, utc_date
from payscope.functions.instants import MICROS
from payscope.functions.numeric import fixed_decimals
from payscope.operators.stats import bucketed, kth_from_buckets
from payscope.schemas import LOCATION_COLUMNS, OUTLIER_LOCATION


def quarantine_summary(validated: DataFrame) -> DataFrame:
    """Rejected records per topic and violation code, beside the topic's record count.

    ``validated`` holds ``topic`` and ``violations`` for every record; a
    record with several codes counts under each.  Records are counted per
    list of codes first; the few counts then carry both figures.
    """
    lists = validated.groupBy("topic", "violations").agg(F.count(F.lit(1)).alias("n"))
    lists = lists.withColumn("topic_records", F.sum("n").over(Window.partitionBy("topic")))
    return (lists.select("topic", F.explode("violations").alias("violation"), "n", "topic_records")
            .groupBy("topic", "violation").agg(F.sum("n").alias("records"), F.max("topic_records").alias("topic_records")))


def delivery_repeats_report(messages: DataFrame) -> DataFrame:
    """Per topic: records, distinct (partition, offset), redeliveries, distinct bodies, retries.

    Bodies compare by the SHA-256 of key and of value, so whole bodies are not
    shuffled; a struct keeps a null key distinct from every non-null key while
    counting it once.
    """
    body = F.struct(*[F.unhex(F.sha2(c, 256)).alias(c) for c in ("key", "value")])
    agg = messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.struct("partition", "offset")).alias("distinct_records"),
        F.count_distinct(body).alias("distinct_bodies"))
    return agg.select("topic", "records", "distinct_records",
                      (F.col("records") - F.col("distinct_records")).alias("redelivered"),
                      "distinct_bodies",
                      (F.col("distinct_records") - F.col("distinct_bodies")).alias("retried"))


def event_lag_profile(timed: DataFrame, late_seconds: int = 120) -> DataFrame:
    """How far event time trails broker time, per topic and UTC broker date.

    ``timed`` holds ``topic, partition, offset, broker_time, event_time``.
    One record per (topic, partition, offset) with a parsed event time
    counts.  The lower median comes from :func:`kth_smallest` (exact, no
    group gathered in one task).
    """
    rows = (timed.where(F.col("event_time").isNotNull())
            .dropDuplicates(["topic", "partition", "offset"])
            .select("topic", utc_date(F.col("broker_time")).alias("broker_date"),
                    (F.unix_micros("broker_time") - F.unix_micros("event_time")).alias("lag_us")))
    keys = ["topic", "broker_date"]
    # One pass builds the per-second histogram that carries every figure; the
    # exact median then reads only the rows of one second per group.
    vals = bucketed(rows, keys, "lag_us", MICROS)
    late = F.col("_v") > F.lit(late_seconds * MICROS)
    per_bucket = vals.groupBy(*keys, "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(late).alias("_late"),
        F.count_if(F.col("_v") < 0).alias("_ahead"), F.max("_v").alias("_max"))
    summary = per_bucket.groupBy(*keys).agg(
        F.sum("_n").alias("records"), F.sum("_late").alias("late_records"),
        F.sum("_ahead").alias("ahead_records"),
        (F.max("_max") / F.lit(float(MICROS))).alias("max_lag_seconds"))
    median = kth_from_buckets(vals, per_bucket, keys, F.ceil(F.col("_size") / F.lit(2)),
                              out="_median")
    return summary.join(median, keys, "left").select(
        *keys, F.col("records").cast("long").alias("records"),
        F.col("late_records").cast("long").alias("late_records"),
        F.col("ahead_records").cast("long").alias("ahead_records"), "max_lag_seconds",
        (F.col("_median") / F.lit(float(MICROS))).alias("median_lag_seconds"))


def anomaly_envelopes(alerts: DataFrame) -> DataFrame:
    """Alert rows wrapped as ``{"type": "anomaly", "data": {id, user_id, amount, timestamp}}``."""
    data = F.struct("id", "user_id", F.col("amount").cast("double").alias("amount"), "timestamp")
    return alerts.select("id", "timestamp", envelope("anomaly", data).alias("envelope"))


def transaction_envelopes(scored: DataFrame) -> DataFrame:
    """Every scored location row as ``{"type": "transaction", "data": {all columns}}``."""
    data = F.struct(*[F.col(c) for c in LOCATION_COLUMNS])
    return scored.select("id", envelope("transaction", data).alias("envelope"))


def event_envelope(df: DataFrame, kind: str) -> DataFrame:
    """Rows as client events: ``anomaly`` carries the alert fields, ``transaction`` the row.

    ``anomaly``: ``{id, user_id, amount, timestamp}`` of each row;
    ``transaction``: every column of the row.  Output: ``id`` and ``envelope``
    (plus ``timestamp`` for anomalies).
    """
    if kind == "anomaly":
        return anomaly_envelopes(df)
    if kind == "transaction":
        data = F.struct(*[F.col(c) for c in df.columns])
        return df.select("id", envelope("transaction", data).alias("envelope"))
    raise ValueError("kind must be 'anomaly' or 'transaction'")


def anomaly_report(ranked: DataFrame, zone: str = "UTC", amount_digits: int = 2,
                   score_digits: int = 4) -> DataFrame:
    """Ranked anomaly rows formatted for a dashboard table.

    ``time`` is the time of day in ``zone``, ``amount`` a dollar text with
    fixed decimals, ``score`` fixed decimals; rounding uses the double's
    exact value, ties away from zero.
    """
    amount = F.when(F.col("amount").isNotNull(),
                    F.concat(F.lit("$"), fixed_decimals(F.col("amount"), amount_digits)))
    return ranked.select("rank", time_of_day(F.col("timestamp"), zone).alias("time"),
                         F.col("user_id").alias("user"), amount.alias("amount"), "location",
                         fixed_decimals(F.col("anomaly_score"), score_digits).alias("score"))


def outlier_label(location: str = "location"):
    """True where the location, trimmed and case-folded, is the planted-outlier label."""
    return F.upper(F.trim(F.col(location))) == F.lit(OUTLIER_LOCATION)


def scorer_agreement(predicted: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """Cross-count of threshold flags and forest flags over finite amounts: four rows.

    ``predicted`` holds ``amount`` and the forest's ``is_anomaly``.  One
    aggregation pass yields all four cells, including empty ones.
    """
    a = F.col("amount")
    finite = predicted.where(a.isNotNull() & ~F.isnan(a))
    t = a > F.lit(threshold)
    f = F.col("is_anomaly") == F.lit(True)
    cells = finite.agg(F.count_if(~t & ~f).alias("ff"), F.count_if(~t & f).alias("ft"),
                       F.count_if(t & ~f).alias("tf"), F.count_if(t & f).alias("tt"))
    def cell(threshold_flag: bool, forest_flag: bool, count: str):
        return F.struct(F.lit(threshold_flag).alias("threshold_flag"),
                        F.lit(forest_flag).alias("forest_flag"), F.col(count).alias("rows"))

    stacked = cells.select(F.explode(F.array(
        cell(False, False, "ff"), cell(False, True, "ft"),
        cell(True, False, "tf"), cell(True, True, "tt"))).alias("c"))
    return stacked.select("c.threshold_flag", "c.forest_flag", F.col("c.rows").cast("long").alias("rows"))


def flag_quality(predicted: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall of ``is_anomaly`` against the outlier label.

    Rows need a finite amount and a non-null location; the label is never a
    scoring input.
    """
    a = F.col("amount")
    rows = predicted.where(a.isNotNull() & ~F.isnan(a) & (F.abs(a) < float("inf")) & F.col("location").isNotNull())
    label = outlier_label()
    pred = F.col("is_anomaly") == F.lit(True)
    cells = rows.agg(F.count_if(label & pred).alias("true_pos"),
                     F.count_if(~label & pred).alias("false_pos"),
                     F.count_if(label & ~pred).alias("false_neg"),
                     F.count_if(~label & ~pred).alias("true_neg"))
    tp, fp, fn = F.col("true_pos"), F.col("false_pos"), F.col("false_neg")
    return cells.select("true_pos", "false_pos", "false_neg", "true_neg",
                        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
                        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"))
