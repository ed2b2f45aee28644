"""Monitoring jobs over the scored merchant and location tables.

The trailing-window jobs take the table's latest event time as "now",
the way a live dashboard reads the current moment off the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.functions.instants import latest_micros, parse_instant
from payscope.operators import monitor, reports, topk
from payscope.operators.drift import value_drift
from payscope.operators.scoring import filter_anomalies as _filter
from payscope.operators.scoring import trailing_window
from payscope.sources.tables import read_table

MERCHANT = "scored_merchant"
LOCATION = "scored_location"
ALERT_CURSOR = "2026-03-29T00:00:00Z"


def _merchant(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, MERCHANT)


def _location(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, LOCATION)


def _as_of(df: DataFrame) -> int:
    latest = latest_micros(df)
    return 0 if latest is None else latest


def filter_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Stored merchant rows whose flag is true."""
    return _filter(_merchant(spark, tables))


def trailing_window_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Stored merchant rows of the minute before the latest event time."""
    df = _merchant(spark, tables)
    return trailing_window(df, _as_of(df), 60)


def anomaly_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Location rows and flagged location rows."""
    return monitor.anomaly_stats(_location(spark, tables))


def anomaly_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Location anomaly share as a percentage beside the counts."""
    return monitor.anomaly_rate(_location(spark, tables))


def throughput(spark: SparkSession, tables: str) -> DataFrame:
    """Merchant rows per second over the trailing minute."""
    df = _merchant(spark, tables)
    return monitor.throughput(df, _as_of(df), 60)


def mean_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Mean scoring latency of location rows over the trailing minute."""
    df = _location(spark, tables)
    return monitor.mean_latency(df, _as_of(df), 60)


def metrics_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Trailing-minute throughput and latency beside lifetime totals (location rows)."""
    return monitor.metrics_snapshot(_location(spark, tables), seconds=60)


def throughput_series(spark: SparkSession, tables: str) -> DataFrame:
    """Twenty two-second ticks of trailing-minute merchant throughput."""
    df = _merchant(spark, tables)
    return monitor.throughput_series(df, _as_of(df), 60, 2, 20)


def sliding_window_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Throughput and latency of location rows for every two-second window end."""
    return monitor.sliding_window_metrics(_location(spark, tables), 60, 2)


def throughput_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Merchant rows, anomalies and throughput per UTC minute."""
    return monitor.throughput_per_minute(_merchant(spark, tables))


def daily_anomaly_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Merchant rows, anomalies and anomaly rate per UTC day."""
    return monitor.daily_anomaly_rates(_merchant(spark, tables))


def user_anomaly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Merchant rows and anomalies per user with last activity."""
    return monitor.user_anomaly_counts(_merchant(spark, tables))


def merchant_anomaly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Merchant rows, anomalies and flagged amount per merchant."""
    return monitor.merchant_anomaly_counts(_merchant(spark, tables))


def location_anomaly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Location rows, anomalies and mean stored score per location."""
    return monitor.location_anomaly_counts(_location(spark, tables))


def recent_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty newest flagged location rows, ranked."""
    return topk.recent_anomalies(_location(spark, tables), 20)


def recent_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """The hundred newest merchant rows, ranked."""
    return topk.recent_transactions(_merchant(spark, tables), 100)


def alerts_since(spark: SparkSession, tables: str) -> DataFrame:
    """Newest flagged merchant rows after the alert cursor."""
    return topk.alerts_since(_merchant(spark, tables), parse_instant(ALERT_CURSOR), 10)


def user_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's ten newest merchant rows."""
    return topk.user_history(_merchant(spark, tables), 10)


def amount_pulse(spark: SparkSession, tables: str) -> DataFrame:
    """The newest 110 merchant amounts, oldest first, scaled for the pulse chart."""
    return topk.amount_pulse(_merchant(spark, tables), 110, 550.0)


def anomaly_envelopes(spark: SparkSession, tables: str) -> DataFrame:
    """The alert poll's rows as anomaly event envelopes."""
    return reports.anomaly_envelopes(alerts_since(spark, tables))


def transaction_envelopes(spark: SparkSession, tables: str) -> DataFrame:
    """Every location row as a transaction event envelope."""
    return reports.transaction_envelopes(_location(spark, tables))


def anomaly_report(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty newest flagged location rows formatted for the dashboard."""
    return reports.anomaly_report(recent_anomalies(spark, tables), "UTC")


def amount_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """How far each day's location amounts have moved from all earlier days', to tell when the forest needs retraining."""
    return value_drift(_location(spark, tables))


def common_purchase_points(spark: SparkSession, tables: str) -> DataFrame:
    """Merchants by the users who paid there before their first flagged payment."""
    return monitor.common_purchase_points(_merchant(spark, tables))


def user_rate_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's rows and amount per hour beside the user's hourly means."""
    return monitor.user_rate_profile(_merchant(spark, tables))


# Reference SQL (DuckDB dialect, tables as views of the same names) stating what
# each monitoring job returns; the test suite compares the jobs against it.
# Ratios are rounded half up with integer arithmetic, as the jobs do.

FILTER_ANOMALIES_SQL = """
SELECT * FROM scored_merchant WHERE is_anomaly
"""

TRAILING_WINDOW_ROWS_SQL = """
SELECT * FROM scored_merchant
WHERE "timestamp" > (SELECT max("timestamp") FROM scored_merchant) - INTERVAL 60 SECOND
"""

ANOMALY_STATS_SQL = """
SELECT count(*)::BIGINT AS total_count,
       count(*) FILTER (WHERE is_anomaly)::BIGINT AS anomaly_count
FROM scored_location
"""

ANOMALY_RATE_SQL = """
WITH s AS (SELECT count(*)::BIGINT AS total_count,
                  count(*) FILTER (WHERE is_anomaly)::BIGINT AS anomaly_count
           FROM scored_location)
SELECT total_count, anomaly_count,
       CASE WHEN total_count = 0 THEN 0.0
            ELSE ((anomaly_count * 20000 + total_count) // (2 * total_count)) / 100.0
       END::DOUBLE AS anomaly_rate_pct
FROM s
"""

THROUGHPUT_SQL = """
WITH w AS (SELECT count(*)::BIGINT AS row_count FROM scored_merchant
           WHERE "timestamp" > (SELECT max("timestamp") FROM scored_merchant) - INTERVAL 60 SECOND)
SELECT row_count, ((row_count * 200 + 60) // 120 / 100.0)::DOUBLE AS throughput FROM w
"""

MEAN_LATENCY_SQL = """
WITH m AS (SELECT max("timestamp") AS as_of FROM scored_location)
SELECT count(*)::BIGINT AS row_count, coalesce(round(avg(latency_ms), 3), 0.0)::DOUBLE AS latency_ms
FROM scored_location, m
WHERE "timestamp" >= as_of - INTERVAL 60 SECOND AND "timestamp" <= as_of
"""

METRICS_SNAPSHOT_SQL = """
WITH m AS (SELECT max("timestamp") AS as_of FROM scored_location),
w AS (SELECT count(*)::BIGINT AS n, avg(latency_ms) AS lat FROM scored_location, m
      WHERE "timestamp" >= as_of - INTERVAL 60 SECOND AND "timestamp" <= as_of),
t AS (SELECT count(*)::BIGINT AS total_processed,
             count(*) FILTER (WHERE is_anomaly)::BIGINT AS total_anomalies FROM scored_location)
SELECT ((n * 200 + 60) // 120 / 100.0)::DOUBLE AS throughput,
       coalesce(round(lat, 3), 0.0)::DOUBLE AS latency_ms, total_processed, total_anomalies
FROM w, t
"""

THROUGHPUT_SERIES_SQL = """
WITH m AS (SELECT max("timestamp") AS as_of FROM scored_merchant),
ticks AS (SELECT as_of - j * INTERVAL 2 SECOND AS tick FROM m, range(20) r(j)),
c AS (SELECT tick, count(s."timestamp")::BIGINT AS row_count
      FROM ticks LEFT JOIN scored_merchant s
        ON s."timestamp" > tick - INTERVAL 60 SECOND AND s."timestamp" <= tick
      GROUP BY tick)
SELECT tick, row_count, ((row_count * 200 + 60) // 120 / 100.0)::DOUBLE AS throughput FROM c
"""

SLIDING_WINDOW_METRICS_SQL = """
WITH b AS (SELECT (ceil(epoch_us("timestamp") / 2000000.0) * 2000000)::BIGINT AS e0, latency_ms
           FROM scored_location WHERE "timestamp" IS NOT NULL),
f AS (SELECT e0 + k * 2000000 AS e, latency_ms FROM b, range(30) r(k))
SELECT make_timestamptz(e) AS window_end, count(*)::BIGINT AS row_count,
       ((count(*) * 200 + 60) // 120 / 100.0)::DOUBLE AS throughput,
       round(avg(latency_ms), 3)::DOUBLE AS latency_ms
FROM f GROUP BY e
"""

THROUGHPUT_PER_MINUTE_SQL = """
SELECT make_timestamptz(epoch_us("timestamp") // 60000000 * 60000000) AS minute_start,
       count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE is_anomaly)::BIGINT AS anomaly_count,
       ((count(*) * 200 + 60) // 120 / 100.0)::DOUBLE AS throughput
FROM scored_merchant GROUP BY 1
"""

DAILY_ANOMALY_RATES_SQL = """
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS event_date,
       count(*)::BIGINT AS total_count,
       count(*) FILTER (WHERE is_anomaly)::BIGINT AS anomaly_count,
       ((count(*) FILTER (WHERE is_anomaly) * 20000 + count(*)) // (2 * count(*)) / 100.0)::DOUBLE
           AS anomaly_rate_pct
FROM scored_merchant GROUP BY 1
"""

USER_ANOMALY_COUNTS_SQL = """
SELECT user_id, count(*)::BIGINT AS total_count,
       count(*) FILTER (WHERE is_anomaly)::BIGINT AS anomaly_count, max("timestamp") AS last_seen
FROM scored_merchant GROUP BY user_id
"""

MERCHANT_ANOMALY_COUNTS_SQL = """
SELECT merchant_id, count(*)::BIGINT AS total_count,
       count(*) FILTER (WHERE is_anomaly)::BIGINT AS anomaly_count,
       coalesce(sum(amount) FILTER (WHERE is_anomaly), 0)::DECIMAL(25,2) AS anomaly_amount
FROM scored_merchant GROUP BY merchant_id
"""

LOCATION_ANOMALY_COUNTS_SQL = """
SELECT location, count(*)::BIGINT AS total_count,
       count(*) FILTER (WHERE is_anomaly)::BIGINT AS anomaly_count, avg(anomaly_score) AS mean_score
FROM scored_location GROUP BY location
"""

RECENT_ANOMALIES_SQL = """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY "timestamp" DESC NULLS LAST, id DESC))::INTEGER AS rank, *
  FROM scored_location WHERE is_anomaly) WHERE rank <= 20
"""

RECENT_TRANSACTIONS_SQL = """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY "timestamp" DESC NULLS LAST, id DESC))::INTEGER AS rank, *
  FROM scored_merchant) WHERE rank <= 100
"""

ALERTS_SINCE_SQL = """
SELECT id, user_id, amount::DOUBLE AS amount, "timestamp" FROM scored_merchant
WHERE is_anomaly AND "timestamp" > TIMESTAMPTZ '2026-03-29 00:00:00+00'
ORDER BY "timestamp" DESC, id DESC LIMIT 10
"""

USER_HISTORY_SQL = """
SELECT * FROM (
  SELECT (row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" DESC, id DESC))::INTEGER
           AS rank, *
  FROM scored_merchant) WHERE rank <= 10
"""

AMOUNT_PULSE_SQL = """
WITH top AS (SELECT * FROM scored_merchant ORDER BY "timestamp" DESC, id DESC LIMIT 110)
SELECT (row_number() OVER (ORDER BY "timestamp", id))::INTEGER AS position, id, "timestamp",
       amount::DOUBLE AS amount,
       amount::DOUBLE / greatest(max(amount::DOUBLE) OVER (), 550.0) AS relative, is_anomaly
FROM top
"""

AMOUNT_DRIFT_REPORT_SQL = """
WITH r AS (SELECT ("timestamp" AT TIME ZONE 'UTC')::DATE AS d, amount AS x FROM scored_location
           WHERE "timestamp" IS NOT NULL AND isfinite(amount)),
v AS (SELECT x, d, count(*) AS n FROM r GROUP BY x, d),
grid AS (SELECT days.d, xs.x, coalesce(sum(v.n) FILTER (v.d = days.d), 0) AS own, coalesce(sum(v.n) FILTER (v.d < days.d), 0) AS old
         FROM (SELECT DISTINCT d FROM r) days CROSS JOIN (SELECT DISTINCT x FROM r) xs JOIN v ON v.x = xs.x GROUP BY days.d, xs.x),
c AS (SELECT d, sum(own) OVER w AS own_upto, sum(old) OVER w AS old_upto, sum(own) OVER (PARTITION BY d) AS own_all,
             sum(old) OVER (PARTITION BY d) AS old_all FROM grid WINDOW w AS (PARTITION BY d ORDER BY x))
SELECT d AS event_date, max(own_all)::BIGINT AS row_count, max(old_all)::BIGINT AS baseline_rows,
       CASE WHEN max(old_all) > 0 THEN max(abs(own_upto::DOUBLE / own_all - old_upto::DOUBLE / nullif(old_all, 0))) END AS drift
FROM c GROUP BY d
"""

COMMON_PURCHASE_POINTS_SQL = """
WITH flagged AS (SELECT user_id, min("timestamp") AS first_flag FROM scored_merchant WHERE is_anomaly GROUP BY user_id),
counts AS (SELECT merchant_id, count(DISTINCT user_id) AS user_count,
                  count(DISTINCT user_id) FILTER (WHERE "timestamp" < first_flag) AS exposed_count
           FROM scored_merchant LEFT JOIN flagged USING (user_id) GROUP BY merchant_id)
SELECT merchant_id, user_count, exposed_count, exposed_count / user_count AS exposed_share FROM counts
"""

USER_RATE_PROFILE_SQL = """
WITH stored AS (SELECT *, date_trunc('hour', "timestamp") AS h FROM scored_merchant),
span AS (SELECT (epoch(max(h)) - epoch(min(h))) / 3600 + 1 AS hours FROM stored),
per_user AS (SELECT user_id, count(*) / max(hours) AS mean_row_count, sum(amount)::DOUBLE / max(hours) AS mean_amount
             FROM stored, span GROUP BY user_id)
SELECT user_id, h AS hour_start, count(*) AS row_count, sum(amount)::DECIMAL(25,2) AS amount_total,
       max(mean_row_count) AS mean_row_count, max(mean_amount) AS mean_amount
FROM stored JOIN per_user USING (user_id) GROUP BY user_id, h
"""
