"""Jobs over the raw payment messages: decode, check, score, admit, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators.conform import conform_merchant
from payscope.operators.decode import decode_transactions, with_event_time
from payscope.operators.dedup import append_unique, one_per_key
from payscope.operators.ids import assign_ids
from payscope.operators.reports import (delivery_repeats_report as _delivery_report,
                                        event_lag_profile as _lag_profile,
                                        quarantine_summary as _quarantine_summary)
from payscope.operators.scoring import flag_by_score as _flag, threshold_score as _threshold
from payscope.operators.validate import validate_rows
from payscope.schemas import LOCATION_TOPIC, MERCHANT_COLUMNS, MERCHANT_TOPIC
from payscope.session import materialized, new_run_dir
from payscope.sources.messages import read_messages
from payscope.sources.store import write_quarantine
from payscope.sources.tables import read_table, table_path

MESSAGES = "payment_messages"


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over all cores when its scan yields fewer partitions.

    Decoding is CPU-heavy per row; a few large files (or one Parquet row
    group) would otherwise decode in a few tasks.  Large inputs already
    split into many partitions and pass through untouched.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def messages_of(spark: SparkSession, tables: str, topic: str, streaming: bool = False,
                options: dict[str, str] | None = None) -> DataFrame:
    """Retained records of one topic, from the earliest offset."""
    return spread(read_messages(spark, table_path(tables, MESSAGES), topic, streaming=streaming, options=options))


def merchant_pipeline(messages: DataFrame, threshold: float = 1000.0, cutoff: float = 0.5,
                      quoted_numbers: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode, parse time, score, flag and validate merchant records (stream-safe)."""
    decoded = with_event_time(decode_transactions(messages, "merchant", quoted_numbers, keep))
    scored = _flag(_threshold(decoded, threshold), cutoff)
    return validate_rows(scored, "merchant")


def location_pipeline(messages: DataFrame) -> DataFrame:
    """Decode, parse time and validate location records (stream-safe)."""
    return validate_rows(with_event_time(decode_transactions(messages, "location")), "location")


def read_payment_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Raw records of the merchant topic from the earliest offset, repeats kept."""
    return messages_of(spark, tables, MERCHANT_TOPIC)


def decode_merchant_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Merchant-topic bodies as typed fields, with a malformed marker."""
    d = decode_transactions(messages_of(spark, tables, MERCHANT_TOPIC), "merchant")
    return d.select("partition", "offset", "malformed", "id", "user_id", "amount",
                    "merchant_id", "timestamp_text")


def decode_location_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Location-topic bodies as typed fields, with a malformed marker."""
    d = decode_transactions(messages_of(spark, tables, LOCATION_TOPIC), "location")
    return d.select("partition", "offset", "malformed", "user_id", "amount", "location",
                    "timestamp_text")


def parse_event_time(spark: SparkSession, tables: str) -> DataFrame:
    """Event-time text of both topics parsed to UTC instants (naive text read as UTC)."""
    parts = []
    for topic, layout in ((MERCHANT_TOPIC, "merchant"), (LOCATION_TOPIC, "location")):
        d = with_event_time(decode_transactions(messages_of(spark, tables, topic), layout))
        parts.append(d.select("topic", "partition", "offset", "timestamp_text", "event_time"))
    return parts[0].unionByName(parts[1])


def with_quarantine(validated: DataFrame, label: str) -> DataFrame:
    """Validation outcomes; the rejected records are kept, with their reasons, in a quarantine table."""
    body = F.when(~F.col("accepted"), F.col("value")).alias("value")
    kept = materialized(validated.select("topic", "partition", "offset", "broker_time", "violations", "accepted", body), label)
    write_quarantine(kept.where(~F.col("accepted")).drop("accepted"), new_run_dir(kept.sparkSession, f"{label}-quarantine"),
                     "validation")
    return kept.select("partition", "offset", "violations", "accepted")


def validate_merchant_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Merchant records with their rule violations and accepted marker."""
    return with_quarantine(merchant_pipeline(messages_of(spark, tables, MERCHANT_TOPIC)), "merchant")


def validate_location_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Location records with their rule violations and accepted marker."""
    return with_quarantine(location_pipeline(messages_of(spark, tables, LOCATION_TOPIC)), "location")


def threshold_score(spark: SparkSession, tables: str) -> DataFrame:
    """Merchant records scored 1.0 when the decoded amount exceeds 1000."""
    d = decode_transactions(messages_of(spark, tables, MERCHANT_TOPIC), "merchant")
    return _threshold(d).select("partition", "offset", "amount", "anomaly_score")


def flag_by_score(spark: SparkSession, tables: str) -> DataFrame:
    """Threshold-scored merchant records flagged above the 0.5 cutoff."""
    d = decode_transactions(messages_of(spark, tables, MERCHANT_TOPIC), "merchant")
    return _flag(_threshold(d)).select("partition", "offset", "anomaly_score", "is_anomaly")


def accepted_merchant_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted merchant records in the stored types, with ``amount_raw``."""
    v = merchant_pipeline(messages_of(spark, tables, MERCHANT_TOPIC))
    return conform_merchant(v.where(F.col("accepted")), keep=("partition", "offset"))


def conform_merchant_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted merchant records with cents amounts, instants and a non-null flag."""
    return accepted_merchant_rows(spark, tables).drop("amount_raw")


def append_unique_merchant(spark: SparkSession, tables: str) -> DataFrame:
    """Conformed merchant rows to append: one per (id, timestamp), stored keys dropped."""
    rows = materialized(accepted_merchant_rows(spark, tables).drop("partition", "offset"), "accepted")
    existing = read_table(spark, tables, "scored_merchant")
    return append_unique(rows, existing).select(*MERCHANT_COLUMNS)


def newest_flagged_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty newest accepted merchant records the threshold rule flags, ranked.

    The whole ingest path in one read: decode, parse time, score, flag,
    validate, conform and keep one record per (id, timestamp), then the
    newest-first alert read.
    """
    from payscope.operators.topk import recent_anomalies

    rows = one_per_key(accepted_merchant_rows(spark, tables).drop("partition", "offset"), ("id", "timestamp"),
                       ("user_id", "amount_raw", "merchant_id")).select(*MERCHANT_COLUMNS)
    return recent_anomalies(rows, 20)


def next_location_id(spark: SparkSession, tables: str) -> int:
    """One past the largest stored location id (1 for an empty table)."""
    top = read_table(spark, tables, "scored_location").agg(F.max("id")).first()[0]
    return int(top or 0) + 1


def assign_location_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Well-formed location records numbered after the stored serial, in broker order."""
    d = decode_transactions(messages_of(spark, tables, LOCATION_TOPIC), "location")
    rows = d.where(~F.col("malformed")).dropDuplicates(["partition", "offset"])
    rows = rows.select("broker_time", "partition", "offset", "user_id", "amount", "location",
                       "timestamp_text")
    numbered = assign_ids(rows, ["broker_time", "partition", "offset"],
                          next_location_id(spark, tables))
    return numbered.select("id", "partition", "offset", "user_id", "amount", "location",
                           "timestamp_text")


def all_validated(spark: SparkSession, tables: str) -> DataFrame:
    """Every message record of both topics with ``topic`` and ``violations``."""
    m = merchant_pipeline(messages_of(spark, tables, MERCHANT_TOPIC)).select("topic", "violations")
    g = location_pipeline(messages_of(spark, tables, LOCATION_TOPIC)).select("topic", "violations")
    return m.unionByName(g)


def quarantine_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected records per topic and violation code."""
    return _quarantine_summary(all_validated(spark, tables))


def delivery_repeats_report(spark: SparkSession, tables: str) -> DataFrame:
    """Redeliveries and producer retries per topic."""
    return _delivery_report(read_table(spark, tables, MESSAGES))


def event_lag_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Event-time lag behind broker time per topic and broker date."""
    parts = []
    for topic, layout in ((MERCHANT_TOPIC, "merchant"), (LOCATION_TOPIC, "location")):
        d = with_event_time(decode_transactions(messages_of(spark, tables, topic), layout))
        parts.append(d.select("topic", "partition", "offset", "broker_time", "event_time"))
    return _lag_profile(parts[0].unionByName(parts[1]))


# Reference SQL (DuckDB dialect) for the jobs that need no JSON decoding.

READ_PAYMENT_MESSAGES_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestamp_type
FROM payment_messages WHERE topic = 'pay.card.merchant.v2'
"""

DELIVERY_REPEATS_REPORT_SQL = """
WITH r AS (SELECT topic, count(*)::BIGINT AS records FROM payment_messages GROUP BY topic),
d AS (SELECT topic, count(*)::BIGINT AS distinct_records
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM payment_messages) GROUP BY topic),
b AS (SELECT topic, count(*)::BIGINT AS distinct_bodies
      FROM (SELECT DISTINCT topic, key, value FROM payment_messages) GROUP BY topic)
SELECT topic, records, distinct_records, records - distinct_records AS redelivered,
       distinct_bodies, distinct_records - distinct_bodies AS retried
FROM r JOIN d USING (topic) JOIN b USING (topic)
"""
