"""Storage jobs: time-partitioned stores, anomaly side tables, upserts, backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.envelope import utc_date
from payscope.functions.instants import parse_instant
from payscope.operators.conform import conform_merchant
from payscope.operators.dedup import append_unique, one_per_key
from payscope.operators.forest import forest_predict
from payscope.operators.topk import alerts_since
from payscope.plans.forest_jobs import saved_model
from payscope.plans.messages import merchant_pipeline, messages_of
from payscope.plans.monitoring import ALERT_CURSOR
from payscope.schemas import MERCHANT_COLUMNS, MERCHANT_TOPIC
from payscope.session import materialized, new_run_dir
from payscope.sources.messages import to_messages
from payscope.sources.store import (compact_store, date_files, read_quarantine, read_store, replace_dates,
                                    store_exists, upsert_by_key, write_anomaly_table, write_quarantine, write_timeseries)
from payscope.sources.tables import read_table

QUARANTINE_COLUMNS = ("topic", "partition", "offset", "broker_time", "violations", "value")


def write_time_partitioned_store(spark: SparkSession, tables: str) -> DataFrame:
    """Stored merchant rows written date-partitioned and read back."""
    path = new_run_dir(spark, "merchant-store")
    write_timeseries(read_table(spark, tables, "scored_merchant"), path)
    return read_store(spark, path).select(*MERCHANT_COLUMNS, "event_date")


def write_anomaly_side_table(spark: SparkSession, tables: str) -> DataFrame:
    """Flagged merchant rows in their own date-partitioned table, read back."""
    path = new_run_dir(spark, "merchant-anomalies")
    write_anomaly_table(read_table(spark, tables, "scored_merchant"), path)
    return read_store(spark, path).select(*MERCHANT_COLUMNS, "event_date")


def compacted_rows(spark: SparkSession, path: str) -> DataFrame:
    """Compact the merchant store at ``path``, then list its rows with the file that holds each."""
    compact_store(spark, path)
    return read_store(spark, path).select(*MERCHANT_COLUMNS, "event_date", F.col("_metadata.file_path").alias("file"))


def rescore_with_forest(spark: SparkSession, store_path: str, model) -> None:
    """Replace every stored row's score and flag with the forest's, by key."""
    current = read_store(spark, store_path)
    rescored = forest_predict(current.withColumn("_x", F.col("amount").cast("double"))
                              .drop("anomaly_score", "is_anomaly"), model, feature="_x")
    upsert_by_key(spark, store_path, rescored.select(*MERCHANT_COLUMNS))


def rescore_store_with_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Lay out the merchant table as a store, rescore it with forest model 1, read back."""
    path = new_run_dir(spark, "merchant-rescored")
    write_timeseries(read_table(spark, tables, "scored_merchant"), path)
    rescore_with_forest(spark, path, saved_model(spark, tables))
    return read_store(spark, path).select(*MERCHANT_COLUMNS)


def publish_scored_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Merchant rows as user-keyed JSON messages, written to files and read back."""
    path = new_run_dir(spark, "published")
    to_messages(read_table(spark, tables, "scored_merchant"), key="user_id") \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("key", "value")


def new_merchant_rows(validated: DataFrame, existing: list[DataFrame], store_path: str) -> DataFrame:
    """Accepted records conformed and de-duplicated against the stored keys."""
    spark = validated.sparkSession
    rows = conform_merchant(validated.where(F.col("accepted")))
    targets = list(existing)
    if store_exists(spark, store_path):
        targets.append(read_store(spark, store_path))
    return append_unique(rows, targets).select(*MERCHANT_COLUMNS)


def quarantine(validated: DataFrame, path: str, label: str) -> None:
    """Keep the rejected records, with their violations, under ``path``."""
    write_quarantine(validated.where(~F.col("accepted")).select(*QUARANTINE_COLUMNS), path, label)


LEDGER_COLUMNS = ("id", "timestamp", "user_id", "amount_raw", "merchant_id", "event_date")


def _rows_on_days(table: DataFrame, days: list[int]) -> DataFrame:
    """Rows of ``table`` on the given UTC days since 1970 (a partition filter when date-partitioned)."""
    day = F.col("event_date") if "event_date" in table.columns else utc_date(F.col("timestamp"))
    return table.where(F.unix_date(day).isin(days))


def admit_merchant_batch(validated: DataFrame, existing: list[DataFrame], store_path: str,
                         ledger_path: str, label: str) -> int:
    """Store one micro-batch so that the smallest record per key wins across batches.

    The ledger keeps, per admitted key, the fields that order differing
    records (``user_id``, the unrounded amount, ``merchant_id``), one folder
    per batch.  A batch's best row per key is

    * dropped when the key is in a pre-existing table, or the ledger already
      holds a record that is not larger;
    * appended when the key is new (and not already in the store from an
      interrupted attempt of this same batch);
    * upserted over the stored row when it is smaller than the ledger's.

    The batch's UTC dates (a handful) are read once, as day numbers because
    Python has no dates outside the years 1 to 9999, and become literal
    partition filters on the store and the ledger.  Returns the
    number of rows appended or replaced; replaying a batch changes nothing.
    """
    spark = validated.sparkSession
    rows = conform_merchant(validated.where(F.col("accepted"))).withColumn(
        "event_date", utc_date(F.col("timestamp")))
    days = [r[0] for r in rows.select(F.unix_date("event_date")).distinct().collect()]
    if not days:
        return 0
    key = ["id", "timestamp"]
    best = one_per_key(rows, key, ("user_id", "amount_raw", "merchant_id")).persist()
    batch_keys = best.select(*key)

    def touching(table: DataFrame) -> DataFrame:
        """Rows of a stored table whose key is in this batch."""
        return _rows_on_days(table, days).join(batch_keys, key, "left_semi")

    for table in existing:
        best = best.join(touching(table).select(*key), key, "left_anti")
    struct_type = "struct<user_id:string,amount_raw:double,merchant_id:string>"
    if store_exists(spark, ledger_path):
        ledger = read_store(spark, ledger_path).where(F.col("batch") != label)
        prior = touching(ledger).groupBy(*key).agg(
            F.min(F.struct("user_id", "amount_raw", "merchant_id")).alias("_prior"))
        best = best.join(prior, key, "left")
    else:
        best = best.withColumn("_prior", F.lit(None).cast(struct_type))
    if store_exists(spark, store_path):
        stored = touching(read_store(spark, store_path)).select(*key).withColumn(
            "_stored", F.lit(True))
        best = best.join(stored, key, "left")
    else:
        best = best.withColumn("_stored", F.lit(None).cast("boolean"))
    order = F.struct("user_id", "amount_raw", "merchant_id")
    kind = (F.when(F.col("_prior").isNotNull(), F.lit("replace"))
            .when(F.col("_stored").isNull(), F.lit("new")).otherwise(F.lit("replayed")))
    decided = (best.where(F.col("_prior").isNull() | (order < F.col("_prior")))
               .withColumn("_kind", kind).persist())
    (decided.select(*LEDGER_COLUMNS).hint("rebalance", "event_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("event_date").parquet(f"{ledger_path}/batch={label}"))
    counts = {r["_kind"]: r["n"] for r in decided.groupBy("_kind").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    if counts.get("new"):
        write_timeseries(decided.where(F.col("_kind") == "new").select(*MERCHANT_COLUMNS, "event_date"),
                         store_path, mode="append", balance=False)
    if counts.get("replace"):
        upsert_by_key(spark, store_path,
                      decided.where(F.col("_kind") == "replace").select(*MERCHANT_COLUMNS))
    decided.unpersist()
    return int(counts.get("new", 0) + counts.get("replace", 0))


def threshold_backfill(spark: SparkSession, messages: DataFrame, existing: list[DataFrame],
                       store_path: str, quarantine_path: str) -> DataFrame:
    """Batch rebuild: score and admit every retained merchant record at once.

    Records are decoded once; the new rows are written aside before the append, so the returned
    DataFrame is exactly what was written (re-evaluating the anti-join after
    the append would find every row already stored).
    """
    validated = materialized(merchant_pipeline(messages), "validated")
    quarantine(validated, quarantine_path, "backfill")
    fresh = materialized(new_merchant_rows(validated, existing, store_path), "new-rows")
    write_timeseries(fresh, store_path, mode="append")
    return fresh


def threshold_batch_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the threshold-scored merchant store from the whole retained topic."""
    run = new_run_dir(spark, "threshold-backfill")
    messages = messages_of(spark, tables, MERCHANT_TOPIC)
    existing = [read_table(spark, tables, "scored_merchant")]
    return threshold_backfill(spark, messages, existing, f"{run}/scored", f"{run}/quarantine")


def expected_rows(messages: DataFrame) -> DataFrame:
    """What the retained merchant records add to an empty store."""
    accepted = merchant_pipeline(messages).where(F.col("accepted"))
    return append_unique(conform_merchant(accepted), []).select(*MERCHANT_COLUMNS)


def replay_quarantine(spark: SparkSession, quarantine_path: str, existing: list[DataFrame], store_path: str,
                      quoted_numbers: bool = False) -> DataFrame:
    """Validate quarantined merchant records again and move those that now pass into the store.

    The store comes first: stored keys are never appended again, so a run
    that stops before or while the quarantine is rewritten can be repeated.
    Batches that arrive in the quarantine meanwhile are left for the next
    replay.  Returns the appended rows.
    """
    batches = date_files(spark, quarantine_path, "batch")
    records = read_quarantine(spark, quarantine_path, batches).withColumn("key", F.lit(None).cast("binary")) \
        .withColumnRenamed("broker_time", "timestamp")
    validated = materialized(merchant_pipeline(records, quoted_numbers=quoted_numbers, keep=("batch",)), "revalidated")
    fresh = materialized(new_merchant_rows(validated, existing, store_path), "replayed")
    write_timeseries(fresh, store_path, mode="append")
    failing = validated.where(~F.col("accepted")).select(*QUARANTINE_COLUMNS, "batch")
    replace_dates(failing.sortWithinPartitions("batch"), quarantine_path, batches, by="batch", whole=True)
    return fresh


def quarantine_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the merchant store, then replay its quarantine with amounts sent as text allowed."""
    run = new_run_dir(spark, "quarantine-replay")
    existing = [read_table(spark, tables, "scored_merchant")]
    threshold_backfill(spark, messages_of(spark, tables, MERCHANT_TOPIC), existing, f"{run}/scored", f"{run}/quarantine")
    return replay_quarantine(spark, f"{run}/quarantine", existing, f"{run}/scored", quoted_numbers=True)


def user_histories(store: DataFrame, alerts: DataFrame) -> DataFrame:
    """Every stored row of the users in a short list of alerts, with ``is_alert`` for the alerts themselves.

    The users become literals of the scan's filter, so dates and row groups
    without them are skipped by statistics and Bloom filters.
    """
    # As many rows as the alert read returns at most.
    found = alerts.select("id", "timestamp", "user_id").collect()
    rows = store.where(F.col("user_id").isin(sorted({r["user_id"] for r in found})))
    keys = alerts.select("id", "timestamp", F.lit(True).alias("_alert")).distinct()
    return rows.join(F.broadcast(keys), ["id", "timestamp"], "left").select(
        *MERCHANT_COLUMNS, F.coalesce("_alert", F.lit(False)).alias("is_alert"))


def alert_user_histories(spark: SparkSession, tables: str) -> DataFrame:
    """The whole history of the users in the newest alerts, from a store laid out for reads of single users."""
    path = new_run_dir(spark, "merchant-histories")
    write_timeseries(read_table(spark, tables, "scored_merchant"), path, find_by="user_id")
    store = read_store(spark, path)
    return user_histories(store, alerts_since(store, parse_instant(ALERT_CURSOR), 10))


ALERT_USER_HISTORIES_SQL = """
WITH alerts AS (SELECT id, "timestamp", user_id FROM scored_merchant WHERE is_anomaly AND "timestamp" > TIMESTAMPTZ '2026-03-29 00:00:00+00'
                ORDER BY "timestamp" DESC, id DESC LIMIT 10)
SELECT m.*, EXISTS (SELECT 1 FROM alerts a WHERE a.id = m.id AND a."timestamp" = m."timestamp") AS is_alert
FROM scored_merchant m WHERE m.user_id IN (SELECT user_id FROM alerts)
"""
