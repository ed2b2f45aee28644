"""Streaming ingest pipelines and monitors.

All row-wise steps (decode, time parsing, threshold scoring, validation)
run on the stream itself; steps that compare against stored tables run per
micro-batch inside an audited ``foreachBatch``.  Ingest streams set no
watermark: a late row is stored however late it is.  Every query takes a
checkpoint folder and a trigger, so it resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from payscope.functions.numeric import ratio_half_up
from payscope.operators import forest as fo
from payscope.operators import sequence as sq
from payscope.operators.conform import conform_location
from payscope.operators.ids import assign_ids
from payscope.operators.reports import event_envelope
from payscope.operators.topk import ranked_newest
from payscope.plans.messages import location_pipeline, merchant_pipeline
from payscope.plans.storage import admit_merchant_batch, quarantine
from payscope.schemas import LOCATION_COLUMNS
from payscope.sources.store import read_store, store_exists, write_timeseries
from payscope.streaming.sink import audited_sink, latest_batch_folder

AVAILABLE_NOW = {"availableNow": True}


def _start(writer, checkpoint: str, trigger: dict | None):
    w = writer.option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or AVAILABLE_NOW)).start()


def stream_threshold_pipeline(messages: DataFrame, existing: list[DataFrame], store_path: str,
                              quarantine_path: str, audit_path: str, checkpoint: str,
                              trigger: dict | None = None,
                              ledger_path: str | None = None) -> StreamingQuery:
    """Merchant topic -> decode, parse, score (amount > 1000), validate -> store.

    Each batch quarantines rejected records and admits its best row per
    (id, timestamp) through a key ledger (default: ``<store>_keys``), so
    the stored rows equal a single batch run over the same records however
    the stream is split, and a replayed or resumed batch changes nothing.
    """
    validated = merchant_pipeline(messages)
    ledger = ledger_path or f"{store_path.rstrip('/')}_keys"

    def write(batch: DataFrame, batch_id: int) -> int:
        quarantine(batch, quarantine_path, f"stream-{batch_id}")
        return admit_merchant_batch(batch, existing, store_path, ledger, f"stream-{batch_id}")

    return audited_sink(validated, write, audit_path, checkpoint, trigger or AVAILABLE_NOW)


def stream_forest_pipeline(messages: DataFrame, model: fo.ForestModel, first_id: int,
                           store_path: str, quarantine_path: str, ledger_path: str,
                           audit_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Location topic -> decode, parse, forest score and flag, number rows -> append.

    The model's step function is built once per run.  A record delivered
    twice (same partition and offset) is stored once: within a batch by
    de-duplication, across batches through a ledger of stored offsets.
    Ids continue after the largest id in the ledger of the last earlier
    batch that numbered rows, so a replayed batch gets the same ids and its
    rows, if already written, are recognised by id.
    """
    steps = fo.scoring_steps(model)
    validated = location_pipeline(messages)

    def write(batch: DataFrame, batch_id: int) -> int:
        spark = batch.sparkSession
        quarantine(batch, quarantine_path, f"stream-{batch_id}")
        rows = batch.where(F.col("accepted")).dropDuplicates(["partition", "offset"])
        if store_exists(spark, ledger_path):
            # Redelivered offsets lie inside the batch's own range; file statistics skip the rest.
            low, high = rows.agg(F.min("offset"), F.max("offset")).first()
            seen = (spark.read.parquet(ledger_path)
                    .where((F.col("batch_id") != batch_id) & F.col("offset").between(low, high))
                    .select("partition", "offset"))
            rows = rows.join(seen, ["partition", "offset"], "left_anti")
        start = first_id
        earlier = latest_batch_folder(spark, ledger_path, before=batch_id)
        if earlier is not None:
            start = spark.read.parquet(f"{ledger_path}/batch_id={earlier}").agg(F.max("id")).first()[0] + 1
        numbered = assign_ids(rows.select("broker_time", "partition", "offset", "user_id", "amount",
                                          "location", "event_time"),
                              ["broker_time", "partition", "offset"], start)
        scored = fo.forest_predict(numbered, model, steps)
        table = conform_location(scored, keep=("id", "partition", "offset")).withColumn(
            "latency_ms", F.lit(None).cast("double")).cache()
        if table.isEmpty():
            table.unpersist()
            return 0
        table.select("partition", "offset", "id").write.mode("overwrite").parquet(f"{ledger_path}/batch_id={batch_id}")
        fresh = table.select(*LOCATION_COLUMNS)
        if store_exists(spark, store_path):
            # A replayed batch reuses its ids; rows it already wrote are found by id
            # (the range filter lets Parquet statistics skip older files).
            stored = read_store(spark, store_path).where(F.col("id") >= start).select("id")
            fresh = fresh.join(stored, "id", "left_anti").select(*LOCATION_COLUMNS)
        fresh = fresh.persist()
        written = fresh.count()
        if written:
            write_timeseries(fresh, store_path, mode="append", balance=False)
        fresh.unpersist()
        table.unpersist()
        return written

    return audited_sink(validated, write, audit_path, checkpoint, trigger or AVAILABLE_NOW)


def stream_running_totals(scored: DataFrame, snapshot_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Lifetime row and anomaly counts kept in the state store, published per batch."""
    totals = scored.agg(F.count(F.lit(1)).alias("total_count"),
                        F.count_if(F.col("is_anomaly") == F.lit(True)).alias("anomaly_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{snapshot_path}/batch_id={batch_id}")

    w = totals.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(w, checkpoint, trigger)


def latest_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame | None:
    """The most recent published snapshot, or None before the first batch."""
    n = latest_batch_folder(spark, snapshot_path)
    if n is None:
        return None
    return spark.read.parquet(f"{snapshot_path}/batch_id={n}")


def stream_alerts(scored: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None,
                  format: str = "parquet", options: dict[str, str] | None = None,
                  kind: str = "anomaly") -> StreamingQuery:
    """One envelope per flagged row (``kind="anomaly"``) or per row (``"transaction"``).

    Envelopes are appended once to a file (or Kafka) sink: the file sink
    commits each batch with the checkpoint, so every alert is written
    exactly once across restarts; a Kafka sink is at-least-once.
    """
    rows = scored.where(F.col("is_anomaly") == F.lit(True)) if kind == "anomaly" else scored
    alerts = event_envelope(rows, kind)
    if format == "kafka":
        alerts = alerts.select(F.col("id").cast("string").cast("binary").alias("key"),
                               F.col("envelope").alias("value"))
    w = alerts.writeStream.outputMode("append").format(format).options(**(options or {}))
    if format != "kafka":
        w = w.option("path", sink_path)
    return _start(w, checkpoint, trigger)


def stream_recent_buffer(scored: DataFrame, snapshot_path: str, checkpoint: str, size: int = 200,
                         anomalies_only: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """The newest ``size`` (flagged) rows, one ranked snapshot per batch.

    Each batch takes the top ``size`` of the previous snapshot and its own
    rows, so the state never exceeds ``size`` rows; a restart resumes from
    the last complete snapshot.
    """
    rows = scored.where(F.col("is_anomaly") == F.lit(True)) if anomalies_only else scored
    columns = rows.columns

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = latest_batch_folder(spark, snapshot_path, before=batch_id)
        pool = batch.select(*columns)
        if prev is not None:
            pool = pool.unionByName(
                spark.read.parquet(f"{snapshot_path}/batch_id={prev}").select(*columns))
        ranked = ranked_newest(pool, size)
        ranked.coalesce(1).write.mode("overwrite").parquet(f"{snapshot_path}/batch_id={batch_id}")

    w = rows.writeStream.foreachBatch(update)
    return _start(w, checkpoint, trigger)


def stream_window_metrics(scored: DataFrame, sink_path: str, checkpoint: str, seconds: int = 60,
                          step: int = 2, watermark: str = "2 minutes",
                          trigger: dict | None = None) -> StreamingQuery:
    """Trailing-window throughput and mean latency, sliding by ``step``, with a watermark.

    Rows are first counted per ``step``-second bucket (a tumbling window),
    and the sliding windows are then summed over those buckets in a second,
    chained stateful aggregation, so each bucket -- not each row -- is
    copied into ``seconds / step`` windows.  Spark windows are
    ``[start, end)`` while the metric counts ``(end - seconds, end]``, so rows
    are windowed on ``timestamp - 1us``.  Rows later than the watermark are
    dropped here (and only here); append mode emits a window once the
    watermark passes its end.
    """
    if seconds % step:
        raise ValueError("seconds must be a whole multiple of step")
    shifted = scored.where(F.col("timestamp").isNotNull()).withColumn(
        "_wts", F.col("timestamp") - F.expr("INTERVAL 1 MICROSECOND"))
    buckets = (shifted.withWatermark("_wts", watermark)
               .groupBy(F.window("_wts", f"{step} seconds").alias("_bucket"))
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("latency_ms").alias("_lat_sum"),
                    F.count("latency_ms").alias("_lat_n"))
               .select(F.window_time("_bucket").alias("_t"), "_n", "_lat_sum", "_lat_n"))
    windows = (buckets.groupBy(F.window("_t", f"{seconds} seconds", f"{step} seconds"))
               .agg(F.sum("_n").alias("row_count"), F.sum("_lat_sum").alias("_lat_sum"),
                    F.sum("_lat_n").alias("_lat_n")))
    out = windows.select(F.col("window.end").alias("window_end"),
                         F.col("row_count").cast("long").alias("row_count"),
                         ratio_half_up(F.col("row_count"), seconds, 2).alias("throughput"),
                         F.round(F.col("_lat_sum") / F.col("_lat_n"), 3).alias("latency_ms"))
    w = out.writeStream.outputMode("append").format("parquet").option("path", sink_path)
    return _start(w, checkpoint, trigger)


SEQUENCE_OUTPUT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("user_id", T.StringType()), T.StructField("amount", T.DoubleType()),
    T.StructField("predicted", T.DoubleType()), T.StructField("error", T.DoubleType()),
    T.StructField("is_anomaly", T.BooleanType())])


def stream_sequence_scoring(scored: DataFrame, weights: dict, sink_path: str, checkpoint: str,
                            steps: int = 10, cutoff: float = 1_000_000.0,
                            trigger: dict | None = None, state_path: str | None = None) -> StreamingQuery:
    """Score arriving merchant rows with the sequence model, per-user state of ``steps`` amounts.

    Within a batch a user's rows are taken in (timestamp, id) order, after
    all rows of earlier batches.  Histories are built as for the stored
    table, so a user with many rows is spread over many tasks.  Each batch
    leaves every user's last ``steps`` amounts under ``state_path`` (default:
    ``<sink>_state``) for the next one.  Scores and state have a folder per
    batch, so a replayed batch replaces its own.
    """
    state = state_path or f"{sink_path.rstrip('/')}_state"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("id", "timestamp", "user_id", F.col("amount").cast("double"))
        earlier = latest_batch_folder(spark, state, before=batch_id)
        before = None if earlier is None else spark.read.parquet(f"{state}/batch_id={earlier}")
        predicted = sq.sequence_predict(sq.continued_history(rows, before, steps), weights, steps=steps)
        (sq.sequence_error_score(predicted, cutoff).select(*SEQUENCE_OUTPUT.names)
         .write.mode("overwrite").parquet(f"{sink_path}/batch_id={batch_id}"))
        sq.last_amounts(rows, before, steps).write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")

    return _start(scored.writeStream.foreachBatch(write), checkpoint, trigger)
