"""Streaming jobs run to completion over the retained tables.

Each job starts its stream with an ``availableNow`` trigger over the
retained data (the stored table files act as the stream source), waits
until everything available is processed, and returns what the stream
wrote.  Each run gets fresh sink, state and checkpoint folders under the
shared work root; pointing a job at the same folders again resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from payscope.operators.sequence import load_weights
from payscope.plans.forest_jobs import saved_model
from payscope.plans.messages import MESSAGES, messages_of, next_location_id
from payscope.schemas import LOCATION_COLUMNS, LOCATION_TOPIC, MERCHANT_COLUMNS, MERCHANT_TOPIC
from payscope.session import new_run_dir
from payscope.sources.store import read_store, store_exists
from payscope.sources.tables import read_table, stream_files, stream_table, table_path
from payscope.streaming import pipelines as sp
from payscope.streaming.sink import audited_sink, read_audit


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def threshold_stream_ingest(spark: SparkSession, tables: str, options: dict[str, str] | None = None) -> DataFrame:
    """Stream the merchant topic into a threshold-scored store; return the appended rows.

    ``options`` go to the source; ``maxFilesPerTrigger``, say, bounds a
    batch, and the stream still runs until the topic is drained.
    """
    run = new_run_dir(spark, "threshold-stream")
    messages = messages_of(spark, tables, MERCHANT_TOPIC, streaming=True, options=options)
    existing = [read_table(spark, tables, "scored_merchant")]
    _drain(sp.stream_threshold_pipeline(messages, existing, f"{run}/scored", f"{run}/quarantine",
                                        f"{run}/audit", f"{run}/checkpoint"))
    if not store_exists(spark, f"{run}/scored"):
        return spark.createDataFrame([], read_table(spark, tables, "scored_merchant").schema)
    return read_store(spark, f"{run}/scored").select(*MERCHANT_COLUMNS)


def forest_stream_ingest(spark: SparkSession, tables: str, options: dict[str, str] | None = None) -> DataFrame:
    """Stream the location topic, score with forest model 1, number and store rows (``options``: of the source)."""
    run = new_run_dir(spark, "forest-stream")
    messages = messages_of(spark, tables, LOCATION_TOPIC, streaming=True, options=options)
    _drain(sp.stream_forest_pipeline(messages, saved_model(spark, tables),
                                     next_location_id(spark, tables), f"{run}/scored",
                                     f"{run}/quarantine", f"{run}/ledger", f"{run}/audit",
                                     f"{run}/checkpoint"))
    if not store_exists(spark, f"{run}/scored"):
        return spark.createDataFrame([], read_table(spark, tables, "scored_location").schema)
    return read_store(spark, f"{run}/scored").select(*LOCATION_COLUMNS)


def stream_running_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Lifetime counts of the location table read as a stream; the final snapshot."""
    run = new_run_dir(spark, "running-totals")
    scored = stream_table(spark, tables, "scored_location")
    _drain(sp.stream_running_totals(scored, f"{run}/snapshots", f"{run}/checkpoint"))
    snap = sp.latest_snapshot(spark, f"{run}/snapshots")
    if snap is None:
        return spark.createDataFrame([(0, 0)], "total_count bigint, anomaly_count bigint")
    return snap.select("total_count", "anomaly_count")


def stream_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Anomaly envelopes of the merchant table read as a stream, from the file sink."""
    run = new_run_dir(spark, "alerts")
    scored = stream_table(spark, tables, "scored_merchant")
    _drain(sp.stream_alerts(scored, f"{run}/alerts", f"{run}/checkpoint"))
    return spark.read.schema("id string, timestamp timestamp, envelope string").parquet(
        f"{run}/alerts")


def stream_recent_buffer(spark: SparkSession, tables: str) -> DataFrame:
    """The final ranked snapshot of the newest 200 flagged location rows."""
    run = new_run_dir(spark, "recent-buffer")
    scored = stream_table(spark, tables, "scored_location")
    _drain(sp.stream_recent_buffer(scored, f"{run}/snapshots", f"{run}/checkpoint", 200))
    snap = sp.latest_snapshot(spark, f"{run}/snapshots")
    if snap is None:
        schema = T.StructType([T.StructField("rank", T.IntegerType())]
                              + list(read_table(spark, tables, "scored_location").schema.fields))
        return spark.createDataFrame([], schema)
    return snap.select("rank", *LOCATION_COLUMNS).orderBy("rank")


def stream_window_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Sliding 60 s throughput and latency of location rows, as the stream emitted them."""
    run = new_run_dir(spark, "window-metrics")
    scored = stream_table(spark, tables, "scored_location")
    _drain(sp.stream_window_metrics(scored, f"{run}/windows", f"{run}/checkpoint"))
    return spark.read.schema(
        "window_end timestamp, row_count bigint, throughput double, latency_ms double"
    ).parquet(f"{run}/windows")


def stream_sequence_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Sequence-model scores of merchant rows arriving on a stream, per-user state."""
    run = new_run_dir(spark, "sequence-stream")
    scored = stream_table(spark, tables, "scored_merchant")
    weights = load_weights(read_table(spark, tables, "sequence_weights"), 1)
    _drain(sp.stream_sequence_scoring(scored, weights, f"{run}/scores", f"{run}/checkpoint"))
    if not store_exists(spark, f"{run}/scores"):
        return spark.createDataFrame([], sp.SEQUENCE_OUTPUT)
    return spark.read.schema(sp.SEQUENCE_OUTPUT).parquet(f"{run}/scores").select(*sp.SEQUENCE_OUTPUT.names)


def audited_batch_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Raw payment messages streamed through the audited sink; the audit table."""
    run = new_run_dir(spark, "audited-sink")
    source = table_path(tables, MESSAGES)
    stream = stream_files(spark, source, read_table(spark, tables, MESSAGES).schema)

    def write(batch: DataFrame, batch_id: int) -> int:
        batch.write.mode("overwrite").parquet(f"{run}/records/batch_id={batch_id}")
        return batch.count()

    _drain(audited_sink(stream, write, f"{run}/audit", f"{run}/checkpoint",
                        sp.AVAILABLE_NOW))
    return read_audit(spark, f"{run}/audit")
