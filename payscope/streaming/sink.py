"""An audited ``foreachBatch`` sink.

Every micro-batch is dealt out evenly, persisted once, counted, and handed to
the writer unless it is empty.  A batch of a few large files would otherwise
stay in a few partitions, and decoded records take several times their files'
size.  A large batch gets more partitions than the session sets for shuffles,
and so do the writer's own shuffles.  One audit row per batch records ``batch_id``,
``record_count``, ``written_count``, ``status`` (``ok``, ``empty``,
``failed``) and ``error``.  Audit rows live in ``batch_id=N`` folders and are
overwritten on replay, so an at-least-once replay leaves one row per batch.
Writer errors are audited and then raised (``on_error="raise"``) or
swallowed (``"skip"``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payscope.session import file_system

AUDIT_SCHEMA = ("record_count bigint, written_count bigint, status string, error string, "
                "recorded_at timestamp")

Writer = Callable[[DataFrame, int], "int | None"]

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: Partitions of a batch per partition of its source, whose size Spark bounds for files.
PARTS_PER_SOURCE_PART = 8


def write_audit_row(spark: SparkSession, audit_path: str, batch_id: int, records: int,
                    written: int | None, status: str, error: str | None) -> None:
    """Record one batch's outcome under ``audit_path/batch_id=<id>``."""
    row = [(records, written, status, error, dt.datetime.now(dt.timezone.utc))]
    (spark.createDataFrame(row, AUDIT_SCHEMA).coalesce(1).write.mode("overwrite")
     .parquet(f"{audit_path}/batch_id={batch_id}"))


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    """All audit rows, with ``batch_id``."""
    return spark.read.parquet(audit_path).select(
        F.col("batch_id").cast("long"), "record_count", "written_count", "status", "error",
        "recorded_at")


def audited_batch(writer: Writer, audit_path: str, on_error: str = "raise"):
    """The ``foreachBatch`` function wrapping ``writer`` with counting and auditing."""
    if on_error not in ("raise", "skip"):
        raise ValueError("on_error must be 'raise' or 'skip'")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        configured = spark.conf.get(SHUFFLE_PARTITIONS)
        parts = max(int(configured), PARTS_PER_SOURCE_PART * batch.rdd.getNumPartitions())
        records = 0
        try:
            spark.conf.set(SHUFFLE_PARTITIONS, parts)
            batch = batch.hint("rebalance").persist()
            records = batch.count()
            if records == 0:
                write_audit_row(spark, audit_path, batch_id, 0, 0, "empty", None)
                return
            written = writer(batch, batch_id)
            write_audit_row(spark, audit_path, batch_id, records, written, "ok", None)
        except Exception as exc:
            write_audit_row(spark, audit_path, batch_id, records, None, "failed",
                            f"{type(exc).__name__}: {exc}")
            if on_error == "raise":
                raise
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS, configured)
            batch.unpersist()

    return process


def audited_sink(stream: DataFrame, writer: Writer, audit_path: str, checkpoint: str,
                 trigger: dict | None = None, on_error: str = "raise",
                 query_name: str | None = None) -> StreamingQuery:
    """Start ``stream`` into ``writer`` through :func:`audited_batch`."""
    w = (stream.writeStream.foreachBatch(audited_batch(writer, audit_path, on_error))
         .option("checkpointLocation", checkpoint))
    if trigger:
        w = w.trigger(**trigger)
    if query_name:
        w = w.queryName(query_name)
    return w.start()


def latest_batch_folder(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Largest ``batch_id=N`` folder under ``path`` (below ``before``), from the listing only."""
    fs, folder = file_system(spark, path)
    if not fs.exists(folder):
        return None
    names = (status.getPath().getName() for status in fs.listStatus(folder))
    numbers = (int(name.split("=", 1)[1]) for name in names if name.startswith("batch_id="))
    for n in sorted((n for n in numbers if before is None or n < before), reverse=True):
        if fs.exists(file_system(spark, f"{path}/batch_id={n}/_SUCCESS")[1]):
            return n
    return None
