"""Broker message sources and sinks.

A message DataFrame has the Kafka record columns ``key, value, topic,
partition, offset, timestamp, timestamp_type``.  The same reader serves a
live Kafka topic (``format="kafka"``) and retained records stored as files
(``format="parquet"`` or ``"json"``), as a batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.schemas import MESSAGE_SCHEMA

_RECORD_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def read_messages(spark: SparkSession, source: str | None, topic: str, format: str = "parquet",
                  streaming: bool = False, starting: str = "earliest",
                  options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to one topic and return its raw records, repeats kept.

    ``source`` is a file or folder of retained records for file formats, and
    ignored for Kafka (pass ``kafka.bootstrap.servers`` in ``options``).
    ``starting`` is ``earliest`` or ``latest`` for Kafka; a file source always
    starts from its first file.  Stream backpressure options such as
    ``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger`` pass through.
    """
    reader = spark.readStream if streaming else spark.read
    opts = dict(options or {})
    if format == "kafka":
        opts.setdefault("subscribe", topic)
        opts.setdefault("startingOffsets", starting)
        raw = reader.format("kafka").options(**opts).load()
        raw = raw.withColumnRenamed("timestampType", "timestamp_type")
    elif streaming:
        from payscope.sources.tables import stream_files

        raw = stream_files(spark, source, MESSAGE_SCHEMA, format, opts)
    else:
        raw = reader.format(format).schema(MESSAGE_SCHEMA).options(**opts).load(source)
    return raw.where(F.col("topic") == F.lit(topic)).select(*_RECORD_COLUMNS)


def to_messages(df: DataFrame, key: str | None = "user_id") -> DataFrame:
    """Rows as broker messages: ``key`` = UTF-8 of the key column, ``value`` = JSON.

    The value is a JSON object of all columns with timestamps in UTC ISO
    form (six fraction digits) and null members written as null.
    """
    from payscope.functions.envelope import json_text

    value = F.encode(json_text(F.struct(*[F.col(c) for c in df.columns])), "UTF-8")
    key_col = (F.encode(F.col(key), "UTF-8") if key else F.lit(None).cast("binary"))
    return df.select(key_col.alias("key"), value.alias("value"))


def write_messages(df: DataFrame, target: str, topic: str | None = None, format: str = "parquet",
                   key: str | None = "user_id", options: dict[str, str] | None = None) -> None:
    """Publish rows as keyed JSON messages to Kafka or to files (batch)."""
    messages = to_messages(df, key)
    opts = dict(options or {})
    if format == "kafka":
        opts.setdefault("topic", topic or target)
        messages.write.format("kafka").options(**opts).save()
    else:
        messages.write.mode("append").format(format).options(**opts).save(target)
