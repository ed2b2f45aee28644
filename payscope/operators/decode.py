"""Turning raw message records into typed transaction fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.eventtime import parse_event_time
from payscope.functions.jsonfields import body_text, decoded_members, parsed_bodies
from payscope.schemas import LAYOUT_FIELDS


def decode_transactions(messages: DataFrame, layout: str, quoted_numbers: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode message bodies of the ``merchant`` or ``location`` layout.

    Output: ``topic, partition, offset, key, value, broker_time, malformed`` and one
    column per body member, the JSON ``timestamp`` member becoming the
    unparsed ``timestamp_text``.  ``malformed`` marks bodies that are not a
    single JSON object; their fields are null.  ``quoted_numbers`` also takes
    amounts sent as text; ``keep`` lists further columns to carry along.
    Works on streams too.
    """
    members = LAYOUT_FIELDS[layout]
    record = ["topic", "partition", "offset", "key", "value", "timestamp"]
    parsed = messages.select(*record, *keep, parsed_bodies(body_text(F.col("value")), members))
    malformed, fields = decoded_members(members, quoted_numbers=quoted_numbers)
    cols = [F.col("topic"), F.col("partition"), F.col("offset"), F.col("key"), F.col("value"),
            F.col("timestamp").alias("broker_time"), malformed.alias("malformed"), *map(F.col, keep)]
    for m in members:
        cols.append(fields[m].alias("timestamp_text" if m == "timestamp" else m))
    return parsed.select(*cols)


def with_event_time(decoded: DataFrame, naive_zone: str = "UTC",
                    text_col: str = "timestamp_text", out_col: str = "event_time") -> DataFrame:
    """Add the parsed UTC instant of the event-time text (null when invalid)."""
    return decoded.withColumn(out_col, parse_event_time(F.col(text_col), naive_zone))
