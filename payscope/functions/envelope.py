"""JSON event envelopes and UTC time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six fraction digits and a numeric UTC offset, e.g. 2026-03-01T12:00:00.000000+00:00
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

JSON_OPTIONS = {
    "timestampFormat": ISO_MICROS,
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def json_text(value: Column) -> Column:
    """``to_json`` with UTC ISO timestamps and null members kept."""
    return F.to_json(value, JSON_OPTIONS)


def envelope(kind: str, data: Column) -> Column:
    """``{"type": kind, "data": {...}}`` as JSON text."""
    return json_text(F.struct(F.lit(kind).alias("type"), data.alias("data")))


def time_of_day(ts: Column, zone: str = "UTC") -> Column:
    """``HH:mm:ss`` of an instant in ``zone``, independent of the session zone; null stays null."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(ts, zone))
    day_seconds = F.pmod(local_seconds, F.lit(86400))
    text = F.format_string("%02d:%02d:%02d", (day_seconds / 3600).cast("int"),
                           (F.pmod(day_seconds, F.lit(3600)) / 60).cast("int"),
                           F.pmod(day_seconds, F.lit(60)))
    return F.when(ts.isNotNull(), text)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    micros = F.unix_micros(ts)
    day = F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def utc_floor(ts: Column, unit_seconds: int) -> Column:
    """An instant floored to a whole multiple of ``unit_seconds`` since the epoch."""
    micros = F.unix_micros(ts)
    unit = F.lit(unit_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, unit))
