"""Admitting one row per primary key, within a batch and against a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.envelope import utc_date


def one_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row smallest by ``order`` (then by the remaining columns).

    A ``min`` over a struct is an ordinary aggregate, so Spark combines it
    map-side before the shuffle: a key repeated millions of times (a retry
    storm) costs one row per input partition, not a hot reducer.  Text
    compares by code point (UTF-8 byte order).
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c)
                                                      for c in (*order, *rest)])


def existing_keys_on_dates(existing: DataFrame, dates: DataFrame, key: Sequence[str],
                           ts: str = "timestamp", date_col: str = "event_date") -> DataFrame:
    """Keys of ``existing`` restricted to the dates in ``dates`` (column ``_date``).

    When ``existing`` is partitioned by ``date_col`` the semi-join on the
    partition column lets dynamic partition pruning skip untouched dates.
    ``dates`` holds one row per calendar day, so broadcasting it is bounded
    by the calendar span, not by the data volume.
    """
    if date_col in existing.columns:
        day = F.col(date_col)
    else:
        day = utc_date(F.col(ts))
    keyed = existing.select(*key, day.alias("_date"))
    return keyed.join(F.broadcast(dates), "_date", "left_semi").select(*key)


def append_unique(candidates: DataFrame, existing: Sequence[DataFrame] | DataFrame | None,
                  key: Sequence[str] = ("id", "timestamp"),
                  order: Sequence[str] = ("user_id", "amount_raw", "merchant_id"),
                  ts: str = "timestamp", date_col: str = "event_date") -> DataFrame:
    """Rows of ``candidates`` to append: one per key, none whose key is stored.

    Within the input the row smallest by ``order`` wins; a key already in
    any of the ``existing`` tables is dropped, so the stored row wins.  Only
    the existing keys of the dates the candidates touch are compared.  The
    result does not depend on input order or partitioning.
    """
    best = one_per_key(candidates, key, order)
    if existing is None:
        return best
    tables = [existing] if isinstance(existing, DataFrame) else list(existing)
    if not tables:
        return best
    dates = best.select(utc_date(F.col(ts)).alias("_date")).distinct()
    stored = None
    for table in tables:
        keys = existing_keys_on_dates(table, dates, key, ts, date_col)
        stored = keys if stored is None else stored.unionByName(keys)
    return best.join(stored, list(key), "left_anti")
