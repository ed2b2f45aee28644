"""Rewriting dates of a store while others read it and append to it."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from payscope.plans.storage import compacted_rows
from payscope.schemas import MERCHANT_COLUMNS
from payscope.sources import store
from payscope.sources.store import (compact_store, date_files, read_files, read_store, replaced_files, upsert_by_key,
                                    write_timeseries)


def _rows(df):
    return Counter(map(tuple, df.select(*MERCHANT_COLUMNS).collect()))


@pytest.fixture()
def fragmented(spark, tables_odd, scratch):
    """A store of the merchant rows, appended in four batches, and the rows."""
    rows = spark.read.parquet(f"{tables_odd}/scored_merchant.parquet")
    for batch in range(4):
        write_timeseries(rows.where(F.pmod(F.hash("id"), F.lit(4)) == batch), scratch, mode="append", balance=False)
    return scratch, rows


def test_few_sorted_files_and_the_same_rows(spark, fragmented):
    path, rows = fragmented
    # Small partitions are joined otherwise, and then each date has one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    compact_store(spark, path, rows_per_file=50)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    after = read_store(spark, path).select("*", F.col("_metadata.file_path").alias("file"))
    assert _rows(after) == _rows(rows)
    sizes = after.groupBy("event_date").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("file").alias("files")).collect()
    assert all(1 <= r["files"] <= -(-r["n"] // 50) for r in sizes) and any(r["files"] > 1 for r in sizes)
    once = compacted_rows(spark, path)
    assert _rows(once) == _rows(rows)
    files = {r["file"]: r["dates"] for r in once.groupBy("file").agg(F.countDistinct("event_date").alias("dates")).collect()}
    assert set(files.values()) == {1} and len(files) == len(sizes)
    stored = [(r["user_id"], r["timestamp"]) for r in spark.read.parquet(next(iter(files))).collect()]
    assert stored == sorted(stored)


def test_readers_and_appends_during_a_rewrite(spark, fragmented, monkeypatch):
    """While each date is put in place, a reader sees every row once and a stream appends another."""
    path, rows = fragmented
    extra = rows.orderBy("timestamp").limit(1)
    put, seen = store._put_in_place, []

    def watched(session, source, target):
        write_timeseries(extra.withColumn("id", F.lit(f"late-{len(seen)}")), path, mode="append", balance=False)
        before = _rows(read_store(session, path))
        put(session, source, target)
        assert _rows(read_store(session, path)) == before
        seen.append(target)

    monkeypatch.setattr(store, "_put_in_place", watched)
    first = [r[0] for r in rows.select(F.to_date("timestamp")).distinct().orderBy(F.to_date("timestamp")).limit(3).collect()]
    dates = {n: d for n, d in date_files(spark, path).items() if n.split("=")[1] in map(str, first)}
    store.replace_dates(read_files(spark, path, dates), path, dates)
    assert len(seen) == 3
    after = read_store(spark, path)
    assert _rows(after.where("id not like 'late-%'")) == _rows(rows) and after.where("id like 'late-%'").count() == 3


def test_stopped_rewrite_loses_nothing_and_can_be_repeated(spark, fragmented, monkeypatch):
    path, rows = fragmented
    put, done = store._put_in_place, []

    def stopping(session, source, target):
        if len(done) == 2:
            raise RuntimeError("stopped")
        done.append(put(session, source, target))

    monkeypatch.setattr(store, "_put_in_place", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        compact_store(spark, path)
    assert _rows(read_store(spark, path)) == _rows(rows)
    monkeypatch.setattr(store, "_put_in_place", put)
    compact_store(spark, path)
    assert _rows(read_store(spark, path)) == _rows(rows)


def test_of_two_rewrites_from_the_same_files_one_fails(spark, fragmented):
    path, rows = fragmented
    dates = date_files(spark, path)
    compact_store(spark, path)
    with pytest.raises(Exception, match="exist"):
        store.replace_dates(read_files(spark, path, dates), path, dates)
    assert _rows(read_store(spark, path)) == _rows(rows)


def test_upsert_and_removal_of_replaced_files(spark, fragmented):
    path, rows = fragmented
    compact_store(spark, path)
    changed = rows.orderBy("id").limit(2).withColumn("anomaly_score", F.lit(0.25))
    upsert_by_key(spark, path, changed)
    after = _rows(read_store(spark, path))
    assert sum(after.values()) == rows.count() and all(r in after for r in _rows(changed))
    fs, _ = store.file_system(spark, path)
    for old in replaced_files(spark, path):
        fs.delete(store.file_system(spark, old)[1], True)
    assert _rows(read_store(spark, path)) == after
