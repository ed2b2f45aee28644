"""Date-partitioned store laws: layout, rewrites and upserts."""

from __future__ import annotations

from pyspark.sql import functions as F

from payscope.functions.envelope import utc_date
from payscope.plans.forest_jobs import saved_model
from payscope.plans.storage import rescore_with_forest
from payscope.schemas import MERCHANT_COLUMNS
from payscope.sources.store import read_store, write_anomaly_table, write_timeseries


def _rows(df):
    return sorted(tuple(r) for r in df.select(*MERCHANT_COLUMNS).collect())


def test_store_layout_and_rewrite(spark, tables_small, scratch):
    table = spark.read.parquet(f"{tables_small}/scored_merchant.parquet")
    write_timeseries(table, scratch)
    stored = read_store(spark, scratch)
    assert _rows(stored) == _rows(table)
    assert stored.where(F.col("event_date") != utc_date(F.col("timestamp"))).count() == 0
    one_day = stored.select(F.min("event_date")).first()[0]
    day_rows = spark.read.parquet(f"{scratch}/event_date={one_day}")
    assert day_rows.count() == table.where(utc_date(F.col("timestamp")) == F.lit(one_day)).count()
    write_timeseries(table, scratch)
    assert _rows(read_store(spark, scratch)) == _rows(table)
    side = f"{scratch}_anomalies"
    write_anomaly_table(table, side)
    assert _rows(read_store(spark, side)) == _rows(table.where("is_anomaly"))


def test_rescore_upsert_is_whole_and_idempotent(spark, tables_small, scratch):
    table = spark.read.parquet(f"{tables_small}/scored_merchant.parquet")
    write_timeseries(table, scratch)
    model = saved_model(spark, tables_small)
    rescore_with_forest(spark, scratch, model)
    once = _rows(read_store(spark, scratch))
    rescore_with_forest(spark, scratch, model)
    twice = _rows(read_store(spark, scratch))
    assert once == twice and len(once) == table.count()
    keys = {(r[0], r[4]) for r in once}
    assert keys == {(r["id"], r["timestamp"]) for r in table.collect()}
    flags = {(r[0], r[4]): (r[5], r[6]) for r in once}
    assert all(flag == (score < 0) for score, flag in flags.values() if score is not None)


def test_published_messages_round_trip(spark, tables_odd):
    from payscope.plans.storage import publish_scored_messages
    from payscope.schemas import MERCHANT_TABLE_SCHEMA

    table = spark.read.parquet(f"{tables_odd}/scored_merchant.parquet")
    published = publish_scored_messages(spark, tables_odd)
    decoded = published.select(
        F.col("key").cast("string").alias("key"),
        F.from_json(F.col("value").cast("string"), MERCHANT_TABLE_SCHEMA).alias("row"))
    assert decoded.where(F.col("key") != F.col("row.user_id")).count() == 0
    assert _rows(decoded.select("row.*")) == _rows(table)


def test_partial_upsert_replaces_inserts_and_keeps(spark, tables_small, scratch):
    from payscope.sources.store import upsert_by_key

    table = spark.read.parquet(f"{tables_small}/scored_merchant.parquet")
    write_timeseries(table, scratch)
    changed = table.orderBy("id").limit(3).withColumn("anomaly_score", F.lit(0.25))
    extra = table.orderBy("id").limit(1).withColumn("id", F.lit("made-up-new-id"))
    upsert_by_key(spark, scratch, changed.unionByName(extra))
    after = {(r["id"], r["timestamp"]): r for r in read_store(spark, scratch).collect()}
    assert len(after) == table.count() + 1
    for r in changed.collect():
        assert after[(r["id"], r["timestamp"])]["anomaly_score"] == 0.25
    untouched = table.join(changed.select("id", "timestamp"), ["id", "timestamp"], "left_anti")
    assert all(after[(r["id"], r["timestamp"])]["anomaly_score"] == r["anomaly_score"]
               for r in untouched.collect())
