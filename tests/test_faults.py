"""Stops between a batch's writes, extreme event times, stray text after a body, and other odd input."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from payscope.functions.numeric import fixed_decimals
from payscope.operators.decode import decode_transactions
from payscope.operators.reports import flag_quality
from payscope.operators.sampling import draw_per_group, draw_rows
from payscope.plans import messages as message_jobs
from payscope.plans.forest_jobs import saved_model
from payscope.schemas import LOCATION_TOPIC, MERCHANT_TOPIC
from payscope.sources.model_store import validate_forest
from payscope.sources.store import read_store, store_exists, upsert_by_key, write_anomaly_table, write_timeseries
from payscope.streaming import pipelines

RECORD = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
          "timestamp_type int")
NOON = dt.datetime(2026, 3, 5, 12)


def records(spark, topic: str, first: int, bodies: list[str]):
    return spark.createDataFrame([(b"u", b.encode(), topic, 0, first + i, NOON, 1) for i, b in enumerate(bodies)], RECORD)


def location_bodies(first: int, n: int) -> list[str]:
    return [json.dumps({"user_id": f"u{i}", "amount": 10.0 + i, "location": "Rome", "timestamp": "2026-03-05 12:00:00"})
            for i in range(first, first + n)]


class Stop(Exception):
    """Raised by the tests in place of a write."""


@pytest.mark.parametrize("stopped", ["write_timeseries", "write_audit_row"])
def test_forest_stream_keeps_every_row_after_a_stop(spark, scratch, tables_small, monkeypatch, stopped):
    topic = f"{scratch}/topic"
    model = saved_model(spark, tables_small)

    def drain() -> None:
        source = spark.readStream.schema(RECORD).option("maxFilesPerTrigger", 1).parquet(topic)
        pipelines.stream_forest_pipeline(source, model, 100, *(f"{scratch}/{n}" for n in (
            "store", "quarantine", "ledger", "audit", "checkpoint"))).awaitTermination()

    records(spark, LOCATION_TOPIC, 0, location_bodies(0, 10)).coalesce(1).write.mode("append").parquet(topic)
    with monkeypatch.context() as patch:
        place = pipelines if stopped == "write_timeseries" else __import__("payscope.streaming.sink", fromlist=["x"])
        real = getattr(place, stopped)

        def write_then_stop(*args, **kwargs):
            real(*args, **kwargs)
            raise Stop("stopped after the write")

        patch.setattr(place, stopped, write_then_stop)
        with pytest.raises(Exception, match="stopped after the write"):
            drain()
    drain()
    records(spark, LOCATION_TOPIC, 10, location_bodies(10, 10)).coalesce(1).write.mode("append").parquet(topic)
    drain()
    rows = read_store(spark, f"{scratch}/store").select("id", "user_id").collect()
    assert sorted(r.id for r in rows) == list(range(100, 120))
    assert {r.user_id for r in rows} == {f"u{i}" for i in range(20)}


@pytest.mark.parametrize("prefix", ["", "file:"])
def test_threshold_stream_stores_any_year_once_per_key(spark, scratch, prefix):
    times = ["0000-03-01T10:00:00Z", "9999-12-31T23:59:59-05:00", "2026-03-05T10:00:00Z"]
    bodies = [json.dumps({"id": f"t{i}", "user_id": "u", "amount": 5.0, "merchant_id": "M-1", "timestamp": t})
              for i, t in enumerate(times)]
    for first in (0, 10):
        records(spark, MERCHANT_TOPIC, first, bodies).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    source = spark.readStream.schema(RECORD).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/topic")
    store = f"{prefix}{scratch}/store"
    pipelines.stream_threshold_pipeline(source, [], store, f"{scratch}/q", f"{scratch}/a", f"{scratch}/c") \
        .awaitTermination()
    validated = message_jobs.merchant_pipeline(spark.read.parquet(f"{scratch}/topic")).where("accepted")
    expected = validated.select("id", F.unix_micros("event_time").alias("t")).distinct()
    stored = read_store(spark, store).select("id", F.unix_micros("timestamp").alias("t"))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, expected.collect()))
    assert stored.where("id = 't2'").count() == 1


@pytest.mark.parametrize("prefix", ["", "file:"])
def test_upsert_keeps_other_rows_whatever_the_path_form(spark, scratch, prefix):
    path = f"{prefix}{scratch}/store"
    assert not store_exists(spark, path)
    rows = spark.range(50).select(F.col("id").cast("string"), F.lit(NOON).alias("timestamp"), F.lit("u").alias("user_id"))
    write_timeseries(rows, path)
    assert store_exists(spark, path)
    upsert_by_key(spark, path, rows.where("id in ('3', '4')").withColumn("user_id", F.lit("v")))
    stored = read_store(spark, path)
    assert (stored.count(), stored.where("user_id = 'v'").count()) == (50, 2)


def test_side_table_loses_dates_without_flags(spark, scratch):
    rows = spark.createDataFrame([(str(d), dt.datetime(2026, 3, d), "u", True) for d in (1, 2, 3)],
                                 "id string, timestamp timestamp, user_id string, is_anomaly boolean")
    write_anomaly_table(rows, f"{scratch}/side")
    write_anomaly_table(rows.withColumn("is_anomaly", F.col("id") != "2"), f"{scratch}/side")
    assert {r.id for r in read_store(spark, f"{scratch}/side").collect()} == {"1", "3"}


@pytest.mark.parametrize("body, malformed", [
    ('{"id": "a"}', False), (' {"id": "a", "x": {"y": [1, {}]}} \n', False), ('{"id": "}{", "x": "\\"}"}', False),
    ('{"id": "a"} trailing', True), ('{"id": "a"}{"id": "b"}', True), ('{"id": "a"}]', True), ('{"id": "a"}}', True),
    ('{"id": "a", "x": {}} {}', True), ('{"id": "a", "x": {}}, {}', True), ("{'id': 'a'}", True), ('[{"id": "a"}]', True),
    ('{"id": "a", "x": "' + "y\\n" * 20_000 + '"}', False), ("", True), ('{"id": "a"', True),
])
def test_a_body_is_exactly_one_json_object(spark, body, malformed):
    row = decode_transactions(records(spark, MERCHANT_TOPIC, 0, [body]), "merchant").first()
    assert row.malformed == malformed and (row.id is None) == malformed


def test_amounts_of_any_size_are_written_out(spark):
    found = spark.createDataFrame([(1e30,), (1.7e308,), (-2.345,)], "v double").select(fixed_decimals(F.col("v"), 2).alias("t"))
    texts = [r.t for r in found.collect()]
    assert texts[0] == f"{int(1e30)}.00" and texts[1] == f"{int(1.7e308)}.00" and texts[2] in ("-2.35", "-2.34")


def test_repeated_child_does_not_replace_a_missing_one(spark):
    nodes = [(0, 1, 5.0), (0, 2, None), (0, 2, None)]
    with pytest.raises(ValueError):
        validate_forest(spark.createDataFrame(nodes, "tree_id int, node_id int, split double"), 1)


def test_flag_quality_counts_finite_amounts_only(spark):
    rows = spark.createDataFrame([(float("inf"), "Rome", True), (float("nan"), "Rome", True), (1.0, "Rome", True)],
                                 "amount double, location string, is_anomaly boolean")
    assert flag_quality(rows).first().false_pos == 1


def test_quarantine_summary_reads_each_topic_once(spark, tables_small):
    plan = message_jobs.quarantine_summary(spark, tables_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation ") == 2


def test_draws_per_group_equal_separate_draws(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 50 == 0).alias("rare"))
    drawn = draw_per_group(rows, {False: 300, True: 20}, 42, "id", "rare").collect()
    for rare, k in ((False, 300), (True, 20)):
        alone = draw_rows(rows.where(F.col("rare") == rare), k, 42, "id").collect()
        assert {r.id for r in drawn if r.rare == rare} == {r.id for r in alone} and len(alone) == k
    assert draw_per_group(rows, {False: 9000, True: 9000}, 42, "id", "rare").count() == 5000
    assert draw_per_group(rows.limit(0), {False: 5, True: 5}, 42, "id", "rare").count() == 0


def test_validation_keeps_rejected_records_and_newest_flags_are_distinct(spark, tables_small):
    from payscope.session import work_root

    outcome = message_jobs.validate_merchant_rows(spark, tables_small)
    rejected = spark.read.parquet(f"{work_root(spark)}/merchant-quarantine-*").count()
    assert rejected >= outcome.where("not accepted").count() > 0
    newest = message_jobs.newest_flagged_messages(spark, tables_small)
    assert newest.count() == newest.select("id", "timestamp").distinct().count()
