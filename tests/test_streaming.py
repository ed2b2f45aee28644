"""Streams drained over split input and restarts equal the batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payscope.operators.monitor import anomaly_stats
from payscope.operators.topk import recent_anomalies
from payscope.plans.messages import messages_of
from payscope.plans.storage import threshold_backfill
from payscope.schemas import MERCHANT_COLUMNS, MERCHANT_TOPIC, MESSAGE_SCHEMA
from payscope.sources.messages import read_messages
from payscope.sources.store import read_store
from payscope.streaming import pipelines as sp
from payscope.streaming.sink import audited_batch, audited_sink, read_audit

ONE_FILE = {"maxFilesPerTrigger": "1"}


def _split(df, folder, column, cuts):
    """Write ``df`` as one file per range of ``column`` (cut points ``cuts``)."""
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col(column) >= lo)
        if hi is not None:
            part = part.where(F.col(column) < hi)
        part.coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*MERCHANT_COLUMNS).collect())


def test_threshold_stream_equals_batch_across_restart(spark, tables_small, scratch):
    raw = spark.read.parquet(f"{tables_small}/payment_messages.parquet")
    src = f"{scratch}/src"
    first, rest = raw.where(F.col("offset") < 150), raw.where(F.col("offset") >= 150)
    _split(first, src, "offset", [60])
    existing = [spark.read.parquet(f"{tables_small}/scored_merchant.parquet")]

    def run():
        stream = read_messages(spark, src, MERCHANT_TOPIC, streaming=True, options=ONE_FILE)
        q = sp.stream_threshold_pipeline(stream, existing, f"{scratch}/store", f"{scratch}/q",
                                         f"{scratch}/audit", f"{scratch}/ckpt")
        q.awaitTermination()

    run()
    rest.coalesce(1).write.mode("append").parquet(src)
    run()
    run()
    batch = threshold_backfill(spark, messages_of(spark, tables_small, MERCHANT_TOPIC), existing,
                               f"{scratch}/bstore", f"{scratch}/bq")
    assert _rows(read_store(spark, f"{scratch}/store")) == _rows(batch)
    audit = read_audit(spark, f"{scratch}/audit").collect()
    assert len(audit) == 3 and {r["status"] for r in audit} == {"ok"}
    quarantined = spark.read.parquet(f"{scratch}/q")
    assert quarantined.count() == quarantined.dropDuplicates(["partition", "offset"]).count() > 0
    assert quarantined.count() == spark.read.parquet(f"{scratch}/bq").count()


def _scored_stream_source(spark, tables, scratch, cuts):
    src = f"{scratch}/scored"
    df = spark.read.parquet(f"{tables}/scored_location.parquet")
    _split(df, src, "id", cuts)
    return df, spark.readStream.schema(df.schema).option("maxFilesPerTrigger", "1").parquet(src)


def test_running_totals_and_recent_buffer(spark, tables_mid, scratch):
    df, stream = _scored_stream_source(spark, tables_mid, scratch, [1000, 3000])
    q = sp.stream_running_totals(stream, f"{scratch}/totals", f"{scratch}/c1")
    q.awaitTermination()
    totals = sp.latest_snapshot(spark, f"{scratch}/totals").first()
    want = anomaly_stats(df).first()
    assert (totals["total_count"], totals["anomaly_count"]) == tuple(want)
    q = sp.stream_recent_buffer(stream, f"{scratch}/buffer", f"{scratch}/c2", size=200)
    q.awaitTermination()
    snap = sp.latest_snapshot(spark, f"{scratch}/buffer").orderBy("rank").collect()
    expected = recent_anomalies(df, 200).orderBy("rank").collect()
    assert [tuple(r) for r in snap] == [tuple(r) for r in expected]


def test_alerts_exactly_once_across_restart(spark, tables_small, scratch):
    src = f"{scratch}/merchant"
    df = spark.read.parquet(f"{tables_small}/scored_merchant.parquet")
    df.limit(300).coalesce(1).write.parquet(src)

    def run():
        stream = spark.readStream.schema(df.schema).parquet(src)
        sp.stream_alerts(stream, f"{scratch}/alerts", f"{scratch}/ckpt").awaitTermination()

    run()
    df.exceptAll(df.limit(300)).coalesce(1).write.mode("append").parquet(src)
    run()
    run()
    alerts = spark.read.parquet(f"{scratch}/alerts")
    assert alerts.count() == df.where("is_anomaly").count()
    assert alerts.select("id", "timestamp").distinct().count() == alerts.count()


def test_audited_sink_skips_empty_and_raises(spark, scratch):
    src = f"{scratch}/in"
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(src)
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(src)
    calls = []

    def writer(batch, batch_id):
        calls.append(batch_id)
        raise RuntimeError("sink down")

    audited_sink(stream, writer, f"{scratch}/audit", f"{scratch}/c", sp.AVAILABLE_NOW) \
        .awaitTermination()
    assert calls == []
    spark.createDataFrame([(b"k", b"{}", "t", 0, 0, None, 1)], MESSAGE_SCHEMA) \
        .write.mode("append").parquet(src)
    q = audited_sink(spark.readStream.schema(MESSAGE_SCHEMA).parquet(src), writer,
                     f"{scratch}/audit", f"{scratch}/c", sp.AVAILABLE_NOW)
    with pytest.raises(Exception):
        q.awaitTermination()
    rows = {r["status"] for r in read_audit(spark, f"{scratch}/audit").collect()}
    assert "failed" in rows and calls


def test_smallest_record_wins_across_batches(spark, scratch):
    from tests.messages import message_frame, message_rows

    def body(user, amount):
        # Made-up payments sharing one key (id, timestamp) but differing in content.
        return ('{"id":"x","user_id":"%s","amount":%s,"merchant_id":"M-1",'
                '"timestamp":"2024-01-01T00:00:00+00:00"}' % (user, amount))

    src = f"{scratch}/src"
    files = [[body("U-2", 5.0), body("U-9", 1.0)], [body("U-1", 7.0)], [body("U-3", 1.0)],
             [body("U-1", 6.5)]]
    offset = 0
    for bodies in files:
        message_frame(spark, message_rows(bodies, MERCHANT_TOPIC, start_offset=offset)) \
            .coalesce(1).write.mode("append").parquet(src)
        offset += len(bodies)
        stream = read_messages(spark, src, MERCHANT_TOPIC, streaming=True, options=ONE_FILE)
        sp.stream_threshold_pipeline(stream, [], f"{scratch}/store", f"{scratch}/q",
                                     f"{scratch}/audit", f"{scratch}/ckpt").awaitTermination()
    stored = read_store(spark, f"{scratch}/store").collect()
    assert len(stored) == 1
    assert (stored[0]["user_id"], float(stored[0]["amount"])) == ("U-1", 6.5)
    batch = threshold_backfill(spark, read_messages(spark, src, MERCHANT_TOPIC), [],
                               f"{scratch}/bstore", f"{scratch}/bq").collect()
    assert [(r["user_id"], float(r["amount"])) for r in batch] == [("U-1", 6.5)]


def test_window_metrics_stream_matches_batch(spark, tables_small, scratch):
    from payscope.operators.monitor import sliding_window_metrics

    df, stream = _scored_stream_source(spark, tables_small, scratch, [200])
    sp.stream_window_metrics(stream, f"{scratch}/windows", f"{scratch}/c").awaitTermination()
    got = {r["window_end"]: r for r in spark.read.parquet(f"{scratch}/windows").collect()}
    want = {r["window_end"]: r for r in sliding_window_metrics(df, 60, 2).collect()}
    latest = df.agg(F.max("timestamp")).first()[0]
    import datetime as dt

    closed = {k for k in want if k <= latest - dt.timedelta(minutes=2)}
    assert set(got) <= set(want) and closed <= set(got)
    for k, r in got.items():
        w = want[k]
        assert (r["row_count"], r["throughput"]) == (w["row_count"], w["throughput"])
        assert (r["latency_ms"] is None) == (w["latency_ms"] is None)
        if w["latency_ms"] is not None:
            assert abs(r["latency_ms"] - w["latency_ms"]) <= 0.0011


def test_forest_stream_resumes_without_loss_or_repeats(spark, tables_small, scratch):
    from payscope.operators.forest import forest_predict
    from payscope.plans.forest_jobs import saved_model
    from payscope.plans.messages import location_pipeline
    from payscope.schemas import LOCATION_TOPIC

    raw = spark.read.parquet(f"{tables_small}/payment_messages.parquet").where(
        F.col("topic") == LOCATION_TOPIC)
    src = f"{scratch}/src"
    _split(raw.where(F.col("offset") < 120), src, "offset", [50])
    model = saved_model(spark, tables_small)
    first_id = spark.read.parquet(f"{tables_small}/scored_location.parquet").agg(F.max("id")).first()[0] + 1

    def run():
        stream = read_messages(spark, src, LOCATION_TOPIC, streaming=True, options=ONE_FILE)
        sp.stream_forest_pipeline(stream, model, first_id, f"{scratch}/store", f"{scratch}/q",
                                  f"{scratch}/ledger", f"{scratch}/audit",
                                  f"{scratch}/ckpt").awaitTermination()

    run()
    raw.where(F.col("offset") >= 120).coalesce(1).write.mode("append").parquet(src)
    run()
    run()
    stored = read_store(spark, f"{scratch}/store").collect()
    accepted = (location_pipeline(raw).where("accepted")
                .select("partition", "offset", "amount").distinct())
    assert len(stored) == accepted.select("partition", "offset").distinct().count()
    ids = [r["id"] for r in stored]
    assert len(set(ids)) == len(ids) and min(ids) >= first_id
    assert sorted(ids) == list(range(first_id, first_id + len(ids)))
    want = {r["amount"]: r["anomaly_score"] for r in forest_predict(
        accepted.select("amount").where(F.col("amount").isNotNull() & ~F.isnan("amount")), model)
        .collect()}
    for r in stored:
        if r["amount"] is None or r["amount"] != r["amount"]:
            assert r["anomaly_score"] is None and r["is_anomaly"] is False
        else:
            assert r["anomaly_score"] == pytest.approx(want[r["amount"]], abs=1e-12)


def test_a_batch_of_one_file_is_dealt_out(spark, scratch):
    rows = spark.range(100_000).select("id", F.sha2(F.col("id").cast("string"), 512).alias("text"))
    rows.coalesce(1).write.parquet(f"{scratch}/src")
    largest = []

    def writer(batch, batch_id):
        largest.append(batch.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return 0

    audited_sink(spark.readStream.schema(rows.schema).parquet(f"{scratch}/src"), writer, f"{scratch}/audit", f"{scratch}/c",
                 sp.AVAILABLE_NOW).awaitTermination()
    assert largest[0] <= 50_000


def test_a_large_batch_gets_more_parts_than_the_session_sets(spark, scratch):
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    largest = {}

    def writer(batch, batch_id):
        for name, rows in (("batch", batch), ("shuffled", batch.groupBy("id").count().drop("count").persist())):
            largest[name] = rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
            rows.unpersist()
        return 0

    audited_batch(writer, f"{scratch}/audit")(spark.range(0, 32_000, 1, 16), 0)
    assert largest["batch"] <= 1_000 and largest["shuffled"] <= 1_000
    assert spark.conf.get("spark.sql.shuffle.partitions") == configured
