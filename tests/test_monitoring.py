"""Monitoring reads on hand-written rows: windows, rates, ordering, formatting."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from payscope.operators import monitor, reports, topk
from payscope.operators.conform import conform_merchant
from payscope.operators.dedup import append_unique
from payscope.plans.messages import merchant_pipeline
from payscope.schemas import LOCATION_TABLE_SCHEMA, MERCHANT_COLUMNS, MERCHANT_TOPIC
from tests.messages import EDGE_MERCHANT, message_frame, message_rows


def _stored(spark):
    v = merchant_pipeline(message_frame(spark, message_rows(EDGE_MERCHANT, MERCHANT_TOPIC)))
    return append_unique(conform_merchant(v.where("accepted")), None).select(*MERCHANT_COLUMNS)


def test_rate_and_recent_on_edge_rows(spark):
    stored = _stored(spark)
    rate = monitor.anomaly_rate(stored).first()
    assert (rate["total_count"], rate["anomaly_count"], rate["anomaly_rate_pct"]) == (7, 3, 42.86)
    assert [r["id"] for r in topk.recent_anomalies(stored, 20).collect()] == ["e", "d", "c"]
    assert topk.recent_anomalies(stored, 0).count() == 0
    with pytest.raises(ValueError):
        topk.recent_anomalies(stored, -1)


def test_envelopes_and_report_format(spark):
    ts = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
    rows = [(1, "u1", float("nan"), "Oslo", ts, None, True, None),
            (2, "u2", 1.005, " lima ", ts + dt.timedelta(microseconds=5), -0.12345, True, 1.5),
            (3, "u3", -5.0, None, None, 0.00005, True, None),
            (4, "u4", None, "Lima", ts, 0.5, None, None)]
    df = spark.createDataFrame(rows, LOCATION_TABLE_SCHEMA)
    env = {r["id"]: json.loads(r["envelope"]) for r in reports.transaction_envelopes(df).collect()}
    assert env[1]["type"] == "transaction" and env[1]["data"]["amount"] == "NaN"
    assert env[1]["data"]["anomaly_score"] is None and "latency_ms" in env[1]["data"]
    assert env[2]["data"]["timestamp"] == "2026-03-01T12:00:00.000005+00:00"
    assert env[2]["data"]["is_anomaly"] is True and env[4]["data"]["is_anomaly"] is None
    report = {r["rank"]: r for r in reports.anomaly_report(topk.recent_anomalies(df, 20)).collect()}
    assert report[1]["time"] == "12:00:00" and report[1]["amount"] == "$1.00"
    assert report[1]["score"] == "-0.1235" and report[1]["location"] == " lima "
    assert report[2]["amount"] == "$NaN" and report[2]["score"] is None
    assert report[3]["time"] is None and report[3]["amount"] == "$-5.00"
    assert report[3]["score"] == "0.0001"


def test_alert_envelope_members(spark, tables_mid):
    from payscope.plans import monitoring

    for r in monitoring.anomaly_envelopes(spark, tables_mid).collect():
        body = json.loads(r["envelope"])
        assert body["type"] == "anomaly"
        assert set(body["data"]) == {"id", "user_id", "amount", "timestamp"}
        assert body["data"]["id"] == r["id"]
        assert body["data"]["timestamp"].endswith("+00:00") and len(body["data"]["timestamp"]) == 32


def test_counts_handle_null_flags(spark):
    df = spark.createDataFrame([(1, True), (2, None), (3, False)], "id long, is_anomaly boolean")
    stats = monitor.anomaly_stats(df).first()
    assert (stats["total_count"], stats["anomaly_count"]) == (3, 1)
    empty = monitor.anomaly_rate(df.limit(0)).first()
    assert (empty["total_count"], empty["anomaly_count"], empty["anomaly_rate_pct"]) == (0, 0, 0.0)


def test_pulse_per_group_and_generic_envelope(spark):
    stored = _stored(spark)
    whole = topk.amount_pulse(stored, 3, 550.0).collect()
    assert [r["position"] for r in whole] == [1, 2, 3]
    assert [r["id"] for r in whole] == ["a", "e", "f"]
    per_user = topk.amount_pulse(stored, 1, 550.0, by="user_id").collect()
    assert len(per_user) == stored.select("user_id").distinct().count()
    assert all(r["position"] == 1 for r in per_user)
    kinds = reports.event_envelope(stored, "transaction").collect()
    assert len(kinds) == 7 and all(json.loads(r["envelope"])["type"] == "transaction" for r in kinds)
    with pytest.raises(ValueError):
        reports.event_envelope(stored, "other")
