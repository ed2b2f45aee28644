"""Message reports against brute-force pandas versions."""

from __future__ import annotations

import math

import pandas as pd

from payscope.operators.decode import decode_transactions, with_event_time
from payscope.plans.messages import event_lag_profile, messages_of, quarantine_summary
from payscope.schemas import LOCATION_TOPIC, MERCHANT_TOPIC


def _timed(spark, tables):
    parts = []
    for topic, layout in ((MERCHANT_TOPIC, "merchant"), (LOCATION_TOPIC, "location")):
        d = with_event_time(decode_transactions(messages_of(spark, tables, topic), layout))
        parts.append(d.select("topic", "partition", "offset", "broker_time", "event_time").toPandas())
    return pd.concat(parts)


def test_event_lag_profile_matches_brute_force(spark, tables_odd):
    got = {(r["topic"], r["broker_date"]): r for r in event_lag_profile(spark, tables_odd).collect()}
    pdf = _timed(spark, tables_odd).dropna(subset=["event_time"])
    pdf = pdf.drop_duplicates(["topic", "partition", "offset"])
    pdf["lag"] = (pdf.broker_time - pdf.event_time).dt.total_seconds()
    pdf["day"] = pdf.broker_time.dt.date
    groups = pdf.groupby(["topic", "day"])
    assert len(got) == groups.ngroups
    for (topic, day), g in groups:
        r = got[(topic, day)]
        lags = sorted(g.lag)
        assert r["records"] == len(lags)
        assert r["late_records"] == sum(x > 120 for x in lags)
        assert r["ahead_records"] == sum(x < 0 for x in lags)
        assert math.isclose(r["max_lag_seconds"], lags[-1], abs_tol=1e-6)
        assert math.isclose(r["median_lag_seconds"], lags[math.ceil(len(lags) / 2) - 1], abs_tol=1e-6)


def test_quarantine_summary_counts(spark, tables_odd):
    from payscope.plans.messages import all_validated

    rows = all_validated(spark, tables_odd).toPandas()
    got = {(r["topic"], r["violation"]): r for r in quarantine_summary(spark, tables_odd).collect()}
    exploded = rows.explode("violations").dropna(subset=["violations"])
    want = exploded.groupby(["topic", "violations"]).size()
    assert len(got) == len(want)
    totals = rows.groupby("topic").size()
    for (topic, code), n in want.items():
        assert got[(topic, code)]["records"] == n
        assert got[(topic, code)]["topic_records"] == totals[topic]


def test_assign_location_ids_matches_broker_order(spark, tables_odd):
    from payscope.plans.messages import assign_location_ids, decode_location_messages

    got = {(r["partition"], r["offset"]): r["id"] for r in
           assign_location_ids(spark, tables_odd).collect()}
    raw = spark.read.parquet(f"{tables_odd}/payment_messages.parquet").where(
        f"topic = '{LOCATION_TOPIC}'").select("partition", "offset", "timestamp").toPandas()
    ok = decode_location_messages(spark, tables_odd).where("not malformed") \
        .select("partition", "offset").distinct().toPandas()
    rows = raw.drop_duplicates(["partition", "offset"]).merge(ok, on=["partition", "offset"])
    rows = rows.sort_values(["timestamp", "partition", "offset"])
    start = spark.read.parquet(f"{tables_odd}/scored_location.parquet").agg({"id": "max"}).first()[0] + 1
    want = {(p, o): start + i for i, (p, o) in enumerate(zip(rows["partition"], rows["offset"]))}
    assert got == want
