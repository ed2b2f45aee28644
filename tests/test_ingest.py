"""Decoding, validation, scoring, conforming and de-duplication on edge records."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F
from payscope.functions.numeric import ratio_half_up, to_cents
from payscope.operators.conform import conform_merchant
from payscope.operators.decode import decode_transactions
from payscope.operators.dedup import append_unique
from payscope.plans.messages import merchant_pipeline
from payscope.schemas import LOCATION_TOPIC, MERCHANT_TOPIC
from tests.messages import EDGE_MERCHANT, message_frame, message_rows

UTC = dt.timezone.utc


def _edge(spark):
    return message_frame(spark, message_rows(EDGE_MERCHANT, MERCHANT_TOPIC))


def test_edge_messages_validate_and_score(spark):
    v = merchant_pipeline(_edge(spark)).orderBy("offset").collect()
    codes = [r["violations"] for r in v]
    assert codes[:8] == [[]] * 8
    assert codes[8] == ["amount_missing"]
    assert codes[9] == ["amount_missing"]
    assert codes[10] == ["amount_not_finite"]
    assert codes[11] == ["amount_out_of_range"]
    assert codes[12] == ["timestamp_invalid"]
    assert codes[13] == ["malformed"]
    flags = [r["is_anomaly"] for r in v]
    assert flags[:8] == [False, False, True, True, True, False, False, True]
    assert flags[11] is True and flags[10] is False and flags[13] is False
    assert all(isinstance(f, bool) for f in flags)


def test_conform_and_append_unique(spark):
    v = merchant_pipeline(_edge(spark))
    rows = conform_merchant(v.where("accepted"))
    by_id = {(r["id"], r["timestamp"]): r for r in rows.collect()}
    d = by_id[("d", dt.datetime(2024, 1, 1, 0, 0, 30))]
    assert d["amount"] == Decimal("1000.00") and d["is_anomaly"] is True
    admitted = append_unique(rows, None).collect()
    assert len(admitted) == 7
    stored = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1, tzinfo=UTC))], "id string, timestamp timestamp")
    again = append_unique(rows, stored).collect()
    assert sorted(r["id"] for r in again) == ["a", "b", "c", "d", "e", "f"]


def test_append_unique_keeps_smallest_record(spark):
    ts = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = spark.createDataFrame(
        [("x", "U-2", Decimal("5.00"), "M-1", ts, 0.0, False, 5.0),
         ("x", "U-1", Decimal("9.00"), "M-9", ts, 0.0, False, 9.0),
         ("x", "U-1", Decimal("7.00"), "M-9", ts, 0.0, False, 7.0)],
        "id string, user_id string, amount decimal(15,2), merchant_id string, timestamp timestamp, "
        "anomaly_score double, is_anomaly boolean, amount_raw double")
    for parts in (1, 3):
        got = append_unique(rows.repartition(parts), None).collect()
        assert len(got) == 1 and got[0]["user_id"] == "U-1" and got[0]["amount_raw"] == 7.0


def test_decode_json_typing(spark):
    # Bodies invented for the test: quoted and bare special numbers, arrays, bad bytes.
    bodies = [
        '{"user_id":"u","amount":"NaN","location":"x","timestamp":"t"}',
        '{"user_id":"u","amount":NaN,"location":"x","timestamp":"t"}',
        '{"user_id":"u","amount":Infinity,"location":"x"}',
        '[{"user_id":"u"}]',
        '{"user_id":"u","amou',
        b'{"user_id":"u","amount":1,"location":"S\xe3o Paulo"}',
        '{"User_id":"up","user_id":7,"amount":3,"timestamp":1772918272}',
        '{"user_id":" padded ","amount":true,"location":null}',
        None,
    ]
    df = message_frame(spark, message_rows(bodies, LOCATION_TOPIC, key=None))
    r = decode_transactions(df, "location").orderBy("offset").collect()
    assert r[0]["amount"] is None and not r[0]["malformed"]
    assert math.isnan(r[1]["amount"])
    assert r[2]["amount"] == float("inf")
    assert r[3]["malformed"] and r[3]["user_id"] is None
    assert r[4]["malformed"]
    assert r[5]["location"] == "S�o Paulo" and not r[5]["malformed"]
    assert r[6]["user_id"] == "7" and r[6]["amount"] == 3.0 and r[6]["timestamp_text"] == "1772918272"
    assert r[7]["user_id"] == " padded " and r[7]["amount"] is None and r[7]["location"] is None
    assert r[8]["malformed"]


def test_rounding_helpers(spark):
    df = spark.createDataFrame([(1, 32, 1000.004), (0, 0, 12.345), (2, 3, -0.125), (5, 8, 2.675)],
                               "a long, n long, x double")
    got = df.select(ratio_half_up(F.col("a"), F.col("n"), 2, factor=100).alias("pct"),
                    to_cents(F.col("x")).alias("c")).collect()
    assert [r["pct"] for r in got] == [3.13, 0.0, 66.67, 62.5]
    assert [r["c"] for r in got] == [Decimal("1000.00"), Decimal("12.35"), Decimal("-0.13"),
                                     Decimal("2.68")]


def test_location_validation_rules(spark):
    from payscope.plans.messages import location_pipeline

    # Invented location bodies: over-long ids and cities, nulls, NaN, refunds, bad times.
    bodies = [
        '{"user_id":"cust_1","amount":10.0,"location":"Oslo","timestamp":"2026-03-01T00:00:00"}',
        '{"user_id":"%s","amount":10.0,"location":"Oslo"}' % ("u" * 51),
        '{"user_id":"%s","amount":10.0,"location":"%s"}' % (" " * 50, "Z" * 101),
        '{"user_id":null,"amount":NaN,"location":null,"timestamp":"not a time"}',
        '{"amount":-5.0,"location":"  lima ","timestamp":"2026-02-30T00:00:00"}',
        '[1,2]',
    ]
    rows = location_pipeline(message_frame(spark, message_rows(bodies, LOCATION_TOPIC, key=None))) \
        .orderBy("offset").collect()
    assert [r["violations"] for r in rows] == [
        [], ["user_id_too_long"], ["location_too_long"], [], [], ["malformed"]]
    assert [r["accepted"] for r in rows] == [True, False, False, True, True, False]
    assert rows[3]["event_time"] is None and rows[4]["event_time"] is None
