"""Builders for small message tables used by the tests."""

from __future__ import annotations

import datetime as dt

from payscope.schemas import MESSAGE_SCHEMA

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def message_rows(bodies, topic, key=b"U-1", start_offset=0, partition=0):
    rows = []
    for i, body in enumerate(bodies):
        value = body if isinstance(body, (bytes, type(None))) else body.encode("utf-8")
        rows.append((key, value, topic, partition, start_offset + i,
                     BASE + dt.timedelta(seconds=i), 1))
    return rows


def message_frame(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


# Hand-written merchant bodies covering the edge rules (invented for the tests).
EDGE_MERCHANT = [
    '{"id":"a","user_id":"U-1","amount":10.0,"merchant_id":"M-100","timestamp":"2024-01-01T00:00:00+00:00"}',
    '{"id":"b","user_id":"U-1","amount":1000.0,"merchant_id":"M-100","timestamp":"2024-01-01T00:00:00.000001+00:00"}',
    '{"id":"c","user_id":"U-2","amount":1000.01,"merchant_id":"M-101","timestamp":"2024-01-01T00:00:30+00:00"}',
    '{"id":"d","user_id":"U-2","amount":1000.004,"merchant_id":"M-101","timestamp":"2024-01-01T02:00:30+02:00"}',
    '{"id":"e","user_id":"U-3","amount":20000,"merchant_id":"M-102","timestamp":"2024-01-01T00:01:00"}',
    '{"id":"f","user_id":"U-3","amount":-5.0,"merchant_id":"M-102","timestamp":"2024-01-01T00:01:05+00:00","extra":1}',
    '{"id":"a","user_id":"U-1","amount":20.0,"merchant_id":"M-100","timestamp":"2024-01-01T00:00:45+00:00"}',
    '{"id":"c","user_id":"U-2","amount":1000.01,"merchant_id":"M-101","timestamp":"2024-01-01T00:00:30+00:00"}',
    '{"id":"g","user_id":"U-4","merchant_id":"M-103","timestamp":"2024-01-01T00:00:10+00:00"}',
    '{"id":"h","user_id":"U-4","amount":"12.5","merchant_id":"M-103","timestamp":"2024-01-01T00:00:11+00:00"}',
    '{"id":"i","user_id":"U-4","amount":NaN,"merchant_id":"M-103","timestamp":"2024-01-01T00:00:12+00:00"}',
    '{"id":"j","user_id":"U-4","amount":1e13,"merchant_id":"M-103","timestamp":"2024-01-01T00:00:13+00:00"}',
    '{"id":"k","user_id":"U-4","amount":50.0,"merchant_id":"M-103","timestamp":"not a time"}',
    '{oops',
]
