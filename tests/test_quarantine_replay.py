"""Replaying quarantined records after a rule change."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from payscope.plans import storage
from payscope.plans.messages import merchant_pipeline, messages_of
from payscope.plans.storage import new_merchant_rows, replay_quarantine, threshold_backfill
from payscope.schemas import MERCHANT_COLUMNS, MERCHANT_TOPIC
from payscope.sources.store import read_quarantine, read_store
from tests.messages import message_frame, message_rows


def body(key: str, amount: str, user: str = "U-1") -> str:
    """A merchant record made up for the tests; ``amount`` is JSON text."""
    return (f'{{"id":"{key}","user_id":"{user}","amount":{amount},"merchant_id":"M-1",'
            '"timestamp":"2024-01-01T00:00:00+00:00"}')


BODIES = [body("a", "5"), body("b", '"12.5"'), body("c", '" 12.5"'), body("d", '"NaN"'), body("e", '""'), body("f", '"-1e3"'),
          body("g", '"1e13"'), body("h", '"007"'), body("i", '"2000"', "U-2"), body("i", '"30"', "U-1"), body("a", '"6"'),
          body("k", '"12.5\\n"'), body("l", "NaN"), body("m", "[1]"), "{oops"]
PASSING = {("b", 12.5, 0.0), ("f", -1000.0, 0.0), ("i", 30.0, 0.0)}


@pytest.fixture()
def backfilled(spark, scratch):
    """A store and a quarantine filled in two batches."""
    messages = message_frame(spark, message_rows(BODIES, MERCHANT_TOPIC))
    store, held = f"{scratch}/store", f"{scratch}/quarantine"
    threshold_backfill(spark, messages, [], store, held)
    storage.quarantine(merchant_pipeline(message_frame(spark, message_rows([body("b", '"12.5"')], MERCHANT_TOPIC, start_offset=90))),
                       held, "later")
    return store, held


def _stored(spark, store):
    return Counter((r["id"], float(r["amount"]), r["anomaly_score"]) for r in read_store(spark, store).collect())


def test_passing_records_move_once(spark, backfilled):
    store, held = backfilled
    assert replay_quarantine(spark, held, [], store).collect() == []
    before = read_quarantine(spark, held).count()
    fresh = replay_quarantine(spark, held, [], store, quoted_numbers=True)
    assert {(r["id"], float(r["amount"]), r["anomaly_score"]) for r in fresh.collect()} == PASSING
    assert _stored(spark, store) == Counter(PASSING | {("a", 5.0, 0.0)})
    left = read_quarantine(spark, held)
    assert before == 14 + 1 and left.count() == before - 6 and left.where(F.size("violations") == 0).count() == 0
    assert replay_quarantine(spark, held, [], store, quoted_numbers=True).collect() == []
    assert _stored(spark, store) == Counter(PASSING | {("a", 5.0, 0.0)})


@pytest.mark.parametrize("step", ["write_timeseries", "replace_dates"])
@pytest.mark.parametrize("written", [False, True])
def test_stop_before_or_after_each_write(spark, backfilled, monkeypatch, step, written):
    store, held = backfilled
    with monkeypatch.context() as patch:
        real = getattr(storage, step)

        def stopping(*args, **kwargs):
            if written:
                real(*args, **kwargs)
            raise RuntimeError("stopped")

        patch.setattr(storage, step, stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            replay_quarantine(spark, held, [], store, quoted_numbers=True)
    replay_quarantine(spark, held, [], store, quoted_numbers=True)
    assert _stored(spark, store) == Counter(PASSING | {("a", 5.0, 0.0)}) and read_quarantine(spark, held).count() == 9


def test_empty_quarantine_stays_readable(spark, scratch):
    messages = message_frame(spark, message_rows([body("b", '"12.5"')], MERCHANT_TOPIC))
    threshold_backfill(spark, messages, [], f"{scratch}/store", f"{scratch}/quarantine")
    for rows in (1, 0):
        assert replay_quarantine(spark, f"{scratch}/quarantine", [], f"{scratch}/store", quoted_numbers=True).count() == rows
        assert read_quarantine(spark, f"{scratch}/quarantine").collect() == []


def test_same_keys_as_a_backfill_under_the_new_rule(spark, tables_mid, scratch):
    messages = messages_of(spark, tables_mid, MERCHANT_TOPIC)
    table = spark.read.parquet(f"{tables_mid}/scored_merchant.parquet")
    threshold_backfill(spark, messages, [table], f"{scratch}/store", f"{scratch}/quarantine")
    assert replay_quarantine(spark, f"{scratch}/quarantine", [table], f"{scratch}/store", quoted_numbers=True).count() > 0
    again = new_merchant_rows(merchant_pipeline(messages, quoted_numbers=True), [table], f"{scratch}/none")
    keys = [Counter(map(tuple, df.select("id", "timestamp").collect())) for df in (again, read_store(spark, f"{scratch}/store"))]
    assert keys[0] == keys[1] and set(read_store(spark, f"{scratch}/store").columns) == {*MERCHANT_COLUMNS, "event_date"}
