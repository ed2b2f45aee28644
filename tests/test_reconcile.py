"""Reconciliation and purchase points on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from payscope.operators.monitor import common_purchase_points, user_rate_profile
from payscope.operators.reconcile import reconcile
from payscope.schemas import MERCHANT_COLUMNS

UTC = dt.timezone.utc
STORED = "id string, user_id string, amount decimal(15,2), merchant_id string, timestamp timestamp, anomaly_score double, is_anomaly boolean"


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, hour, minute, tzinfo=UTC)


def payment(id_, hour, user="u", amount="1.00", merchant="m", score=0.0, flag=False):
    return (id_, user, Decimal(amount), merchant, at(hour), score, flag)


def test_reconcile_names_every_disagreement(spark):
    expected = [payment("same", 1), payment("same", 2, score=None), payment("gone", 1), payment("new amount", 1),
                payment("null", 1), payment("A", 1)]
    stored = [payment("same", 1), payment("same", 2, score=None), payment("new amount", 1, amount="2.00", flag=True),
              payment("null", 1, score=None), payment("a", 1)]
    tables = [spark.createDataFrame(rows, STORED) for rows in (expected, stored)]
    found = {r.id: (r.outcome, r.differs) for r in reconcile(*tables).collect()}
    assert found == {"gone": ("missing", []), "new amount": ("different", ["amount", "is_anomaly"]),
                     "null": ("different", ["anomaly_score"]), "A": ("missing", []), "a": ("extra", [])}
    lacking = tables[0].join(tables[1], ["id", "timestamp"], "left_anti").select(*MERCHANT_COLUMNS)
    assert reconcile(tables[0], tables[1].unionByName(lacking)).where("outcome = 'missing'").count() == 0
    assert reconcile(tables[0], tables[0]).count() == 0
    assert reconcile(tables[0].limit(0), tables[1]).where("outcome = 'extra'").count() == 5


def test_purchase_points_count_users_before_their_first_flag(spark):
    rows = [payment("1", 1, "ann", merchant="shop"), payment("2", 2, "ann", merchant="shop"),
            payment("3", 3, "ann", merchant="bank", flag=True), payment("4", 4, "ann", merchant="late"),
            payment("5", 1, "bob", merchant="shop"), payment("6", 1, "Ann", merchant="shop", flag=None),
            payment("7", 3, "cat", merchant="bank", flag=True), payment("8", 3, "cat", merchant="shop")]
    found = {r.merchant_id: tuple(r)[1:] for r in common_purchase_points(spark.createDataFrame(rows, STORED)).collect()}
    assert found == {"shop": (4, 1, 0.25), "bank": (2, 0, 0.0), "late": (1, 0, 0.0)}


def test_rates_count_hours_without_rows(spark):
    rows = [payment("1", 1, "ann", "5.00"), payment("2", 1, "ann", "-2.00"), payment("3", 4, "ann"), payment("4", 8, "bob")]
    table = spark.createDataFrame(rows, STORED)
    found = sorted((r.user_id, r.hour_start.hour, r.row_count, r.amount_total, r.mean_row_count, r.mean_amount)
                   for r in user_rate_profile(table).collect())
    assert found == [("ann", 1, 2, Decimal("3.00"), 3 / 8, 0.5), ("ann", 4, 1, Decimal("1.00"), 3 / 8, 0.5),
                     ("bob", 8, 1, Decimal("1.00"), 1 / 8, 1 / 8)]
    assert user_rate_profile(table.limit(0)).count() == 0
