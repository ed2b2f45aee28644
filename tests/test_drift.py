"""The drift measure on small hand-made days."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from payscope.operators.drift import value_drift

UTC = dt.timezone.utc
SCHEMA = "timestamp timestamp, amount double, day int"


def rows(days):
    return [(dt.datetime(2024, 1, d, 23, 59, tzinfo=UTC), x, 0) for d, values in days.items() for x in values]


def plain(days):
    out, old = [], []
    for d in sorted(days):
        own = days[d]
        gap = max(abs(sum(v <= x for v in own) / len(own) - sum(v <= x for v in old) / len(old)) for x in own + old) if old else None
        out.append((dt.date(2024, 1, d), len(own), len(old), gap))
        old = old + own
    return out


def found(spark, days, **options):
    table = spark.createDataFrame(rows(days), SCHEMA)
    return sorted(tuple(r) for r in value_drift(table, **options).collect())


@pytest.mark.parametrize("ranges", [1, 7])
def test_equals_plain_comparison(spark, ranges):
    rng = random.Random(2)
    days = {d: [rng.choice([1.0, 2.5, -3.0, rng.gauss(d, 3)]) for _ in range(rng.randint(1, 60))] for d in (1, 2, 4, 5, 9)}
    assert found(spark, days, ranges=ranges) == plain(days)


def test_laws_and_odd_rows(spark):
    same, above = {1: [1.0, 2.0], 2: [2.0, 1.0, 1.0, 2.0], 3: [9.0, 9.5]}, [0.0, 1.0]
    assert [r[3] for r in found(spark, same)] == [None, *above]
    doubled = {d: [2 * x for x in xs] for d, xs in same.items()}
    assert found(spark, doubled) == found(spark, same)
    odd = rows(same) + [(None, 5.0, 1), (dt.datetime(2024, 1, 5, tzinfo=UTC), None, 1),
                        (dt.datetime(2024, 1, 5, tzinfo=UTC), float("nan"), 1), (dt.datetime(2024, 1, 2, tzinfo=UTC), float("inf"), 1)]
    assert sorted(tuple(r) for r in value_drift(spark.createDataFrame(odd, SCHEMA)).collect()) == found(spark, same)
    assert value_drift(spark.createDataFrame([], SCHEMA)).collect() == []
