"""A forest over two features, and offsets from daily summaries."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from payscope.operators.forest import forest_fit
from payscope.operators.rolling_offsets import renew_summaries, rolling_offsets
from payscope.plans.forest_jobs import rolling_forest_offsets, saved_model, train_joint_forest
from payscope.sources.store import read_store


def test_rows_unusual_only_together_rank_first(spark, scratch):
    rng = random.Random(8)
    rows = [(i, 10 + rng.random(), 8 + rng.random()) if i % 2 else (i, 500 + rng.random(), 20 + rng.random()) for i in range(4000)]
    rows += [(5000 + i, 500 + rng.random(), 8 + rng.random()) for i in range(20)] + [(9000, None, 8.0), (9001, 10.0, float("nan"))]
    table = spark.createDataFrame(rows, "id long, amount double, hour double")
    scored = train_joint_forest(spark, table, ("amount", "hour"), scratch, 7).collect()
    scores = {r["id"]: r["anomaly_score"] for r in scored}
    usual, planted = [scores[i] for i in range(4000)], [scores[5000 + i] for i in range(20)]
    assert sum(p < u for p in planted for u in usual) >= 0.97 * len(usual) * len(planted)
    flagged = [r["id"] for r in scored if r["is_anomaly"]]
    assert 0 < len(flagged) <= 0.01 * 4020 + 1 and not {9000, 9001} & set(flagged)
    again = train_joint_forest(spark, table.repartition(5), ("amount", "hour"), f"{scratch}/again", 8)
    same = {r["id"]: r["anomaly_score"] for r in again.collect()}
    assert all(same[i] == scores[i] for i in range(4000))


def test_splits_take_varying_features_only(spark):
    table = spark.createDataFrame([(i, 5.0, float(i)) for i in range(50)], "id long, a double, b double")
    nodes, _, _ = forest_fit(table, trees=5, feature=("a", "b"))
    assert {r["feature"] for r in nodes.where("split is not null").collect()} == {1}
    with pytest.raises(ValueError, match="two finite"):
        forest_fit(table.limit(1), feature=("a", "b"))


def test_late_rows_renew_their_dates(spark, tables_small, scratch):
    rows = spark.read.parquet(f"{tables_small}/scored_location.parquet")
    model, day = saved_model(spark, tables_small), F.to_date("timestamp")
    late = rows.where("id % 10 = 0")
    renew_summaries(rows.where("id % 10 <> 0"), model, scratch)
    touched = [r[0] for r in late.where(day < "2026-03-10").select(day).distinct().collect()]
    renew_summaries(rows.where((day >= "2026-03-10") & F.expr("id % 10 <> 0") | day.isin(touched)).where(day.isin(touched)), model, scratch)
    got = {r["event_date"]: r for r in rolling_offsets(read_store(spark, scratch)).collect()}
    want = {r["event_date"]: r for r in rolling_forest_offsets(spark, tables_small).collect()}
    early = [d for d in want if str(d) < "2026-03-10"]
    assert early and all(got[d] == want[d] for d in early)
