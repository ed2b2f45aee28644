"""Isolation forest: a hand-computed tree, fitting laws, quality and model storage."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from payscope.operators import forest as fo
from payscope.plans import forest_jobs
from payscope.session import new_run_dir
from payscope.sources.model_store import load_forest, save_forest
from payscope.sources.tables import read_table

# One tree on amounts 10, 20, 30, 5000: the root splits at 1000, its left child at 15.
HAND_TREE = [(0, 1, 0, 1000.0, 4, 0), (0, 2, 0, 15.0, 3, 1), (0, 3, None, None, 1, 1),
             (0, 4, None, None, 1, 2), (0, 5, None, None, 2, 2)]
NODE_SCHEMA = "tree_id int, node_id int, feature int, split double, size int, depth int"


def _hand_model(spark, offset=-0.526679):
    nodes = spark.createDataFrame(HAND_TREE, NODE_SCHEMA)
    return fo.ForestModel(9, 1, 4, offset, 0.25, nodes)


def test_hand_computed_tree(spark):
    assert fo.c_factor(4) == pytest.approx(1.851656, abs=1e-6)
    model = _hand_model(spark)
    rows = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0), (4, 5000.0), (5, None),
                                  (6, float("nan")), (7, -1e300)], "id long, amount double")
    got = {r["id"]: r for r in fo.forest_predict(rows, model).collect()}
    assert got[1]["anomaly_score"] == pytest.approx(0.053688, abs=1e-6)
    assert got[2]["anomaly_score"] == pytest.approx(0.201383, abs=1e-6)
    assert got[3]["anomaly_score"] == pytest.approx(0.201383, abs=1e-6)
    assert got[4]["anomaly_score"] == pytest.approx(-0.161064, abs=1e-6)
    assert got[4]["is_anomaly"] and not got[1]["is_anomaly"]
    assert got[5]["anomaly_score"] is None and got[5]["is_anomaly"] is False
    assert got[6]["anomaly_score"] is None and got[6]["is_anomaly"] is False
    assert got[7]["anomaly_score"] == pytest.approx(0.053688, abs=1e-6)


def test_calibration_on_hand_tree(spark):
    model = _hand_model(spark, 0.0)
    rows = spark.createDataFrame([(10.0,), (20.0,), (30.0,), (5000.0,)], "amount double")
    offset, n = fo.forest_calibrate(rows, model, 0.25)
    assert n == 4
    assert offset == pytest.approx(-0.526679, abs=1e-6)


def test_step_function_equals_tree_walk(spark, tables_mid):
    model = forest_jobs.saved_model(spark, tables_mid)
    rows = spark.read.parquet(f"{tables_mid}/scored_location.parquet").select("id", "amount")
    a = fo.forest_score(rows, model).withColumnRenamed("anomaly_score", "a")
    b = fo.score_by_tree_walk(rows, model, ["amount"], "b").select("id", "b")
    worst = a.join(b, "id").select(F.max(F.abs(F.col("a") - F.col("b")))).first()[0]
    assert worst < 1e-12


def test_scores_do_not_depend_on_partitioning(spark, tables_mid):
    model = forest_jobs.saved_model(spark, tables_mid)
    rows = spark.read.parquet(f"{tables_mid}/scored_location.parquet").select("id", "amount")
    one = {r["id"]: r["anomaly_score"] for r in fo.forest_score(rows.repartition(1), model).collect()}
    many = {r["id"]: r["anomaly_score"] for r in fo.forest_score(rows.repartition(7), model).collect()}
    assert one == many


def test_timed_scores_match_and_have_form(spark, tables_mid):
    model = forest_jobs.saved_model(spark, tables_mid)
    rows = spark.read.parquet(f"{tables_mid}/scored_location.parquet").select("id", "amount")
    timed = {r["id"]: r for r in fo.timed_forest_score(rows, model).collect()}
    plain = {r["id"]: r for r in fo.forest_predict(rows, model).collect()}
    for k, r in plain.items():
        t = timed[k]
        if r["anomaly_score"] is None:
            assert t["anomaly_score"] is None or math.isnan(t["anomaly_score"])
        else:
            assert t["anomaly_score"] == pytest.approx(r["anomaly_score"], abs=1e-12)
            assert t["is_anomaly"] == r["is_anomaly"]
        assert t["latency_ms"] is not None and t["latency_ms"] >= 0
        assert round(t["latency_ms"], 3) == t["latency_ms"]


def test_fit_laws_and_quality(spark, tables_mid):
    location = spark.read.parquet(f"{tables_mid}/scored_location.parquet")
    train = fo.training_set(location, 10_000, 100, 42).cache()
    nodes, psi, n = fo.forest_fit(train, trees=20, sample_size=64, seed=42)
    rows = nodes.collect()
    assert psi == 64 and n == train.count()
    by = {(r["tree_id"], r["node_id"]): r for r in rows}
    assert {r["tree_id"] for r in rows} == set(range(20))
    for (t, nid), r in by.items():
        if nid == 1:
            assert r["size"] == psi and r["depth"] == 0
        if r["split"] is not None:
            left, right = by[(t, 2 * nid)], by[(t, 2 * nid + 1)]
            assert left["size"] + right["size"] == r["size"]
            assert left["depth"] == right["depth"] == r["depth"] + 1
            for child, below in ((left, True), (right, False)):
                if child["split"] is not None:
                    assert (child["split"] < r["split"]) if below else (child["split"] >= r["split"])
        else:
            assert (t, 2 * nid) not in by and r["depth"] <= math.ceil(math.log2(psi))
    again, _, _ = fo.forest_fit(train, trees=20, sample_size=64, seed=42)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    model = fo.ForestModel(5, 20, psi, 0.0, 0.01, nodes)
    offset, n_cal = fo.forest_calibrate(train, model, 0.01)
    model = model.with_offset(offset)
    flagged = fo.forest_predict(train.select("amount"), model).where("is_anomaly").count()
    assert flagged <= 0.01 * n_cal + 1
    scored = fo.forest_score(location.where(F.col("amount").isNotNull() & ~F.isnan("amount")
                                            & F.col("location").isNotNull()), model)
    pdf = scored.select(
        (F.upper(F.trim("location")) == "UNVERIFIED/RISK").alias("label"), "anomaly_score").toPandas()
    pos, neg = pdf[pdf.label].anomaly_score, pdf[~pdf.label].anomaly_score
    ranks = pdf.anomaly_score.rank()
    # Area under the ROC curve of "lower score = outlier", by the rank-sum formula.
    auc = 1 - (ranks[pdf.label].sum() - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    assert auc >= 0.95


def test_fit_needs_two_rows(spark):
    one = spark.createDataFrame([(1, 5.0), (2, float("nan"))], "id long, amount double")
    with pytest.raises(ValueError):
        fo.forest_fit(one)


def test_model_store_round_trip_and_validation(spark, tables_mid, scratch):
    model = forest_jobs.saved_model(spark, tables_mid)
    save_forest(spark, model, scratch)
    loaded = load_forest(spark, scratch, 1)
    assert (loaded.trees, loaded.sample_size, loaded.offset) == (model.trees, model.sample_size,
                                                                 model.offset)
    assert loaded.nodes.exceptAll(model.nodes).count() == 0
    assert model.nodes.exceptAll(loaded.nodes).count() == 0
    rows = spark.read.parquet(f"{tables_mid}/scored_location.parquet").select("id", "amount")
    a = {r["id"]: r["anomaly_score"] for r in fo.forest_score(rows, model).collect()}
    b = {r["id"]: r["anomaly_score"] for r in fo.forest_score(rows, loaded).collect()}
    assert a == b
    broken = fo.ForestModel(2, 1, 4, 0.0, 0.1, spark.createDataFrame(HAND_TREE[:-1], NODE_SCHEMA))
    save_forest(spark, broken, scratch)
    with pytest.raises(ValueError):
        load_forest(spark, scratch, 2)


def test_approximate_offset_within_rank_bracket(spark, tables_mid):
    model = forest_jobs.saved_model(spark, tables_mid)
    rows = spark.read.parquet(f"{tables_mid}/scored_location.parquet").select("amount")
    approx, n = fo.forest_offset_approx(rows, model, 0.01)
    exact, n_exact = fo.forest_calibrate(rows, model, 0.01)
    assert n == n_exact
    steps = fo.scoring_steps(model)
    raws = sorted(round(r["raw"], 12) for r in fo.raw_score(
        rows.where(F.col("amount").isNotNull() & ~F.isnan("amount")), steps, "amount", "raw")
        .collect())
    below = sum(v < approx for v in raws)
    at_or_below = sum(v <= approx for v in raws)
    pos = 0.01 * (n - 1)
    assert below - 0.001 * n <= pos + 1 and at_or_below + 0.001 * n >= pos
    assert raws[0] <= approx <= raws[-1] and raws[0] <= exact <= raws[-1]


def test_merchant_forest_is_repeatable_and_keeps_to_its_share(spark, tables_small):
    rows = read_table(spark, tables_small, "scored_merchant")

    def nodes(table, folder):
        path = new_run_dir(spark, folder)
        found = forest_jobs.train_merchant_forest(spark, table, path, 7)
        return path, sorted(map(tuple, found.collect()), key=lambda r: r[1:3])

    path, first = nodes(rows, "merchant-a")
    assert first == nodes(rows.repartition(5), "merchant-b")[1] and {r[1] for r in first} == set(range(100))
    model = load_forest(spark, path, 7)
    scored = fo.forest_score(rows.select(F.col("amount").cast("double").alias("amount")), model).collect()
    assert sum(r.anomaly_score < 0 for r in scored) <= 0.01 * len(scored) + 1
    high, low = ([r.anomaly_score for r in scored if a <= r.amount < b] for a, b in ((5000, 1e9), (10, 500)))
    assert high and max(high) < sorted(low)[len(low) // 20]
    with pytest.raises(ValueError):
        nodes(rows.limit(1), "merchant-c")
