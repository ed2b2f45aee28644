"""Isolation-forest jobs over the stored location rows and saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators import forest as fo
from payscope.operators.rolling_offsets import renew_summaries, rolling_offsets
from payscope.operators.reports import flag_quality, scorer_agreement as _agreement
from payscope.session import new_run_dir
from payscope.sources.model_store import load_forest, save_forest
from payscope.sources.store import read_store
from payscope.sources.tables import read_table

MODEL_ID = 1
SEED = 42


def saved_model(spark: SparkSession, tables: str, model_id: int = MODEL_ID) -> fo.ForestModel:
    """A model of the stored ``forest_models`` / ``forest_nodes`` tables."""
    return fo.model_from_tables(read_table(spark, tables, "forest_models"),
                                read_table(spark, tables, "forest_nodes"), model_id)


def _location(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "scored_location")


def forest_score(spark: SparkSession, tables: str) -> DataFrame:
    """Decision value of every stored location row under saved model 1."""
    rows = _location(spark, tables).select("id", "amount")
    return fo.forest_score(rows, saved_model(spark, tables)).select("id", "anomaly_score")


def forest_predict(spark: SparkSession, tables: str) -> DataFrame:
    """Model 1's decision value and flag for every stored location row."""
    rows = _location(spark, tables).select("id", "amount")
    return fo.forest_predict(rows, saved_model(spark, tables)).select(
        "id", "anomaly_score", "is_anomaly")


def timed_forest_score(spark: SparkSession, tables: str) -> DataFrame:
    """Model 1's decision value, flag and per-row scoring time."""
    rows = _location(spark, tables).select("id", "amount")
    return fo.timed_forest_score(rows, saved_model(spark, tables)).select(
        "id", "anomaly_score", "is_anomaly", "latency_ms")


def _training(spark: SparkSession, tables: str) -> DataFrame:
    return fo.training_set(_location(spark, tables), 10_000, 100, SEED)


def training_set(spark: SparkSession, tables: str) -> DataFrame:
    """Seeded draw of 10,000 normal and 100 outlier amounts, unlabelled."""
    return _training(spark, tables).select("amount")


def forest_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Node table of a 100-tree forest fitted on the training set."""
    nodes, _, _ = fo.forest_fit(_training(spark, tables), trees=100, sample_size=256, seed=SEED)
    return nodes.select("tree_id", "node_id", "feature", "split", "size", "depth")


def _finite_amounts(spark: SparkSession, tables: str) -> DataFrame:
    return _location(spark, tables).select("amount")


def forest_calibrate(spark: SparkSession, tables: str) -> DataFrame:
    """Exact 1 % offset of model 1 over all finite stored amounts."""
    offset, n = fo.forest_calibrate(_finite_amounts(spark, tables), saved_model(spark, tables), 0.01)
    return spark.createDataFrame([(MODEL_ID, n, offset)], "model_id int, rows bigint, offset double")


def forest_offset_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate 1 % offset of model 1 from a bounded-memory quantile sketch."""
    offset, n = fo.forest_offset_approx(_finite_amounts(spark, tables), saved_model(spark, tables),
                                        0.01)
    return spark.createDataFrame([(MODEL_ID, n, offset)], "model_id int, rows bigint, offset double")


def train_forest_model(spark: SparkSession, rows: DataFrame, model_path: str, model_id: int,
                       trees: int = 100, sample_size: int = 256, contamination: float = 0.01,
                       seed: int = SEED) -> DataFrame:
    """Draw, fit, calibrate and save a forest; one summary row.

    Saved under ``model_path`` (node and parameter tables), then reloaded so
    the summary reflects exactly what scoring jobs will read.
    """
    train = fo.training_set(rows, 10_000, 100, seed).cache()
    nodes, psi, n = fo.forest_fit(train, trees, sample_size, seed)
    model = fo.ForestModel(model_id, trees, psi, 0.0, contamination, nodes)
    steps = fo.scoring_steps(model)
    offset, _ = fo.forest_calibrate(train, model, contamination, steps)
    save_forest(spark, model.with_offset(offset), model_path)
    saved = load_forest(spark, model_path, model_id)
    flagged = fo.forest_predict(train.select("amount"), saved, steps).where("is_anomaly").count()
    train.unpersist()
    return spark.createDataFrame(
        [(model_id, trees, psi, contamination, saved.offset, n, flagged)],
        "model_id int, trees int, sample_size int, contamination double, offset double, "
        "training_rows bigint, flagged_rows bigint")


def forest_model_training(spark: SparkSession, tables: str) -> DataFrame:
    """Train a new forest on stored location rows and save it under a new model id."""
    existing = read_table(spark, tables, "forest_models").agg(F.max("model_id")).first()[0] or 0
    path = new_run_dir(spark, "forest-models")
    return train_forest_model(spark, _location(spark, tables), path, int(existing) + 1)


def _saved_nodes(model: fo.ForestModel, *parameters: str) -> DataFrame:
    """The nodes of a loaded model, with the given parameters on every row."""
    return model.nodes.select(F.lit(model.model_id).alias("model_id"), "tree_id", "node_id", "feature", "split", "size",
                              "depth", *[F.lit(getattr(model, p)).alias(p) for p in parameters])


def train_merchant_forest(spark: SparkSession, rows: DataFrame, model_path: str, model_id: int, trees: int = 100,
                          sample_size: int = 256, contamination: float = 0.01, seed: int = SEED) -> DataFrame:
    """Fit a forest on the amounts of stored merchant rows, calibrate it on all of them and save it.

    Rows are drawn by their store key.  Returns the saved model's nodes.
    """
    amounts = rows.select(F.struct("id", "timestamp").alias("key"), F.col("amount").cast("double").alias("amount"))
    nodes, psi, _ = fo.forest_fit(amounts, trees, sample_size, seed, key="key")
    model = fo.ForestModel(model_id, trees, psi, 0.0, contamination, nodes)
    offset, _ = fo.forest_calibrate(amounts, model, contamination)
    save_forest(spark, model.with_offset(offset), model_path)
    return _saved_nodes(load_forest(spark, model_path, model_id), "sample_size", "offset")


def merchant_forest_training(spark: SparkSession, tables: str) -> DataFrame:
    """Train a forest on the stored merchant amounts and save it under a new model id."""
    last = read_table(spark, tables, "forest_models").agg(F.max("model_id")).first()[0] or 0
    return train_merchant_forest(spark, read_table(spark, tables, "scored_merchant"),
                                 new_run_dir(spark, "merchant-forest"), int(last) + 1)


def train_joint_forest(spark: SparkSession, rows: DataFrame, features: tuple[str, ...], model_path: str, model_id: int,
                       trees: int = 100, sample_size: int = 256, contamination: float = 0.01, seed: int = SEED) -> DataFrame:
    """Fit, calibrate and save a forest over several features, then score ``rows`` with the saved model.

    Payments that are unusual only in combination, such as a large amount at
    an odd hour, stand out from such a forest and not from one per feature.
    """
    nodes, psi, _ = fo.forest_fit(rows, trees, sample_size, seed, feature=features)
    model = fo.ForestModel(model_id, trees, psi, 0.0, contamination, nodes, features)
    save_forest(spark, model.with_offset(fo.joint_offset(rows, model, contamination)), model_path)
    saved = load_forest(spark, model_path, model_id)
    return fo.score_by_tree_walk(rows, saved, list(saved.features)).withColumn(
        "is_anomaly", F.coalesce(F.col("anomaly_score") < 0, F.lit(False)))


def rolling_forest_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise model 1's scores per day, then take each trailing week's offset from the stored summaries."""
    path = new_run_dir(spark, "score-summaries")
    renew_summaries(_location(spark, tables), saved_model(spark, tables), path)
    return rolling_offsets(read_store(spark, path))


def forest_model_store(spark: SparkSession, tables: str) -> DataFrame:
    """Save model 1 as node and parameter tables, load it back with validation."""
    model = saved_model(spark, tables)
    path = new_run_dir(spark, "forest-store")
    save_forest(spark, model, path)
    return _saved_nodes(load_forest(spark, path, MODEL_ID), "trees", "sample_size", "offset")


def scorer_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Threshold flags against model 1's flags over finite stored amounts."""
    rows = _location(spark, tables).select("amount")
    return _agreement(fo.forest_predict(rows, saved_model(spark, tables)))


def forest_flag_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Model 1's flags against the planted-outlier location label."""
    rows = _location(spark, tables).select("amount", "location")
    return flag_quality(fo.forest_predict(rows, saved_model(spark, tables)))


# Reference SQL (DuckDB dialect): walks every tree of model 1 node by node with
# a recursive query -- an independent check of the step-function scorer.

_FOREST_WALK = """
WITH RECURSIVE
params AS (SELECT trees, sample_size, "offset" FROM forest_models WHERE model_id = 1),
nodes AS (SELECT * FROM forest_nodes WHERE model_id = 1),
rows AS (SELECT id, amount FROM scored_location WHERE amount IS NOT NULL AND NOT isnan(amount)),
walk(id, tree_id, node_id, x) AS (
  SELECT r.id, t.tree_id, 1, r.amount FROM rows r, (SELECT DISTINCT tree_id FROM nodes) t
  UNION ALL
  SELECT w.id, w.tree_id, CASE WHEN w.x < n.split THEN 2 * w.node_id ELSE 2 * w.node_id + 1 END, w.x
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.split IS NOT NULL),
leaf AS (
  SELECT w.id, n.depth + CASE WHEN n.size <= 1 THEN 0.0 WHEN n.size = 2 THEN 1.0
         ELSE 2.0 * (ln(n.size - 1) + 0.5772156649) - 2.0 * (n.size - 1) / n.size END AS h
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.split IS NULL),
cn AS (SELECT CASE WHEN sample_size <= 1 THEN 0.0 WHEN sample_size = 2 THEN 1.0
              ELSE 2.0 * (ln(sample_size - 1) + 0.5772156649) - 2.0 * (sample_size - 1) / sample_size
              END AS c, trees, "offset" FROM params),
raw AS (SELECT id, -pow(2.0, -(sum(h) / max(trees)) / max(c)) AS raw, max("offset") AS "offset"
        FROM leaf, cn GROUP BY id),
scored AS (SELECT l.id, l.amount, l.location, raw.raw, raw.raw - raw."offset" AS anomaly_score
           FROM scored_location l LEFT JOIN raw USING (id))
"""

FOREST_SCORE_SQL = _FOREST_WALK + "SELECT id, anomaly_score FROM scored"

FOREST_PREDICT_SQL = _FOREST_WALK + """
SELECT id, anomaly_score, coalesce(anomaly_score < 0, false) AS is_anomaly FROM scored"""

FOREST_CALIBRATE_SQL = _FOREST_WALK + """
SELECT 1 AS model_id, count(*)::BIGINT AS rows, quantile_cont(round(raw, 12), 0.01) AS "offset"
FROM scored WHERE amount IS NOT NULL AND NOT isnan(amount)"""

SCORER_AGREEMENT_SQL = _FOREST_WALK + """,
flags AS (SELECT amount > 1000.0 AS threshold_flag, anomaly_score < 0 AS forest_flag FROM scored
          WHERE amount IS NOT NULL AND NOT isnan(amount)),
cells AS (SELECT * FROM (VALUES (false, false), (false, true), (true, false), (true, true))
          v(threshold_flag, forest_flag))
SELECT c.threshold_flag, c.forest_flag, count(f.threshold_flag)::BIGINT AS rows
FROM cells c LEFT JOIN flags f
  ON f.threshold_flag = c.threshold_flag AND f.forest_flag = c.forest_flag
GROUP BY c.threshold_flag, c.forest_flag"""

FOREST_FLAG_QUALITY_SQL = _FOREST_WALK + """,
lab AS (SELECT upper(trim(location)) = 'UNVERIFIED/RISK' AS label, anomaly_score < 0 AS pred
        FROM scored WHERE amount IS NOT NULL AND NOT isnan(amount) AND location IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE label AND pred)::BIGINT AS true_pos,
             count(*) FILTER (WHERE NOT label AND pred)::BIGINT AS false_pos,
             count(*) FILTER (WHERE label AND NOT pred)::BIGINT AS false_neg,
             count(*) FILTER (WHERE NOT label AND NOT pred)::BIGINT AS true_neg FROM lab)
SELECT true_pos, false_pos, false_neg, true_neg,
       CASE WHEN true_pos + false_pos > 0 THEN true_pos / (true_pos + false_pos) END AS precision,
       CASE WHEN true_pos + false_neg > 0 THEN true_pos / (true_pos + false_neg) END AS recall
FROM c"""

ROLLING_FOREST_OFFSETS_SQL = _FOREST_WALK + """,
day AS (SELECT (l."timestamp" AT TIME ZONE 'UTC')::DATE AS d, round(raw.raw, 12) AS raw FROM scored_location l JOIN raw USING (id)
        WHERE l."timestamp" IS NOT NULL AND isfinite(l.amount))
SELECT e.d AS event_date, count(*)::BIGINT AS row_count, quantile_disc(day.raw, 0.01) AS "offset"
FROM (SELECT DISTINCT d FROM day) e JOIN day ON day.d BETWEEN e.d - 6 AND e.d GROUP BY e.d"""
