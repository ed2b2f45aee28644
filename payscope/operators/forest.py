"""Isolation forest on Spark: fit, calibrate, score.

A saved forest is a node table (``tree_id, node_id, feature, split, size,
depth``; root 1, children ``2n`` / ``2n+1``, ``x < split`` goes left) and a
parameter row (``trees, sample_size, offset``).  For amount ``x`` each tree
gives a path length ``h = leaf depth + c(leaf size)``; the raw score is
``-2^(-mean(h) / c(sample_size))`` and the decision value is
``raw - offset`` (lower is more anomalous; below zero is flagged).

Scoring one feature never walks trees per row.  Each leaf covers an
interval of amounts, found from its ancestors' splits with one join; the
forest's mean path length is constant between consecutive split values, so
the whole model collapses to a step function with at most
``trees * (sample_size - 1) + 1`` steps, built once from the model-sized
node table.  Rows are placed on a step with
``Bucketizer`` (a JVM binary search) and read its raw score through a
broadcast join of the step table, whose size the model bounds.  Nothing in
the hot path runs Python, and it works unchanged on streams.

Fitting samples ``trees x sample_size`` rows by hash (bounded top-k) and
grows the trees in parallel, one ``applyInPandas`` group of ``sample_size``
rows per tree.  Split points come from ``md5(seed:tree:node)``, so a seed
gives the same forest whatever the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.operators.sampling import draw_per_group, draw_rows
from payscope.operators.stats import kth_smallest
from payscope.session import ensure_checkpoint_dir

EULER_GAMMA = 0.5772156649


def c_factor(n: float) -> float:
    """Average path length of an unsuccessful search in a binary tree of ``n`` rows."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER_GAMMA) - 2.0 * (n - 1) / n


@dataclass
class ForestModel:
    """A saved forest: its parameters and node table."""

    model_id: int
    trees: int
    sample_size: int
    offset: float
    contamination: float
    nodes: DataFrame
    features: tuple[str, ...] = ("amount",)

    def with_offset(self, offset: float) -> "ForestModel":
        return replace(self, offset=offset)


def model_from_tables(models: DataFrame, nodes: DataFrame, model_id: int) -> ForestModel:
    """Pick one model out of a parameter table and a node table."""
    row = models.where(F.col("model_id") == model_id).first()
    if row is None:
        raise ValueError(f"forest model {model_id} not found")
    features = list(row["features"]) if "features" in row.asDict() and row["features"] else ["amount"]
    if len(features) != 1:
        raise ValueError("the step-function scorer handles one feature; use score_by_tree_walk")
    node_rows = nodes.where(F.col("model_id") == model_id).select(
        "tree_id", "node_id", "feature", "split", "size", "depth")
    return ForestModel(int(row["model_id"]), int(row["trees"]), int(row["sample_size"]),
                       float(row["offset"]), float(row["contamination"]), node_rows)


# ---------------------------------------------------------------- step function

def leaf_intervals(node_rows) -> list[tuple[float, float, float]]:
    """``(lo, hi, h)`` of every reachable leaf: amounts in ``[lo, hi)`` end there.

    Walks each tree from node 1; a walk stops at the first node without a
    split, so nodes below such a node (or below a missing node) are never
    reached.  ``h`` is the leaf's depth plus ``c(size)``.
    """
    trees: dict[int, dict[int, tuple]] = {}
    for r in node_rows:
        trees.setdefault(r["tree_id"], {})[r["node_id"]] = (r["split"], r["size"], r["depth"])
    out = []
    for nodes in trees.values():
        pending = [(1, float("-inf"), float("inf"))]
        while pending:
            node, lo, hi = pending.pop()
            if node not in nodes:
                continue
            split, size, depth = nodes[node]
            if split is None:
                out.append((lo, hi, float(depth) + c_factor(size)))
            else:
                pending.append((2 * node, lo, min(hi, split)))
                pending.append((2 * node + 1, max(lo, split), hi))
    return out


@dataclass
class ScoringSteps:
    """A forest's step function, small enough for every executor.

    Step ``i`` covers ``[lowers[i], lowers[i+1])`` with raw score ``raws[i]``;
    ``lowers[0]`` is -inf.  ``table`` holds the same steps as a DataFrame.
    """

    lowers: list[float]
    raws: list[float]
    table: DataFrame


def scoring_steps(model: ForestModel) -> ScoringSteps:
    """Collapse the forest into its step function over the single feature.

    The node table is model-sized (at most ``trees x (2 x sample_size - 1)``
    rows, checked here), so it is read to the driver once.  Each leaf adds
    its path length on ``[lo, hi)``; a sweep over the sorted bounds gives the
    total per step, at most ``trees x (sample_size - 1) + 1`` steps.
    """
    bound = model.trees * (2 * max(model.sample_size, 1) - 1)
    rows = model.nodes.select("tree_id", "node_id", "split", "size", "depth").limit(bound + 1).collect()
    if len(rows) > bound:
        raise ValueError(f"node table has more than {bound} rows for {model.trees} trees")
    delta: dict[float, float] = {}
    for lo, hi, h in leaf_intervals(rows):
        delta[lo] = delta.get(lo, 0.0) + h
        if hi != float("inf"):
            delta[hi] = delta.get(hi, 0.0) - h
    delta.setdefault(float("-inf"), 0.0)
    lowers = sorted(delta)
    norm = c_factor(model.sample_size)
    total, raws = 0.0, []
    for pos in lowers:
        total += delta[pos]
        raws.append(-(2.0 ** (-(total / model.trees) / norm)) if norm else -1.0)
    spark = model.nodes.sparkSession
    table = spark.createDataFrame([(i, lowers[i], raws[i]) for i in range(len(lowers))],
                                  "step int, lower double, raw double")
    return ScoringSteps(lowers, raws, table)


def raw_score(df: DataFrame, steps: ScoringSteps, feature: str = "amount",
              out: str = "raw_score") -> DataFrame:
    """Add the raw isolation score of ``feature``; null for null or NaN input."""
    splits = [float("-inf")] + steps.lowers[1:] + [float("inf")]
    bucket_col = f"_{out}_step"
    x = f"_{out}_x"
    prepared = df.withColumn(x, F.col(feature).cast("double"))
    if len(splits) >= 3:
        bucketed = Bucketizer(splits=splits, inputCol=x, outputCol=bucket_col,
                              handleInvalid="keep").transform(prepared)
    else:
        bucketed = prepared.withColumn(bucket_col, F.when(~F.isnan(F.col(x)), F.lit(0.0)))
    lookup = F.broadcast(steps.table.select(F.col("step").cast("double").alias(bucket_col),
                                            F.col("raw").alias(out)))
    scored = bucketed.join(lookup, bucket_col, "left")
    return scored.drop(bucket_col, x)


def forest_score(df: DataFrame, model: ForestModel, steps: ScoringSteps | None = None,
                 feature: str = "amount", out: str = "anomaly_score") -> DataFrame:
    """Add the decision value ``raw - offset``; lower is more anomalous."""
    steps = steps or scoring_steps(model)
    scored = raw_score(df, steps, feature, "_raw")
    return scored.withColumn(out, F.col("_raw") - F.lit(model.offset)).drop("_raw")


def forest_predict(df: DataFrame, model: ForestModel, steps: ScoringSteps | None = None,
                   feature: str = "amount") -> DataFrame:
    """Decision value plus ``is_anomaly`` (value below zero; null gives false)."""
    scored = forest_score(df, model, steps, feature)
    return scored.withColumn("is_anomaly", F.coalesce(F.col("anomaly_score") < 0, F.lit(False)))


def timed_forest_score(df: DataFrame, model: ForestModel, steps: ScoringSteps | None = None,
                       feature: str = "amount") -> DataFrame:
    """:func:`forest_predict` plus ``latency_ms``: batch scoring time per row.

    Timing needs the scoring code inside the measured region, so this path
    scores each Arrow batch with NumPy (``searchsorted`` on the same step
    function the JVM path uses) and stamps every row of the batch with the
    elapsed milliseconds divided by the batch's row count, to 3 decimals.
    """
    import numpy as np

    steps = steps or scoring_steps(model)
    lowers = np.asarray(steps.lowers[1:], dtype="float64")
    raws = np.asarray(steps.raws, dtype="float64")
    offset = float(model.offset)
    base = df.drop(*[c for c in ("anomaly_score", "is_anomaly", "latency_ms") if c in df.columns])
    schema = T.StructType(base.schema.fields + [
        T.StructField("anomaly_score", T.DoubleType()), T.StructField("is_anomaly", T.BooleanType()),
        T.StructField("latency_ms", T.DoubleType())])
    names = [f.name for f in schema.fields]

    def score_batches(batches):
        import time

        for pdf in batches:
            started = time.perf_counter()
            x = pdf[feature].astype("float64").to_numpy()
            idx = np.searchsorted(lowers, x, side="right")
            value = raws[np.minimum(idx, len(raws) - 1)] - offset
            value = np.where(np.isnan(x), np.nan, value)
            elapsed = (time.perf_counter() - started) * 1000.0
            per_row = round(elapsed / max(len(pdf), 1), 3)
            pdf["anomaly_score"] = value
            pdf["is_anomaly"] = ~np.isnan(value) & (value < 0)
            pdf["latency_ms"] = per_row
            yield pdf[names]

    return base.mapInPandas(score_batches, schema)


def score_by_tree_walk(df: DataFrame, model: ForestModel, features: list[str],
                       out: str = "anomaly_score") -> DataFrame:
    """Decision value by walking every tree, for forests over several features.

    Each Arrow batch walks all trees level by level with vectorised NumPy
    indexing into dense per-tree node arrays (node ids below
    ``2^(depth+1)``), so the cost is rows x trees x depth array operations.
    """
    import numpy as np

    rows = model.nodes.select("tree_id", "node_id", "feature", "split", "size", "depth").collect()
    max_node = max(r["node_id"] for r in rows) + 1
    trees = model.trees
    feat = np.full((trees, max_node), -1, dtype="int64")
    split = np.full((trees, max_node), np.nan)
    path = np.zeros((trees, max_node))
    for r in rows:
        t, n = r["tree_id"], r["node_id"]
        if r["split"] is not None:
            feat[t, n] = r["feature"] if r["feature"] is not None else 0
            split[t, n] = r["split"]
        path[t, n] = r["depth"] + c_factor(r["size"])
    max_depth = max(r["depth"] for r in rows)
    norm = c_factor(model.sample_size)
    offset = float(model.offset)

    @F.pandas_udf("double")
    def walk(vectors: pd.Series) -> pd.Series:
        x = np.array(vectors.tolist(), dtype="float64").reshape(len(vectors), -1)
        bad = np.isnan(x).any(axis=1)
        total = np.zeros(len(x))
        for t in range(trees):
            node = np.ones(len(x), dtype="int64")
            for _ in range(max_depth):
                f = feat[t, node]
                inner = f >= 0
                v = x[np.arange(len(x)), np.where(inner, f, 0)]
                go_right = ~(v < split[t, node])
                node = np.where(inner, 2 * node + go_right, node)
            total += path[t, node]
        raw = -np.power(2.0, -(total / trees) / norm)
        return pd.Series(np.where(bad, np.nan, raw - offset))

    vector = F.array(*[F.col(c).cast("double") for c in features])
    return df.withColumn(out, walk(vector))


# ---------------------------------------------------------------- training

def training_set(df: DataFrame, n_normal: int = 10_000, n_anomalous: int = 100, seed: int = 42,
                 key: str = "id", amount: str = "amount", location: str = "location",
                 outlier_label: str = "UNVERIFIED/RISK") -> DataFrame:
    """Up to ``n_normal`` city rows and ``n_anomalous`` outlier rows, drawn by seeded hash.

    Each side keeps the rows with the smallest ``xxhash64(seed, key)``
    (:func:`draw_per_group`: a hash cut, then a ranking of about 1.1 x the
    wanted rows), so a seed draws the same rows whatever the partitioning.
    Output keeps ``key`` and ``amount``; the label is not carried.
    """
    a = F.col(amount)
    label = F.upper(F.trim(F.col(location))) == F.lit(outlier_label)
    usable = df.where(F.col(location).isNotNull() & a.isNotNull() & ~F.isnan(a)).select(
        key, amount, label.alias("_label"))
    return draw_per_group(usable, {False: n_normal, True: n_anomalous}, seed, key, "_label").select(key, amount)


def forest_fit(train: DataFrame, trees: int = 100, sample_size: int = 256, seed: int = 42,
               key: str = "id", feature: str | Sequence[str] = "amount") -> tuple[DataFrame, int, int]:
    """Grow an isolation forest; returns ``(node table, sample size psi, training rows n)``.

    Non-finite values are dropped; fewer than two remaining rows fail.  Each
    tree draws ``psi = min(sample_size, n)`` rows without replacement by
    seeded hash rank.  A node is a leaf with one row, with all rows equal, or
    at depth ceil(log2 psi); otherwise it splits at ``p`` uniform with
    ``min < p <= max``, drawn from ``md5(seed:tree:node)``.  With several
    features, each split takes one of those that vary in its node at random.

    Trees grow in parallel with ``groupBy("tree_id").applyInPandas``: every
    group holds exactly ``psi`` rows, a bound set by ``sample_size``, never
    by the data volume.  The draws depend only on the seed, tree and node,
    so a seed gives the same forest whatever the partitioning.
    """
    names = [feature] if isinstance(feature, str) else list(feature)
    rows = train.select(F.col(key).alias("_key"), F.array(*[F.col(c).cast("double") for c in names]).alias("x")).where(
        F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))))
    n = rows.count()
    if n < 2:
        raise ValueError(f"need at least two finite training rows, got {n}")
    psi = min(sample_size, n)
    max_depth = math.ceil(math.log2(psi)) if psi > 1 else 0
    pool_size = min(n, trees * psi)
    pool = rows
    if pool_size < n:
        pool = draw_rows(rows, pool_size, seed, "_key")
    per_tree = pool.select("_key", "x", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree_id"))
    draw = Window.partitionBy("tree_id").orderBy(
        F.xxhash64(F.lit(seed), F.col("tree_id"), F.col("_key")), F.col("_key"))
    sample = (per_tree.withColumn("_r", F.row_number().over(draw)).where(F.col("_r") <= psi)
              .select("tree_id", "x"))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        import hashlib

        import numpy as np

        tree = int(pdf["tree_id"].iloc[0])
        out = []
        pending = [(1, 0, np.stack(pdf["x"].to_list()).astype("float64"))]
        while pending:
            node, depth, values = pending.pop()
            low, high, size = values.min(axis=0), values.max(axis=0), len(values)
            varying = np.flatnonzero(low < high)
            if depth >= max_depth or size == 1 or not len(varying):
                out.append((tree, node, None, None, size, depth))
                continue
            digest = hashlib.md5(f"{seed}:{tree}:{node}".encode()).hexdigest()
            u = int(digest[:13], 16) / float(16 ** 13)
            chosen = int(varying[int(digest[13:], 16) % len(varying)])
            lo, hi = float(low[chosen]), float(high[chosen])
            p = lo + (hi - lo) * (1.0 - u)
            p = hi if p <= lo else min(p, hi)
            out.append((tree, node, chosen, p, size, depth))
            left = values[:, chosen] < p
            pending.append((2 * node, depth + 1, values[left]))
            pending.append((2 * node + 1, depth + 1, values[~left]))
        frame = pd.DataFrame(out, columns=["tree_id", "node_id", "feature", "split", "size", "depth"])
        frame["feature"] = frame["feature"].astype("Int32")
        return frame

    nodes = sample.groupBy("tree_id").applyInPandas(
        grow, "tree_id int, node_id int, feature int, split double, size int, depth int")
    ensure_checkpoint_dir(train.sparkSession)
    return nodes.checkpoint(eager=True), psi, n


def _quantile_from_counts(hist: DataFrame, value: str, q: float, n: int) -> float:
    """Linear-interpolated ``q`` quantile from a small histogram.

    ``hist`` has the ordering key ``value``, the count ``_n`` and the value
    to interpolate, ``_value``.
    """
    pos = q * (n - 1)
    lo_rank = math.floor(pos)
    hi_rank = min(lo_rank + 1, n - 1)
    frac = pos - lo_rank
    running = hist.withColumn("_cum", F.sum("_n").over(
        Window.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)))

    def at(rank: int) -> float:
        row = running.where(F.col("_cum") > rank).orderBy(value).select("_value").first()
        return float(row[0])

    v_lo, v_hi = at(lo_rank), at(hi_rank)
    return v_lo + frac * (v_hi - v_lo)


def forest_calibrate(train: DataFrame, model: ForestModel, contamination: float = 0.01,
                     steps: ScoringSteps | None = None, feature: str = "amount") -> tuple[float, int]:
    """Exact ``contamination`` quantile of the raw scores of ``train``: ``(offset, n)``.

    Raw scores take one value per step, so rows are counted per step (a
    map-side combined aggregate), then the quantile is read off that
    model-sized histogram.  Raw values are rounded to 12 decimals to order
    them, as near-equal steps would otherwise order by their last bits; the
    interpolation uses each rounded group's smallest exact score, so a step
    tied at the offset scores exactly zero rather than flipping on its last
    bits.
    """
    steps = steps or scoring_steps(model)
    x = F.col(feature).cast("double")
    finite = train.where(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    scored = raw_score(finite.select(x.alias(feature)), steps, feature, "_raw")
    hist = (scored.groupBy(F.round("_raw", 12).alias("_r"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min("_raw").alias("_value")).cache())
    n = hist.agg(F.sum("_n")).first()[0] or 0
    if n == 0:
        raise ValueError("no finite training rows to calibrate on")
    offset = _quantile_from_counts(hist, "_r", contamination, int(n))
    hist.unpersist()
    return offset, int(n)


def joint_offset(train: DataFrame, model: ForestModel, contamination: float = 0.01) -> float:
    """``contamination`` quantile of the raw scores of a forest over several features.

    Scores are cut off after 12 decimals, so that no row tied at the offset
    lies below it.  The two neighbouring scores are found from counts per
    bucket, never by sorting all rows in one task.
    """
    raw = score_by_tree_walk(train, model.with_offset(0.0), list(model.features), "_raw").where(~F.isnan("_raw"))
    units = raw.select(F.lit(0).alias("_all"), F.floor(F.col("_raw") * 1e12).alias("_units")).persist()
    n = units.count()
    if not n:
        raise ValueError("no training rows to calibrate on")
    place = contamination * (n - 1)
    low, high = (kth_smallest(units, ["_all"], "_units", F.lit(min(rank, n)), 1_000_000).first()["kth"] / 1e12
                 for rank in (math.floor(place) + 1, math.floor(place) + 2))
    units.unpersist()
    return low + (place - math.floor(place)) * (high - low)


def forest_offset_approx(train: DataFrame, model: ForestModel, contamination: float = 0.01,
                         accuracy: int = 10_000, steps: ScoringSteps | None = None,
                         feature: str = "amount") -> tuple[float, int]:
    """Approximate calibration with ``percentile_approx`` (rank error <= n / accuracy)."""
    steps = steps or scoring_steps(model)
    x = F.col(feature).cast("double")
    finite = train.where(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    scored = raw_score(finite.select(x.alias(feature)), steps, feature, "_raw")
    row = scored.agg(F.percentile_approx(F.round("_raw", 12), contamination, accuracy).alias("v"),
                     F.count(F.lit(1)).alias("n")).first()
    if not row["n"]:
        raise ValueError("no finite training rows to calibrate on")
    return float(row["v"]), int(row["n"])
