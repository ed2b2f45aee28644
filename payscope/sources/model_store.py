"""Saving and loading forest models as Parquet tables (no pickled objects).

Layout under a model folder: ``params/model_id=K`` (one parameter row) and
``nodes/model_id=K`` (the node table).  Writing uses dynamic partition
overwrite, so re-saving a model replaces exactly that model's folders.
Loading validates the tree structure with Spark aggregates before any
scoring job can use a broken model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators.forest import ForestModel

NODE_COLUMNS = ("tree_id", "node_id", "feature", "split", "size", "depth")


def save_forest(spark: SparkSession, model: ForestModel, path: str) -> None:
    """Write the model's parameter row and node table under ``path``."""
    params = spark.createDataFrame(
        [(model.model_id, model.trees, model.sample_size, model.contamination, model.offset,
          list(model.features), dt.datetime.now(dt.timezone.utc))],
        "model_id int, trees int, sample_size int, contamination double, offset double, "
        "features array<string>, trained_at timestamp")
    (params.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("model_id").parquet(f"{path}/params"))
    nodes = model.nodes.select(*NODE_COLUMNS).withColumn("model_id", F.lit(model.model_id))
    (nodes.repartition(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("model_id").parquet(f"{path}/nodes"))


def validate_forest(nodes: DataFrame, trees: int) -> None:
    """Raise ``ValueError`` unless every tree is complete and well formed.

    Checks: ``trees`` distinct trees, each with root 1; every node with a
    split has both children ``2n`` and ``2n+1``; no leaf has children; no
    node other than the root lacks a parent.
    """
    n = nodes.select("tree_id", "node_id", F.col("split").isNotNull().alias("inner"))
    roots = n.where(F.col("node_id") == 1).select("tree_id").distinct().count()
    tree_count = n.select("tree_id").distinct().count()
    if roots != trees or tree_count != trees:
        raise ValueError(f"expected {trees} trees with root 1, found {tree_count} trees, {roots} roots")
    children = (n.where(F.col("node_id") > 1)
                .select("tree_id", F.shiftright("node_id", 1).alias("node_id"), F.col("node_id").alias("child"))
                .groupBy("tree_id", "node_id").agg(F.count_distinct("child").alias("kids"), F.count("child").alias("rows")))
    joined = n.join(children, ["tree_id", "node_id"], "full")
    broken = joined.where(
        F.col("inner").isNull()
        | (F.col("inner") & (F.coalesce(F.col("kids"), F.lit(0)) != 2))
        | (F.col("kids") != F.col("rows"))
        | (~F.col("inner") & F.col("kids").isNotNull())).limit(1).count()
    if broken:
        raise ValueError("forest has nodes with missing children, children of leaves or orphans")


def load_forest(spark: SparkSession, path: str, model_id: int) -> ForestModel:
    """Read one saved model back and validate its structure."""
    params = spark.read.parquet(f"{path}/params").where(F.col("model_id") == model_id).first()
    if params is None:
        raise ValueError(f"no saved forest {model_id} under {path}")
    nodes = (spark.read.parquet(f"{path}/nodes").where(F.col("model_id") == model_id)
             .select(*NODE_COLUMNS))
    validate_forest(nodes, int(params["trees"]))
    return ForestModel(model_id, int(params["trees"]), int(params["sample_size"]),
                       float(params["offset"]), float(params["contamination"]), nodes, tuple(params["features"]))
