"""Serial ids and exact order statistics against brute force."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from payscope.operators.ids import assign_ids


def test_assign_ids_consecutive_and_stable(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(0, 50), p, o) for p in range(3) for o in range(200)]
    df = spark.createDataFrame(rows, "ts long, partition int, offset long")
    order = sorted(rows)
    want = {(p, o): 101 + i for i, (_, p, o) in enumerate(order)}
    for parts in (1, 4, 9):
        got = assign_ids(df.repartition(parts), ["ts", "partition", "offset"], 101).collect()
        assert {(r["partition"], r["offset"]): r["id"] for r in got} == want


def test_draw_rows_equals_full_ranking(spark):
    from payscope.operators.sampling import draw_rows

    df = spark.range(0, 20000).withColumnRenamed("id", "key")
    ranked = [r["key"] for r in df.orderBy(F.xxhash64(F.lit(42), F.col("key")), "key").limit(700)
              .collect()]
    for parts in (1, 6):
        got = [r["key"] for r in draw_rows(df.repartition(parts), 700, 42, "key").collect()]
        assert sorted(got) == sorted(ranked)
    assert draw_rows(df.limit(5), 700, 42, "key").count() == 5
