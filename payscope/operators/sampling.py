"""Seeded draws of a fixed number of rows, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPAN = 2.0 ** 64
_LOW = -(2 ** 63)


def draw_rows(df: DataFrame, k: int, seed: int, key: str, hash_col: Column | None = None) -> DataFrame:
    """The ``k`` rows with the smallest ``xxhash64(seed, key)`` (ties by key); all rows if fewer.

    A plain ``orderBy(...).limit(k)`` sends every partition's k best rows to
    one task.  Instead the hash, uniform over 64 bits, is cut at the level
    that keeps about ``1.1 k`` rows of the ``n`` counted; only those
    candidates are ranked.  If fewer than ``k`` pass (rare), the cut is
    widened.  The result is exactly the k smallest: every row below the cut
    is a candidate.
    """
    h = hash_col if hash_col is not None else F.xxhash64(F.lit(seed), F.col(key))
    hashed = df.withColumn("_draw", h)
    n = hashed.count()
    if n <= k:
        return hashed.drop("_draw")
    share = min(1.0, (1.1 * k + 100) / n)
    while True:
        cut = _LOW + int(share * _SPAN) if share < 1.0 else None
        candidates = hashed if cut is None else hashed.where(F.col("_draw") < F.lit(cut))
        if cut is None or candidates.count() >= k:
            break
        share *= 2
    return candidates.orderBy("_draw", key).limit(k).drop("_draw")


def draw_per_group(df: DataFrame, sizes: dict, seed: int, key: str, group: str) -> DataFrame:
    """What :func:`draw_rows` draws from each group named in ``sizes`` (group value: rows), in common passes."""
    hashed = df.withColumn("_draw", F.xxhash64(F.lit(seed), F.col(key)))

    def counted(rows: DataFrame) -> dict:
        found = {r[0]: r[1] for r in rows.groupBy(group).agg(F.count(F.lit(1))).collect()}
        return {g: found.get(g, 0) for g in sizes}

    there = counted(hashed)
    share = {g: (1.1 * k + 100) / max(there[g], 1) for g, k in sizes.items()}
    while True:
        below = F.lit(False)
        for g, s in share.items():
            cut = F.lit(True) if s >= 1.0 else F.col("_draw") < F.lit(_LOW + int(s * _SPAN))
            below = below | ((F.col(group) == F.lit(g)) & cut)
        candidates = hashed.where(below)
        got = counted(candidates)
        short = [g for g, k in sizes.items() if got[g] < min(k, there[g])]
        if not short:
            break
        share |= {g: 2 * share[g] for g in short}
    wanted = F.lit(0)
    for g, k in sizes.items():
        wanted = F.when(F.col(group) == F.lit(g), k).otherwise(wanted)
    rank = F.row_number().over(Window.partitionBy(group).orderBy("_draw", key))
    return candidates.withColumn("_rank", rank).where(F.col("_rank") <= wanted).drop("_draw", "_rank")
