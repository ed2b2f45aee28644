"""Mixing sources to target weights by subset-sum budget fitting.

Each source gets a word budget.  Whole passes over the source use up most of
it; the rest is met by a subset of documents whose sizes add up to the
remainder.  Documents are counted by exact size, most of the remainder is
spread over the sizes in proportion, and a bounded-knapsack programme over
the counts left fits the last stretch.  Which documents of a size are taken
follows a seeded order, so reruns agree.

Nulls and ties: a null text has size 0, a null source is a source of its own
(last in order), repeated rows count as separate documents, and an empty
table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.llm.staging import seeded, staged

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_COPIES = 2
BUCKETS = 64
FIT_WINDOW = 1 << 16
MIXED = ("size", "source_size", "target", "taken", "copies")


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   copies: int = MAX_COPIES) -> DataFrame:
    """Word budget per source from ``(source, source_size)`` rows, one per source.

    Sources in code point order weigh ``weights`` in turn and share ``share``
    of all words; no target exceeds ``copies`` times its source's size, and
    what is cut off goes to the others by weight.  The common level (words
    per unit of weight) is the largest one found when sources are capped in
    the order in which they fill up.
    """
    every = Window.partitionBy(F.lit(0))
    order = every.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    fill = every.orderBy("full_at", F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = (totals
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
              .withColumn("cap", F.lit(float(copies)) * F.col("source_size"))
              .withColumn("full_at", F.col("cap") / F.col("weight"))
              .withColumn("level", (F.lit(share) * F.sum("source_size").over(every)
                                    - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / F.sum("weight").over(onward)))
    level = F.max("level").over(every)
    return levels.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def fit_counts(sizes: np.ndarray, counts: np.ndarray, budget: int, window: int = FIT_WINDOW) -> np.ndarray:
    """How many documents of each size to take so that their words come nearest to ``budget``.

    Sizes are taken in proportion first, leaving at least part of ``window``
    words open where the counts allow; then every reachable sum of the
    remaining documents up to the open words is computed (bounded knapsack
    over counts split into powers of two) and the nearest one is taken.
    """
    take = np.zeros(len(sizes), np.int64)
    total = int((sizes * counts).sum())
    if budget <= 0 or total == 0:
        return take
    if budget >= total:
        return counts.copy()
    bulk = max(0, budget - window // 2)
    take = np.minimum(counts, (counts.astype(float) * (bulk / total)).astype(np.int64))
    open_words = budget - int((sizes * take).sum())
    for i in np.argsort(-sizes, kind="stable"):
        if open_words <= window:
            break
        more = min(int(counts[i] - take[i]), (open_words - window // 2) // int(sizes[i])) if sizes[i] else 0
        if more > 0:
            take[i] += more
            open_words -= more * int(sizes[i])
    left = counts - take
    limit = open_words + int(sizes[left > 0].max(initial=0))
    reached = np.full(limit + 1, -1, np.int32)
    reached[0] = len(sizes)
    parts = []
    for i in np.flatnonzero((left > 0) & (sizes > 0) & (sizes <= limit)):
        rest, step = min(int(left[i]), limit // int(sizes[i])), 1
        while rest > 0 and reached[open_words] < 0:
            n = min(step, rest)
            jump = n * int(sizes[i])
            new = np.flatnonzero((reached[:limit + 1 - jump] >= 0) & (reached[jump:] < 0)) + jump
            reached[new] = len(parts)
            parts.append((i, n, jump))
            rest, step = rest - n, step * 2
    sums = np.flatnonzero(reached >= 0)
    at = int(sums[np.argmin(np.abs(sums - open_words))])
    while at > 0:
        i, n, jump = parts[reached[at]]
        take[i] += n
        at -= jump
    return take


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size", ignore_index=True)
    total, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    passes = int(target // total) if total else 0
    sizes, counts = rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
    extra = fit_counts(sizes, counts, round(target - passes * total))
    return rows[["source", "size", "source_size", "target"]].assign(passes=passes, extra=extra)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                copies: int = MAX_COPIES, seed: int = 17, whole: bool = False) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it.

    With ``whole``, all columns of the document stand before these, and the
    number of times that the mix holds it (``copies``, 0 if left out) after
    them; document columns named like one of the mix are left out.
    """
    measured = docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        seeded(seed, "doc_id").alias("draw"),
        *([F.xxhash64("text").alias("content"), F.struct(*[c for c in docs.columns if c not in MIXED]).alias("row")]
          if whole else []))
    sized = staged(measured.drop("content", "row"), "mix-sizes")
    bucket = F.pmod("draw", F.lit(BUCKETS)).alias("bucket")
    by_bucket = sized.groupBy("source", "size", bucket).agg(F.count("*").alias("n"))
    by_size = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    totals = by_size.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(totals, weights, share, copies)
    named = by_size.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    fitted = staged(named.groupBy("source").applyInPandas(
        _fit_source, "source string, size long, source_size long, target double, passes int, extra long"), "mix-plan")
    seen = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    b, f = by_bucket.alias("b"), fitted.alias("f")
    cut = (b.join(f, F.col("b.source").eqNullSafe(F.col("f.source")) & (F.col("b.size") == F.col("f.size")))
           .select("b.*", "source_size", "target", "passes", "extra")
           .withColumn("open", F.col("extra") - F.coalesce(F.sum("n").over(seen), F.lit(0))))
    # Rows that tie in all of this are equal, so it does not matter which of them is taken.
    order = ("draw", "doc_id", "content") if whole else ("draw", "doc_id")
    # One struct as key: nulls are equal in it, and ranking and join share one shuffle.
    group = F.struct("source", "size", "bucket").alias("group")
    ranked = (measured if whole else sized).withColumn("bucket", bucket).withColumn("group", group).withColumn(
        "place", F.row_number().over(Window.partitionBy("group").orderBy(*order)))
    times = F.col("passes") + (F.col("place") <= F.col("open")).cast("int")
    mixed = ranked.join(cut.select(group, "source_size", "target", "passes", "open"), "group").withColumn("copies", times) \
        .withColumn("taken", (F.col("size") * F.col("copies")).cast("long"))
    if whole:
        return mixed.select("row.*", *MIXED)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def mixed_documents(spark, tables: str) -> DataFrame:
    """The mix over the ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
