"""Comparing what a store should hold with what it holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(expected: DataFrame, stored: DataFrame, key: tuple[str, ...] = ("id", "timestamp")) -> DataFrame:
    """One row per key on which the two sides disagree.

    ``outcome`` is ``missing`` (expected, not stored), ``extra`` (stored, not
    expected) or ``different``; ``differs`` names the columns with unequal
    values, in the store's order, and is empty for the other outcomes.  Both
    sides hold a key at most once, and keys are never null; two null values
    are equal.
    """
    values = [c for c in stored.columns if c not in key]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key, F.struct(*values).alias(name))

    both = side(expected, "expected").join(side(stored, "stored"), list(key), "full_outer")
    unequal = F.array_compact(F.array(*[F.when(~F.col("expected")[c].eqNullSafe(F.col("stored")[c]), F.lit(c)) for c in values]))
    outcome = (F.when(F.col("stored").isNull(), "missing").when(F.col("expected").isNull(), "extra")
               .when(F.size(unequal) > 0, "different"))
    return (both.select(*key, outcome.alias("outcome"), unequal.alias("unequal")).where(F.col("outcome").isNotNull())
            .select(*key, "outcome", F.when(F.col("outcome") == "different", F.col("unequal"))
                    .otherwise(F.array().cast("array<string>")).alias("differs")))
