"""Serial ids for rows that arrive without one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def assign_ids(df: DataFrame, order_by: Sequence[str | Column], start: int,
               id_col: str = "id") -> DataFrame:
    """Give rows consecutive ids ``start, start+1, ...`` in ``order_by`` order.

    ``order_by`` must identify rows uniquely for the ids to be reproducible.
    The global sort range-partitions the rows (balanced even when one time
    range is hot); each row then gets its index within its sorted partition
    from ``monotonically_increasing_id``.  The tagged rows are checkpointed
    to the shared checkpoint folder so both passes see the same partitions
    even after an executor loss.  Per-partition counts (one row per
    partition) turn into offsets with a window over that small table, and a
    broadcast join of it -- bounded by the partition count -- finishes the
    ids.  No single task ever sees all rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order_by)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    joined = tagged.join(F.broadcast(offsets), part == F.col("_pid"))
    new_id = F.lit(int(start)) + F.col("_base") + local
    return joined.select(new_id.cast("long").alias(id_col),
                         *[F.col(c) for c in df.columns if c != id_col])
