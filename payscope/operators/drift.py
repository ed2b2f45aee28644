"""How far each day's values have moved from those of all earlier days.

The measure is the largest gap between two cumulative distributions.  Between
two neighbouring values of a day its own share stays the same and the earlier
days' share only grows, so it is enough to look at, and just below, the values
that the day has.

Values are counted per day first and then dealt out in ``ranges`` of
neighbouring values.  The counts of a day below each range, one number per
range and calendar day, are all that the ranges need to know of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.envelope import utc_date
from payscope.session import ensure_checkpoint_dir

#: Matrix cells (values times days) that a task works on at once.
CELLS = 1 << 20


def value_drift(df: DataFrame, value: str = "amount", ts: str = "timestamp", ranges: int = 256) -> DataFrame:
    """Per UTC date: its rows, the rows of all earlier dates, and the largest gap between both distributions.

    Rows without a time or a finite value are left out; the first date's gap is null.
    """
    x = F.col(value).cast("double")
    day = F.unix_date(utc_date(F.col(ts)))
    rows = df.select(day.alias("day"), x.alias("x")).where(
        F.col("day").isNotNull() & F.col("x").isNotNull() & ~F.isnan("x") & (F.abs("x") != float("inf")))
    ensure_checkpoint_dir(df.sparkSession)
    values = (rows.groupBy("day", "x").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("x").agg(F.collect_list("day").alias("days"), F.collect_list("n").alias("counts"))
              .repartitionByRange(ranges, "x").sortWithinPartitions("x")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    per_range = values.select("part", F.inline(F.arrays_zip("days", "counts"))).groupBy("part", "days").agg(F.sum("counts")).collect()
    days = np.unique([r[1] for r in per_range])
    inside = np.zeros((ranges, len(days)), np.int64)
    for part, date, n in per_range:
        inside[part, np.searchsorted(days, date)] = n
    below, own = np.cumsum(inside, axis=0) - inside, inside.sum(axis=0)
    earlier = np.cumsum(own) - own

    def gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        largest, seen = np.full(len(days), -1.0), None
        step = max(1, CELLS // max(1, len(days)))
        for batch in batches:
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                if seen is None:
                    seen = below[part.column(2)[0].as_py()]
                lists = part.column(0)
                row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                column = np.searchsorted(days, lists.flatten().to_numpy())
                counts = np.zeros((len(lists), len(days)), np.int64)
                counts[row, column] = part.column(1).flatten().to_numpy()
                upto = seen + np.cumsum(counts, axis=0)
                for total in (upto, upto - counts):
                    before = np.cumsum(total, axis=1) - total
                    gap = np.abs(total[row, column] / own[column] - before[row, column] / np.maximum(earlier[column], 1))
                    np.maximum.at(largest, column, gap)
                seen = upto[-1]
        there = np.flatnonzero(largest >= 0)
        yield pa.RecordBatch.from_arrays([pa.array(days[there].astype(np.int32)), pa.array(largest[there])], ["day", "gap"])

    # One row per calendar day.
    sizes = df.sparkSession.createDataFrame([(int(d), int(n), int(m)) for d, n, m in zip(days, own, earlier)],
                                            "day int, row_count long, baseline_rows long")
    drift = values.select("days", "counts", "part").mapInArrow(gaps, "day int, gap double").groupBy("day").agg(F.max("gap").alias("gap"))
    return drift.join(F.broadcast(sizes), "day").select(
        F.date_from_unix_date("day").alias("event_date"), "row_count", "baseline_rows",
        F.when(F.col("baseline_rows") > 0, F.col("gap")).alias("drift"))
