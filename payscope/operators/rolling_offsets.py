"""Forest offsets of trailing periods, from one stored summary of scores per day.

A forest over one feature gives only as many different scores as its step
function has steps, so counting the rows of a day per score is an exact
summary whose size the model bounds, however many rows the day has.  The
summaries of any days add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.operators.forest import ForestModel, raw_score, scoring_steps
from payscope.sources.store import date_files, replace_dates, with_event_date


def renew_summaries(rows: DataFrame, model: ForestModel, path: str, feature: str = "amount", ts: str = "timestamp") -> None:
    """Write the summary (``raw``, ``rows``) of each date in ``rows`` to the store at ``path``.

    ``rows`` must hold all rows of its dates; when late rows arrive, pass
    their dates again, and their summaries are replaced.
    """
    x = F.col(feature).cast("double")
    finite = rows.where(F.col(ts).isNotNull() & x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scored = raw_score(with_event_date(finite, ts).select("event_date", x.alias("x")), scoring_steps(model), "x", "raw")
    counts = scored.groupBy("event_date", F.round("raw", 12).alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    replace_dates(counts.repartition("event_date").sortWithinPartitions("event_date", "raw"), path,
                  date_files(rows.sparkSession, path))


def rolling_offsets(summaries: DataFrame, days: int = 7, contamination: float = 0.01) -> DataFrame:
    """Per date with a summary: the rows of the ``days`` up to it, and their ``contamination`` quantile.

    The quantile is the smallest score that at least this share of the rows
    does not exceed, so fewer lie below it.
    """
    dates = summaries.select(F.col("event_date").alias("until")).distinct()
    reached = summaries.select("raw", "rows", F.explode(F.sequence("event_date", F.date_add("event_date", days - 1))).alias("until"))
    period = reached.join(F.broadcast(dates), "until").groupBy("until", "raw").agg(F.sum("rows").alias("rows"))
    # At most one row per date and step of the model.
    upto = Window.partitionBy("until").orderBy("raw")
    running = period.withColumn("upto", F.sum("rows").over(upto)).withColumn("n", F.sum("rows").over(Window.partitionBy("until")))
    return running.where(F.col("upto") >= contamination * F.col("n")).groupBy(F.col("until").alias("event_date")).agg(
        F.first("n").alias("row_count"), F.min("raw").alias("offset"))
