"""Training-corpus pipeline: from raw documents to a weighted, clean mix.

Every stage takes ``(spark, docs, tables)`` and returns the documents that it
keeps, with the same columns; the last one adds how often the mix holds each.  ``run`` writes
each stage's result as Parquet and reads it again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.decontamination import benchmark_items
from payscope.llm.line_templates import drop_recurring_lines
from payscope.llm.shingle_join import one_per_group
from payscope.llm.source_mix import mix_sources
from payscope.llm.staging import staged
from payscope.llm.toxicity import THRESHOLD, toxicity_score, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that the toxicity classifier does not reject."""
    score = toxicity_score(train_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet")))
    return docs.where(score("text") < THRESHOLD)


def drop_template_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take recurring lines out of the texts; documents with nothing else in them go."""
    cleaned = drop_recurring_lines(docs).where((F.col("dropped_lines") == 0) | F.col("text").rlike(r"[^\s]"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[(changed[c] if c in changed else F.col("row")[c]).cast(docs.schema[c].dataType).alias(c)
                            for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents without passages of benchmark items."""
    items = benchmark_items(spark.read.parquet(f"{tables}/benchmark.parquet"))
    return docs.where(F.size(items("text")) == 0)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Weigh the sources of what is left; ``copies`` tells how often the mix holds each document."""
    return mix_sources(docs, whole=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_template_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
