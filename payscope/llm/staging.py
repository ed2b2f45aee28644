"""Tables written once and read again, so that later steps do not repeat earlier ones."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.session import file_system, work_root


def staging_path(spark: SparkSession, label: str) -> str:
    """A path of its own in the shared work folder."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing(df: DataFrame, label: str, compression: str = "snappy") -> Iterator[DataFrame]:
    """A staged copy of ``df`` for as long as the block runs; its files are removed afterwards."""
    spark = df.sparkSession
    path = staging_path(spark, label)
    df.write.option("compression", compression).parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    files, folder = file_system(spark, path)
    files.delete(folder, True)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and return a reader of it.

    Lineage ends at the written files, so a lost executor costs a re-read and
    not the whole job, and every consumer sees the same rows.
    """
    spark = df.sparkSession
    path = staging_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_key(text: str | Column) -> Column:
    """128 bits that identify a text (null and empty differ), as a struct of two longs."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(7), text).alias("b"))


def seeded(seed: int, *columns: str | Column) -> Column:
    """A repeatable pseudo-random long per row, from a seed and the row's own values."""
    return F.xxhash64(F.lit(seed), *columns)
