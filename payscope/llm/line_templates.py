"""Dropping lines whose template recurs across documents.

Lines are parsed down a tree of fixed depth: number of words, leading words,
then the rest in four blocks.  Words with digits count as variable fields.
Lines of eight words or more share a template when they agree in all but one
block, which generalises one variable stretch per line; shorter lines must
agree in every word.  A template recurs when at least ``RECURS`` documents
hold it, edited copies of one document counted once, so that they do not turn
its text into templates.  Short lines are often the same by chance or by
custom, as in program code: they also need a share of all documents.

Nulls and ties: null and empty texts stay as they are; blank lines are never
dropped; repeated lines of one document count once and are dropped together;
repeated rows are treated alike; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.linking import components
from payscope.llm.staging import staged, text_key
from payscope.llm.wordhash import U64, mix, shingle_set, utf8, word_bounds, word_hashes

LEAD = 2
BLOCKS = 4
LONG_LINE = 8
RECURS = 3
#: Share of all documents that must hold a short line before it counts as recurring.
SHORT_SHARE = 1 / 1000
#: Copies are told by short shingles, of which each changed word spoils few: a sketch has
#: ``BANDS * BAND`` of them, and copies agree in at least ``ALIKE`` of these.
COPY_WORDS = 3
BANDS, BAND = 16, 2
ALIKE = 18


def sketch(text: str | None) -> np.ndarray:
    """The shingles next to fixed points in hash order; two texts agree in about as many as their sets overlap."""
    grams = shingle_set(text, COPY_WORDS)
    if not len(grams):
        return np.zeros(BANDS * BAND, U64)
    points = np.arange(BANDS * BAND, dtype=U64) * U64((1 << 64) // (BANDS * BAND))
    return grams[np.searchsorted(grams, points) % len(grams)]


def copy_groups(docs: DataFrame) -> DataFrame:
    """``text_a, text_b, part`` of the distinct texts; edited copies of one text share a ``part``.

    Within each band of equal shingles, texts are compared with the first one
    only, so a group costs as many comparisons as it has members.
    """

    @F.pandas_udf("struct<sketch: binary, bands: array<long>>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        sketches = [sketch(t) for t in texts]
        bands = [mix(mix(s[::2] + np.arange(BANDS, dtype=U64)) + s[1::2]).view(np.int64) for s in sketches]
        return pd.DataFrame({"sketch": [(s >> U64(8)).astype(np.uint8).tobytes() for s in sketches], "bands": bands})

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(s), np.uint8).reshape(len(s), -1) for s in (left, right))
        return pd.Series((a == b).sum(axis=1) >= ALIKE)

    key = text_key("text")
    texts = staged(docs.where("text <> ''").select(key["a"].alias("text_a"), key["b"].alias("text_b"), describe("text").alias("d"))
                   .groupBy("text_a", "text_b").agg(F.first("d").alias("d"))
                   .select("text_a", "text_b", "d.*", F.monotonically_increasing_id().alias("nid")), "sketches")
    banded = texts.select("nid", "sketch", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min(F.struct("nid", "sketch")).alias("first"), F.count("*").alias("n")).where("n > 1")
    edges = (banded.join(first, "band").where(F.col("nid") != F.col("first.nid"))
             .select("nid", F.col("first.nid").alias("a"), "sketch", F.col("first.sketch").alias("other"))
             .dropDuplicates(["nid", "a"]).where(alike("sketch", "other")).select("a", F.col("nid").alias("b")))
    return texts.join(components(edges), "nid", "left").select("text_a", "text_b", F.coalesce("part", "nid").alias("part"))


def line_keys(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Template keys of a text: line number and key, one entry per line and template; keys of long lines are odd."""
    data = np.frombuffer(utf8(text), np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    words = word_hashes(data, starts, ends)
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    words[digits[ends] > digits[starts]] = U64(1)
    number, first, count = np.unique(np.cumsum(data == 10)[starts], return_index=True, return_counts=True)
    place = np.arange(len(words)) - np.repeat(first, count)
    length = np.repeat(count, count)
    block = np.where(place < LEAD, 0, 1 + (place - LEAD) * BLOCKS // np.maximum(1, length - LEAD))
    group = np.repeat(np.arange(len(number)), count) * (BLOCKS + 1) + block
    edge = np.flatnonzero(np.diff(group, prepend=-1))
    sums = np.zeros(len(number) * (BLOCKS + 1), U64)
    sums[group[edge]] = np.add.reduceat(mix(words + place.astype(U64) * U64(0x9E3779B97F4A7C15)), edge)
    sums = sums.reshape(-1, BLOCKS + 1)
    whole = mix(sums.sum(axis=1, dtype=U64) + count.astype(U64))
    free = mix(mix(sums.sum(axis=1, dtype=U64)[:, None] - sums[:, 1:] + np.arange(1, BLOCKS + 1, dtype=U64))
               + count.astype(U64)[:, None])
    long = count >= LONG_LINE
    line = np.concatenate([number[~long], np.repeat(number[long], BLOCKS)])
    key = np.concatenate([whole[~long] & ~U64(1), free[long].ravel() | U64(1)])
    return line.astype(np.int32), key.view(np.int64)


def drop_recurring_lines(docs: DataFrame, recurs: int = RECURS, short_share: float = SHORT_SHARE) -> DataFrame:
    """Per document: ``row`` (its columns as they were), ``text`` without recurring lines, ``dropped_lines``."""

    @F.pandas_udf("array<struct<line: int, key: long>>")
    def template_entries(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"line": x, "key": y} for x, y in zip(*(a.tolist() for a in line_keys(t)))]
                          for t in texts], dtype=object)

    key = text_key("text")
    entries = staged(docs.where("text <> ''").select(
        key["a"].alias("text_a"), key["b"].alias("text_b"), template_entries("text").alias("e")), "lines")
    flat = entries.select("text_a", "text_b", F.inline("e"))
    held = entries.join(copy_groups(docs), ["text_a", "text_b"]).select("part", F.explode("e.key").alias("key"))
    least = F.when(F.col("key").bitwiseAND(1) == 1, recurs).otherwise(max(recurs, short_share * docs.count()))
    recurring = held.distinct().groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("key")
    drops = (flat.join(recurring, "key", "left_semi").groupBy("text_a", "text_b")
             .agg(F.collect_set("line").alias("lines")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    key = text_key("row.text")
    joined = rows.join(drops, (key["a"] == F.col("text_a")) & (key["b"] == F.col("text_b")), "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n", -1), lambda line, i: ~F.array_contains("lines", i)), "\n")
    return joined.select("row", F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(kept).alias("text"),
                         F.coalesce(F.size("lines"), F.lit(0)).alias("dropped_lines"))


def documents_without_templates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of ``documents`` without its recurring lines."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return drop_recurring_lines(docs).select("row.doc_id", "text", "dropped_lines")
