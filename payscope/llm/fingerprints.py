"""MinHash fingerprints of documents.

A document's five-word shingles are hashed, many universal hash functions
permute them, and the smallest value of each is kept.  The share of equal
minima estimates the Jaccard similarity of two documents.  The fingerprint
string holds the low byte of every minimum, with the estimate corrected for
chance agreement.  ``near_duplicates`` joins signature bands and verifies the
candidates on the whole shingle sets.

Nulls and ties: a null text counts as empty; all texts without words share
one fingerprint; documents with equal ids follow each other in the order of
their texts, null ids come last; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.linking import Similarity, linked_groups, outline, profile
from payscope.llm.staging import staged
from payscope.llm.wordhash import U64, mix, shingle_set

WORDS = 5
HASHES = 128
BANDS = 25
_RNG = np.random.default_rng(1)
_FACTORS = _RNG.integers(0, 1 << 63, (HASHES, 1)).astype(U64) * U64(2) + U64(1)
_SHIFTS = _RNG.integers(0, 1 << 63, (HASHES, 1)).astype(U64)
#: Probability that two unequal minima agree in the byte that is kept.
CHANCE = 1 / 256


def signature(grams: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over a shingle set, as 32-bit numbers."""
    least = np.full(HASHES, 0xFFFFFFFF, U64)
    for at in range(0, len(grams), 4096):
        least = np.minimum(least, ((_FACTORS * grams[at:at + 4096] + _SHIFTS) >> U64(32)).min(axis=1))
    return least.astype(np.uint32)


def fingerprint(text: str | None) -> np.ndarray:
    """The low byte of every minimum of a whole text."""
    return signature(shingle_set(text, WORDS)).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of the texts behind two fingerprints."""
    return max(0.0, (float((a == b).mean()) - CHANCE) / (1 - CHANCE))


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by the beginning of ``following``, at most as long."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compare(text: str, mark: np.ndarray, following: str, next_mark: np.ndarray) -> tuple:
    edited = edited_text(text, following)
    edited_mark = fingerprint(edited)
    return (len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), mark.tobytes().hex(),
            edited_mark.tobytes().hex(), likeness(mark, edited_mark), likeness(mark, next_mark))


FIELDS = ("n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
RESULT = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, " \
         "near_edited double, near_next double"


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its edit by the next one in descending order of ``doc_id``.

    The rows are range-partitioned once.  A task pairs each row with the next
    one it reads; the first and last row of every partition (a few rows per
    task) are paired across partitions afterwards.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, first, last = TaskContext.get().partitionId(), None, None
        blank = (None,) * len(FIELDS)
        for batch in batches:
            out = []
            for key, text in zip(batch["id"], batch["text"]):
                row = (key, text or "", fingerprint(text))
                if last is None:
                    first = row
                else:
                    out.append((last[0], part, None, None, *_compare(*last[1:], *row[1:])))
                last = row
            yield pd.DataFrame(out, columns=["id", "part", "edge", "text", *FIELDS])
        if last is not None:
            yield pd.DataFrame([(first[0], part, 0, first[1], *blank), (last[0], part, 1, last[1], *blank)],
                               columns=["id", "part", "edge", "text", *FIELDS])

    laid = (docs.select(F.col("doc_id").cast("string").alias("id"), "doc_id", "text")
            .repartitionByRange(F.col("doc_id").desc_nulls_last())
            .sortWithinPartitions(F.col("doc_id").desc_nulls_last(), "text").select("id", "text"))
    paired = staged(laid.mapInPandas(pair, f"id string, part int, edge int, text string, {RESULT}"), "paired")
    edges = paired.where("edge is not null").select("id", "part", "edge", "text")

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame(columns=["id", "part", "edge", "text"])])
        rows = list(rows.sort_values(["part", "edge"])[["id", "edge", "text"]].itertuples(index=False))
        out = []
        for i, (key, edge, text) in enumerate(rows):
            if edge == 1:
                following = rows[(i + 1) % len(rows)][2]
                out.append((key, *_compare(text, fingerprint(text), following, fingerprint(following))))
        yield pd.DataFrame(out, columns=["id", *FIELDS])

    # Two rows per partition of the step above, whatever the number of documents.
    ends = edges.coalesce(1).mapInPandas(close, f"id string, {RESULT}")
    return (paired.where("edge is null").select("id", *FIELDS).union(ends)
            .select(F.col("id").cast(id_type).alias("doc_id"), *FIELDS))


def near_duplicates(docs: DataFrame, rule: Similarity = Similarity(4, 5)) -> DataFrame:
    """``(doc_id, component_id)``: groups of documents whose verified similarity reaches ``rule``.

    Signatures are cut into bands; documents that agree in a whole band are
    candidates.  Needs unique, non-null ids.
    """
    @F.pandas_udf("size long, profile binary, outline binary, bands array<long>, grams binary")
    def describe(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, WORDS) for t in texts]
        rows = HASHES // BANDS
        bands = []
        for grams in sets:
            cut = signature(grams)[:BANDS * rows].reshape(BANDS, rows).astype(U64)
            h = np.arange(BANDS, dtype=U64)
            for j in range(rows):
                h = mix(h + cut[:, j])
            bands.append(h.view(np.int64) if len(grams) else np.zeros(0, np.int64))
        return pd.DataFrame({"size": [len(s) for s in sets], "profile": [profile(s) for s in sets],
                             "outline": [outline(s, 8) for s in sets], "bands": bands, "grams": [s.tobytes() for s in sets]})

    described = staged(docs.select("doc_id", describe("text").alias("d")).select("doc_id", "d.*"), "signatures")
    nodes = staged(described.groupBy("grams").agg(
        F.min("doc_id").alias("nid"), F.first("size").alias("size"), F.first("profile").alias("profile"),
        F.first("outline").alias("outline"), F.first("bands").alias("bands")), "signature-nodes")
    parts, _ = linked_groups(nodes, nodes.select(F.explode("bands").alias("key"), "nid"),
                             lambda wanted: nodes.join(wanted, "nid", "left_semi").select("nid", "grams"), rule)
    placed = nodes.join(parts, "nid", "left").select("grams", F.coalesce("part", "nid").alias("part"), "size")
    same = described.join(placed.drop("size"), "grams")
    return same.select("doc_id", F.when(F.col("size") > 0, F.col("part")).otherwise(F.col("doc_id"))
                       .alias("component_id"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document of the ``documents`` table."""
    return fingerprint_with_edits(spark.read.parquet(f"{tables}/documents.parquet"))
