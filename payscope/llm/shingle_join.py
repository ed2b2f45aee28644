"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
the threshold.  Shingles are put in one global order, frequent ones last, and
each set is indexed by a prefix of that order long enough that similar sets
must share an entry: single shingles where they are rare, and where frequent
shingles enter the prefix, a longer prefix with pairs of frequent shingles of
one hash class.  With one class fewer than the shingles that must be shared,
two of them fall into one class.  Candidates are verified on the whole sets.

Nulls and ties: null and empty texts have no shingles and link with nothing;
equal sets are one node, so copies are never compared with each other;
repeated rows stay separate rows with the same component; an empty table
gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.linking import Similarity, linked_groups, narrowed, outline, profile
from payscope.llm.staging import staged, text_key
from payscope.llm.wordhash import U64, mix, shingle_set

#: Shingles in at least this share of all documents count as frequent.
FREQUENT = 1 / 2000


def frequent_shingles(docs: DataFrame, words: int, share: float = FREQUENT) -> np.ndarray:
    """Sorted hashes of the shingles found in about ``share`` of the documents or more.

    A shingle that frequent is as frequent in some block of rows, so each
    block reports only its own frequent ones.  At most ``average set size /
    share`` shingles can qualify, whatever the number of documents.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows, size = [], 0, 0

        def report() -> pd.DataFrame:
            grams, n = np.unique(np.concatenate(held), return_counts=True)
            often = n >= max(3, share * rows)
            return pd.DataFrame({"gram": grams[often].view(np.int64), "n": n[often]})

        for batch in batches:
            for text in batch["text"]:
                held.append(shingle_set(text, words))
                rows, size = rows + 1, size + len(held[-1])
                if size > 2_000_000:
                    yield report()
                    held, rows, size = [], 0, 0
        if held:
            yield report()

    least = max(3.0, share * docs.count())
    found = (docs.select("text").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= least).select("gram").toPandas())
    return np.sort(found["gram"].to_numpy(np.int64).view(np.uint64))


def index_keys(grams: np.ndarray, frequent: np.ndarray, rule: Similarity) -> tuple[np.ndarray, bool]:
    """Index entries of one sorted shingle set, such that similar but different sets share one.

    Also tells whether rare shingles alone were enough.
    """
    n = len(grams)
    if rule.num * (n + 1) > rule.den * n:  # only an equal set could be similar enough
        return np.zeros(0, U64), False
    often = np.zeros(n, bool)
    if len(frequent):
        often = frequent[np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)] == grams
    rare, common = grams[~often], grams[often]
    loose = n - -(-rule.num * n // rule.den)
    if len(rare) > loose:
        return rare[:loose + 1], True
    keys = [rare]
    # Similar sets differ in size by at most one band, so they meet in the larger band of the two.
    ratio = rule.den / rule.num
    band = math.floor(math.log(n) / math.log(ratio * (1 + 1e-9)))
    for level in (band, band + 1):
        classes = 1 + int(ratio ** level * (1 - 1 / ratio) / 4)
        prefix = common[:max(0, loose + classes + 1 - len(rare))]
        kind = (prefix % U64(classes)).astype(np.int64)
        order = np.lexsort((prefix, kind))
        prefix, kind = prefix[order], kind[order]
        step = 1
        while step < len(prefix) and (same := kind[step:] == kind[:-step]).any():
            keys.append(mix(mix(prefix[:-step][same] + U64(level + 1)) + prefix[step:][same]))
            step += 1
    return np.unique(np.concatenate(keys)), False


def near_groups(docs: DataFrame, words: int = 5, rule: Similarity = Similarity(4, 5)) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id``, ``part`` and the two halves of its text key.

    ``component_id`` is the smallest ``doc_id`` reachable over links; ``part``
    tells groups apart even where ids repeat (null: no shingles).
    """
    frequent = frequent_shingles(docs, words)

    @F.pandas_udf("size long, sum_a long, sum_b long, profile binary, outline binary, keys binary")
    def describe(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, words) for t in texts]
        keys = [index_keys(s, frequent, rule) for s in sets]
        return pd.DataFrame({
            "size": [len(s) for s in sets],
            "sum_a": np.array([s.sum(dtype=U64) for s in sets], U64).view(np.int64),
            "sum_b": np.array([mix(s).sum(dtype=U64) for s in sets], U64).view(np.int64),
            "profile": [profile(s) for s in sets],
            # Sets of frequent shingles meet many half-similar ones, which only fine outlines tell apart.
            "outline": [outline(s, 8 if rare else 1) for s, (_, rare) in zip(sets, keys)],
            "keys": [k.tobytes() for k, _ in keys]})

    key = text_key("text")
    source = docs.select("doc_id", key["a"].alias("text_a"), key["b"].alias("text_b"), "text")
    described = staged(source.withColumn("set", describe("text")).select("doc_id", "text_a", "text_b", "set.*"),
                       "described")
    # One node per distinct set (its size and two 64-bit sums identify it), with one document that has it.
    example = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("example_id"),
                       "text_a", "text_b", "profile", "outline", "keys")
    nodes = staged(described.where("size > 0").groupBy("sum_a", "sum_b", "size").agg(
        F.min("doc_id").alias("doc_id"), F.min(example).alias("one"))
        .select("sum_a", "sum_b", "size", "doc_id", "one.*", F.monotonically_increasing_id().alias("nid")), "nodes")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = [len(k) // 8 for k in batch["keys"]]
            yield pd.DataFrame({"key": np.frombuffer(b"".join(batch["keys"]), np.int64),
                                "nid": np.repeat(batch["nid"].to_numpy(), lengths)})

    def sets(wanted: DataFrame) -> DataFrame:
        def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"nid": batch["nid"],
                                    "grams": [shingle_set(t, words).tobytes() for t in batch["text"]]})

        n = nodes.join(wanted, "nid", "left_semi").select("nid", "example_id", "text_a", "text_b").alias("n")
        d = narrowed(source, "text_a", n).alias("d")
        on = [F.col(f"d.{c}") == F.col(f"n.{c}") for c in ("text_a", "text_b")]
        return (d.join(n, [*on, F.col("doc_id").eqNullSafe(F.col("example_id"))]).select("nid", "text")
                .mapInPandas(build, "nid long, grams binary").dropDuplicates(["nid"]))

    parts, _ = linked_groups(nodes, nodes.select("nid", "keys").mapInPandas(spread, "key long, nid long"), sets, rule)
    placed = nodes.join(parts, "nid", "left").withColumn("part", F.coalesce("part", "nid"))
    roots = placed.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(roots, "part").select("sum_a", "sum_b", "size", "component_id", "part")
    return (described.select("doc_id", "text_a", "text_b", "size", "sum_a", "sum_b")
            .join(named, ["sum_a", "sum_b", "size"], "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id")
                    .alias("component_id"), "part", "text_a", "text_b"))


def linked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Components of ``documents`` on four-word shingles at a similarity of 0.85."""
    groups = near_groups(spark.read.parquet(f"{tables}/documents.parquet"), 4, Similarity(85, 100))
    return groups.select("doc_id", "n_shingles", "component_id")


def one_per_group(docs: DataFrame, words: int = 5, rule: Similarity = Similarity(4, 5)) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the smallest id, then the smallest text.

    Rows without any word have no duplicates and all stay.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_a", "text_b"))
    kept = (near_groups(docs, words, rule).where("part is not null").groupBy("part").agg(first.alias("k"))
            .select(F.col("k.doc_id").alias("keep_id"), F.col("k.text_a").alias("keep_a"), F.col("k.text_b").alias("keep_b")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    key = text_key("row.text")
    on = ((key["a"] == F.col("keep_a")) & (key["b"] == F.col("keep_b"))
          & F.col("row.doc_id").eqNullSafe(F.col("keep_id")))
    # Rows repeated as a whole match the same example; one of them stays.
    chosen = rows.join(kept, on).dropDuplicates(["keep_a", "keep_b", "keep_id"])
    wordless = ~F.coalesce(F.col("row.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return chosen.select("row.*").union(rows.where(wordless).select("row.*"))
