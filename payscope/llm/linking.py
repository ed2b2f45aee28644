"""Connected groups of similar sets, found from shared keys and verified exactly.

The callers choose keys such that two similar sets share at least one.  Key
groups are never expanded into all their pairs: neighbours in size order are
compared first, which joins most of a group of near copies, and after that
only members of different components that can still be similar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.llm.staging import staged
from payscope.llm.wordhash import mix

CELLS = 64
#: Finer cells of which only the parity is kept, one bit each.
PARITIES = 512
#: Hash slots that stand for a set of wanted rows; bounds what is broadcast.
SLOTS = 1 << 20
#: Earlier keys of a row that are looked at to see whether a pair has met before.
EARLIER = 8


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of at least ``num / den``, in whole numbers."""

    num: int
    den: int

    def enough(self, shared, size_a, size_b):
        return self.den * shared >= self.num * (size_a + size_b - shared)


def cell_counts(grams: np.ndarray, cells: int = CELLS) -> bytes:
    """Members of a set per hash cell, one byte each (255: or more); bounds any overlap from above."""
    return np.minimum(np.bincount((grams >> np.uint64(20)).astype(np.int64) % cells, minlength=cells), 255) \
        .astype(np.uint8).tobytes()


def outline(grams: np.ndarray, per_cell: int) -> bytes:
    """Cell counts with at most ``per_cell`` members a cell on average; the number of cells is a power of two."""
    return cell_counts(grams, max(CELLS, 1 << (-(-len(grams) // per_cell) - 1).bit_length()))


def profile(grams: np.ndarray) -> bytes:
    """Cell counts of a set, then its parities; two sets differ in at least as many members as parities."""
    odd = np.bincount((grams >> np.uint64(32)).astype(np.int64) % PARITIES, minlength=PARITIES) & 1
    return cell_counts(grams) + np.packbits(odd.astype(np.uint8)).tobytes()


def possible(profiles: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray, rule: Similarity) -> np.ndarray:
    """Which pairs of rows may reach the similarity, judged by their profiles."""
    out = np.zeros(len(a), bool)
    for at in range(0, len(a), 1 << 16):
        i, j = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
        least = np.minimum(profiles[i, :CELLS], profiles[j, :CELLS])
        shared = np.where((least == 255).any(axis=1), size[i], least.sum(axis=1, dtype=np.int64))
        differ = np.bitwise_count(profiles[i, CELLS:] ^ profiles[j, CELLS:]).sum(axis=1, dtype=np.int64)
        shared = np.minimum(shared, (size[i] + size[j] - differ) // 2)
        out[at:at + (1 << 16)] = rule.enough(np.minimum(shared, size[i]), size[i], size[j])
    return out


def met_before(earlier: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of rows have one of their ``earlier`` keys in common (0: no key).

    Only the last few keys are known, so a pair may come up again, but at its first common key it never counts as met.
    """
    out = np.zeros(len(a), bool)
    for at in range(0, len(a), 1 << 16):
        x, y = earlier[a[at:at + (1 << 16)], :, None], earlier[b[at:at + (1 << 16)], None, :]
        out[at:at + (1 << 16)] = ((x == y) & (x != 0)).any(axis=(1, 2))
    return out


def narrowed(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Rows whose ``column`` may be among the ``wanted`` values, told by at most ``SLOTS`` broadcast hash slots.

    Goes before a join that shuffles wide rows of which few are wanted.
    """
    slots = wanted.select(F.pmod(F.xxhash64(column), F.lit(SLOTS)).alias("slot")).distinct()
    return rows.join(F.broadcast(slots), F.pmod(F.xxhash64(column), F.lit(SLOTS)) == F.col("slot"), "left_semi")


def outlines_allow(a: bytes, b: bytes, size_a: int, size_b: int, rule: Similarity) -> bool:
    """Whether two sets may be similar, judged by their outlines; the finer one is folded to the other's cells."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    if x.max() == 255 or y.max() == 255:
        return True
    cells = min(len(x), len(y))
    x, y = (counts.reshape(-1, cells).sum(axis=0, dtype=np.int64) for counts in (x, y))
    return bool(rule.enough(int(np.minimum(x, y).sum()), size_a, size_b))


def by_whole_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup key-sorted batches so that no key's rows are split."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch["key"].to_numpy()
        start = int(np.searchsorted(keys, keys[-1]))
        if held and (start or held[-1]["key"].iloc[-1] != keys[0]):
            yield pd.concat([*held, batch.iloc[:start]], ignore_index=True)
            held = []
        elif start:
            yield batch.iloc[:start].reset_index(drop=True)
        held.append(batch.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)


def _shared_only(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of keys that several nodes have, with 128 bits that identify the key's list of nodes."""
    for rows in by_whole_keys(batches):
        keys = rows["key"].to_numpy()
        same = keys[1:] == keys[:-1]
        rows = rows[np.append(same, False) | np.append(False, same)]
        if len(rows):
            first = np.flatnonzero(np.append(True, np.diff(rows["key"].to_numpy()) != 0))
            count = np.diff(np.append(first, len(rows)))
            nid = rows["nid"].to_numpy().view(np.uint64)
            for name, salt in (("list_a", 1), ("list_b", 1 << 40)):
                total = np.add.reduceat(mix(mix(nid + np.uint64(salt))), first)
                rows = rows.assign(**{name: np.repeat(total.view(np.int64), count)})
            yield rows


def _candidates(rule: Similarity, reach: int | None) -> Callable:
    """Pairs of one key that may be similar and are not yet in one component.

    Rows of a key are in size order; ``reach`` limits the distance in that
    order (None: until the sizes rule a pair out).  Rows may come with their
    node's ``earlier_`` keys, so that pairs are not repeated for every key.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in by_whole_keys(batches):
            key, nid, size, part = (rows[c].to_numpy() for c in ("key", "nid", "size", "part"))
            profiles = np.frombuffer(b"".join(rows["profile"]), np.uint8).reshape(len(rows), -1)
            earlier = rows.filter(like="earlier_").to_numpy()
            at, step, found = np.arange(len(key)), 1, [np.zeros((0, 2), np.int64)]
            while len(at) and (reach is None or step <= reach):
                at = at[at + step < len(key)]
                at = at[(key[at] == key[at + step]) & (rule.den * size[at] >= rule.num * size[at + step])]
                a = at[part[at] != part[at + step]]
                a = a[possible(profiles, size, a, a + step, rule)]
                a = a[~met_before(earlier, a, a + step)]
                found.append(np.stack([nid[a], nid[a + step]], axis=1))
                step += 1
            pairs = np.concatenate(found)
            pairs.sort(axis=1)
            yield pd.DataFrame(np.unique(pairs, axis=0), columns=["a", "b"])

    return run


def components(edges: DataFrame) -> DataFrame:
    """``(nid, part)`` for every node of ``(a, b)`` edges: the smallest node reachable.

    Alternates two star contractions until the edges are stars around the
    smallest nodes, so that no node has two edges down, or edges both ways;
    each round is written out, none reaches the driver.
    """
    def ordered(links: DataFrame) -> DataFrame:
        return staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a <> b").distinct(), "links")

    edges = ordered(edges)
    while True:
        ends = edges.select(F.col("a").alias("n"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
            edges.select("b", F.lit(0), F.lit(1)))
        if ends.groupBy("n").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where(
                "down > 0 and down + up > 1").isEmpty():
            return edges.select(F.col("a").alias("nid"), F.col("b").alias("part")).union(
                edges.select("b", "b").distinct())
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        down = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        edges = ordered(down.join(least, "a").select("b", "m").toDF("a", "b").union(least))


def linked_groups(nodes: DataFrame, keys: DataFrame, sets: Callable[[DataFrame], DataFrame],
                  rule: Similarity) -> tuple[DataFrame, DataFrame]:
    """Components of similar sets, as ``(nid, part)`` for linked nodes, and the verified ``(a, b)`` links.

    ``nodes`` has ``nid``, ``size``, ``profile`` and ``outline``; ``keys`` has
    ``key`` and ``nid``; ``sets`` turns a table of ``nid`` into ``(nid,
    grams)`` with the sorted 64-bit members as bytes.
    """
    shared = staged(keys.repartition("key").sortWithinPartitions("key").mapInPandas(
        _shared_only, "key long, nid long, list_a long, list_b long"), "shared-keys")
    # Near copies share many keys; keys with the same nodes give the same pairs, so one of them is enough.
    telling = shared.groupBy("list_a", "list_b").agg(F.min("key").alias("key")).select("key")
    shared = staged(shared.join(telling, "key", "left_semi").select("key", "nid"), "telling-keys")

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            out.append(bool(rule.enough(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y))))
        return pd.Series(out, dtype=bool)

    @F.pandas_udf("boolean")
    def likely(outline_a: pd.Series, outline_b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        return pd.Series([outlines_allow(x, y, m, n, rule) for x, y, m, n in zip(outline_a, outline_b, size_a, size_b)],
                         dtype=bool)

    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.col("a").alias("nid")).union(pairs.select("b")).distinct()

    def candidates(rows: DataFrame, reach: int | None) -> DataFrame:
        sized = rows.join(nodes.select("nid", "size", "profile"), "nid")
        return staged(sized.repartition("key").sortWithinPartitions("key", "size", "nid").mapInPandas(
            _candidates(rule, reach), "a long, b long").distinct(), "pairs")

    def verified(pairs: DataFrame) -> DataFrame:
        outlines = narrowed(nodes.select("nid", "size", "outline"), "nid", ends(pairs))
        left, right = (outlines.toDF(n, f"size_{n}", f"outline_{n}") for n in "ab")
        pairs = staged(pairs.join(left, "a").join(right, "b")
                       .where(likely("outline_a", "outline_b", "size_a", "size_b")).select("a", "b"), "likely-pairs")
        grams = staged(sets(ends(pairs)), "sets")
        left, right = (grams.select(F.col("nid").alias(n), F.col("grams").alias(f"set_{n}")) for n in "ab")
        return staged(pairs.join(left, "a").join(right, "b").where(similar("set_a", "set_b")).select("a", "b"),
                      "verified")

    first = candidates(shared.withColumn("part", F.col("nid")), 2)
    near = verified(first)
    parts = components(near)
    split = shared.join(parts, "nid", "left").withColumn("part", F.coalesce("part", "nid"))
    open_keys = split.groupBy("key").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p <> q")
    keys_of_node = Window.partitionBy("nid").orderBy("key")
    earlier = [F.coalesce(F.lag("key", i).over(keys_of_node), F.lit(0)).alias(f"earlier_{i}")
               for i in range(1, EARLIER + 1)]
    later = candidates(split.join(open_keys.select("key"), "key", "left_semi").select("*", *earlier), None)
    rest = verified(later.join(first, ["a", "b"], "left_anti"))
    # The later links join whole components, so only those are contracted again.
    alone = ends(rest).join(parts, "nid", "left_anti").select("nid", F.col("nid").alias("part"))
    placed = parts.union(alone)
    across = (rest.join(placed.toDF("a", "part_a"), "a").join(placed.toDF("b", "part_b"), "b")
              .select(F.col("part_a").alias("a"), F.col("part_b").alias("b")))
    roots = components(across).toDF("part", "root")
    return (placed.join(roots, "part", "left").select("nid", F.coalesce("root", "part").alias("part")),
            near.union(rest))
