"""Prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns; its members are the
conversations that begin with it.  Conversations are sorted by their turns'
digests and cut into shards.  A shard keeps vertical bitmaps: for each
position and turn, the bitset of conversations with that turn there.  A
depth-first walk intersects a node's bitset with the postings of the next
position, which gives its children, their sizes by counting bits, and the
list of conversations that end at it.

In sorted order the members of a node are neighbours, so only the nodes along
a shard's first and last conversation can reach into other shards.  Those are
left open, at most two paths per shard, and one ordered pass over them adds
up their parts.  Everything else is finished where it is found, however many
conversations share an opening.

Nulls and ties: rows without a conversation id are left out; null roles and
texts count as empty; null turns come first and equal turn numbers are
ordered by digest; repeated rows are turns of their own; conversations
without turns are members of the root; an empty table gives an empty trie.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.staging import staged

#: Conversations and turns per shard: the length of a bitset, and how many there are.
SHARD, SHARD_TURNS = 4096, 1 << 17
DIGEST = 32
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
#: What a shard knows of a node. ``node`` is set while it is open, ``parent`` while its parent is.
PART = f"{NODE}, part int, shard int, place long, node string, parent string, size long, ends array<long>"
SUMMED = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(","))])


def turn_lists(turns: DataFrame) -> DataFrame:
    """Rows of ``conv_id, turn, role, text`` as one list per conversation, of turn digests and text bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    ordered = F.sort_array(F.collect_list(turn))
    return turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size"))).alias("turns"))


def openings(path: str) -> list[str]:
    """A name for each opening of a conversation, from the empty one to the whole."""
    names = [""]
    for i in range(0, len(path), DIGEST):
        names.append(hashlib.md5((names[-1] + path[i:i + DIGEST]).encode()).hexdigest())
    return names


def rows_of(bits: int) -> list[int]:
    """Positions of the set bits, ascending."""
    data = np.frombuffer(bits.to_bytes(bits.bit_length() // 8 + 1, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little")).tolist()


def sha256_of(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def shard_nodes(rows: list[tuple[str, int, list[int]]]) -> Iterator[dict]:
    """Nodes of one shard, given as sorted ``(path, conversation, text sizes)``."""
    by_id = sorted(rows, key=lambda r: r[1])
    postings, ended = defaultdict(int), defaultdict(int)
    for row, (path, _, sizes) in enumerate(by_id):
        ended[len(sizes)] |= 1 << row
        for depth in range(len(sizes)):
            postings[depth, path[depth * DIGEST:(depth + 1) * DIGEST]] |= 1 << row
    edges = rows[0][0], rows[-1][0]
    names = [openings(path) for path in edges]
    nodes: list[dict] = []
    # Members, depth, place of the parent, and which edges of the shard the node lies on.
    waiting = [((1 << len(rows)) - 1, 0, -1, (True, True))]
    while waiting:
        members, depth, parent, along = waiting.pop()
        lowest = (members & -members).bit_length() - 1
        ends = members & ended[depth]
        node = {"conv_id": by_id[lowest][1], "depth": depth, "n_convs": members.bit_count(), "n_children": 0, "n_leaves": 0,
                "saved_tokens": 0, "size": by_id[lowest][2][depth - 1] if depth else 0, "up": parent,
                "ends": [by_id[r][1] for r in rows_of(ends)] if ends else []}
        if any(along):
            node |= {"node": names[not along[0]][depth], "place": depth if along[0] else len(names[0]) + depth}
        here, rest = len(nodes), members ^ ends
        nodes.append(node)
        while rest:
            first = (rest & -rest).bit_length() - 1
            span = slice(depth * DIGEST, (depth + 1) * DIGEST)
            turn = by_id[first][0][span]
            child = rest & postings[depth, turn]
            rest ^= child
            waiting.append((child, depth + 1, here, tuple(on and edge[span] == turn for on, edge in zip(along, edges))))
    for node in reversed(nodes):
        up = nodes[node.pop("up")] if node["depth"] else None
        if up and "node" in up:
            node["parent"] = up["node"]
        elif up:
            node["parent_conv_id"] = up["conv_id"]
        if "node" not in node:
            close(node, up)
            node["ends_sha256"] = sha256_of(node.pop("ends"))
        yield node


def close(node: dict, up: dict | None) -> None:
    """Complete a node whose members and children are all known, and add it to its parent."""
    node["n_leaves"] += not node["n_children"]
    node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
    if up:
        up["n_children"] += 1
        up["n_leaves"] += node["n_leaves"]
        up["saved_tokens"] += node["saved_tokens"]


def _walk(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Nodes of all shards of one task, at most ``most`` conversations each."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, part = arrow_schema(PART), TaskContext.get().partitionId()
        shard, held, turns = 0, [], 0

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([n | {"part": part, "shard": shard} for n in shard_nodes(held)], schema=schema)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(row)
                turns += len(row[2])
                if len(held) == most or turns >= SHARD_TURNS:
                    yield table()
                    shard, held, turns = shard + 1, [], 0
        if held:
            yield table()

    return walk


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of open nodes, read in the order of the shards; only one path is held at a time."""
    schema = arrow_schema(f"{NODE}, node string, parent string")
    path: list[dict] = []
    done: list[dict] = []

    def finish(depth: int) -> None:
        while len(path) > depth:
            node = path.pop()
            close(node, path[-1] if path else None)
            node["ends_sha256"] = node["hash"].hexdigest()
            done.append(node)

    for batch in batches:
        for row in batch.to_pylist():
            depth, ends = row["depth"], ",".join(map(str, row["ends"]))
            if depth < len(path) and path[depth]["node"] == row["node"]:
                node = path[depth]
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for name in SUMMED:
                    node[name] += row[name]
            else:
                finish(depth)
                node = row | {"hash": hashlib.sha256(), "ended": False}
                path.append(node)
            if ends:
                node["hash"].update(("," * node["ended"] + ends).encode())
                node["ended"] = True
        yield pa.RecordBatch.from_pylist(done, schema=schema)
        done = []
    finish(0)
    yield pa.RecordBatch.from_pylist(done, schema=schema)


def prefix_trie(conversations: DataFrame, shard: int = SHARD) -> DataFrame:
    """Nodes of the trie over ``conv_id, turns``, as :func:`turn_lists` gives them.

    A node has its smallest member, its depth, its parent's smallest member,
    the numbers of members, children and leaves below, the text bytes that
    members need not repeat in its whole subtree, and a checksum of the
    sorted list of conversations that end at it.
    """
    paths = conversations.select(F.array_join(F.col("turns.digest"), "").alias("path"), "conv_id",
                                 F.col("turns.size").alias("sizes"))
    parts = staged(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                   .mapInArrow(_walk(shard), PART), "trie")
    joined = staged(parts.where(F.col("node").isNotNull()).repartition(1).sortWithinPartitions("part", "shard", "place")
                    .mapInArrow(_join_parts, f"{NODE}, node string, parent string"), "trie-edges")
    columns = [field.split()[0] for field in NODE.split(",")]
    nodes = parts.where(F.col("node").isNull()).select(*columns, "parent").unionByName(joined.select(*columns, "parent"))
    above = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return nodes.join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")) \
        .select(*columns)
