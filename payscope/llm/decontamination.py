"""Finding benchmark passages in documents by q-gram filtering.

Texts are lower-cased and everything but letters and digits becomes a single
blank; runs of one character count as eight of it at most.  Benchmark items are
cut into overlapping pieces, long ones that bear more edits and short ones, of
which every excerpt of ``EXCERPT`` bytes holds one.  Items shorter than
``SHORTEST`` bytes are one piece with the blanks around it, or, where they are
too short for a single edit, a sequence of whole words.  By the q-gram lemma
a place that holds a piece of length ``m`` with at most ``e`` edits shares at
least ``m + 1 - q - q * e`` of its q-grams, all on neighbouring diagonals.
Shared q-grams are counted in overlapping diagonal bands; bands that reach
the bound are verified by a banded alignment.

Nulls and ties: null and empty texts hold nothing; items of a single word are no
passage, and they and items without words are never found; repeated items are
all reported; empty tables give no matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.wordhash import join_hashes, word_bounds, word_hashes

Q = 8
PIECE = 120
STRIDE = 60
SHORT_PIECE = 60
SHORT_STRIDE = 20
#: Every verbatim excerpt of so many bytes is found.
EXCERPT = SHORT_PIECE + SHORT_STRIDE - 1
SHORTEST = 40
#: Edits allowed per byte of a piece.
EDIT_RATE = 0.07
#: Benchmark text searched for in one pass over the documents.
BLOCK_BYTES = 1 << 24
BAND = int(PIECE * EDIT_RATE) + 1
#: Pairs of equal q-grams counted at once, which bounds the memory that repetitive texts take.
PAIRS = 1 << 20

_FOLD = np.array([c if c > 127 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)
_HASH = np.uint64(0x9E3779B97F4A7C15)


def folded(text: str | None) -> np.ndarray:
    """UTF-8 bytes in lower case, with single blanks between words and no byte more than ``Q`` times in a row."""
    data = _FOLD[np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8)]
    blank = data == 32
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    data = data[keep]
    changes = np.flatnonzero(data[1:] != data[:-1]) + 1
    lengths = np.diff(changes, prepend=0, append=len(data))
    if lengths.max(initial=0) <= Q:
        return data
    return np.repeat(data[np.concatenate([[0], changes])], np.minimum(lengths, Q))


def spaced(data: np.ndarray) -> np.ndarray:
    """A folded text with one blank at either end."""
    return np.frombuffer(b" " + data.tobytes().strip() + b" ", np.uint8)


def grams(data: np.ndarray) -> np.ndarray:
    """All runs of eight bytes, each as one 64-bit number."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(data) - Q + 1, np.uint64, np.ascontiguousarray(data), strides=(1,)).copy()


def edits_within(piece: np.ndarray, region: np.ndarray, width: int) -> int:
    """Fewest edits that turn ``piece`` into some part of ``region`` starting in its first ``width`` bytes."""
    offsets = np.arange(width)
    padded = np.concatenate([region, np.zeros(max(0, len(piece) + width - len(region)), np.uint8)])
    row = np.zeros(width, int)
    for i, byte in enumerate(piece):
        best = row + (padded[i:i + width] != byte)
        best[:-1] = np.minimum(best[:-1], row[1:] + 1)
        row = np.minimum.accumulate(best - offsets) + offsets
    return int(row.min())


def cuts(length: int) -> list[tuple[int, int]]:
    """Start and end of the pieces of an item."""
    found = set()
    for piece, stride in ((PIECE, STRIDE), (SHORT_PIECE, SHORT_STRIDE)):
        last = max(0, length - piece)
        found |= {(at, min(length, at + piece)) for at in (*range(0, last, stride), last)}
    return sorted(found)


def edits_allowed(size: int) -> int:
    """Edits that a piece of so many bytes bears while it still shares a q-gram with its place."""
    return min(int(size * EDIT_RATE), max(0, size - Q) // Q)


def word_runs(data: np.ndarray, words: int) -> np.ndarray:
    """Hashes of all runs of so many words."""
    hashes = word_hashes(data, *word_bounds(data))
    return join_hashes(hashes, words) if len(hashes) >= words else hashes[:0]


def crowded(at: np.ndarray, least: int, width: int) -> np.ndarray:
    """Which of the sorted places lie among ``least`` of them within ``width`` bytes."""
    change = np.zeros(len(at) + 1, int)
    if len(at) >= least:
        first = np.flatnonzero(at[least - 1:] - at[:len(at) - least + 1] <= width)
        change[first] += 1
        change[first + least] -= 1
    return np.cumsum(change[:-1]) > 0


class PassageIndex:
    """The q-grams of all pieces of a block of benchmark items, and the word sequences of short items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.pieces, self.items = [], []
        short: dict[int, list[tuple[int, int]]] = {}
        for item, text in items:
            data = folded(text)
            if len(data) >= SHORTEST:
                for start, end in cuts(len(data)):
                    self.pieces.append(data[start:end])
                    self.items.append(item)
            elif (words := len(word_bounds(data)[0])) > 1:
                whole = spaced(data)
                if edits_allowed(len(whole)):
                    self.pieces.append(whole)
                    self.items.append(item)
                    continue
                short.setdefault(words, []).append((int(word_runs(data, words)[0]), item))
        self.short = {words: (np.array([c for c, _ in sorted(rows)], np.uint64), [i for _, i in sorted(rows)])
                      for words, rows in short.items()}
        codes = [grams(p) for p in self.pieces] or [np.zeros(0, np.uint64)]
        code = np.concatenate(codes)
        order = np.argsort(code, kind="stable")
        self.code = code[order]
        self.piece = np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order]
        self.place = np.concatenate([np.arange(len(c)) for c in codes])[order]
        self.size = np.array([len(p) for p in self.pieces], int)
        self.budget = np.array([edits_allowed(n) for n in self.size.tolist()], int)
        self.need = self.size + 1 - Q - Q * self.budget

    def known(self) -> np.ndarray:
        """A quick first test: hash slots in use."""
        table = np.zeros(1 << 22, bool)
        table[(self.code * _HASH) >> np.uint64(42)] = True
        return table

    def whole(self, data: np.ndarray) -> set[int]:
        """The short items that stand in a folded text as whole words."""
        hits: set[int] = set()
        for words, (codes, items) in self.short.items():
            runs = np.unique(word_runs(data, words))
            low, high = np.searchsorted(codes, runs, "left"), np.searchsorted(codes, runs, "right")
            for i in np.flatnonzero(high > low):
                hits.update(items[low[i]:high[i]])
        return hits

    def shared(self, code: np.ndarray, at: np.ndarray, spread: int) -> tuple[np.ndarray, np.ndarray]:
        """Equal q-grams of the text and the pieces, counted per piece and band of diagonals.

        Bands are numbered ``piece * spread + diagonal``.  Pairs are counted in blocks.
        """
        low = np.searchsorted(self.code, code, "left")
        many = np.searchsorted(self.code, code, "right") - low
        before = np.cumsum(many) - many
        bands = counts = np.zeros(0, int)
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(before // PAIRS)) + 1):
            n = many[part]
            entry = np.repeat(low[part] - (before[part] - before[part[0]]), n) + np.arange(n.sum())
            own = self.piece[entry] * spread + (np.repeat(at[part], n) - self.place[entry] + PIECE) // BAND
            found, new = np.unique(np.concatenate([own, own - 1]), return_counts=True)
            if len(bands):
                found, place = np.unique(np.concatenate([bands, found]), return_inverse=True)
                new = np.bincount(place, np.concatenate([counts, new])).astype(int)
            bands, counts = found, new
        return bands, counts

    def found(self, text: str | None, known: np.ndarray) -> list[int]:
        """The items that occur in a text, whole or by a piece, sorted."""
        data = spaced(folded(text))
        hits = self.whole(data)
        code = grams(data)
        at = np.flatnonzero(known[(code * _HASH) >> np.uint64(42)]) if len(self.pieces) else np.zeros(0, int)
        dense = np.zeros(len(at), bool)
        for kind in (self.size <= SHORT_PIECE, self.size > SHORT_PIECE):
            dense |= crowded(at, int(self.need[kind].min(initial=1 << 30)), int(self.size[kind].max(initial=0)) + BAND)
        at = at[dense]
        if not len(at):
            return sorted(hits)
        spread = len(data) // BAND + PIECE
        bands, shared = self.shared(code[at], at, spread)
        # Repetitive texts offer the same bytes again and again; they are aligned once.
        tried: set[tuple[int, bytes]] = set()
        for band in bands[shared >= self.need[bands // spread]]:
            piece, diagonal = divmod(int(band), spread)
            start = max(0, diagonal * BAND - PIECE - BAND)
            region = data[start:start + PIECE + 5 * BAND]
            place = (piece, region.tobytes())
            if self.items[piece] in hits or place in tried:
                continue
            tried.add(place)
            words = self.pieces[piece]
            if words.tobytes() in place[1] or edits_within(words, region, 4 * BAND) <= self.budget[piece]:
                hits.add(self.items[piece])
        return sorted(hits)


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark as blocks of bounded size; every block costs one pass over the documents."""
    block, size = [], 0
    rows = benchmark.where("text is not null and item_id is not null").select("item_id", "text").orderBy("item_id", "text")
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def benchmark_items(benchmark: DataFrame):
    """A column function from text to the sorted ids of the benchmark items found in it."""

    def search(block: list[tuple[int, str]]):
        index = PassageIndex(block)

        @F.pandas_udf("array<long>")
        def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = index.known()
            for texts in batches:
                yield pd.Series([index.found(t, known) for t in texts], dtype=object)

        return find

    searches = [search(block) for block in item_blocks(benchmark)]
    return lambda text: F.array_sort(F.array_distinct(F.concat(*[find(text) for find in searches])))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document of ``documents``: the ``benchmark`` items of which it holds a passage."""
    items = benchmark_items(spark.read.parquet(f"{tables}/benchmark.parquet"))
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", items("text").alias("items"))
    return docs.select("doc_id", (F.size("items") > 0).alias("contaminated"), "items")
