"""Token ids of whole texts in compact files, in document order.

Ids are written with one canonical Huffman code for the whole corpus.  Its
code lengths come from the counts of all ids and are limited to ``MAX_BITS``,
so one table look-up decodes an id.  The files hold blocks of whole documents
that are decoded independently of each other; within a block, the bit offset
of every ``STRIDE``-th id of a document is kept, and decoding runs from all
these offsets at once.

A folder of token files has two tables: ``code`` (``id``, ``bits``), from
which the code words follow, and ``blocks`` (see ``BLOCKS``), written by tasks
``part`` in ascending order of the key.

The tokenizer must drop white space and lower-case letters, because texts are
put together from the ids of their words, each looked up once per worker.

Nulls and ties: a null or empty text has only the end id; null keys come
first; the order of rows with equal keys follows from their ids; an empty table gives
empty files.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payscope.llm.staging import passing, staging_path

MAX_BITS = 16
STRIDE = 256
BLOCK_IDS = 1 << 18
BLOCKS = ("part int, ids_before long, n_ids long, keys array<long>, sizes array<long>, "
          "checkpoints array<long>, code binary")
#: Words kept per worker, and the longest one worth keeping.
KEPT_WORDS, KEPT_LENGTH = 1_000_000, 40
#: Texts tokenized, and counted, together.
TEXTS, COUNTED = 4096, 512
#: Ends the last token of a word in the vocabulary.
WORD_END = "</w>"
MARK = "\x01"


class WordEncoder:
    """Ids of texts, as little-endian 32-bit integers, from the ids of their words."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.mark = self._ids(MARK)
        vocabulary_ids = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary_ids.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary_ids.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode_apart(self, words: list[str]) -> None:
        """Look up words in common calls, told apart by a mark between them."""
        plain = [w for w in words if w and MARK not in w]
        for i in range(0, len(plain), 4096):
            group = plain[i:i + 4096]
            ids = self._ids(f" {MARK} ".join(group))
            cuts = np.flatnonzero(ids == self.mark)
            self._keep(group, ids, np.append(0, cuts + 1), np.append(cuts, len(ids)))
        if len(plain) < len(words):
            self.known.update((w, self._ids(w).tobytes()) for w in words if not w or MARK in w)

    def _encode_letters(self, words: list[str]) -> None:
        """Look up words of letters; each mostly ends with the only closing token it has."""
        for i in range(0, len(words), 4096):
            group = words[i:i + 4096]
            ids = self._ids(" ".join(group))
            ends = np.flatnonzero(self.closing[ids]) + 1
            if len(ends) == len(group):
                self._keep(group, ids, np.append(0, ends[:-1]), ends)
            else:
                self._encode_apart(group)

    def _keep(self, words: list[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        data = ids.tobytes()
        self.known.update(zip(words, map(data.__getitem__, map(slice, (4 * starts).tolist(), (4 * ends).tolist()))))

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words; letters count in lower case and without a closing mark, as the tokenizer sees them."""
        parts, whole = [], [".", ",", ""]
        for word in words:
            mark = word[-1:]
            stem = word[:-1] if mark == "." or mark == "," else word
            if stem.isalpha() and "Σ" not in stem:
                parts.append((word, stem.lower(), "" if stem is word else mark))
            else:
                whole.append(word)
        self._encode_letters(list({p[1] for p in parts}.difference(self.known)))
        self._encode_apart(list(set(whole).difference(self.known)))
        known = self.known
        for word, stem, mark in parts:
            known[word] = known[stem] + known[mark]

    def _look_up(self, words: list[str]) -> list[bytes]:
        new = [w for w in words if w not in self.known]
        self._learn(new)
        found = list(map(self.known.__getitem__, words))
        if len(self.known) > KEPT_WORDS:
            # Frequent words are in any group of texts.
            self.known, new = dict(zip(words, found)), words
        for word in [w for w in new if len(w) > KEPT_LENGTH]:
            del self.known[word]
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        ids_of = self._look_up(coded.dictionary.to_pylist())
        data = np.frombuffer(b"".join(ids_of), np.uint32)
        sizes = np.fromiter(map(len, ids_of), np.int64, len(ids_of)) // 4
        word = coded.indices.to_numpy()
        count, start = sizes[word], (np.cumsum(sizes) - sizes)[word]
        after = np.append(0, np.cumsum(count))
        ids = data[np.repeat(start - after[:-1], count) + np.arange(after[-1])]
        return ids, np.diff(after[words.offsets.to_numpy() - words.offsets[0].as_py()])


def groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows, so that arrays over all their ids stay small."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


@cache
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder, with the words it knows, per worker."""
    return WordEncoder(vocabulary)


def binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive pieces of a byte array, cut at ``ends``, as an Arrow column."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Bits per symbol of the best prefix code without a word above ``limit`` bits (package-merge).

    Every count must be positive and ``2**limit`` no less than the number of symbols.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    weights = counts[order]
    row, single = weights, [np.ones(n, bool)]
    for _ in range(limit - 1):
        merged = np.concatenate([weights, row[:len(row) // 2 * 2].reshape(-1, 2).sum(1)])
        place = np.argsort(merged, kind="stable")
        row = merged[place]
        single.append(place < n)
    bits, take = np.zeros(n, np.int64), 2 * n - 2
    for level in reversed(single):
        symbols = int(level[:take].sum())
        bits[:symbols] += 1
        take = 2 * (take - symbols)
    lengths = np.empty(n, np.int64)
    lengths[order] = bits
    return lengths


class Code:
    """Canonical code words from code lengths: shorter words first, then by id."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        self.limit = max(MAX_BITS, int(bits.max(initial=0)))
        order = np.lexsort((ids, bits))
        ids, bits = ids[order].astype(np.int64), bits[order].astype(np.int64)
        span = 1 << (self.limit - bits)
        words = (np.cumsum(span) - span) >> (self.limit - bits)
        size = int(ids.max(initial=-1)) + 1
        self.word_of, self.bits_of = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.word_of[ids], self.bits_of[ids] = words, bits
        self.id_at, self.bits_at = np.zeros(1 << self.limit, np.uint32), np.ones(1 << self.limit, np.int64)
        used = int(span.sum())
        self.id_at[:used], self.bits_at[:used] = np.repeat(ids, span), np.repeat(bits, span)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Code of consecutive documents of at least one id each, and the bit offsets of their checkpoints."""
        bits = self.bits_of[ids]
        at = np.cumsum(bits) - bits
        # A code word starts in every 32-bit cell and reaches at most into the next one.
        value = self.word_of[ids] << (64 - bits - (at & 31)).astype(np.uint64)
        cell = at >> 5
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        cells = np.zeros(int(cell[-1]) + 2, np.uint64)
        cells[:-1] = np.bitwise_or.reduceat(value >> np.uint64(32), first)
        cells[1:] |= value[np.append(first[1:], len(ids)) - 1] & np.uint64(0xFFFFFFFF)
        within = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return cells.astype(">u4").tobytes(), at[within % STRIDE == 0]

    def decode(self, code: bytes, checkpoints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Ids of a block, from all its checkpoints in step."""
        data = np.frombuffer(code + bytes(self.limit * STRIDE // 8 + 8), np.uint8).astype(np.uint32)
        window = (data[:-3] << np.uint32(24)) | (data[1:-2] << np.uint32(16)) | (data[2:-1] << np.uint32(8)) | data[3:]
        at = checkpoints.copy()
        out = np.empty((STRIDE, len(at)), np.uint32)
        mask, shift = (1 << self.limit) - 1, 32 - self.limit
        for step in range(STRIDE):
            found = (window[at >> 3] >> (shift - (at & 7)).astype(np.uint32)) & np.uint32(mask)
            out[step] = self.id_at[found]
            at += self.bits_at[found]
        runs = -(-sizes // STRIDE)
        lane = np.full(len(at), STRIDE)
        lane[np.cumsum(runs) - 1] = sizes - (runs - 1) * STRIDE
        return out.T[np.arange(STRIDE) < lane[:, None]]


def _tokenized(docs: DataFrame, key: str, text: str, vocabulary: str, end_id: int, width: str) -> DataFrame:
    """``key`` and the ids of each whole text, ``width`` wide, with the end id."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in groups(batches, TEXTS):
            ids, sizes = encoder.encode(batch.column(1))
            ends = np.cumsum(sizes)
            ids = np.insert(ids, ends, end_id).astype(width)
            ends = (ends + 1 + np.arange(len(ends))) * ids.itemsize
            yield pa.RecordBatch.from_arrays([batch.column(0), binaries(ids.view(np.uint8), ends)], ["key", "ids"])

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")) \
        .mapInArrow(encode, "key long, ids binary")


def _counts(tokens: DataFrame, width: str) -> tuple[np.ndarray, np.ndarray]:
    """Every id that occurs, and how often; as many rows as the vocabulary has reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in groups(batches, COUNTED):
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), width)
            now = np.bincount(ids, minlength=len(total))
            now[:len(total)] += total
            total = now
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")) \
        .orderBy("id").toPandas()
    return rows["id"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, key: str = "doc_id", text: str = "text",
                      end_id: int = 1) -> None:
    """Tokenize ``docs`` with the tokenizer of file ``vocabulary`` and write token files to folder ``path``."""
    with open(vocabulary, encoding="utf-8") as file:
        tokenizer = file.read()
    spark = docs.sparkSession
    width = "<u2" if max(Tokenizer.from_str(tokenizer).get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
    with passing(_tokenized(docs, key, text, tokenizer, end_id, width), "tokens", compression="zstd") as tokens:
        ids, counts = _counts(tokens, width)
        lengths = code_lengths(counts, max(MAX_BITS, int(len(ids)).bit_length()))
        spark.createDataFrame([(int(i), int(b)) for i, b in zip(ids, lengths)], "id long, bits int") \
            .coalesce(1).write.parquet(f"{path}/code")

        order = ["key", F.crc32("ids"), "ids"]
        tokens.repartitionByRange(*order[:2]).sortWithinPartitions(*order) \
            .mapInArrow(_blocks(ids, lengths, width), BLOCKS).write.option("compression", "zstd").parquet(f"{path}/blocks")


def _blocks(ids: np.ndarray, lengths: np.ndarray, width: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Coded blocks of about ``BLOCK_IDS`` ids from the sorted documents of one task."""
    schema = pa.schema([("part", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()), ("keys", pa.list_(pa.int64())),
                        ("sizes", pa.list_(pa.int64())), ("checkpoints", pa.list_(pa.int64())), ("code", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, before = Code(ids, lengths), TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = pc.binary_length(batch.column(1)).to_numpy().astype(np.int64) // np.dtype(width).itemsize
            starts = np.cumsum(sizes) - sizes
            cuts = np.append(np.flatnonzero(np.diff(starts // BLOCK_IDS, prepend=-1)), len(sizes)).tolist()
            for first, end in zip(cuts, cuts[1:]):
                block, counts = batch.slice(first, end - first), sizes[first:end]
                data, checkpoints = code.encode(np.frombuffer(b"".join(block.column(1).to_pylist()), width), counts)
                row = [part, before, int(counts.sum()), block.column(0), counts, checkpoints, data]
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)
                before += row[2]

    return encode


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``key``, ``start`` (ids of all documents before) and ``ids``, 32-bit little-endian."""
    code = spark.read.parquet(f"{path}/code").toPandas()
    ids, bits = code["id"].to_numpy(np.int64), code["bits"].to_numpy(np.int64)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row per writing task.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Code(ids, bits)
        for batch in batches:
            for start, keys, sizes, checkpoints, data in zip(*(c.to_pylist() for c in batch.columns)):
                sizes = np.array(sizes, np.int64)
                found = table.decode(data, np.array(checkpoints, np.int64), sizes)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(start + ends - sizes),
                                                  binaries(found.astype("<u4").view(np.uint8), 4 * ends)], ["key", "start", "ids"])

    return blocks.join(parts, "part").select((F.col("part_start") + F.col("ids_before")).alias("start"),
                                             "keys", "sizes", "checkpoints", "code") \
        .mapInArrow(decode, "key long, start long, ids binary")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Place, number and checksum of each document's ids, as read back from the token files."""
    path = staging_path(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), path, vocabulary)
    return read_token_files(spark, path).select(F.col("key").alias("doc_id"), "start",
                                                (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                                F.crc32("ids").alias("ids_crc32"))
