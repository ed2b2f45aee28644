"""Token files: round trips, the prefix code, and ids equal to those of whole texts."""

from __future__ import annotations

import heapq
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from payscope.llm.token_blocks import Code, WordEncoder, code_lengths, read_token_files, write_token_files
from tests.llm.conftest import DOCUMENTS, prose

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = ["", " ", "Don't STOP.", "a.b", "end..", "x,", "Σίσυφος ΟΔΟΣ. ΟΔΟΣ,", "İstanbul É é É.", "tab\tand space wide",
             "\x01 mark \x01\x01 a\x01b", "<|endoftext|> <|ENDOFTEXT|>x", "\x1c\x1d\x85 line", "漢字かな 12345 1,5.", "🙂👍🏽.", "ª. º, ǅ. ɐ.", "w" * 5000]


def test_ids_of_words_equal_ids_of_whole_texts():
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    rng = random.Random(4)
    texts = ODD_TEXTS + ["".join(rng.choices("aB É.,'\ńsdéΣ|<>1½ ", k=60)) for _ in range(500)]
    whole = Tokenizer.from_file(VOCABULARY)
    ids, sizes = encoder.encode(pa.array([None, *texts]).slice(1))
    for text, found in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
        assert found.tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def huffman_cost(counts):
    heap = list(counts)
    heapq.heapify(heap)
    cost = 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


def test_code_is_complete_limited_and_optimal():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144])
    free = code_lengths(counts, 16)
    assert (free * counts).sum() == huffman_cost(counts.tolist())
    for limit in (4, 5, 7):
        bits = code_lengths(counts, limit)
        assert bits.max() <= limit and (0.5 ** bits).sum() == 1
    # The best code of at most 2 bits for four symbols gives each 2 bits.
    assert code_lengths(np.array([1, 1, 1, 100]), 2).tolist() == [2, 2, 2, 2]


@pytest.mark.parametrize("symbols", [1, 2, 3000])
def test_code_round_trip(symbols):
    rng = np.random.default_rng(symbols)
    ids = np.minimum(rng.zipf(1.3, 20_000), symbols).astype(np.uint32) + 7
    sizes = np.array([1, 255, 256, 257, 512, 20_000 - 1281])
    there, counts = np.unique(ids, return_counts=True)
    code = Code(there, code_lengths(counts, 16))
    data, checkpoints = code.encode(ids, sizes)
    assert len(checkpoints) == sum(-(-n // 256) for n in sizes.tolist())
    assert (code.decode(data, checkpoints, sizes) == ids).all()


def test_documents_come_back_in_order(spark, scratch, odd_documents, no_documents):
    write_token_files(odd_documents, f"{scratch}/odd", VOCABULARY)
    found = sorted(read_token_files(spark, f"{scratch}/odd").collect(), key=lambda r: r["start"])
    whole = Tokenizer.from_file(VOCABULARY)
    want = sorted(((r["doc_id"] is not None, r["doc_id"] or 0), [*whole.encode(r["text"] or "", add_special_tokens=False).ids, 1])
                  for r in odd_documents.collect())
    got = [((r["key"] is not None, r["key"] or 0), np.frombuffer(r["ids"], np.uint32).tolist()) for r in found]
    assert [k for k, _ in got] == [k for k, _ in want] and sorted(got) == want
    sizes = [len(ids) for _, ids in got]
    assert [r["start"] for r in found] == [sum(sizes[:i]) for i in range(len(sizes))]
    write_token_files(no_documents, f"{scratch}/none", VOCABULARY)
    assert read_token_files(spark, f"{scratch}/none").collect() == []


def test_documents_longer_than_a_block(spark, scratch):
    docs = spark.createDataFrame([(i, prose(i, 90_000), "en", "s", 1) for i in range(3)], DOCUMENTS)
    write_token_files(docs, scratch, VOCABULARY)
    found = {r["key"]: np.frombuffer(r["ids"], np.uint32).tolist() for r in read_token_files(spark, scratch).collect()}
    whole = Tokenizer.from_file(VOCABULARY)
    for r in docs.collect():
        assert found[r["doc_id"]] == [*whole.encode(r["text"], add_special_tokens=False).ids, 1]
