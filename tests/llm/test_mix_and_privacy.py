"""Source mixing and personal data against brute force, and the corpus pipeline on odd rows."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pytest

import corpus_pipeline
from payscope.llm.personal_data import personal_data
from payscope.llm.source_mix import fit_counts, mix_sources, source_targets
from tests.llm.conftest import DOCUMENTS, prose

#: Personal data made up for the tests.
PRIVATE = [
    "mail a.b+c@mail.example.com. or x@y or %q@a.b.c._d@e.f now", "ip 1.2.3.4.5.6.7.8 and 256.1.1.1 and 001.2.3.255",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 4111--1111 1111 1111 1111", "call +1 (415) 555-0100 or +12 or +1 2 3 4 5 6 7",
    "+1 (415) 555-0100 4111111111111111 1.2.3.4 é a@b.co", "9" * 3000 + " " + "a." * 3000 + "@ " + "1." * 3000, "", None,
    'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" here', "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0 1 2",
]
RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 16 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 8 <= len(d) <= 15),
}


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0


def base_spans(text: str) -> list[str]:
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, right) in RULES.items()
            for m in re.finditer(pattern, text) if right(m[0], re.sub("[^0-9]", "", m[0]))]


def test_personal_data_keeps_all_well_formed_spans(corpus, odd_documents, no_documents):
    secrets = [f'note token = "{hashlib.sha1(str(i).encode()).hexdigest()}" end' for i in range(40)]
    texts = PRIVATE + secrets + [prose(i) for i in range(20)]
    for r in personal_data(corpus(texts)).collect():
        expected = base_spans(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), texts[r.doc_id]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in expected) for k in RULES]
        spans = [s for s in r.spans.split(",") if s]
        assert spans[:len(expected)] == expected
        if r.doc_id in range(len(PRIVATE), len(PRIVATE) + 40):
            assert spans == ["code:14:54"]
        if r.doc_id >= len(PRIVATE) + 40:
            assert not spans
    assert personal_data(odd_documents).count() == odd_documents.count()
    assert personal_data(no_documents).count() == 0


def reshared(sizes: list[int], weights: list[int], budget: float) -> list[float]:
    """Targets by handing the excess of full sources to the others until none is above its limit."""
    targets, full = [0.0] * len(sizes), set()
    while True:
        rest = budget - sum(2 * sizes[i] for i in full)
        open_weight = sum(w for i, w in enumerate(weights) if i not in full)
        targets = [2.0 * s if i in full else rest * weights[i] / open_weight for i, s in enumerate(sizes)]
        over = {i for i in range(len(sizes)) if i not in full and targets[i] > 2 * sizes[i]}
        if not over:
            return targets
        full |= over


def test_targets_equal_repeated_resharing(spark):
    for sizes in ([100, 100, 100, 100], [5, 1000, 10, 800, 3, 0], [7], [1, 1, 1000]):
        rows = [(f"s{i}" if i else None, s) for i, s in enumerate(sizes)]
        order = [*range(1, len(sizes)), 0]
        weights = dict(zip(order, itertools.cycle((5, 2, 1))))
        expected = reshared(sizes, [weights[i] for i in range(len(sizes))], 1.5 * sum(sizes))
        found = {r.source: r.target for r in source_targets(spark.createDataFrame(rows, "source string, source_size long"))
                 .collect()}
        assert [found[s] for s, _ in rows] == pytest.approx(expected)


def test_fit_reaches_the_nearest_sum():
    rng = np.random.default_rng(5)
    for _ in range(60):
        sizes = np.unique(rng.integers(0, 30, 4))
        counts = rng.integers(1, 4, len(sizes))
        sums = {int((sizes * np.array(c)).sum()) for c in itertools.product(*(range(n + 1) for n in counts))}
        budget = int(rng.integers(0, int((sizes * counts).sum()) + 1))
        take = fit_counts(sizes, counts, budget)
        assert (take >= 0).all() and (take <= counts).all()
        assert abs((sizes * take).sum() - budget) == min(abs(s - budget) for s in sums)
    sizes, counts = np.arange(1, 5000), rng.integers(1, 200, 4999)
    assert (sizes * fit_counts(sizes, counts, 1_000_000_007)).sum() == 1_000_000_007


def test_mix_of_odd_rows_is_repeatable(odd_documents, no_documents):
    rows = sorted(mix_sources(odd_documents).collect(), key=str)
    assert rows == sorted(mix_sources(odd_documents).collect(), key=str)
    assert len(rows) == odd_documents.count() and all(r.taken <= 2 * r.size for r in rows)
    assert sum(r.size for r in rows) == sum(len((r.text or "").split()) for r in odd_documents.select("text").collect())
    assert mix_sources(no_documents).count() == 0
    whole = mix_sources(odd_documents, whole=True)
    assert whole.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"] and len(set(whole.columns)) == len(whole.columns)
    assert sorted(whole.select("doc_id", "size", "source_size", "target", "taken", "source").collect(), key=str) == rows
    texts = sorted(str((r.doc_id, r.text)) for r in odd_documents.collect())
    assert sorted(str((r.doc_id, r.text)) for r in whole.collect()) == texts
    assert all(r.taken == r.copies * r.size == r.copies * len((r.text or "").split()) for r in whole.collect())


@pytest.fixture()
def tables(spark, scratch):
    """A folder with the side tables of the pipeline."""
    spark.createDataFrame([(i, 1, i % 2) for i in range(12)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, prose(5)), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


@pytest.mark.parametrize("stage", range(5))
def test_stages_take_odd_and_empty_tables(spark, tables, odd_documents, no_documents, stage):
    name, function = corpus_pipeline.STAGES[stage]
    result = function(spark, odd_documents, tables)
    ids = {r.doc_id for r in result.collect()}
    assert ids <= {r.doc_id for r in odd_documents.collect()}
    if stage < 4:
        assert result.schema == odd_documents.schema or result.columns == odd_documents.columns
    if name == "benchmark decontamination":
        assert 5 not in ids and 6 in ids
    assert function(spark, no_documents, tables).count() == 0


def test_pipeline_runs_whole(spark, tables):
    rows = [(i, prose(i % 30), "en", f"s{i % 3}", 0) for i in range(40)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tables}/documents.parquet")
    mixed = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert 5 not in mixed and not set(mixed) & set(range(30, 40))
    assert sum(r.taken for r in mixed.values()) == pytest.approx(1.5 * sum(r.size for r in mixed.values()), abs=200)
