"""Similarity joins, fingerprints and line templates against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from payscope.llm import fingerprints, shingle_join
from payscope.llm.line_templates import drop_recurring_lines
from payscope.llm.linking import Similarity, components, met_before, outline, outlines_allow, possible, profile
from payscope.llm.wordhash import shingle_set
from tests.llm.conftest import prose


def shingles(text: str | None, k: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))) if words else frozenset()


def brute_groups(rows: list[tuple], k: int, rule: Similarity) -> dict[int, int]:
    """Smallest reachable id per distinct id, comparing all pairs."""
    sets = {i: shingles(t, k) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and group[i] < group[j] and rule.enough(len(a & b), len(a), len(b)):
                    group[j], changed = group[i], True
    return group


def near_copies(words: int = 80, copies: int = 40, seed: int = 9) -> list[str]:
    """Chains of copies with a few words changed each, so that similarities lie around the threshold."""
    rng = random.Random(seed)
    texts = [prose(seed, words)]
    for _ in range(copies):
        made = rng.choice(texts).split(" ")
        for _ in range(rng.randint(0, 3)):
            made[rng.randrange(len(made))] = prose(rng.randrange(10_000), 1)
        texts.append(" ".join(made))
    return texts


@pytest.mark.parametrize("k, rule", [(4, Similarity(85, 100)), (5, Similarity(4, 5))])
def test_join_equals_all_pairs(corpus, k, rule):
    passage = prose(77, 50)
    texts = near_copies() + near_copies(12, 30, 3) + [prose(i, 30) + "\n" + passage for i in range(40)]
    texts += [passage + " " + prose(i, 3) for i in range(12)] + ["a b c", "A b  C", "a b c d", "a", "", None]
    docs = corpus(texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_groups(docs, k, rule).collect()}
    groups = brute_groups(list(enumerate(texts)), k, rule)
    assert found == {i: (len(shingles(t, k)), groups[i]) for i, t in enumerate(texts)}
    assert len(set(groups.values())) < len(groups)


@pytest.mark.parametrize("share", [0.0, 0.5, 1.0])
def test_similar_sets_share_an_index_key_whatever_is_frequent(share):
    rng = np.random.default_rng(1)
    for rule in (Similarity(85, 100), Similarity(4, 5)):
        for size in (6, 7, 20, 90, 400, 3000):
            for _ in range(15):
                a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
                change = rng.integers(0, max(2, size // 8))
                b = np.unique(np.concatenate([a[change:], rng.integers(0, 1 << 63, rng.integers(0, 3)).astype(np.uint64)]))
                both = np.union1d(a, b)
                frequent = both[rng.random(len(both)) < share]
                if rule.enough(len(np.intersect1d(a, b)), len(a), len(b)) and not np.array_equal(a, b):
                    keys = [shingle_join.index_keys(s, frequent, rule) for s in (a, b)]
                    assert len(np.intersect1d(keys[0][0], keys[1][0]))
                    profiles = np.frombuffer(profile(a) + profile(b), np.uint8).reshape(2, -1)
                    small, large = sorted((0, 1), key=lambda i: len((a, b)[i]))
                    assert possible(profiles, np.array([len(a), len(b)]), np.array([small]), np.array([large]), rule).all()
                    for fine_a, fine_b in ((1, 1), (8, 8), (1, 8), (8, 1)):
                        assert outlines_allow(outline(a, fine_a), outline(b, fine_b), len(a), len(b), rule)


def test_outlines_rule_out_half_similar_sets():
    a = np.arange(1, 501, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    far, near, rule = a[150:], a[40:], Similarity(85, 100)
    assert not outlines_allow(outline(a, 1), outline(far, 1), len(a), len(far), rule)
    assert outlines_allow(outline(a, 1), outline(near, 1), len(a), len(near), rule)
    same = np.zeros(400, np.uint64)  # more members in one cell than a byte can count
    assert outlines_allow(outline(same, 8), outline(a, 8), len(same), len(a), rule)


def test_pairs_count_as_met_only_with_an_earlier_key_in_common():
    earlier = np.array([[0, 0], [5, 0], [7, 5], [8, 7]])
    a, b = np.array([0, 0, 1, 1, 2]), np.array([0, 1, 2, 3, 3])
    assert met_before(earlier, a, b).tolist() == [False, False, True, False, True]
    assert not met_before(earlier[:, :0], a, b).any()


def test_shingle_hashes_tell_shingles_apart():
    texts = ["a b c d e", "A\tb  c\nd e", "ab c d e", "é b c d", "x" * 3000 + " b c d", "", " ", None, "one two"]
    for a in texts:
        for b in texts:
            for k in (2, 4):
                shared = np.intersect1d(shingle_set(a, k), shingle_set(b, k))
                assert len(shared) == len(shingles(a, k) & shingles(b, k))


def test_odd_rows_and_one_row_per_group(odd_documents, no_documents):
    groups = shingle_join.near_groups(odd_documents)
    assert groups.count() == odd_documents.count()
    assert no_documents.count() == shingle_join.near_groups(no_documents).count() == 0
    kept = shingle_join.one_per_group(odd_documents)
    assert kept.columns == odd_documents.columns
    rows = kept.collect()
    texts = [r.text for r in rows if (r.text or "").strip()]
    assert len(texts) == len(set(texts)) == odd_documents.where("trim(text) rlike '[a-z]'").select("text").distinct().count()
    assert sum(not (r.text or "").strip() for r in rows) == 4
    assert {r.doc_id for r in rows if r.text == prose(1)} == {1}
    assert shingle_join.one_per_group(no_documents).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199), (199, 200)]
    found = {r.nid: r.part for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 199: 199, 200: 199}


def test_fingerprints_pair_every_document_with_the_next(corpus, odd_documents, no_documents):
    texts = [prose(i, 5 + i) for i in range(60)] + [None, "", "é" * 7]
    rows = fingerprints.fingerprint_with_edits(corpus(texts)).collect()
    plain = [t or "" for t in texts]
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    marks = {r.doc_id: r.fingerprint for r in rows}
    for r in rows:
        text, following = plain[r.doc_id], plain[r.doc_id - 1]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_next == fingerprints.likeness(*(np.frombuffer(bytes.fromhex(m), np.uint8)
                                                      for m in (r.fingerprint, marks[(r.doc_id - 1) % len(texts)])))
        assert (r.edited_fingerprint == r.fingerprint) == (shingles(edited, 5) == shingles(text, 5))
    assert fingerprints.fingerprint_with_edits(odd_documents).count() == odd_documents.count()
    assert fingerprints.fingerprint_with_edits(no_documents).count() == 0
    assert fingerprints.fingerprint_with_edits(corpus(["alone here"])).first().near_next == 1.0


def test_minhash_estimates_jaccard_and_finds_near_duplicates(corpus):
    texts = near_copies(300, 25) + [prose(i, 100) for i in range(20)] + ["", None]
    for a, b in zip(texts[:20], texts[1:21]):
        x, y = shingles(a, 5), shingles(b, 5)
        guess = fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(b))
        assert abs(guess - len(x & y) / len(x | y)) < 0.2
    found = {r.doc_id: r.component_id for r in fingerprints.near_duplicates(corpus(texts)).collect()}
    assert found == brute_groups(list(enumerate(texts)), 5, Similarity(4, 5))


def test_recurring_lines_go_and_copies_stay(corpus, odd_documents, no_documents):
    banner = "Posted by user17 on 2024-01-02 in section {} of the daily news page"
    own = [prose(i, 40) for i in range(6)]
    texts = [own[i] + "\n" + banner.format(w) + "\n" + own[i][::-1] + "\nshort line"
             for i, w in enumerate(["sport", "culture", "weather", "letters"])]
    texts += [own[4]] * 5 + [own[5] + "\n\n" + "twice here\ntwice here", "", None]
    rows = {r["row"].doc_id: r for r in drop_recurring_lines(corpus(texts)).collect()}
    for i in range(4):
        assert rows[i].text == own[i] + "\n" + own[i][::-1] and rows[i].dropped_lines == 2
    assert [rows[i].text for i in range(4, 12)] == texts[4:]
    assert drop_recurring_lines(odd_documents).count() == odd_documents.count()
    assert drop_recurring_lines(no_documents).count() == 0


def test_short_lines_need_a_share_of_all_documents(corpus):
    """Program files made up for the test share short lines, and one long notice."""
    notice = "this file is part of the example suite and may be used by anyone"
    texts = [f"import os\n{prose(i, 60)}\nreturn None" + f"\n{notice}" * (i % 2) for i in range(20)]
    texts += [prose(100 + i, 60) for i in range(20)]
    rows = {r["row"].doc_id: r for r in drop_recurring_lines(corpus(texts), short_share=0.6).collect()}
    assert all(rows[i].text == text.replace(f"\n{notice}", "") for i, text in enumerate(texts))


def test_edited_copies_keep_their_own_lines(corpus):
    rng = random.Random(12)
    texts = []
    for _ in range(100):
        lines = [line.split(" ") for line in prose(70, 120).split("\n")]
        for _ in range(2):
            line = rng.choice(lines)
            line[rng.randrange(len(line))] = prose(rng.randrange(10_000), 1)
        texts.append("\n".join(" ".join(line) for line in lines))
    rows = drop_recurring_lines(corpus(texts)).collect()
    assert {r["row"].doc_id: r.text for r in rows} == dict(enumerate(texts))


def test_shared_blocks_of_lines_go_wherever_they_stand(corpus):
    block = prose(71, 50)
    own = [prose(200 + i, 80) for i in range(9)]
    texts = [[f"{block}\n{t}", f"{t[:200]}\n{block}\n{t[200:]}", f"{t}\n{block}"][i % 3] for i, t in enumerate(own)]
    rows = {r["row"].doc_id: r for r in drop_recurring_lines(corpus(texts)).collect()}
    for i, t in enumerate(own):
        assert rows[i].dropped_lines == 5
        assert rows[i].text == (f"{t[:200]}\n{t[200:]}" if i % 3 == 1 else t)
