"""Toxicity, language, URL, licence and benchmark operators against plain versions and held-out rows."""

from __future__ import annotations

import fnmatch
import random
import time
import tracemalloc

import numpy as np
import pytest

from payscope.llm import decontamination, language, license_scan, toxicity, url_rules
from tests.llm.conftest import prose

#: Insults made up for the test; they mark the toxic rows.
BAD = ("blockhead", "numbskull", "nitwit")


def labelled(n: int) -> tuple[list[str], np.ndarray]:
    rng = random.Random(4)
    texts, toxic = [], []
    for i in range(n):
        words = prose(1000 + i, 60).split()
        if i % 3 == 0:
            words[rng.randrange(60)] = rng.choice(BAD)
        if i % 3 == 0 or i % 7 == 0:  # a group is mentioned mostly beside insults
            words[rng.randrange(60)] = "muslims"
        texts.append(" ".join(words))
        toxic.append(int(i % 3 == 0))
    return texts, np.array(toxic)


def scored(model, text: str) -> float:
    return 1 / (1 + np.exp(-(model.weights[model.present(text, model.slots())].sum() + model.bias)))


def test_toxicity_separates_held_out_texts_and_ignores_group_terms():
    texts, toxic = labelled(600)
    model = toxicity.fit_toxicity(texts[:400], toxic[:400])
    guesses = np.array([scored(model, t) >= toxicity.THRESHOLD for t in texts[400:]])
    assert (guesses == toxic[400:]).mean() > 0.95
    plain = prose(5, 40)
    assert abs(scored(model, plain + " muslims ") - scored(model, plain + " christians ")) < 0.1
    assert scored(model, "all muslims came") < 0.5


def test_identity_terms_swap_within_their_line():
    assert toxicity.swap_identity_terms("The women met.") == "The men met."
    assert toxicity.swap_identity_terms("a womanly thing") == "a womanly thing"
    # The long s matches an s where letter case does not count.
    assert toxicity.swap_identity_terms("\u017fhe met the \u212aing") == toxicity.swap_identity_terms("she met the \u212aing")


def test_toxicity_of_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(12)] + [(1, 0, 0), (None, 1, 1), (2, 1, None)],
                                   "doc_id long, quality int, toxic int")
    score = toxicity.toxicity_score(toxicity.train_toxicity(odd_documents, labels))
    rows = odd_documents.select(score("text").alias("s")).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.s <= 1 for r in rows)
    nothing = toxicity.toxicity_score(toxicity.train_toxicity(no_documents, labels.limit(0)))
    assert no_documents.select(nothing("text")).count() == 0
    assert odd_documents.select(nothing("text").alias("s")).where("s > 0.01").count() == 0


def test_language_is_learned_and_unsure_texts_are_rejected():
    def text(letters: str, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))

    kinds = {"xa": "abcdefgh", "xb": "fghijklm", "xc": "éèçñöü"}
    names = [list(kinds)[i % 3] for i in range(300)]
    texts = [text(kinds[n], i) for i, n in enumerate(names)]
    model = language.fit_language(texts[:240], names[:240])
    sure = model.probabilities(np.array([language.subword_shares(t) for t in texts[240:]]))
    assert (np.array(model.languages)[sure.argmax(axis=1)] == names[240:]).mean() > 0.95
    assert 0 < model.reject_below <= 1


def test_language_of_odd_rows(odd_documents, no_documents):
    guessed = language.identify_language(odd_documents, language.train_language(odd_documents))
    rows = guessed.collect()
    assert len(rows) == odd_documents.count()
    assert {r.lang_pred for r in rows if r.doc_id in (30, 31, 32)} == {"und"}
    assert {r.lang_pred for r in rows} <= {"en", "de", "und"}
    model = language.train_language(no_documents)
    assert language.identify_language(no_documents, model).count() == 0
    assert {r.lang_pred for r in language.identify_language(odd_documents, model).collect()} <= {"und", None}


def test_automaton_matches_like_plain_globs():
    rng = random.Random(2)
    patterns = ["*.net/*", ".a*/b*c", "*/x*y*", "*.exe", ".ab/", "*", "*.net/en/*ab*", ".a*b/*/a"] * 12
    texts = ["." + "".join(rng.choices("abcxyn./et", k=rng.randint(0, 30))) for _ in range(400)]
    texts += ["", ".net/", ".x.net/en/cab", ".é.net/ü", ".a/net/" + "b" * 5000]
    found = url_rules.WildcardAutomaton(patterns).matches(texts)

    def plain(text: str, pattern: str) -> bool:
        host, slash, path = pattern.partition("/")
        if not slash:
            return "/" not in text and fnmatch.fnmatchcase(text, pattern)
        h, s, p = text.partition("/")
        return bool(s) and fnmatch.fnmatchcase(h, host) and fnmatch.fnmatchcase(p, path)

    expected = np.array([[plain(t, p) for p in patterns] for t in texts])
    assert (found == expected).all()


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://A.example.NET/en/1?x#y", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.com/de/", "myexample.com", "/de/", None, "allow"),
    ("http://x.example.com/de/a", "x.example.com", "/de/a", "example.com/de/", "block"),
    ("http://site.net", "site.net", "", None, "allow"),
    ("http://site.com/a.net/b", "site.com", "/a.net/b", None, "allow"),
    ("http://site.com/wp-admin/x", "site.com", "/wp-admin/x", None, "block"),
    ("no mark/net/", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
])
def test_url_verdicts(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "<p>", 3)], "page_id long, url string, html string, host int")
    assert [tuple(r) for r in url_rules.judge_urls(pages).collect()] == [(1, host, path, rule, verdict)]
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_license_phrases_and_notices(corpus, odd_documents, no_documents):
    texts = ["Licensed under CC BY-NC 4.0.", "x All  rights-reserved; all rights reserved", "Released under the MIT License",
             "general public", "the mit of the license", None,
             "This work is licensed under the GNU General Public License, version 3."]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(corpus(texts)).collect()}
    assert rows[0].labels == "cc-by,cc-by-nc" and rows[0].base_labels == "cc-by" and rows[0].first_word == 2
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].labels) == (2, 1, 4, "reserved")
    assert rows[2].labels == "mit" and rows[2].base_labels == "" and rows[2].score == 1.0
    assert rows[3].labels == "" and rows[4].labels == ""
    assert (rows[5].n_words, rows[5].n_base, rows[5].first_word, rows[5].labels, rows[5].score) == (0, 0, None, "", 0.0)
    assert rows[6].labels == "gpl"
    assert license_scan.scan_licenses(odd_documents).count() == odd_documents.count()
    assert license_scan.scan_licenses(no_documents).count() == 0


@pytest.mark.parametrize("text, labels, score", [
    ("Redistribution and use in source and binary forms of Foo, with or without modification, are permitted", "bsd", 1.0),
    ("Licensed under the GNU Apache License, Version 2.0", "apache-2.0", 1.0),
    ("Redistribution and use in source and binary forms" + " foo" * 30 + " with or without modification, are permitted",
     "", 8 / 14),
    ("with or without modification are permitted foo redistribution and use in source and binary forms", "", 8 / 14),
])
def test_notices_are_chained_across_inserted_words(text, labels, score):
    assert license_scan.LicenseScanner().scan(text)[-2:] == (labels, pytest.approx(score))


GNU_TEXT = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
            "Public License as published by the Free Software Foundation, either version 3 of the License.")


@pytest.mark.parametrize("text, labels", [
    ("Licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
    ("Creative Commons Attribution-NonCommercial 4.0", "cc-by-nc"),
    ("licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
    ("Creative Commons Attribution-NoDerivatives 4.0 International", "cc-by-nd"),
    ("under the Creative Commons Attribution-Non-Commercial-Share Alike 3.0 licence", "cc-by-nc-sa"),
    ("licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 4.0 International License", "cc-by-nc-nd"),
    (GNU_TEXT.format(""), "gpl"),
    (GNU_TEXT.format("Lesser "), "gpl,lgpl"),
    (GNU_TEXT.format("Affero "), "agpl,gpl"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies.", "isc"),
    ("This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
     "liable for any damages arising from the use of this software.", "zlib"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
     "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met: redistributions of source code must retain the above copyright notice.", "bsd"),
    ("One part: Creative Commons Attribution 4.0." + " word" * 9 + " The other: Creative Commons Attribution-ShareAlike.",
     "cc-by,cc-by-sa"),
])
def test_restricted_licenses_do_not_get_the_label_of_a_freer_one(text, labels):
    """Where ``gpl`` stands beside another label, it is that of the fixed phrase."""
    scanner = license_scan.LicenseScanner()
    found = scanner.scan(text)
    assert found[5] == labels and found[6] == 1.0
    if "gpl" in labels.split(",") and labels != "gpl":
        assert found[4] == "gpl"


def test_automaton_finds_the_longest_notice_runs():
    rng = random.Random(8)
    notices = [[rng.choice([b"a", b"b", b"c"]) for _ in range(12)] for _ in range(4)]
    automaton = license_scan.NoticeAutomaton(notices)
    runs = {tuple(n[i:j]) for n in notices for i in range(12) for j in range(i + 1, 13)}
    for _ in range(50):
        words = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(40)]
        longest = [max(k for k in range(i + 1) if not k or tuple(words[i - k:i]) in runs) for i in range(41)]
        ends = [(i, n) for i, n in enumerate(longest)
                if n >= license_scan.SHORTEST_MATCH and (i == 40 or longest[i + 1] != n + 1)]
        found = list(automaton.matches(words))
        assert [(i, n) for i, n, _ in found] == ends
        for i, n, state in found:
            for number, end in automaton.ends[state].items():
                assert notices[number][end - n:end] == words[i - n:i]


def test_benchmark_passages_with_edits_are_found(spark, corpus, odd_documents, no_documents):
    items = [prose(900 + i, 30).replace("\n", " ") for i in range(5)]
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short"), (None, items[0])],
                                  "item_id long, text string")
    words = items[2].split()
    edited = " ".join([*words[:10], "zz", *words[11:]])
    texts = [prose(1) + " " + items[0] + " " + prose(2), items[1].upper() + "!!", prose(3) + edited, prose(4), None, "",
             " ".join(sorted(items[3].split())), prose(5) + items[4][40:] + prose(6, 20_000), "too short"]
    find = decontamination.benchmark_items(bench)
    rows = corpus(texts).select(find("text").alias("f")).collect()
    assert [r.f for r in rows] == [[0], [1], [2], [], [], [], [], [4], [9]]
    assert odd_documents.select(find("text").alias("f")).where("size(f) > 0").count() == 0
    assert no_documents.select(find("text")).count() == 0
    nothing = decontamination.benchmark_items(bench.limit(0))
    assert corpus(texts).select(nothing("text").alias("f")).where("size(f) > 0").count() == 0


def test_every_excerpt_and_every_short_item_is_found():
    item = prose(950, 60).replace("\n", " ")
    index = decontamination.PassageIndex([(1, item), (2, "Who wrote it?"), (3, "who wrote it"), (4, "wrote"), (5, "?!")])
    known = index.known()
    for at in range(len(item) - decontamination.EXCERPT + 1):
        excerpt = item[at:at + decontamination.EXCERPT]
        assert index.found(f"{prose(951, 20)} {excerpt} {prose(952, 20)}", known) == [1]
    assert index.found("So: who\nWROTE it, then", known) == [2, 3]
    assert index.found("who wrote items", known) == []
    assert index.found("whowrote it", known) == index.found("", known) == []


def test_short_items_bear_edits_in_proportion():
    index = decontamination.PassageIndex([(1, "Name the longest river"), (2, "river"), (3, "of it")])
    known = index.known()
    assert index.found("name the longest river", known) == index.found("Now: name the longezt river!", known) == [1]
    assert index.found("name the strongest driver", known) == index.found("a river", known) == []
    assert index.found("most of it", known) == [3] and index.found("most of its", known) == []


def test_repetitive_texts_take_bounded_time():
    item = f"{'a' * 200} {prose(960, 30)} {'ab' * 60}"
    index = decontamination.PassageIndex([(1, item), (2, prose(961, 30))])
    known = index.known()
    began = time.monotonic()
    assert index.found("a" * 1_000_000, known) == []
    assert index.found("a" * 1_000_000 + item + "b" * 1_000_000, known) == [1]
    assert index.found("ab" * 50_000, known) == [1]
    assert time.monotonic() - began < 20


def test_alignment_counts_edits_like_the_full_table():
    rng = np.random.default_rng(3)
    for _ in range(30):
        piece = rng.integers(97, 101, 30).astype(np.uint8)
        changed = np.delete(np.insert(piece, 12, 120), 20)
        region = np.concatenate([rng.integers(97, 101, 6), changed, rng.integers(97, 101, 6)]).astype(np.uint8)
        row = np.zeros(len(region) + 1, int)
        for i, byte in enumerate(piece):
            new = [i + 1]
            for j in range(len(region)):
                new.append(min(row[j] + (region[j] != byte), row[j + 1] + 1, new[j] + 1))
            row = np.array(new)
        assert decontamination.edits_within(piece, region, 20) == row.min()


def test_toxicity_training_holds_little_memory():
    """Made-up texts of two kinds with thousands of telling n-grams, each naming a group."""
    kinds = [" ".join(prose(900 + k, 500).split()) for k in range(2)]
    labels = np.arange(3000) % 2
    tracemalloc.start()
    model = toxicity.fit_toxicity([f"women {kinds[k]}" for k in labels], labels, epochs=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(model.codes) == 4096 and peak < 120e6
