"""Licence scanning with a suffix automaton over the words of licence notices.

One automaton accepts every run of words that occurs in any notice.  A
document's words are streamed through it, which gives the longest notice run
ending at each word.  Where a long run occurs, each notice is matched by
itself, and its long matches are chained in order across other words, such as
an inserted product name, within a span relative to the notice's length.  A
notice is reported when a chain covers most of its words.  Where notices lie on
the same words, the one that covers most of them counts (ties: the one covered
more fully), so the words that restrict a licence keep its freer relative from
being reported.  Fixed phrases are counted besides.

Nulls and ties: null and empty texts have no words, no labels and score 0;
overlapping phrases all count; repeated rows are scanned alike; an empty
table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Usual wordings of licence notices.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("mpl-2.0", "subject to the terms of the mozilla public license version 2.0"),
    ("cc0", "dedicated to the public domain under cc0"),
)
#: Licences of the GNU family, by the word before "general public license".
GNU = {"gpl": "", "lgpl": "lesser", "agpl": "affero"}
GNU_WORDINGS = (
    "this work is licensed under the gnu {} general public license version 3",
    "free software you can redistribute it and or modify it under the terms of the gnu {} general public license",
)
#: The six Creative Commons licences with attribution, by the terms added to it.
CREATIVE_COMMONS = ("", "nc", "sa", "nd", "nc sa", "nc nd")
#: Spellings of these terms.
TERMS = {"nc": ("nc", "noncommercial", "non commercial"), "sa": ("sa", "sharealike", "share alike"),
         "nd": ("nd", "noderivatives", "noderivs", "no derivatives")}


def family_notices() -> Iterator[tuple[str, str]]:
    """Notices of licences that differ from a freer one by a few words."""
    for label, word in GNU.items():
        for wording in GNU_WORDINGS:
            yield label, wording.format(word)
    for terms in CREATIVE_COMMONS:
        label = "-".join(["cc", "by", *terms.split()])
        for spelling in product(*(TERMS[t] for t in terms.split())):
            added = " ".join(spelling)
            yield label, f"creative commons attribution {added}"
            yield label, f"licensed under a creative commons attribution {added} 4.0 international license"
        if terms:
            yield label, f"cc by {terms}"


SHORTEST_MATCH = 3
COVERED = 0.8
#: Words from the start to the end of a chain, per word of the notice.
SPAN = 2


def words_of(text: str | None) -> list[bytes]:
    """Words of a text after lower-casing A-Z, as UTF-8."""
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


class NoticeAutomaton:
    """A generalised suffix automaton; each state knows where its run ends in each notice."""

    def __init__(self, notices: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        for number, words in enumerate(notices):
            last = 0
            for place, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].setdefault(number, place + 1)
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            for number, end in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, end)

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(dict(following))
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for the run of ``state`` plus ``word``, cut off from longer runs if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], self.next[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Maximal runs as ``(end in words, length, state)``."""
        state = size = 0
        for i, word in enumerate(words):
            following = self.next[state].get(word)
            if following is None:
                if size >= SHORTEST_MATCH:
                    yield i, size, state
                while state > 0 and word not in self.next[state]:
                    state = self.link[state]
                size = self.length[state]
                following = self.next[state].get(word)
            if following is None:
                state = size = 0
            else:
                state, size = following, size + 1
        if size >= SHORTEST_MATCH:
            yield len(words), size, state


class LicenseScanner:
    """Base phrases and notices, looked up in the words of a document."""

    def __init__(self, phrases: dict[str, str] = PHRASES, notices=(*NOTICES, *family_notices())):
        self.phrases = [(p.encode().split(), label) for p, label in phrases.items()]
        self.labels = [label for label, _ in notices]
        self.notices = [words_of(text) for _, text in notices]
        self.automaton = NoticeAutomaton(self.notices)
        self.single = [NoticeAutomaton([words]) for words in self.notices]
        self.known = frozenset(w for words in self.notices for w in words) | {w for p, _ in self.phrases for w in p}

    def scan(self, text: str | None) -> tuple:
        words = words_of(text)
        places = [i for i, w in enumerate(words) if w in self.known]
        base, found = [], set()
        for phrase, label in self.phrases:
            starts = [i for i in places if words[i] == phrase[0] and words[i:i + len(phrase)] == phrase]
            base += starts
            if starts:
                found.add(label)
        best, run, stretches = (1.0 if base else 0.0), 0, []
        labels = set(found)
        for n in range(1, len(places) + 1):
            if n == len(places) or places[n] != places[n - 1] + 1:
                if n - run >= SHORTEST_MATCH:
                    stretch = words[places[run]:places[n - 1] + 1]
                    if any(self.automaton.matches(stretch)):
                        stretches.append((places[run], stretch))
                run = n
        full, most = [], {}
        for label, start, stop, covered, share in self.chained(stretches):
            best = max(best, share)
            if share >= COVERED:
                full.append((label, start, stop, (covered, share)))
                for place in range(start, stop):
                    most[place] = max(most.get(place, (0, 0.0)), (covered, share))
        labels.update(label for label, start, stop, fit in full if all(most[place] == fit for place in range(start, stop)))
        return (len(words), len(base), min(base, default=None), max(base, default=None),
                ",".join(sorted(found)), ",".join(sorted(labels)), best)

    def chained(self, stretches: list[tuple[int, list[bytes]]]) -> Iterator[tuple[str, int, int, int, float]]:
        """Chains of matches with a notice in stretches of licence words (place and words), the longest from each match.

        Each is ``(label, first word, end, words covered, share of the notice)``.
        """
        for label, notice, automaton in zip(self.labels, self.notices, self.single) if stretches else ():
            matches = [(at + i, size, automaton.ends[state][0])
                       for at, words in stretches for i, size, state in automaton.matches(words)]
            for first, (stop, size, _) in enumerate(matches):
                start = stop - size
                covered = {first: size}
                for j in range(first + 1, len(matches)):
                    stop, size, end = matches[j]
                    if stop > start + SPAN * len(notice):
                        break
                    covered[j] = max((c + min(size, end - matches[i][2], stop - matches[i][0])
                                      for i, c in covered.items() if matches[i][2] < end), default=0)
                last = max(covered, key=covered.get)
                yield label, start, matches[last][0], covered[last], covered[last] / len(notice)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: words, places of base phrases, labels and the best coverage of a notice."""

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
                  "score double")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = LicenseScanner()
        for texts in batches:
            rows = pd.DataFrame([scanner.scan(t) for t in texts], columns=[
                "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", scan("text").alias("s")).select("doc_id", "s.*")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Scan every document of the ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
