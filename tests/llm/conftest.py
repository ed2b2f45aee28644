"""Small document tables with the odd cases that every operator must take."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that the operators use for columns of their own.
CLASHING = ("size", "key", "part", "score", "lines", "items", "bucket", "nid", "row", "keep_id", "text_a", "draw",
            "dropped_lines", "component_id")


def prose(seed: int, words: int = 80) -> str:
    """Random text made up for the tests, in lines of ten words."""
    rng = random.Random(seed)
    made = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(words)]
    return "\n".join(" ".join(made[i:i + 10]) for i in range(0, words, 10))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty and long texts, repeated rows and ids, and clashing extra columns."""
    rows = [(i, prose(i), "en", f"s{i % 3}", 1) for i in range(12)]
    rows += [rows[0], rows[0], (3, prose(40), "de", "s1", None), (20, prose(1), "en", None, 5)]
    rows += [(30, None, "en", "s0", 0), (31, "", None, "s0", 0), (32, " \n\t ", "en", None, 4), (None, prose(50), None, None, None),
             (None, None, None, None, None), (33, prose(60, 40_000), "en", "s2", 1), (34, "one", "en", "s2", 3)]
    return spark.createDataFrame([(*r, *([7] * len(CLASHING))) for r in rows],
                                 DOCUMENTS + "".join(f", {c} int" for c in CLASHING))


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def corpus(spark):
    """A builder of document tables from texts."""
    return lambda texts: spark.createDataFrame(
        [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)], DOCUMENTS)
