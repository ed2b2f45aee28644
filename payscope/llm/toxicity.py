"""Toxicity scoring with a counterfactually regularised linear classifier.

Features are the presence of hashed character n-grams.  Training keeps those
that separate the labels most surely and fits a logistic regression.  For
every training text that mentions a group of people, a twin with the group
terms swapped is made, and the squared difference of the two scores is
penalised, so that naming a group does not make a text toxic.

Training rows are a bounded, seeded sample of the labelled documents
(``MAX_TOXIC`` and ``MAX_CLEAN`` rows); scoring reads every whole text.

Nulls and ties: null and empty texts get the score of a text without
features; null labels are ignored and of several labels for one id the
largest counts; repeated rows are scored alike; with no usable labels every
score is 0; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.staging import seeded

GRAMS = (6, 8)
BITS = 20
KEPT = 4096
MAX_TOXIC = 2500
MAX_CLEAN = 5000
THRESHOLD = 0.7
#: Weight of the squared score difference between a text and its twin.
FAIRNESS = 4.0

#: Terms for groups of people; each is swapped with the next one of its line.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("she", "he"),
    ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("gay", "straight", "lesbian", "transgender"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "natives", "refugees"), ("disabled", "elderly", "young"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("noirs", "blancs"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "deutsche"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("negros", "blancos"),
)
SWAPS = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}
_TERM = re.compile(r"\b(" + "|".join(sorted(SWAPS, key=len, reverse=True)) + r")\b", re.IGNORECASE)

#: Lower-cases A-Z and turns the ASCII characters other than letters and digits into blanks.
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)


def swap_identity_terms(text: str) -> str:
    """The counterfactual twin of a text: every group term replaced by another of its kind."""
    # Some letters match a term's without being the same in lower case, such as the long s.
    return _TERM.sub(lambda m: SWAPS.get(m.group(0).casefold(), m.group(0)), text)


def gram_codes(text: str | None, grams: tuple[int, ...] = GRAMS, bits: int = BITS) -> np.ndarray:
    """Hashed character n-grams of a whole text, in order, repeats included."""
    data = _FOLD[np.frombuffer(f" {text or ''} ".encode("utf-8", "surrogatepass"), np.uint8)]
    blank = data == 32
    data = data[~(blank & np.roll(blank, 1)) | (np.arange(len(data)) == 0)].astype(np.uint32)
    codes, h = [np.zeros(0, np.uint32)], np.zeros(len(data), np.uint32)
    for n in range(1, min(max(grams), len(data)) + 1):
        h = h[:len(data) - n + 1] * np.uint32(16777619) + data[n - 1:]
        if n in grams:
            codes.append(((h ^ np.uint32(n * 40503)) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - bits))
    return np.concatenate(codes)


@dataclass
class ToxicityModel:
    """Weights of the kept n-gram codes."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float

    def present(self, text: str | None, slot: np.ndarray) -> np.ndarray:
        """Which kept codes a text holds, given the code-to-slot table."""
        found = slot[gram_codes(text)]
        return np.unique(found[found >= 0])

    def slots(self) -> np.ndarray:
        table = np.full(1 << BITS, -1, np.int32)
        table[self.codes] = np.arange(len(self.codes))
        return table


def fit_toxicity(texts: list[str], toxic: np.ndarray, epochs: int = 20, rate: float = 0.3,
                 seed: int = 5) -> ToxicityModel:
    """Choose the surest n-grams and fit the regularised classifier by gradient descent."""
    empty = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -20.0)
    if not len(texts) or toxic.min() == toxic.max():
        return empty
    counts = np.zeros((2, 1 << BITS), np.int32)
    seen = np.zeros(1 << BITS, bool)
    for text, label in zip(texts, toxic):
        codes = gram_codes(text)
        seen[codes] = True
        counts[int(label)] += seen
        seen[codes] = False
    clean, bad = counts + 0.5
    odds = np.log(bad / (toxic.sum() + 1)) - np.log(clean / ((1 - toxic).sum() + 1))
    surety = np.abs(odds) / np.sqrt(1 / bad + 1 / clean)
    kept = np.argsort(-surety, kind="stable")[:KEPT]
    model = ToxicityModel(kept[surety[kept] > 3], np.zeros(0), 0.0)
    slot = model.slots()
    # Single bytes: the values are -1, 0 and 1, and the two tables are the most that training holds.
    x = np.zeros((len(texts), len(model.codes)), np.int8)
    gaps = []
    for i, text in enumerate(texts):
        x[i, model.present(text, slot)] = 1
        twin = swap_identity_terms(text)
        if twin != text:
            gap = x[i].copy()
            gap[model.present(twin, slot)] -= 1
            if gap.any():
                gaps.append(gap)
    gaps = np.array(gaps, np.int8).reshape(len(gaps), x.shape[1])
    w, b = np.zeros(x.shape[1]), 0.0
    w_sum, b_sum = np.full(x.shape[1], 1e-2), 1e-2
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(order), 64):
            rows = order[at:at + 64]
            error = 1 / (1 + np.exp(-(x[rows] @ w + b))) - toxic[rows]
            step = x[rows].T @ error / len(rows) + 1e-4 * w
            if len(gaps):
                twins = gaps[rng.integers(0, len(gaps), min(64, len(gaps)))]
                step += 2 * FAIRNESS * twins.T @ (twins @ w) / len(twins)
            w_sum += step * step
            b_sum += error.mean() ** 2
            w -= rate * step / np.sqrt(w_sum)
            b -= rate * error.mean() / np.sqrt(b_sum)
    return ToxicityModel(model.codes, w, b)


def training_rows(docs: DataFrame, labels: DataFrame, seed: int = 5) -> pd.DataFrame:
    """A seeded sample of labelled texts, at most ``MAX_TOXIC`` toxic and ``MAX_CLEAN`` clean ones.

    Rows whose ``crc32`` of the id modulo 3 is 1 are held out.
    """
    usable = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic"))
              .where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1))
    order = [seeded(seed, "doc_id"), F.col("doc_id")]
    sample = (usable.where("toxic = 1").orderBy(*order).limit(MAX_TOXIC)
              .unionByName(usable.where("toxic = 0").orderBy(*order).limit(MAX_CLEAN)))
    # At most MAX_TOXIC + MAX_CLEAN ids, so the broadcast is bounded; one text per id keeps the join bounded too.
    return (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(sample), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
            .orderBy("doc_id").toPandas())


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    rows = training_rows(docs, labels)
    return fit_toxicity(rows["text"].tolist(), rows["toxic"].to_numpy(np.int64))


def toxicity_score(model: ToxicityModel):
    """A column function from text to score (0 to 1)."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slot = model.slots()
        for texts in batches:
            logits = np.array([model.weights[model.present(t, slot)].sum() for t in texts]) + model.bias
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -500, 500))))

    return score


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document of the ``documents`` table, trained on ``labels``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    score = toxicity_score(train_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet")))
    return (docs.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"),
                        score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
