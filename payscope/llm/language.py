"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed byte n-grams; a linear
layer turns it into one score per language.  Both are trained together by
stochastic gradient descent.  A temperature and a rejection threshold are
calibrated on rows left out of the descent: predictions below the threshold
are marked as rejected.

The training sample is bounded (``MAX_PER_LANGUAGE`` seeded rows of each
language); prediction reads every whole text.

Nulls and ties: null texts and texts without a letter are ``und`` with score
0; rows with a null language are not learned from; repeated rows are
predicted alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.llm.staging import seeded

SLOTS = 4096
WIDTH = 16
MAX_PER_LANGUAGE = 1000
UNKNOWN = "und"
#: Share of correct calibration rows that the rejection threshold keeps.
KEEP_SHARE = 0.99


def subword_shares(text: str | None) -> np.ndarray:
    """Share of each hashed one- to three-byte n-gram in a lower-cased whole text, digits left out."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8)
    data = data[(data < 48) | (data > 57)].astype(np.uint32)
    counts, h = np.zeros(SLOTS), np.zeros(len(data), np.uint32)
    for n in range(1, min(3, len(data)) + 1):
        h = (h[:len(data) - n + 1] << np.uint32(8)) + data[n - 1:]
        slot = ((h + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(20)
        counts += np.bincount(slot, minlength=SLOTS)
    return (counts / max(1.0, counts.sum())).astype(np.float32)


@dataclass
class LanguageModel:
    """Embeddings, output layer and calibration."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        logits = (shares @ self.embeddings @ self.output + self.bias) / self.temperature
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language(texts: list[str], langs: list[str], epochs: int = 30, rate: float = 0.1, seed: int = 3) -> LanguageModel:
    """Train by stochastic gradient descent (steps scaled per weight), then calibrate on every tenth row."""
    names = sorted(set(langs))
    rng = np.random.default_rng(seed)
    model = LanguageModel(names, rng.normal(0, 1, (SLOTS, WIDTH)).astype(np.float32),
                          np.zeros((WIDTH, len(names)), np.float32), np.zeros(len(names), np.float32))
    if len(names) < 2:
        return model
    x = np.array([subword_shares(t) for t in texts])
    y = np.searchsorted(names, langs)
    goal = np.eye(len(names), dtype=np.float32)[y]
    order = rng.permutation(len(x))
    held, rest = order[::10], np.setdiff1d(order, order[::10])
    layers = [model.embeddings, model.output, model.bias]
    squares = [np.full(w.shape, 1e-6, np.float32) for w in layers]
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(rest), max(1, len(rest) // 32)):
            error = (model.probabilities(x[rows]) - goal[rows]) / len(rows)
            slopes = (x[rows].T @ (error @ model.output.T), (x[rows] @ model.embeddings).T @ error, error.sum(axis=0))
            for w, square, slope in zip(layers, squares, slopes):
                square += slope * slope
                w -= rate * slope / np.sqrt(square)

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.probabilities(x[held])[np.arange(len(held)), y[held]] + 1e-9).mean()

    model.temperature = min((0.5, 0.7, 1.0, 1.4, 2.0, 3.0, 5.0), key=loss)
    sure = model.probabilities(x[held])
    right = sure.max(axis=1)[sure.argmax(axis=1) == y[held]]
    model.reject_below = float(np.quantile(right, 1 - KEEP_SHARE)) if len(right) else 0.0
    return model


def train_language(docs: DataFrame, seed: int = 3) -> LanguageModel:
    """Fit on a seeded sample per language, leaving out rows whose ``crc32`` of the id modulo 5 is 0."""
    usable = docs.select("doc_id", "lang", "text").where(
        (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 != 0)
        & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    draw = Window.partitionBy("lang").orderBy("draw", "doc_id")
    drawn = (usable.select("lang", "doc_id", seeded(seed, "doc_id").alias("draw")).distinct()
             .withColumn("place", F.row_number().over(draw)).where(F.col("place") <= MAX_PER_LANGUAGE)
             .select("doc_id", "lang"))
    # At most MAX_PER_LANGUAGE ids of each language, so the broadcast is bounded.
    rows = (usable.join(F.broadcast(drawn), ["doc_id", "lang"]).groupBy("doc_id", "lang").agg(F.min("text").alias("text"))
            .orderBy("doc_id", "lang").toPandas())
    return fit_language(rows["text"].tolist(), rows["lang"].tolist())


def language_guess(model: LanguageModel):
    """A column function from text to ``(lang, score, rejected)``."""

    @F.pandas_udf("lang string, score double, rejected boolean")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(model.languages, dtype=object)
        for texts in batches:
            sure = [model.probabilities(subword_shares(t)[None])[0] for t in texts]
            best = np.array([p.argmax() for p in sure], int)
            score = np.array([p.max() for p in sure], float)
            yield pd.DataFrame({"lang": names[best], "score": score, "rejected": score < model.reject_below})

    return guess


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: predicted language, its probability, and whether it is too unsure to rely on."""
    unknown = F.lit(not model.languages) | ~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    guessed = docs.select("doc_id", unknown.alias("unknown"), language_guess(model)("text").alias("g")) \
        if model.languages else docs.select("doc_id", unknown.alias("unknown"), F.lit(None).cast(
            "struct<lang:string,score:double,rejected:boolean>").alias("g"))
    return guessed.select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
        F.when(F.col("unknown"), UNKNOWN).otherwise(F.col("g.lang")).alias("lang_pred"),
        F.when(F.col("unknown"), 0.0).otherwise(F.col("g.score")).alias("score"),
        (F.col("unknown") | F.col("g.rejected")).alias("rejected"))


def document_language(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return identify_language(docs, train_language(docs))
