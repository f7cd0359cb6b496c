"""Document quality by logistic regression on hashed word n-grams, trained with FTRL-proximal updates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from regflow.llm.corpus import texts_of
from regflow.llm.hashing import WORD_BYTES, mix, run_hashes, slices

BITS = 18
#: Labelled documents that the model is fitted on at most; a seeded random choice of them if there are more.
TRAINING_DOCS = 8_000
#: Least score of an accepted document.
ACCEPTED = 0.3
#: Letters and digits form words, signs form words of their own.
_KINDS = WORD_BYTES.copy()
_KINDS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 2


def ngrams(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and pairs of neighbouring words, and the position in ``texts`` of each.

    A word that repeats the one before it, or the one before that, also counts as such, whatever the word.
    """
    words, firsts = run_hashes(texts, _KINDS)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    inside = owner[:-1] == owner[1:]
    found, owners = [words, pairs[inside]], [owner, owner[:-1][inside]]
    for lag in (1, 2):
        again = (words[lag:] == words[:-lag]) & (owner[lag:] == owner[:-lag])
        found.append(np.full(again.sum(), mix(np.array([lag], dtype=np.uint64))[0]))
        owners.append(owner[lag:][again])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


def train(texts: Sequence[str | None], labels: Sequence[int], epochs: int = 4, alpha: float = 30.0, beta: float = 1.0,
          l1: float = 0.002, l2: float = 0.01, seed: int = 5) -> np.ndarray:
    """Weights of all slots, the last one the intercept. A document's features are the shares of its n-grams."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    rows = []
    for part in slices(texts):
        slots, owner = ngrams(texts[part])
        order = np.argsort(owner, kind="stable")
        for own in np.split(slots[order], np.searchsorted(owner[order], np.arange(1, len(texts[part])))):
            at, counts = np.unique(own, return_counts=True)
            rows.append((np.append(at, 1 << BITS), np.append(counts / max(1, len(own)), 0.1)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at, x = rows[i]
            w = weights(z[at], n[at])
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[i]) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(z, n)


def score(texts: Sequence[str | None], weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text; a text without words gets the intercept's."""
    out = []
    for part in slices(texts):
        slots, owner = ngrams(texts[part])
        n = len(texts[part])
        total = np.bincount(owner, weights[slots], n) / np.maximum(1, np.bincount(owner, minlength=n))
        out.append(1 / (1 + np.exp(-np.clip(total + 0.1 * weights[-1], -30, 30))))
    return np.concatenate(out) if out else np.zeros(0)


def fit(labelled: DataFrame, most: int = TRAINING_DOCS) -> np.ndarray:
    """Fit on ``doc_id, text, label`` rows. One task trains, on at most ``most`` documents; without any, all weights are 0."""
    chosen = labelled.where(F.col("label").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def one(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        return pd.DataFrame({"weights": [train(group["text"].tolist(), group["label"].tolist()).astype("<f4").tobytes()]})

    rows = chosen.groupBy().applyInPandas(one, "weights binary").collect()
    return np.frombuffer(rows[0]["weights"], dtype="<f4") if rows else np.zeros((1 << BITS) + 1, dtype="<f4")


def scorer(spark: SparkSession, weights: np.ndarray):
    """A column function from texts to scores (0 to 1). Null text is empty."""
    shared = spark.sparkContext.broadcast(weights)  # 1 MB, whatever the corpus

    @F.pandas_udf(DoubleType())
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series(score(texts.tolist(), shared.value))

    return apply


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of all, by its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit on the ``quality`` labels of documents that aren't held out."""
    few = labels.select(F.col("doc_id").cast("long"), F.col("quality").alias("label")).where(~held_out() & F.col("label").isin(0, 1))
    few = few.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS)
    return fit(texts_of(docs).join(F.broadcast(few), "doc_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it was held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    score_of = scorer(spark, fit_on_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return texts_of(docs).select("doc_id", held_out().alias("held_out"), score_of("text").alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= ACCEPTED, 1).otherwise(0))
