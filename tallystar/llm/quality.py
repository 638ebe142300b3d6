"""Text quality by positive-unlabelled learning.

Only good texts are trusted as labelled; the rest of the web is a mixture of
good and bad in unknown shares. The classifier minimises the non-negative
unbiased risk: the loss of calling trusted texts good, plus the loss of calling
unlabelled ones bad less what the good texts among them account for, which
never counts as less than nothing. The share of good texts is estimated first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.language_id import fold
from tallystar.llm.ngrams import profile, shapes
from tallystar.sources.extract import read_table

LONGEST, BITS = 3, 9
#: Each measure of a text is described by its nearness to these points of its range.
KNOTS = np.linspace(0, 1, 9)


@dataclass(frozen=True)
class QualityModel:
    """Linear weights over standardised features, and the estimated share of good texts."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float


def measures(text: str) -> list[float]:
    """Shares from 0 to 1 that tell prose from repetition, shouting and debris."""
    words = text.split()
    n = len(words) or 1
    lines = text.split("\n")
    distinct = len(set(words))
    repeats = sum(map(str.__eq__, words, words[1:]))
    pairs = len(set(zip(words, words[1:]))) / max(1, len(words) - 1)
    return [
        1 - distinct / n,
        repeats / n,
        1 - pairs,
        1 - len(set(lines)) / len(lines),
        sum(map(str.isupper, words)) / n,
        sum(map(str.isalpha, words)) / n,
        min(1.0, len(text) / n / 20),
        min(1.0, np.log1p(len(words)) / 12),
    ]


def features(text: str) -> np.ndarray:
    """The text's measures as nearness to each knot, and its profile of character kinds."""
    near = np.maximum(0, 1 - np.abs(np.array(measures(text))[:, None] - KNOTS) * (len(KNOTS) - 1))
    return np.concatenate((near.ravel(), profile(shapes(text), LONGEST, BITS))).astype(np.float32)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, confidence: float = 0.05) -> float:
    """Share of good texts among the unlabelled, from scores of texts that no classifier has learned from.

    Above any threshold lie at least as many unlabelled texts as good ones
    among them, so the smallest ratio of the two tails bounds the share. Small
    tails get a margin for chance.
    """
    cuts = np.unique(positive)
    tail_p = 1 - np.searchsorted(np.sort(positive), cuts) / len(positive)
    tail_u = 1 - np.searchsorted(np.sort(unlabelled), cuts) / len(unlabelled)
    margin = np.sqrt(np.log(4 / confidence) / 2) * (1 / np.sqrt(len(positive)) + 1 / np.sqrt(len(unlabelled)))
    best = np.argmin((tail_u + margin) / tail_p)
    return float(np.clip(tail_u[best] / tail_p[best], 0.01, 0.99))


def minimise(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 400, rate: float = 0.02,
             ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier, by Adam on all rows.

    Without a prior the unlabelled texts count as bad ones; with it the risk is
    the non-negative unbiased one.
    """
    w, first, second = np.zeros(positive.shape[1] + 1, np.float32), np.float32(0), np.float32(0)
    p, u = (np.hstack((x, np.ones((len(x), 1)))).astype(np.float32) for x in (positive, unlabelled))
    for step in range(1, steps + 1):
        good_p, good_u = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (p, u))
        up, down_p, down_u = -(1 - good_p) @ p / len(p), good_p @ p / len(p), good_u @ u / len(u)
        if prior is None:
            slope = up + down_u
        elif -np.log1p(-good_u + 1e-9).mean() >= -prior * np.log1p(-good_p + 1e-9).mean():
            slope = prior * up + down_u - prior * down_p
        else:  # the bad texts' risk has fallen below nothing: step back from there
            slope = prior * down_p - down_u
        slope[:-1] += ridge * w[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """A model from feature rows of trusted good texts and of unlabelled ones."""
    if not len(positive) or not len(unlabelled):
        width = len(features(""))
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0, 0.5)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 0.02
    p, u = (positive - mean) / scale, (unlabelled - mean) / scale
    halves = [(minimise(p[i::2], u[i::2], None, 150), p[1 - i::2], u[1 - i::2]) for i in (0, 1) if len(p) > 1 and len(u) > 1]
    prior = float(np.mean([estimate_prior(a @ w + b, c @ w + b) for (w, b), a, c in halves])) if halves else 0.5
    weights, bias = minimise(p, u, prior)
    return QualityModel(mean, scale, weights, bias, prior)


def train(docs: DataFrame, good: Column, unlabelled: Column, sample_rows: int = 1500, text: str = "text", key: str = "doc_id") -> QualityModel:
    """Fit on about ``sample_rows`` trusted good texts and as many unlabelled ones, chosen by a hash of the key."""
    kinds = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.when(good, 1).when(unlabelled, 0).alias("good")).where("good is not null")
    counts = dict(kinds.groupBy("good").count().collect())
    shares = {kind: sample_rows / max(1, counts.get(kind, 0)) for kind in (0, 1)}
    place = F.pmod(F.xxhash64("key", F.lit("quality")), F.lit(1 << 20))
    # The first condition needs the key alone, so texts outside every sample are left out before any join in ``docs``.
    chosen = kinds.where(place < max(shares.values()) * (1 << 20)).where(place < F.when(F.col("good") == 1, shares[1]).otherwise(shares[0]) * (1 << 20))

    def rows(batches):
        for b in batches:
            yield pd.DataFrame({"good": b["good"], "features": [features(t).astype(np.float16).tobytes() for t in b["text"]]})

    sample = chosen.limit(4 * sample_rows).select("good", "text").mapInPandas(rows, "good int, features binary").toPandas()
    width = len(features(""))
    x = np.frombuffer(b"".join(sample["features"]), np.float16).astype(np.float32).reshape(-1, width)
    return fit(x[sample["good"] == 1], x[sample["good"] == 0])


def quality_of(model: QualityModel, text: str | Column = "text") -> Column:
    """Each whole text's estimated probability of being good; null texts count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = (np.stack([features(t or "") for t in texts]) - model.mean) / model.scale
        return pd.Series(1 / (1 + np.exp(-np.clip(x @ model.weights + model.bias, -30, 30)))).astype(float)

    return score(F.col(text) if isinstance(text, str) else text)


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of them: those labelled good, and those without a label."""
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels").where(fold() != 1).groupBy("doc_id").agg(F.min("quality").alias("quality"), F.lit(True).alias("labelled"))
    model = train(docs.where(fold() != 1).join(labels, "doc_id", "left"), F.col("quality") == 1, F.col("labelled").isNull())
    scored = docs.select("doc_id", F.coalesce(fold() == 1, F.lit(False)).alias("held_out"), quality_of(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
