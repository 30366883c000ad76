"""Document quality: a ranking model learned from preference pairs.

Every text is described by a few bounded numbers (shares of symbols, capitals,
repeated words and lines, word lengths). A linear score is fitted on pairs of one
accepted and one rejected document, so that the accepted one of each pair scores
higher: the Bradley-Terry model, whose loss is the logistic loss on the difference
of the two feature vectors. Scores are then placed among the score quantiles of the
training documents: the cut lies at the quantile that equals the share of rejected
documents, and a logistic curve around it gives a number between 0 and 1.

Fitting uses a bounded sample of labelled rows (``max_labelled``); scoring reads
every whole text and shuffles nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstar.llm.corpus import held_out, labelled_sample, read_table

# Documents at or above this score count as good.
KEEP_SCORE = 0.3

FEATURES = (
    "log_words", "letters", "capitals", "digits", "spaces", "full_stops", "other_symbols", "symbol_kinds",
    "word_length", "long_words", "distinct_words", "top_word", "repeated_neighbours", "symbol_words",
    "bare_symbols", "distinct_lines", "empty",
)

# Classes of a UTF-8 byte: 0 letter (multi-byte characters included), 1 capital, 2 digit,
# 3 white space, 4 sentence punctuation, 5 any other symbol.
_CLASS = np.zeros(256, np.uint8)
_CLASS[:128] = 5
_CLASS[[ord(c) for c in "abcdefghijklmnopqrstuvwxyz"]] = 0
_CLASS[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
_CLASS[[ord(c) for c in "0123456789"]] = 2
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[[ord(c) for c in ".,;:'?-"]] = 4


def describe(text: str | None) -> np.ndarray:
    """The feature vector of one text; null and blank texts have only ``empty`` set."""
    out = np.zeros(len(FEATURES), np.float64)
    words = (text or "").split()
    if not words:
        out[-1] = 1.0
        return out
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    seen = np.bincount(raw, minlength=256)
    share = np.bincount(_CLASS, weights=seen, minlength=6) / len(raw)
    n = len(words)
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, n)
    lines = [x for x in text.split("\n") if x]
    ends = Counter(w[-1] for w in words)
    marked = sum(k for c, k in ends.items() if not c.isalnum() and c not in ".,;:'?-")
    bare = sum(k for w, k in counts.items() if not any(map(str.isalnum, w)))
    out[:] = (
        np.log1p(n) / 10,
        share[0], share[1], share[2], share[3], share[4], share[5],
        np.count_nonzero(seen[_CLASS == 5]) / 16,
        min(lengths.mean(), 40) / 10,
        (lengths > 20).mean(),
        len(counts) / n ** 0.9,
        max(counts.values()) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        marked / n,
        bare / n,
        len(set(lines)) / max(1, len(lines)),
        0.0,
    )
    return out


def scaled(features: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Centred features; those of a text of a few words say little and stay close to the centre."""
    words = np.expm1(10 * features[:, :1])
    return np.clip((features - centre) / scale, -8, 8) * words / (words + 10)


@dataclass(frozen=True)
class QualityModel:
    """A linear score over scaled features, and the raw score at which documents are cut."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        return scaled(features, self.centre, self.scale) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Between 0 and 1; exactly ``KEEP_SCORE`` at the cut."""
        odds = np.log(KEEP_SCORE / (1 - KEEP_SCORE))
        return 1 / (1 + np.exp(-np.clip(self.raw(features) - self.cut + odds, -500, 500)))


def fit_pairs(features: np.ndarray, labels: np.ndarray, pairs: int = 20_000, steps: int = 300, penalty: float = 1e-3) -> QualityModel:
    """Fit the ranking on ``pairs`` random pairs of an accepted and a rejected row.

    Without rows of both kinds there is nothing to prefer: the weights stay zero and
    every document scores above the cut.
    """
    width = features.shape[1]
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(bad):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), -1.0)
    centre, scale = features.mean(0), features.std(0) + 1e-3
    near = scaled(features, centre, scale)
    rng = np.random.default_rng(0)
    ahead = near[rng.choice(good, pairs)] - near[rng.choice(bad, pairs)]
    weights = np.zeros(width)
    for _ in range(steps):
        wrong = 1 / (1 + np.exp(np.clip(ahead @ weights, -500, 500)))
        weights += 0.5 * (wrong @ ahead / pairs - penalty * weights)
    ranked = np.sort(near @ weights)
    return QualityModel(centre, scale, weights, float(ranked[len(bad) - 1 : len(bad) + 1].mean()))


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> QualityModel:
    """Learn from ``labels.quality`` (1 accepted, 0 rejected), outside the held-out fifth.

    At most ``max_labelled`` labelled documents are described on the executors; only
    their feature vectors reach the driver.
    """

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"label": rows["label"], "features": [describe(t) for t in rows["text"]]})

    found = labelled_sample(docs, labels, "quality", max_labelled).mapInPandas(features, "label int, features array<double>").toPandas()
    vectors = np.vstack([*found["features"], np.empty((0, len(FEATURES)))])
    order = np.lexsort((*vectors.T, found["label"]))  # the same model whatever order the rows arrive in
    return fit_pairs(vectors[order], found["label"].to_numpy()[order])


def quality_score(model: QualityModel, text: Column) -> Column:
    """The model's score of each whole text, from 0 to 1; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.vstack([describe(t) for t in texts])) if len(texts) else [], dtype="float64")

    return score(text)


def score_documents(spark, tables_dir: str) -> DataFrame:
    """Every document with its quality score; ``predicted`` is 1 where it should be kept."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    return docs.where(quality_score(fit_quality(docs, labels), F.col("text")) >= KEEP_SCORE)
