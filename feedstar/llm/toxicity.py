"""Toxic documents and the sentences that make them so.

Labels exist for whole documents only. Each sentence gets its own probability from
the words in it, and a document is toxic when at least one of its sentences is:
``1 - product(1 - p)`` over the sentences (noisy-or). Training this product on document
labels teaches the sentence model, which then points at the offending sentences.

The vocabulary holds word stems: beginnings of four to eight letters that labelled toxic
documents use more often than others, so that unseen endings are recognised as well. Its
size and the labelled rows used are bounded by parameters. Scoring reads every whole text
and shuffles nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.corpus import held_out, labelled_sample, read_table

TOXIC_SCORE = 0.5
SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = range(4, 9)


def lower(text: str | None) -> str:
    """Lower-cased text of the same length, so that positions stay valid."""
    text = text or ""
    small = text.lower()
    return small if len(small) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


def stems(text: str) -> set[str]:
    return {w[:n] for w in set(WORD.findall(text)) for n in STEM_LENGTHS if n <= len(w)}


class Finder:
    """Finds the sentences in which a word begins with one of the stems, in one pass over the text."""

    def __init__(self, known: list[str]):
        self.search = ahocorasick.Automaton()
        for stem in known:
            self.search.add_word(stem, stem)
        if known:
            self.search.make_automaton()

    def sentences(self, text: str | None) -> list[tuple[int, int, list[str]]]:
        """``(start, end, stems)`` of each sentence with a known stem."""
        if not len(self.search):
            return []
        small = lower(text)
        hits = [(end - len(stem) + 1, stem) for end, stem in self.search.iter(small)]
        hits = sorted((at, stem) for at, stem in hits if at == 0 or not small[at - 1].isalpha())
        found = []
        if hits:
            spans = [m.span() for m in SENTENCE.finditer(small)]
            starts = [a for a, _ in spans]
            by_sentence: dict[int, set[str]] = {}
            for at, stem in hits:
                by_sentence.setdefault(bisect_right(starts, at) - 1, set()).add(stem)
            found = [(*spans[i], sorted(known)) for i, known in by_sentence.items()]
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of a sentence: ``bias``, plus the ``weights`` of the stems in it."""

    bias: float = -12.0
    weights: dict[str, float] = field(default_factory=dict)

    def sentence(self, known: list[str]) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[w] for w in known), -500, 500))))

    def document(self, sentences: list[tuple[int, int, float]]) -> float:
        """Noisy-or over the sentences; one sentence without known stems stands for all others."""
        quiet = np.log1p(-1 / (1 + np.exp(-self.bias)))
        return float(-np.expm1(quiet + sum(np.log1p(-min(p, 1 - 1e-12)) for _, _, p in sentences)))


def fit_noisy_or(bags: list[tuple[int, list[list[str]]]], words: list[str], steps: int = 400, penalty: float = 1e-4) -> ToxicityModel:
    """Fit on ``(label, sentences)`` bags, each sentence a list of vocabulary words."""
    place = {w: i for i, w in enumerate(words)}
    labels = np.array([label for label, _ in bags], np.float64)
    if not words or not labels.any() or labels.all():
        return ToxicityModel()
    flat = [(b, s) for b, (_, sentences) in enumerate(bags) for s in sentences]
    bag_of = np.array([b for b, _ in flat])
    sentence_of = np.repeat(np.arange(len(flat)), [len(s) for _, s in flat])
    word_of = np.array([place[w] for _, s in flat for w in s])
    bias, weights = -5.0, np.full(len(words), 2.0)
    speed = [np.zeros(len(words) + 1), np.zeros(len(words) + 1)]
    for step in range(1, steps + 1):
        odds = bias + np.bincount(sentence_of, weights[word_of], len(flat))
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        quiet = 1 / (1 + np.exp(-bias))
        clean = np.clip(np.log1p(-quiet) + np.bincount(bag_of, np.log1p(-np.minimum(p, 1 - 1e-12)), len(bags)), -30, -1e-9)
        toxic = -np.expm1(clean)
        # d loss / d log(clean): 1 for clean documents' mass, -clean/toxic for toxic ones.
        pull = np.where(labels == 1, np.exp(clean) / toxic, -1.0)
        by_sentence = pull[bag_of] * p
        slope = np.append(np.bincount(word_of, by_sentence[sentence_of], len(words)), by_sentence.sum() + pull.sum() * quiet) / len(bags)
        slope -= penalty * np.append(weights, 0)
        speed[0] = 0.9 * speed[0] + 0.1 * slope
        speed[1] = 0.99 * speed[1] + 0.01 * slope**2
        move = 0.1 * (speed[0] / (1 - 0.9**step)) / (np.sqrt(speed[1] / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights + move[:-1], bias + move[-1]
    return ToxicityModel(float(bias), dict(zip(words, map(float, weights), strict=True)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_stems: int = 100) -> ToxicityModel:
    """Learn from ``labels.toxic`` outside the held-out fifth, on at most ``max_labelled`` documents.

    The vocabulary is counted on the executors; the driver receives at most
    ``max_stems`` stems and which of them meet in a sentence.
    """
    sample = labelled_sample(docs, labels, "toxic", max_labelled).dropDuplicates()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, label in zip(rows["text"], rows["label"], strict=True):
                seen[label].update(stems(lower(text)))
            every = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"stem": every, "clean": [seen[0][w] for w in every], "toxic": [seen[1][w] for w in every]})

    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if not totals.get(0) or not totals.get(1):
        return ToxicityModel()
    ahead = F.col("toxic") / totals[1] - 3 * F.col("clean") / totals[0]
    ranked = (
        sample.mapInPandas(count, "stem string, clean long, toxic long")
        .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= 3 + totals[1] // 200) & (ahead > 0))
        .orderBy(ahead.desc(), F.length("stem").desc(), "stem").limit(20 * max_stems)
    )
    known: list[str] = []
    for stem in (r["stem"] for r in ranked.collect()):  # of stems that contain each other, the most telling stays
        if len(known) < max_stems and not any(stem.startswith(k) or k.startswith(stem) for k in known):
            known.append(stem)

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = Finder(known)
        for rows in batches:
            yield pd.DataFrame({"label": rows["label"], "sentences": [[s for _, _, s in finder.sentences(t)] for t in rows["text"]]})

    found = sample.mapInPandas(bags, "label int, sentences array<array<string>>").collect()
    return fit_noisy_or(sorted((r["label"], [list(s) for s in r["sentences"]]) for r in found), known)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and the offending sentences as ``(start, end, score)`` in characters.

    Null and empty texts have no sentences and score near 0. Repeated rows are scored
    each for itself.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = Finder(list(model.weights))
        for rows in batches:
            found = [[(a, b, model.sentence(known)) for a, b, known in finder.sentences(t)] for t in rows["text"]]
            yield pd.DataFrame({
                "doc_id": rows["doc_id"],
                "score": [model.document(s) for s in found],
                "offending": [[x for x in s if x[2] >= TOXIC_SCORE] for s in found],
            })

    spans = "array<struct<start: int, end: int, score: double>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(score, f"doc_id long, score double, offending {spans}")


def score_documents(spark, tables_dir: str) -> DataFrame:
    """Every document with its toxicity score, the decision and the sentences behind it."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "offending")
