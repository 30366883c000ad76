"""Find benchmark items that leaked into training documents.

The test items are indexed by word, with BM25 weights. Every document is read as
overlapping passages, long enough that any item lies whole in one of them, and every
passage is a query. An item's score is the share of its own BM25 weight that the passage
covers. Items at or above ``min_score`` are all retrieved by block-max WAND: blocks of items
whose largest possible score is too low are skipped, here for many passages at once. A retrieved item
counts as leaked when both its question and its answer, as runs of three words, are found
in the passage.

Items have no separate answer column; the last sentence is taken as the answer, and an
item whose question or answer would have under five words is cut in the middle. Items of
under six words are too short for two parts: they count as leaked where all their words
follow each other, so an item of one word is found wherever that word stands. In scripts
without spaces, such as Chinese, Japanese and Thai, every character is a word. Items are indexed in blocks of
``block_items``, so the index that is sent to all tasks has a bounded size. Documents are
not shuffled. Null and empty texts, items and documents alike, never match.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.corpus import read_table, row_id

# Words are lower-cased UTF-8 runs between white space and ASCII punctuation.
SPACES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
# Characters of scripts that put no spaces between words, and their punctuation.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
UNSPACED_MARKS = re.compile("[\u3000-\u3004\u3008-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
SENTENCE_END = re.compile(r"[.!?]+\s+")
MIN_SCORE, MIN_OVERLAP = 0.75, 0.5
K1, B = 1.2, 0.75
SHORTEST_PART = 5  # words
SHORTEST_IN_PARTS = 6  # words of an item, three for each part
BLOCK = 8  # items that share upper bounds


def split_words(text: str | None) -> list[bytes]:
    text = (text or "").lower()
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", UNSPACED_MARKS.sub(" ", text))
    return text.encode("utf-8", "replace").translate(SPACES).split()


def in_a_row(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


def runs(words: list[bytes], n: int = 3) -> set[tuple[bytes, ...]]:
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    ends = [m.end() for m in SENTENCE_END.finditer(text.strip())]
    words = split_words(text)
    if len(words) < SHORTEST_IN_PARTS:
        return words, []
    cut = len(split_words(text.strip()[: ends[-1]])) if ends else 0
    if min(cut, len(words) - cut) < SHORTEST_PART:
        cut = len(words) // 2
    return words[:cut], words[cut:]


class Index:
    """A BM25 index in blocks of items of like length; weights are shares of each item's full score.

    ``tops[word, block]`` is the largest weight of a word in a block. Only blocks whose summed
    tops reach the score are opened, and only their items are scored.
    """

    def __init__(self, items: list[tuple[int, str]]):
        kept = sorted(((i, *question_and_answer(text)) for i, text in items), key=lambda x: (len(x[1]) + len(x[2]), x[0]))
        kept = [x for x in kept if x[1] or x[2]]
        self.items = [(i, runs(q), runs(a)) for i, q, a in kept]
        self.whole = [None if a else in_a_row(q) for _, q, a in kept]  # of items without parts
        counts = [Counter(q + a) for _, q, a in kept]
        sizes = [len(q) + len(a) for _, q, a in kept]
        self.longest = max(sizes, default=0)
        seen = Counter(w for c in counts for w in c)
        self.words = {w: k for k, w in enumerate(sorted(seen), 1)}  # 0: any other word
        blocks = range(0, len(kept), BLOCK)
        self.tops = np.zeros((len(seen) + 1, len(blocks)), np.float32)
        self.rows = np.zeros((len(blocks), len(seen) + 1), np.int32)  # a word's row in the weights of a block
        self.weights: list[np.ndarray] = []
        mean = sum(sizes) / max(1, len(sizes))
        for block, first in enumerate(blocks):
            part = counts[first : first + BLOCK]
            here = sorted({self.words[w] for c in part for w in c})
            self.rows[block, here] = np.arange(1, len(here) + 1)
            weights = np.zeros((len(here) + 1, len(part)), np.float32)
            for k, found in enumerate(part):
                length = K1 * (1 - B + B * sizes[first + k] / mean)
                for w, n in found.items():
                    rarity = np.log1p((len(counts) - seen[w] + 0.5) / (seen[w] + 0.5))
                    weights[self.rows[block, self.words[w]], k] = rarity * n * (K1 + 1) / (n + length)
            weights /= weights.sum(0)
            self.weights.append(weights)
            self.tops[here, block] = weights[1:].max(1)

    def search(self, passages: list[list[int]], least: float) -> Iterator[tuple[int, int, float]]:
        """``(passage, item, score)`` wherever a score reaches ``least``; passages are lists of distinct words."""
        starts = np.cumsum([0, *map(len, passages[:-1])])
        bounds = np.add.reduceat(self.tops[np.fromiter(chain.from_iterable(passages), np.int64)], starts)
        for p, block in zip(*(x.tolist() for x in np.nonzero(bounds >= least - 1e-4)), strict=True):
            scores = self.weights[block][self.rows[block, passages[p]]].sum(0)
            for k in np.flatnonzero(scores >= least - 1e-4).tolist():
                yield p, block * BLOCK + k, float(scores[k])

    def leaks(self, text: str | None, least: float, overlap: float) -> Iterator[tuple[int, float, float, float, int]]:
        """``(item_id, score, question and answer overlap, first word)`` of leaked items, the best passage of each."""
        words = split_words(text)
        if not words or not self.items:
            return
        known, step = self.words.get, self.longest
        ids = [known(w, 0) for w in words]
        starts = range(0, max(1, len(words) - step), step)
        best: dict[int, tuple[float, float, float, int]] = {}
        for first in range(0, len(starts), 256):
            part = starts[first : first + 256]
            read: dict[int, bytes] = {}
            for p, item, score in self.search([list(set(ids[a : a + 2 * step])) for a in part], least):
                passage = words[part[p] : part[p] + 2 * step]
                if whole := self.whole[item]:
                    if p not in read:
                        read[p] = in_a_row(passage)
                    shares = [float(whole in read[p])] * 2
                else:
                    there = runs(passage)
                    shares = [len(x & there) / len(x) if x else 1.0 for x in self.items[item][1:]]
                if min(shares) >= overlap and (score, *shares) > best.get(item, (0.0,))[:3]:
                    best[item] = (score, *shares, part[p])
        for item, (score, q, a, start) in sorted(best.items()):
            yield self.items[item][0], score, q, a, start


LEAKS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE, min_overlap: float = MIN_OVERLAP, block_items: int = 2_000) -> DataFrame:
    """One row per document and benchmark item found in it."""
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct()
    blocks = max(1, -(-items.count() // block_items))
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def search(block: int) -> DataFrame:
        index = Index([tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()])

        def leaks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                found = [(i, *x) for i, t in zip(rows["doc_id"], rows["text"], strict=True) for x in index.leaks(t, min_score, min_overlap)]
                yield pd.DataFrame(found, columns=[c.split()[0] for c in LEAKS.split(", ")])

        return texts.mapInPandas(leaks, LEAKS)

    return reduce(DataFrame.unionByName, map(search, range(blocks)))


def leaked_items(spark, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = find_leaks(docs.select(row_id(docs).alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(found, row_id(docs) == found["_leaked"], "left_anti")
