"""Groups of documents whose word n-grams overlap: an exact Jaccard self-join.

A document is the set of its distinct n-grams of words; two documents link when the
Jaccard similarity of their sets reaches a threshold. The result names, for every
document, the smallest document id that it can reach over links.

1. Equal sets are one node from the start, however many copies there are.
2. Hashing deals a set's n-grams into small groups. Linked sets differ in so few n-grams
   that they have whole groups in common, so a set is looked up by the hashes of some of
   its groups. Sets that only share a passage rarely agree on a whole group.
   One group more than linked sets can differ in would find every link. Large sets need
   fewer: so many that a link goes unseen with a smaller chance than two n-grams share a hash.
3. In every lookup group each set is compared with the one that shares most with others,
   which joins near copies without listing their pairs.
4. Where a lookup group still holds sets of different components, all of them are compared.
   The numbers of n-grams per hash class are points of a tree like an R-tree; the sum of
   coordinate minima bounds the overlap. Pairs that pass are held against a finer division,
   of which only odd and even numbers are kept: each class where two sets differ in that
   stands for an n-gram that one of them lacks. Only pairs that can reach the threshold go on.
5. Surviving pairs are verified on their full sets.

Large lookup groups are cut into chunks that are compared pairwise in separate tasks.
Documents without words (null texts too) are linked with nothing. Rows that repeat a
document id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstar.llm.components import components
from feedstar.llm.corpus import read_table, row_id
from feedstar.session import stage_table

CLASSES = 64  # coordinates of a point
PARITIES = 2048  # classes of the finer division
CHUNK = 2048
ODD = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One random number for each byte value, with A-Z equal to a-z, and the white space bytes.
BYTE = mix(np.arange(1, 257, dtype=np.uint64) * ODD)
BYTE[65:91] = BYTE[97:123]
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers modulo 2**64."""
    out = np.full(n, base)
    out[0] = 1
    return np.multiply.accumulate(out)


def ngrams(text: str | None, n_words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the n-grams of a text; all its words if they are fewer."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace") + b" ", np.uint8)
    space = SPACE[raw]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.empty(0, np.uint64)
    # A word is the polynomial of its bytes: a difference of running sums, moved to the first power.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE[raw] * powers(ODD, len(raw)), dtype=np.uint64)])
    words = mix((sums[end] - sums[start]) * powers(INVERSE, len(raw))[start] + (end - start).astype(np.uint64))
    size = min(n_words, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = mix(total * ODD + words[i : len(words) - size + 1 + i])
    return np.unique(total)


def group_size(threshold: float) -> float:
    """The largest mean group size at which linked sets still must share a group, with a margin."""
    size = 1.0
    while (1 - np.exp(-size)) / size > 1.2 * (1 - threshold) / threshold and size < 8:
        size += 0.05
    return size


def lookup_keys(grams: np.ndarray, threshold: float) -> np.ndarray:
    """Hashes of whole groups of n-grams, of which two linked sets have at least one in common.

    The groups of lowest hash are taken. Each is the same in a linked set unless one of the differing n-grams is
    dealt into it, so the chance that all of them miss falls with every further group; it is kept below 2**-64.
    """
    n = len(grams)
    differ = int((1 - threshold) / threshold * n + 1e-9)
    scale = 1 << (n.bit_length() - 1)
    found = []
    for low in (scale, 2 * scale):  # sets close below a power of two also meet those above
        if low > n and n < threshold * low:
            break
        groups = np.uint64(max(1, np.ceil(2 * low / group_size(threshold))))
        group = ((grams >> np.uint64(32)) * groups) >> np.uint64(32)
        first = np.flatnonzero(np.diff(group, prepend=np.uint64(1 << 63)))
        keys = np.sort(mix(np.add.reduceat(mix(grams), first) + group[first] * ODD + np.uint64(low)))
        if len(keys) <= differ:  # too few groups to be sure: such sets all meet
            keys = np.append(keys, np.uint64(low))
        missed = 1 - np.exp(-max(1, differ) / float(groups))
        found.append(keys[: min(differ + 1, int(np.ceil(-65 * np.log(2) / np.log(missed))))])
    return np.concatenate(found)


def describe(docs: DataFrame, n_words: int, threshold: float) -> DataFrame:
    """Per document: the hash and size of its set and its lookup keys."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for text in rows["text"]:
                grams = ngrams(text, n_words)
                whole = mix(np.add.reduce(mix(grams), dtype=np.uint64, keepdims=True) + np.uint64(len(grams)))
                found.append((whole.view(np.int64)[0], len(grams), lookup_keys(grams, threshold).view(np.int64) if len(grams) else []))
            out = pd.DataFrame(found, columns=["whole", "n", "keys"])
            out.insert(0, "doc_id", rows["doc_id"].to_numpy())
            yield out

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(sets, "doc_id long, whole long, n long, keys array<long>")


def counts(grams: np.ndarray) -> tuple[bytes, bytes]:
    """A set's point, and for each class of the finer division whether it holds an odd number of n-grams."""
    point = np.bincount((grams & np.uint64(CLASSES - 1)).astype(np.int64), minlength=CLASSES).astype("<i4")
    fine = np.bincount(((grams >> np.uint64(6)) & np.uint64(PARITIES - 1)).astype(np.int64), minlength=PARITIES)
    return point.tobytes(), np.packbits(fine & 1).tobytes()


class CountTree:
    """Points packed in nodes of 32, level by level; a node keeps the largest value of each coordinate."""

    def __init__(self, points: np.ndarray):
        self.levels = [points]
        while len(self.levels[-1]) > 32:
            self.levels.append(np.maximum.reduceat(self.levels[-1], np.arange(0, len(self.levels[-1]), 32)))

    def search(self, point: np.ndarray, least: float) -> np.ndarray:
        """Points whose summed coordinate minima with ``point`` reach ``least``."""
        found = np.arange(len(self.levels[-1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            found = found[np.minimum(self.levels[depth][found], point).sum(1) >= least]
            if depth:
                found = (found[:, None] * 32 + np.arange(32)).ravel()
                found = found[found < len(self.levels[depth - 1])]
        return found


def possible_pairs(rows: pd.DataFrame, threshold: float) -> Iterator[tuple[int, int]]:
    """Pairs of one lookup group, from different components, whose overlap can be large enough."""
    rows = rows.sort_values(["n", "node"])
    n, node, component, side = (rows[c].to_numpy() for c in ("n", "node", "component", "side"))
    points = np.frombuffer(b"".join(rows["point"]), "<i4").reshape(-1, CLASSES)
    odd = np.frombuffer(b"".join(rows["odd"]), np.uint64).reshape(len(rows), -1)
    tree = CountTree(points)
    for i in range(len(rows) - 1):
        # Partners are at least as large; overlap >= threshold / (1 + threshold) * (n + partner's n).
        near = tree.search(points[i], threshold / (1 + threshold) * 2 * n[i] - 1e-6)
        near = near[(near > i) & (n[near] * threshold <= n[i] + 1e-6)]
        near = near[(component[near] != component[i]) & ((side[near] != side[i]) | (side[i] < 0))]
        differ = np.bitwise_count(odd[near] ^ odd[i]).sum(1, dtype=np.int64)
        bound = np.minimum(np.minimum(points[near], points[i]).sum(1), (n[near] + n[i] - differ) / 2)
        for j in near[bound >= threshold / (1 + threshold) * (n[near] + n[i]) - 1e-6]:
            yield min(node[i], node[j]), max(node[i], node[j])


def compare_groups(members: DataFrame, threshold: float) -> DataFrame:
    """``a, b``: all pairs of a lookup group that the points leave possible.

    ``members`` has ``key, size, node, n, component, point, odd``. Groups above ``CHUNK`` sets are
    cut into chunks, and each pair of chunks is a group of its own; small groups share tasks.
    """
    chunks = F.ceil(F.col("size") / CHUNK)
    chunk = F.pmod(F.xxhash64("node"), chunks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1))
    dealt = members.withColumn("chunk", chunk).withColumn("other", other)
    dealt = dealt.select(
        "key", "size", "node", "n", "component", "point", "odd",
        F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"),
        # Between two chunks only pairs across them are new; inside one (-1) all are.
        F.when(F.col("chunk") == F.col("other"), -1).otherwise(F.when(F.col("chunk") < F.col("other"), 0).otherwise(1)).alias("side"),
    )
    parts = max(1, members.count() * 2 // (8 * CHUNK))
    task = F.when(F.col("size") > CHUNK, F.xxhash64("key", "i", "j")).otherwise(F.pmod(F.xxhash64("key"), F.lit(parts)))

    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        found = {p for _, group in rows.groupby(["key", "i", "j"]) if len(group) > 1 for p in possible_pairs(group, threshold)}
        return pd.DataFrame(sorted(found), columns=["a", "b"], dtype="int64")

    return dealt.withColumn("task", task).groupBy("task").applyInPandas(pairs, "a long, b long").distinct()


def verify(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full sets reach the threshold."""

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right, strict=True):
            both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
            same = int(np.count_nonzero(both[1:] == both[:-1]))
            out.append(round(1000 * threshold) * (len(both) - same) <= 1000 * same)
        return pd.Series(out, dtype="bool")

    first = sets.select(F.col("node").alias("a"), F.col("grams").alias("left"))
    second = sets.select(F.col("node").alias("b"), F.col("grams").alias("right"))
    return pairs.join(first, "a").join(second, "b").where(linked("left", "right")).select("a", "b")


def similar_groups(docs: DataFrame, n_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document."""
    spark = docs.sparkSession
    described = stage_table(spark, describe(docs, n_words, threshold), "ngram-sets")
    real = described.where("n > 0 AND doc_id IS NOT NULL")
    keys = real.groupBy("whole", "n").agg(F.min("doc_id").alias("node"), F.min_by("keys", "doc_id").alias("keys"))
    members = keys.select(F.explode(F.array_distinct("keys")).alias("key"), "node", "n")
    members = members.withColumn("size", F.count("*").over(Window.partitionBy("key"))).where("size > 1")
    members = stage_table(spark, members, "ngram-lookups")

    weight = members.groupBy("node").agg(F.sum("size").alias("weight"))
    weighed = members.join(weight, "node")
    centre = weighed.groupBy("key").agg(F.max(F.struct("weight", "node", "n")).alias("centre"))
    close = F.least("n", "centre.n") >= threshold * F.greatest("n", "centre.n") - 1e-6
    to_centre = weighed.join(centre, "key").where(close & (F.col("node") != F.col("centre.node")))
    to_centre = to_centre.select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct()

    @F.pandas_udf("binary")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([ngrams(t, n_words).tobytes() for t in texts], dtype="object")

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(weight.select("node"), "node", "left_semi")
    sets = stage_table(spark, texts.select("node", hashes("text").alias("grams")), "ngram-hashes")
    links = stage_table(spark, verify(to_centre, sets, threshold), "links")
    found = components(links)

    def component(node: Column) -> Column:
        return F.coalesce("component", node)

    placed = members.join(found, "node", "left").withColumn("component", component(F.col("node")))
    open_keys = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("key")
    rest = placed.join(open_keys, "key")

    @F.pandas_udf("point binary, odd binary")
    def described_sets(grams: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([counts(np.frombuffer(x, np.uint64)) for x in grams], columns=["point", "odd"])

    points = sets.join(rest.select("node").distinct(), "node", "left_semi").select("node", described_sets("grams").alias("x"))
    rest = stage_table(spark, rest.join(points.select("node", "x.*"), "node"), "open-lookups")
    more = stage_table(spark, verify(compare_groups(rest, threshold).join(to_centre, ["a", "b"], "left_anti"), sets, threshold), "links")
    if not more.isEmpty():
        found = components(links.unionByName(more))
    nodes = real.groupBy("whole", "n").agg(F.min("doc_id").alias("node"))
    named = nodes.join(found, "node", "left").select("whole", "n", component(F.col("node")).alias("component_id"))
    return described.join(named, ["whole", "n"], "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def group_documents(spark, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their distinct four-word runs."""
    return similar_groups(read_table(spark, tables_dir, "documents"), n_words=4, threshold=0.85)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without those that have a similar document with a smaller id; rows that repeat an id stay together.

    Documents without an id come last; those of equal text count as one row that repeats.
    """
    dropped = similar_groups(docs.select(row_id(docs).alias("doc_id"), "text")).where("component_id <> doc_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, row_id(docs) == dropped["_dropped"], "left_anti")
