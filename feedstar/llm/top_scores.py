"""Exact nearest vectors by inner product, found by counting scores.

For every query the value of its k-th best score is located first: all candidates are
scored, the scores are counted in a coarse histogram, and the one bin that holds the
k-th score is divided again until it is a single value. A last pass keeps the scores at
or above that value. Tasks only send the counts of their highest bins and at most k rows
per query, however many candidates tie.

Queries are taken in blocks of ``block_queries``. A block has a fixed size, so it is sent
to all tasks, and the candidates stay where they are.

Components are scaled and floored to integers, which makes scores exact. Vectors that
are null or hold a null or non-finite component take no part. A vector id that repeats
counts once, with the smallest of its vectors. Shorter vectors are filled up with zeros.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstar.llm.corpus import read_table
from feedstar.session import stage_table

BINS = 1024
SCORES_AT_ONCE = 4_000_000
SCALE = 256


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and its integer ``vector``, without unusable rows and repeated ids."""
    values = F.col("embedding").cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(values, lambda x: F.floor(x * scale).cast("long"))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
        .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
        .groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    if len(vectors) and all(len(v) == width for v in vectors):
        return np.stack(vectors.to_list()).astype(np.float64)
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def search_block(candidates: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, reach: int) -> DataFrame:
    """The ``k`` best candidates of each query of one block; ``reach`` bounds the size of any score."""
    width = queries.shape[1]

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows in batches:
            for a in range(0, len(rows), step := max(1, SCORES_AT_ONCE // len(ids))):
                part = rows.iloc[a : a + step].sort_values("vec_id")
                found, scores = part["vec_id"].to_numpy(), queries @ matrix(part["vector"], width).T
                scores[ids[:, None] == found[None, :]] = -np.inf  # a vector is no candidate of its own
                yield found, scores

    low = np.full(len(ids), -float(reach))  # the k-th best score is at or above this ...
    size = 1  # ... and within BINS bins of this size
    while size * BINS <= 2 * reach:
        size *= BINS
    need = np.full(len(ids), k)  # how many of the best are still to be found inside them
    while True:

        def count(batches: Iterator[pd.DataFrame], low=low, size=size, need=need) -> Iterator[pd.DataFrame]:
            for _, scores in scored(batches):
                bins = np.where(np.isfinite(scores), np.floor((scores - low[:, None]) / size), -1)
                bins[bins >= BINS] = -1  # counted before
                top = -np.partition(-bins, min(k, bins.shape[1]) - 1, axis=1)[:, :k]
                query, place = np.nonzero(top >= 0)
                found = pd.DataFrame({"query": query, "bin": top[query, place].astype(np.int64)})
                yield found.groupby(["query", "bin"], as_index=False).size().rename(columns={"size": "n"})

        counted = candidates.mapInPandas(count, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        from_top = Window.partitionBy("query").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
        needed = F.array(*[F.lit(int(n)) for n in sorted(set(need))])
        summed = counted.withColumn("upto", F.sum("n").over(from_top)).withColumn("above", F.col("upto") - F.col("n"))
        reached = summed.where(F.col("above") < F.array_max(needed)).toPandas()
        reached = reached[(reached["upto"] >= need[reached["query"]]) & (reached["above"] < need[reached["query"]])]
        at = reached["query"].to_numpy()
        low, need = low.copy(), need.copy()
        low[at] += reached["bin"].to_numpy() * size
        need[at] -= reached["above"].to_numpy()
        if size == 1:
            break
        size //= BINS

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found, scores in scored(batches):
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]  # ids ascend, so ties keep the smaller id
            value = np.take_along_axis(scores, best, axis=1)
            query, place = np.nonzero((value >= low[:, None]) & np.isfinite(value))
            yield pd.DataFrame({"query_id": ids[query], "vec_id": found[best[query, place]], "score": value[query, place].astype(np.int64)})

    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return candidates.mapInPandas(keep, "query_id long, vec_id long, score long").withColumn("rank", ranked).where(F.col("rank") <= k)


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, block_queries: int = 8192) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other vectors of every query, ties to the smaller id."""
    spark = vectors.sparkSession
    whole = stage_table(spark, whole_vectors(vectors), "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    size = whole.agg(F.max(norm).alias("norm"), F.max(F.size("vector")).alias("width"), F.count_if(is_query).alias("queries")).first()
    blocks = max(1, -(-size["queries"] // block_queries))
    results = []
    for block in range(blocks if size["queries"] else 0):
        queries = whole.where(is_query & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).orderBy("vec_id").toPandas()
        if len(queries):
            found = search_block(whole, queries["vec_id"].to_numpy(), matrix(queries["vector"], size["width"]), k, int(size["norm"] ** 2) + 1)
            results.append(stage_table(spark, found, "top-scores") if blocks > 1 else found)
    columns = ["query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"]
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.unionByName, results).select(*columns)


def nearest_vectors(spark, tables_dir: str) -> DataFrame:
    """The five best other vectors for every fiftieth vector id, over all vectors."""
    return top_scores(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
