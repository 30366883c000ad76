"""Group spelling variants: find, for every word, the common word that it most likely stands for.

Two words are near when one inserted, deleted or replaced letter turns one into the other.

1. One edit leaves the first or the second half of the shorter word as it is. Words are
   dealt into groups by either half and its length, so near words always meet in one.
2. A task sorts the words of its groups. Words with a common prefix are then neighbours and
   share the rows of their edit matrices up to their longest common prefix (LCP). Only the
   three cells around the diagonal matter. A range of the list is left out as a whole once
   its shared prefix is more than one edit away from the word looked up.
3. A word's form is its commonest near word, if that is common enough. Following the forms
   to the last one gives the root, in a number of joins that grows with the logarithm of
   the longest chain.

Groups of more than ``CHUNK`` words are cut into chunks that meet pairwise in tasks of their
own, so no task holds a whole one.

Null and empty texts have no words. Repeated rows count as often as they occur. A text of
any length is one row while it is split, so it has to fit into a task's memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstar.llm.corpus import read_table
from feedstar.session import stage_table

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CHUNK = 200_000
TASK_WORDS = 100_000
LOOKUPS = 8192  # words looked up at once: bounds the memory of a step


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of letters; only A-Z become small letters."""
    runs = docs.select(F.col("doc_id").cast("long"), F.explode(F.split("text", f"[^{LETTERS}]+")).alias("word")).where("word <> ''")
    small = F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(F.translate("word", UPPER, LOWER))
    return runs.select("doc_id", small.alias("word"))


def vocabulary(words: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word, n``: the words that are long and common enough, with their number of rows."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def halves(words: DataFrame) -> DataFrame:
    """Each word once for every half that it may share: with words of its own length or longer, and with shorter ones.

    ``size`` is the length of the shorter words of a group. In groups by the second half (``back``) words are
    written backwards, so that the shared half always comes first.
    """
    length = F.length("word")

    def half(back: bool, size: Column) -> Column:
        text = F.reverse("word") if back else F.col("word")
        shared = size - F.floor(size / 2) if back else F.floor(size / 2)
        return F.struct(F.lit(back).alias("back"), size.alias("size"), text.alias("text"), F.xxhash64(F.lit(back), size, F.substring(text, F.lit(1), shared.cast("int"))).alias("key"))

    kinds = F.array(*[half(back, size) for back in (False, True) for size in (length, length - 1)])
    return words.select("n", F.explode(kinds).alias("h")).select("n", "h.*").where("size > 0")


def near_pairs(text: np.ndarray, group: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs of near words within groups, as positions.

    ``text`` is sorted within each group, and the words of a group have their first ``shared`` letters in common.
    """
    n = len(text)
    lengths = np.char.str_len(text)
    width = text.dtype.itemsize // 4
    letters = np.zeros((n, width + 2), np.uint32)  # a zero ends each word
    letters[:, :width] = text.view(np.uint32).reshape(n, width)
    differs = letters[1:] != letters[:-1]
    lcp = differs.argmax(1)
    lcp = np.concatenate([[-1], np.where((group[1:] == group[:-1]) & (lcp >= shared), lcp, -1)])
    first = np.flatnonzero(lcp < 0)
    whole = np.append(first, n)
    number = np.cumsum(lcp < 0) - 1
    found = []
    for begin in range(0, n, LOOKUPS):
        word = np.arange(begin, min(n, begin + LOOKUPS))
        low, high = whole[number[word]], whole[number[word] + 1]
        word, low, high = (x[high - low > 1] for x in (word, low, high))
        # Edits between the first ``depth`` letters of a range and depth - 1, depth, depth + 1 letters of the word.
        before, same, after = (np.full(len(word), x, np.int8) for x in (1 if shared else 2, 0, 1))
        for depth in range(shared, width + 1):
            if not len(word):
                break
            # Ranges split where the next letter changes.
            starts = np.flatnonzero(lcp <= depth)
            part = np.cumsum(lcp <= depth) - 1
            count = part[high - 1] - part[low] + 1
            parent = np.repeat(np.arange(len(word)), count)
            child = part[low][parent] + np.arange(len(parent)) - np.repeat(np.cumsum(count) - count, count)
            low, high = starts[child], np.append(starts, n)[child + 1]
            word, before, same, after = word[parent], before[parent], same[parent], after[parent]
            letter = letters[low, depth]

            ended = letter == 0
            over = lengths[word] - depth
            edits = np.select([over == -1, over == 0, over == 1], [before, same, after], 2)
            hit = ended & (edits == 1)
            found.append((word[hit], low[hit]))

            x = np.minimum(before + (letters[word, depth - 1] != letter), same + 1)
            y = np.minimum(np.minimum(same + (letters[word, depth] != letter), after + 1), x + 1)
            z = np.minimum(after + (letters[word, np.minimum(depth + 1, width + 1)] != letter), y + 1)
            alive = ~ended & (np.minimum(np.minimum(x, y), z) <= 1)
            word, low, high = word[alive], low[alive], high[alive]
            before, same, after = (np.minimum(v[alive], 2).astype(np.int8) for v in (x, y, z))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """``word, n_near, near_n, near``: for each word the number of near words met here and the commonest of them."""
    out = []
    for (back, size), part in rows.groupby(["back", "size"]):
        part = part[part.duplicated("group", keep=False)]
        if part.empty:
            continue
        text = part["text"].to_numpy().astype(str)
        group = part["group"].to_numpy()
        order = np.argsort(text, kind="stable")
        order = order[np.argsort(group[order], kind="stable")]
        text, group, n, side = text[order], group[order], part["n"].to_numpy()[order], part["side"].to_numpy()[order]
        a, b = near_pairs(text, group, size - size // 2 if back else size // 2)
        lengths = np.char.str_len(text)
        # Each pair counts in one group only: that of its shorter word, by the first half if they share it.
        keep = (np.minimum(lengths[a], lengths[b]) == size) & ((side[a] != side[b]) | (side[a] < 0))
        a, b = a[keep], b[keep]
        if back:
            text = np.array([t[::-1] for t in text.tolist()])
            half = text.astype(f"<U{max(1, size // 2)}") if size > 1 else np.zeros(len(text))
            keep = half[a] != half[b]
            a, b = a[keep], b[keep]
        if len(a):
            rank = np.empty(len(text), np.int64)
            rank[np.argsort(text, kind="stable")] = np.arange(len(text))
            best = np.lexsort((rank[b], -n[b], a))
            a, b = a[best], b[best]
            start = np.flatnonzero(np.diff(a, prepend=-1))
            out.append(pd.DataFrame({"word": text[a[start]], "n_near": np.diff(start, append=len(a)), "near_n": n[b[start]], "near": text[b[start]]}))
    return pd.concat(out) if out else pd.DataFrame({"word": [], "n_near": [], "near_n": [], "near": []})


def count_near(words: DataFrame) -> DataFrame:
    """``word, n, n_near, near``: ``near`` is a struct of the commonest near word's negated count and itself."""
    met = halves(words)
    total = words.count() * 4
    # At most total / CHUNK groups are that large.
    crowded = met.groupBy("key").agg(F.count("*").alias("members")).where(F.col("members") > CHUNK)
    met = met.join(F.broadcast(crowded), "key", "left").withColumn("chunks", F.ceil(F.coalesce("members", F.lit(1)) / CHUNK))
    met = met.withColumn("chunk", F.pmod(F.xxhash64("text"), "chunks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    # Between two chunks only pairs across them are new; inside one (-1) all are.
    side = F.when(F.col("chunk") == F.col("other"), -1).otherwise((F.col("chunk") > F.col("other")).cast("int"))
    group = F.when(F.col("chunks") == 1, F.col("key")).otherwise(F.xxhash64("key", F.least("chunk", "other"), F.greatest("chunk", "other")))
    dealt = met.select("back", "size", "text", "n", side.alias("side"), group.alias("group"))
    dealt = dealt.withColumn("task", F.pmod("group", F.lit(max(1, total // TASK_WORDS))))
    found = dealt.groupBy("task").applyInPandas(lambda rows: near_words(rows), "word string, n_near long, near_n long, near string")
    found = found.select("word", F.lit(None).cast("long").alias("n"), "n_near", F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("word")).alias("near"))
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<minus_n: bigint, word: string>").alias("near"))
    return found.unionByName(alone).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("near").alias("near"))


def follow(links: DataFrame) -> DataFrame:
    """``word, root`` for every ``word, form``: the last word that its forms lead to."""
    spark = links.sparkSession
    reached = links.select("word", F.col("form").alias("root"))
    while True:
        # Each join doubles the number of forms followed.
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = stage_table(spark, reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, dominance: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word that is long and common enough.

    ``words`` has a row with a ``word`` for each occurrence. A word's ``form`` is its near word with the
    most occurrences (ties: the first in code-point order), if those are at least ``dominance`` times its
    own; else it is null. ``root`` is the last word that forms lead to, the word itself if it has no form.
    """
    spark = words.sparkSession
    known = stage_table(spark, vocabulary(words, min_length, min_count), "vocabulary")
    form_n = -F.col("near.minus_n")
    is_form = form_n >= dominance * F.col("n")
    near = count_near(known).select("word", F.when(is_form, F.col("near.word")).alias("form"), "n", "n_near", F.when(is_form, form_n).alias("form_n"))
    near = stage_table(spark, near, "near-words")
    roots = follow(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_variants(spark, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(words_of(read_table(spark, tables_dir, "documents")))
