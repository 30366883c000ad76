"""Remove text that repeats an earlier passage, byte by byte.

A byte is removed when it lies in a string of ``LENGTH`` bytes that also starts earlier in
the corpus: in a document with a smaller id, or further ahead in the same one. Matches may
overlap and never cross documents.

1. Copies of whole texts are set aside; only the first of each takes part.
2. Every string of ``LENGTH`` bytes has a landmark, the smallest hash among its short
   substrings. Equal strings have equal landmarks, so only stretches of text whose landmark
   occurs twice can repeat anything. All others never leave their document.
3. These stretches are dealt into shards by landmark. There, whole copies of a stretch repeat
   the first one, and a stretch whose landmark is then left once repeats nothing. Each shard sorts the suffixes of the rest by
   prefix doubling that only touches groups still undecided (Larsson and Sadakane). Sorting
   stops at a common prefix of ``LENGTH`` bytes: suffixes that are then still in one group
   repeat each other, and all but the first are marked.
4. A landmark with more text than a shard takes is spread over several. Their sorted groups
   are merged by Spark, which compares the first string of each.

Null texts count as empty. Rows that repeat a document id are taken in the order of their
texts. Documents without an id come last. Removed text is cut out of the UTF-8 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstar.llm.corpus import read_table, row_id
from feedstar.llm.similar_texts import INVERSE, ODD, mix, powers
from feedstar.operators.sizing import broadcast_if_small
from feedstar.session import stage_table

LENGTH = 100
GRAM = 24
SHARD_BYTES = 4 << 20
# Text cut out around one occurrence of a landmark: the starts whose string holds it, and the last one's string.
MOST_PER_LANDMARK = (LENGTH - GRAM + 1) + LENGTH - 1
BYTE = mix(np.arange(1, 257, dtype=np.uint64) * ODD)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every run of ``width`` values, in logarithmically many passes."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def landmarks(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all short substrings, and the landmark of the string at each start."""
    if len(raw) < LENGTH:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE[raw] * powers(ODD, len(raw)), dtype=np.uint64)])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * powers(INVERSE, len(raw))[: len(raw) - GRAM + 1])
    return grams, sliding(grams, LENGTH - GRAM + 1, np.minimum)


def describe(docs: DataFrame) -> DataFrame:
    """Per document: text hash, its landmarks and how often each occurs in it."""

    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for text in rows["text"]:
                data = (text or "").encode("utf-8", "replace")
                grams, marks = landmarks(np.frombuffer(data, np.uint8))
                width = LENGTH - GRAM + 1
                if len(marks):
                    # A substring is a landmark if it is the smallest of any string that holds it.
                    most = sliding(np.concatenate([np.zeros(width - 1, np.uint64), marks, np.zeros(width - 1, np.uint64)]), width, np.maximum)
                    marks, times = np.unique(grams[grams == most], return_counts=True)
                else:
                    times = np.empty(0, np.int64)
                found.append((hashlib.sha256(data).hexdigest(), marks.view(np.int64), times))
            out = pd.DataFrame(found, columns=["sha256", "marks", "times"])
            yield pd.concat([rows[["doc_id", "tag"]], out], axis=1)

    return docs.select("doc_id", "tag", "text").mapInPandas(marks, "doc_id long, tag long, sha256 string, marks array<long>, times array<long>")


def cut_stretches(texts: DataFrame) -> DataFrame:
    """``mark, doc_id, tag, start, own, stretch``: text around the wanted landmarks of each document.

    ``own`` says that the landmark occurs in the document more than once.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for doc_id, tag, text, wanted, several in zip(rows["doc_id"], rows["tag"], rows["text"], rows["wanted"], rows["own"], strict=True):
                data = text.encode("utf-8", "replace")
                _, marks = landmarks(np.frombuffer(data, np.uint8))
                first = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]]))
                last = np.append(first[1:], len(marks)) - 1
                chosen = np.isin(marks[first], np.asarray(wanted, np.int64).view(np.uint64))
                mark = marks[first][chosen].view(np.int64)
                own = np.isin(mark, np.asarray(several, np.int64))
                for m, a, b, o in zip(mark.tolist(), first[chosen].tolist(), last[chosen].tolist(), own.tolist(), strict=True):
                    found.append((m, doc_id, tag, a, o, data[a : b + LENGTH]))
            yield pd.DataFrame(found, columns=["mark", "doc_id", "tag", "start", "own", "stretch"])

    return texts.mapInPandas(cut, "mark long, doc_id long, tag long, start long, own boolean, stretch binary")


def group_suffixes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each start, equal where the next ``LENGTH`` bytes are equal, in their sorted order.

    Ranks are places in the suffix array; a suffix that is alone in its group is done.
    """
    padded = np.concatenate([text, np.zeros(LENGTH, np.uint8)])
    key = np.zeros(len(text), np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + len(text)]
    rank = np.zeros(len(text) + LENGTH, np.int64)
    todo, group, depth = np.arange(len(text)), np.zeros(len(text), np.int64), 8
    while True:
        # Groups and ranks are places in the text, so both fit one number.
        order = np.argsort(key if depth == 8 else (group << 32) | key)
        todo, group, key = todo[order], group[order], key[order]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (key[1:] != key[:-1])])
        first = np.flatnonzero(new)
        # A group keeps its first place in the suffix array; its parts follow from there.
        outer = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        inside = np.arange(len(todo)) - np.repeat(outer, np.diff(np.append(outer, len(todo))))
        size = np.diff(np.append(first, len(todo)))
        place = np.repeat(group[first] + inside[first], size)
        rank[todo] = place
        if depth == LENGTH:
            return rank[starts]
        alone = np.repeat(size == 1, size)
        todo, group = todo[~alone], place[~alone]
        if not len(todo):
            return rank[starts]
        step = min(depth, LENGTH - depth)
        key, depth = rank[todo + step], depth + step


REPEATS = "doc_id long, tag long, first long, last long, string binary"


def find_repeats(stretches: DataFrame, shared: DataFrame) -> DataFrame:
    """``doc_id, tag, first, last``: runs of starts whose string also starts earlier.

    ``shared`` has the landmarks of the stretches and how often each occurs, which bounds their text.
    """
    spark = stretches.sparkSession
    size = shared.select("mark", (F.col("times") * MOST_PER_LANDMARK).alias("size"))
    total = size.agg(F.sum("size")).first()[0] or 0
    shards = max(1, -(-total // SHARD_BYTES))
    # At most one landmark per SHARD_BYTES of text is large, so the text itself need not be joined.
    crowded = broadcast_if_small(size.where(F.col("size") > SHARD_BYTES))
    large = F.col("size").isNotNull()
    part = F.pmod(F.xxhash64("doc_id", "start"), F.ceil(2 * F.col("size") / SHARD_BYTES))
    dealt = stretches.join(crowded, "mark", "left").withColumn("large", large)
    dealt = dealt.withColumn("shard", F.when(large, F.xxhash64("mark", part)).otherwise(F.pmod(F.xxhash64("mark"), F.lit(shards))))

    def repeats(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "tag", "start"]).reset_index(drop=True)
        # Of equal stretches only the first needs sorting; all others repeat it as a whole.
        copied = rows.duplicated(["mark", "stretch"])
        copies = rows[copied]
        whole = pd.DataFrame({"doc_id": copies["doc_id"], "tag": copies["tag"], "first": copies["start"], "last": copies["start"] + copies["stretch"].map(len) - LENGTH, "string": None})
        rows = rows[~copied]
        # What is left once under its landmark, and holds that once, repeats nothing.
        rows = rows[rows.duplicated("mark", keep=False) | rows["own"] | rows["large"]].reset_index(drop=True)
        if rows.empty:
            return whole
        lengths = rows["stretch"].map(len).to_numpy()
        begin = np.cumsum(lengths) - lengths
        count = lengths - LENGTH + 1
        row = np.repeat(np.arange(len(rows)), count)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        joined = b"".join(rows["stretch"])
        group = group_suffixes(np.frombuffer(joined, np.uint8), begin[row] + inside)
        # Rows are in corpus order, so the first start of a group is its earliest.
        repeated = np.ones(len(row), bool)
        repeated[np.unique(group, return_index=True)[1]] = False
        edge = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (repeated[1:] != repeated[:-1])]))
        last = np.append(edge[1:], len(row)) - 1
        keep = repeated[edge]
        at, start = row[edge[keep]], rows["start"].to_numpy()
        out = pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[at], "tag": rows["tag"].to_numpy()[at], "first": start[at] + inside[edge[keep]], "last": start[at] + inside[last[keep]], "string": None})
        if not rows["large"].any():
            return pd.concat([whole, out])
        open_ = np.flatnonzero(~repeated & rows["large"].to_numpy()[row])
        at, offset = row[open_], (begin[row] + inside)[open_]
        place = start[at] + inside[open_]
        more = pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[at], "tag": rows["tag"].to_numpy()[at], "first": place, "last": place, "string": [joined[i : i + LENGTH] for i in offset.tolist()]})
        return pd.concat([whole, out, more])

    found = stage_table(spark, dealt.groupBy("shard").applyInPandas(repeats, REPEATS), "repeats")
    place = F.struct("doc_id", "tag", "first")
    heads = found.where(F.col("string").isNotNull())
    earliest = heads.groupBy("string").agg(F.min(place).alias("earliest"))
    merged = heads.join(earliest, "string").where(place != F.col("earliest"))
    columns = ["doc_id", "tag", "first", "last"]
    return found.where(F.col("string").isNull()).select(columns).unionByName(merged.select(columns))


def cut_out(data: bytes, runs: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What remains without the strings that start in ``runs``, and the number of gaps."""
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, [a for a, _ in runs], 1)
    np.add.at(edges, [b + LENGTH for _, b in runs], -1)
    gone = np.cumsum(edges[:-1]) > 0
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))


def text_tag(text: Column | str) -> Column:
    """Tells texts of one document id apart; texts of different documents may share it."""
    return F.xxhash64(text)


def repeats_by_text(docs: DataFrame) -> DataFrame:
    """``_id, _tag, _runs`` for the first copy of every text: the runs that :func:`find_repeats` has for it, null if none."""
    spark = docs.sparkSession
    first = describe(docs).groupBy("sha256").agg(F.min("doc_id").alias("first_id"), F.min_by(F.struct("tag", "marks", "times"), "doc_id").alias("x"))
    first = stage_table(spark, first.select("first_id", "x.*"), "first-copies")
    occurring = F.arrays_zip("marks", "times")
    shared = first.select(F.explode(occurring).alias("x")).groupBy(F.col("x.marks").alias("mark")).agg(F.sum("x.times").alias("times"))
    shared = stage_table(spark, shared.where("times > 1"), "shared-landmarks")
    # A shared landmark of one text is one of every text that has it, so texts with the same id may share the list.
    wanted = first.select(F.explode("marks").alias("mark"), "first_id").join(shared.select("mark"), "mark")
    own = F.transform(F.filter(occurring, lambda x: x["times"] > 1), lambda x: x["marks"])
    wanted = wanted.groupBy("first_id").agg(F.collect_set("mark").alias("wanted")).join(first.select("first_id", F.col("tag").alias("_tag"), own.alias("own")), "first_id")
    # Only the first copy has the first id, so no text is gathered in one place however often it is copied.
    texts = docs.join(wanted, (F.col("doc_id") == F.col("first_id")) & (F.col("tag") == F.col("_tag")))
    # A row that is stored twice must not count as a repeat of itself.
    texts = texts.select("doc_id", "tag", "text", "wanted", "own").dropDuplicates(["doc_id", "tag"])
    runs = find_repeats(cut_stretches(texts), shared)
    runs = runs.groupBy(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag")).agg(F.collect_set(F.struct("first", "last")).alias("_runs"))
    return first.select(F.col("first_id").alias("_id"), F.col("tag").alias("_tag")).distinct().join(runs, ["_id", "_tag"], "left")


def mark_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_copied``, whether an earlier text is the same, and ``_cut``, what is left of a text with repeats.

    ``_cut`` has ``kept``, the remaining bytes (null where nothing repeats), and ``spans``, the number of gaps.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    found = repeats_by_text(docs.select(row_id(docs).alias("doc_id"), text.alias("text")).withColumn("tag", text_tag("text")))

    @F.pandas_udf("kept binary, spans long")
    def cut(texts: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
        left = [(None, 0) if t is None else cut_out(t.encode("utf-8", "replace"), list(zip(a, b, strict=True))) for t, a, b in zip(texts, first, last, strict=True)]
        return pd.DataFrame(left, columns=["kept", "spans"])

    # Joined by id and text, so the copies of a text don't meet anywhere: a row without a partner is a copy.
    joined = docs.join(found, (row_id(docs) == found["_id"]) & (text_tag(text) == found["_tag"]), "left")
    # Spark repeats a deterministic function in every filter on its result.
    left = cut.asNondeterministic()(F.when(found["_runs"].isNotNull(), text), found["_runs"]["first"], found["_runs"]["last"])
    return joined.withColumn("_copied", found["_id"].isNull() & (F.octet_length(text) >= LENGTH)).withColumn("_cut", left)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, tag, n_bytes, n_removed, n_spans, kept_sha256, kept`` per document.

    ``kept`` is the remaining text as bytes where a part of it was removed, null where all or
    nothing was. ``tag`` is the text's hash.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    copied, kept = F.col("_copied"), F.col("_cut.kept")
    n_bytes = F.octet_length("text").cast("long")
    return mark_repeats(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), text_tag("text").alias("tag"), n_bytes.alias("n_bytes"),
        F.when(copied, n_bytes).when(kept.isNotNull(), n_bytes - F.octet_length(kept)).otherwise(0).cast("long").alias("n_removed"),
        F.when(copied, 1).otherwise(F.col("_cut.spans")).cast("long").alias("n_spans"),
        F.when(copied, F.lit(hashlib.sha256(b"").hexdigest())).otherwise(F.sha2(F.coalesce(kept, F.col("text").cast("binary")), 256)).alias("kept_sha256"),
        kept.alias("kept"),
    )


def remove_repeated_text(spark, tables_dir: str) -> DataFrame:
    """What is left of every document without text seen earlier."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept", "tag")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated text cut out; documents of which nothing is left are dropped.

    ``n_chars``, where there is such a column, follows the new text. A character that a cut
    went through is lost as a whole.
    """

    @F.pandas_udf("string")
    def decode(kept: pd.Series) -> pd.Series:
        return kept.map(lambda b: None if b is None else bytes(b).decode("utf-8", "ignore"))

    kept = F.col("_cut.kept")
    cut = kept.isNotNull()
    left = mark_repeats(docs).where(~F.col("_copied") & (~cut | (F.octet_length(kept) > 0)))
    text = F.when(cut, decode(kept)).otherwise(docs["text"])
    changed = {"text": text} | ({"n_chars": F.when(cut, F.length(text)).otherwise(docs["n_chars"]).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return left.select([changed[c].alias(c) if c in changed else docs[c] for c in docs.columns])
