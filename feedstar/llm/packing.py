"""Pack tokenised documents into training sequences of a fixed length.

A document becomes its tokens and a closing token. Documents longer than a sequence are
cut into whole sequences from the back, so only the first piece may be shorter. Pieces
are placed longest first. Among the open sequences that a piece fits into, it goes where
the sum of squares of the numbers of open sequences per remaining gap becomes smallest,
which keeps gaps of many sizes at hand; a new sequence is opened only when none fits.

Pieces are dealt at random into groups of about ``group_pieces``, each packed by one
task. A group ends with a sequence or two that are not full, whatever its size. Only the
lengths of pieces are grouped; token ids stay in the stored pieces.

Null texts count as empty: they become the closing token alone. Rows that repeat are
packed each for itself. Texts of any length are read, also those with very long runs of
white space.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedstar.llm.corpus import read_table
from feedstar.session import stage_table

# How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# The fast tokenizer can't split texts with runs of white space near a million characters.
LONG_SPACE = re.compile(r"\s{100000}")
BATCH_TOKENS = 1_000_000  # token ids that leave a task at once
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, deal long"


def load_tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level tokenizer from the content of its rank file; the end-of-text mark takes the next free id."""
    merges = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def encode(tokenizer: tiktoken.Encoding, text: str | None, whole: Callable[[str], list[int]]) -> list[int]:
    """The token ids of a text; ``whole`` encodes those that the fast tokenizer can't."""
    text = text or ""
    if len(text) >= 100_000 and LONG_SPACE.search(text):
        return whole(text)
    return tokenizer.encode(text, allowed_special="all") if END_OF_TEXT in text else tokenizer.encode_ordinary(text)


def cut(n_tokens: int, length: int) -> list[tuple[int, int]]:
    """``(start, end)`` of the pieces of a document; only the first may be shorter than ``length`` if there are several."""
    bounds = [0, *range(n_tokens % length or length, n_tokens + 1, length)]
    return list(zip(bounds, bounds[1:], strict=False)) if n_tokens > length else [(0, n_tokens)]


def tokenize(docs: DataFrame, ranks_file: str, length: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """The pieces of every document; with ``keep_ids`` also their token ids."""
    with open(ranks_file, "rb") as f:
        ranks = f.read()
    with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as f:
        definition = f.read()
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(ranks)

        def whole(text: str) -> list[int]:
            return Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids

        def table(found: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(found, columns=columns)
            out.insert(5, "deal", rng.integers(0, 1 << 40, len(out)))
            return out.astype({"doc_id": "Int64"})

        rng = np.random.default_rng(TaskContext.get().partitionId())
        for rows in batches:
            found, tokens = [], 0
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                ids = np.array([*encode(tokenizer, text, whole), end_id], "<u4")
                for k, (a, b) in enumerate(cut(len(ids), length)):
                    found.append((doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes()), *([ids[a:b].astype(np.int32)] if keep_ids else [])))
                tokens += len(ids)
                if tokens >= BATCH_TOKENS:
                    yield table(found)
                    found, tokens = [], 0
            yield table(found)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, PIECES + ", ids array<int>" * keep_ids)


def place(lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece of one group."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    gaps = np.zeros(length + 1, np.int64)  # open sequences by what is left in them
    open_by_gap: dict[int, list[int]] = defaultdict(list)
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        # A sequence moves from gap g to gap g - n: what that does to the sum of squares.
        change = np.where(gaps[n:] > 0, 2 * (gaps[: length + 1 - n] - gaps[n:]) + 2, np.iinfo(np.int64).max)
        if gaps[n]:
            change[0] = 1 - 2 * gaps[n]  # a full sequence is no longer open
        g = n + int(change.argmin())
        if gaps[g]:
            gaps[g] -= 1
            sequence[i] = open_by_gap[g].pop()
        else:
            g, sequence[i], opened = length, opened, opened + 1
        offset[i] = length - g
        if g > n:
            gaps[g - n] += 1
            open_by_gap[g - n].append(sequence[i])
    return sequence, offset


def pack(pieces: DataFrame, length: int = 2048, group_pieces: int = 50_000) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there."""
    groups = max(1, round(pieces.count() / group_pieces))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "deal"], ascending=False)  # the same places if the task runs again
        sequence, offset = place(rows["length"].to_numpy(), length)
        return rows.assign(sequence_id=(int(rows["_group"].iloc[0]) << 32) + sequence, offset=offset).drop(columns=["_group", "deal"])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "deal"]
    return pieces.withColumn("_group", F.col("deal") % groups).groupBy("_group").applyInPandas(fill, ", ".join([*kept, "sequence_id long", "offset long"]))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from pieces packed with their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, ranks_file: str, length: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack ``docs``; each text is tokenised once.

    With ``keep_ids`` every piece has its token ids, from which ``sequences`` builds the training sequences.
    """
    pieces = tokenize(docs, ranks_file, length, keep_ids=keep_ids)
    if not keep_ids:
        return pack(stage_table(docs.sparkSession, pieces, "pieces"), length)
    pieces = stage_table(docs.sparkSession, pieces.withColumn("number", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.select("number", "length", "deal"), length).select("number", "sequence_id", "offset")
    return pieces.drop("deal").join(places, "number").drop("number")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_corpus(spark, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_ranks())
