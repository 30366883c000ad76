"""Find what is wrong with stored conversations and the cheapest way to mend them.

A sound conversation may start with a system turn and then alternates between user and
assistant, ending with the assistant. Faulty ones are mended by edits: keep a turn (K), give
it another role (R), delete it (D) or insert an empty one (I).

Conversations are dealt to tasks whole and sorted by turn. A task reads its rows batch by
batch and carries along, for each role that a repaired conversation can end in, the cheapest
edits so far: their cost and the running hash of the text they give. What led to them is kept
as four bytes a turn, in memory for most conversations and in a temporary file of the task
for giant ones, and is read backwards at the end of the conversation. No task holds the
text of a conversation.

Turns come in order of their number (null first), then role, then text. A null text counts
as blank, and a turn with a null or empty role can't keep it. Rows with a null ``conv_id``
make up one conversation. A row stored twice is a duplicate turn.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Roles by their first letter: what may follow each, and which of these can be made up. "" is the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
MADE = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
NEW_ROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
# Edits that cost this much more than the cheapest can't become part of the best repair: two
# insertions and a deletion lead from any role to any other.
TOO_MUCH = 2 * INSERT + DELETE

IN_MEMORY = 64 << 20  # bytes of a conversation's history before it goes to a file
BLOCK = 1 << 20
FOUND = "conv_id long, turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


@lru_cache(None)
def step(paths: tuple, initial: str, must_go: bool, cut_short: bool) -> tuple[tuple, tuple, int]:
    """Extend the repairs so far by one turn.

    ``paths`` has the last role and the extra cost of each, in alphabetical order of their edits.
    Returns the new ones, for each of them the one it extends and by which edits, and the cost of the cheapest.
    """
    best: dict = {}
    for i, (last, cost) in enumerate(paths):
        options = [("D", last, DELETE)]
        if not must_go:
            price = CUT_SHORT if cut_short else 0
            for inserted, before, paid in (("", last, price), ("I", MADE[last], price + INSERT)):
                if initial and initial in NEXT[before]:
                    options.append((inserted + "K", initial, paid))
                options.append((inserted + "R", MADE[before], paid + NEW_ROLE))
        for edits, role, paid in options:
            new = (cost + paid, i, edits)
            best[role] = min(best.get(role, new), new)
    cheapest = min(cost for cost, _, _ in best.values())
    # No edits of one path begin with all those of another, so their order never changes later.
    kept = sorted((i, edits, role, cost - cheapest) for role, (cost, i, edits) in best.items() if cost - cheapest <= TOO_MUCH)
    return tuple(k[2:] for k in kept), tuple(k[:2] for k in kept), cheapest


class Repair:
    """One conversation while its turns go by."""

    def __init__(self, conv_id, moves: dict):
        self.conv_id, self.moves = conv_id, moves
        self.paths, self.cost, self.hashes = (("", 0),), 0, [(hashlib.sha256(), "")]
        self.history = tempfile.SpooledTemporaryFile(IN_MEMORY)
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.low = self.high = self.last_role = None
        self.numbers = 0

    def add(self, turn, role: str | None, text: str | None, repeated: bool) -> None:
        role, text = role or "", text or ""
        if turn is not None:
            self.numbers += turn != self.high
            self.low, self.high = turn if self.low is None else self.low, turn
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        blank, cut_short = not end, end not in ".!?"
        repeated = repeated and not blank
        cut_short = cut_short and not blank and not repeated
        self.turns += 1
        self.blank += blank
        self.duplicate += repeated
        self.truncated += cut_short
        self.illegal += self.last_role is not None and self.last_role + role[:1] not in ("su", "ua", "au")
        self.last_role = role[:1]

        known = role[:1] if role[:1] in ("s", "u", "a") else ""
        before = self.paths
        self.paths, moves, cost = step(before, known, blank or repeated, cut_short)
        self.cost += cost
        self.history.write(self.moves.setdefault(moves, len(self.moves)).to_bytes(4, "little"))
        body = b":" + text.encode("utf-8", "replace")
        self.hashes = [self.extend(self.hashes[i], before[i][0], edits, role, body) for i, edits in moves]

    @staticmethod
    def extend(path: tuple, last: str, edits: str, role: str, body: bytes) -> tuple:
        """The hash of a repaired text with what the edits add, and what comes before the next turn."""
        if edits == "D":
            return path
        done, between = path[0].copy(), path[1]
        if edits[0] == "I":
            done.update(f"{between}{ROLES[MADE[last]]}:".encode())
            last, between = MADE[last], "\n"
        new = role if edits[-1] == "K" else ROLES[MADE[last]]
        done.update((between + new).encode("utf-8", "replace"))
        done.update(body)
        return done, "\n"

    def result(self) -> tuple:
        ends = []
        for i, (last, cost) in enumerate(self.paths):
            missing = {"": "", "a": "", "u": "a", "s": "ua"}[last]
            ends.append((cost + INSERT * len(missing), i, missing))
        cost, i, missing = min(ends)
        done, between = self.hashes[i]
        for letter in missing:
            done.update(f"{between}{ROLES[letter]}:".encode())
            between = "\n"
        gaps = 0 if self.low is None else min(self.high - self.low + 1 - self.numbers, 2**63 - 1)
        audit = self.trace(i) + "I" * len(missing)
        return (self.conv_id, self.turns, gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost + cost, audit, done.hexdigest())

    def trace(self, i: int) -> str:
        """The edits that led to path ``i``, read from the last turn to the first."""
        moves, parts, end = list(self.moves), [], 4 * self.turns
        while end:
            start = max(0, end - BLOCK)
            self.history.seek(start)
            codes, edits = array("I", self.history.read(end - start)), []
            for code in reversed(codes):
                i, edit = moves[code][i]
                edits.append(edit)
            parts.append("".join(reversed(edits)))
            end = start
        self.history.close()
        return "".join(reversed(parts))


def in_order(turns: DataFrame) -> DataFrame:
    """Turns dealt by conversation and sorted, with ``repeated``: the same role and text came earlier."""
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    return rows.withColumn("repeated", F.row_number().over(same) > 1).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: counts of its faults, the cheapest edits that mend it and the hash of the result.

    ``turns`` has ``conv_id, turn, role, text``. A turn is ``blank``, else a ``duplicate`` of an earlier one, else
    ``truncated`` (its last character does not end a sentence). ``illegal`` counts neighbours whose roles must not
    follow each other, ``gaps`` the turn numbers that are missing. ``audit`` has a letter for each edit in order; of
    several cheapest repairs it is the first in alphabetical order. The hash is that of ``role:text`` lines.
    """

    def repairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        moves: dict = {}  # numbers of the moves seen, shared by the conversations of a task
        columns = re.findall(r"(\w+) \w+(?:,|$)", FOUND)
        current = None
        for rows in batches:
            done = []
            for conv_id, turn, role, text, repeated in zip(*(rows[c].astype(object).where(rows[c].notna(), None) for c in rows), strict=True):
                conv_id = None if conv_id is None else int(conv_id)
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        done.append(current.result())
                    current = Repair(conv_id, moves)
                current.add(None if turn is None else int(turn), role, text, repeated)
            yield pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64"})
        if current is not None:
            yield pd.DataFrame([current.result()], columns=columns).astype({"conv_id": "Int64"})

    return in_order(turns).mapInPandas(repairs, FOUND)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of the mended conversations, with turns numbered from 0.

    ``repairs`` is what ``repair_conversations`` found for the same ``turns``.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = turns.select(F.col("conv_id").alias("_conv"), "role", "text", F.row_number().over(order).alias("_row"))
    so_far = Window.partitionBy("conv_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    edits = repairs.where("audit <> ''").select("conv_id", F.posexplode(F.split("audit", "")).alias("step", "edit")).where("edit <> ''")
    edits = edits.withColumn("row", F.when(F.col("edit") != "I", F.count_if(F.col("edit") != "I").over(so_far)))
    edits = edits.withColumn("place", F.count_if(F.col("edit") != "D").over(so_far) - 1).where("edit <> 'D'")
    found = edits.join(rows, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("row") == F.col("_row")), "left")
    opening = (F.col("place") == 0) & (F.col("edit") == "K") & F.col("role").startswith("s")
    by_system = F.coalesce(F.max(opening.cast("int")).over(Window.partitionBy("conv_id")), F.lit(0))
    made = F.when((F.col("place") - by_system) % 2 == 0, "user").otherwise("assistant")
    return found.select(
        "conv_id", F.col("place").alias("turn"), F.when(F.col("edit") == "K", F.col("role")).otherwise(made).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
