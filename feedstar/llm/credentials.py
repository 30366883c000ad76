"""Find credentials in documents and tell live ones from examples that everyone copies.

Patterns find candidates: assignments to names like ``password``, cloud access keys and long
hexadecimal strings. Any other string of letters and digits may mention a credential too.
What a candidate is worth shows only over the whole corpus: the hash of its value is counted
by distinct repositories and distinct owners. A value that several owners have was copied
from documentation or a template; one that stays with its owner looks live.

Pattern matches are always reported, with that verdict. Other strings are reported as a
``mention`` if they stay with their owner and either look random or repeat the value of a
pattern match elsewhere.

Null and empty texts have no spans. Each stored row gives one result row, repeated ones too;
their equal ids count as one repository. A row without an owner is its own owner.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.corpus import read_table
from feedstar.session import stage_table

# Kind, pattern, the group with the value and its least length.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
KINDS = [kind for kind, *_ in PATTERNS]
MENTION = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z+/_.=-]*+[0-9][A-Za-z0-9+/_.=-]*+")
JOINERS = "+/_.=-"
LEAST_MENTION, RANDOM_LENGTH, RANDOM_BITS = 8, 20, 3.5
HOT = 1000  # values with more than one in so many of all spans are joined by broadcast

SPAN = "kind int, start long, end long, value string, random boolean"


def looks_random(value: str) -> bool:
    """Long, with letters and digits, and almost as many bits a character as random ones have."""
    if len(value) < RANDOM_LENGTH or value.isdigit():
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= RANDOM_BITS


def candidates(text: str | None) -> list[tuple]:
    """``SPAN`` of all pattern matches and other strings with digits that overlap none of them."""
    text, found = text or "", []
    for kind, (_, pattern, group, least) in enumerate(PATTERNS):
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                found.append((kind, *m.span(), m[group]))
    taken = sorted((start, end) for _, start, end, _ in found)
    next_taken, reached = 0, 0
    for m in MENTION.finditer(text):
        while next_taken < len(taken) and taken[next_taken][0] < m.end():
            reached = max(reached, taken[next_taken][1])
            next_taken += 1
        if reached <= m.start() and m.end() - m.start() >= LEAST_MENTION:
            found.append((len(PATTERNS), *m.span(), m[0]))
    out = []
    for kind, start, end, value in found:
        bare = value.strip(JOINERS)
        if kind == len(PATTERNS):
            start += len(value) - len(value.lstrip(JOINERS))
            end = start + len(bare)
        value = bare
        if kind < len(PATTERNS) or (len(value) >= LEAST_MENTION and not value.isdigit()):
            digest = hashlib.blake2b(value.encode(), digest_size=16).hexdigest()
            out.append((kind, start, end, digest, looks_random(value)))
    return out


def scan(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """``doc_id, repository, owner, spans`` of every row."""

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.drop(columns="text").assign(spans=[candidates(text) for text in rows["text"]])

    repo = F.coalesce(F.col(repository).cast("string"), F.lit(""))
    narrow = docs.select(F.col("doc_id").cast("long"), repo.alias("repository"), F.coalesce(F.concat(F.lit("o"), F.col(owner).cast("string")), F.concat(F.lit("r"), repo)).alias("owner"), "text")
    return narrow.mapInPandas(spans, f"doc_id long, repository string, owner string, spans array<struct<{SPAN.replace(' ', ':').replace(',:', ', ')}>>")


def ownership(spans: DataFrame) -> DataFrame:
    """Per value: its spans, distinct repositories and owners, and whether a pattern matched it anywhere."""
    return spans.groupBy("value").agg(
        F.count("*").alias("uses"), F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"),
        F.bool_or(F.col("kind") < len(PATTERNS)).alias("known"),
    )


def find_credentials(docs: DataFrame, repository: str, owner: str, max_owners: int = 2) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``.

    A span has ``start`` and ``end`` in code points, its ``kind`` as a position in ``KINDS`` (a mention: one past
    them), the ``value``'s hash, its numbers of ``repositories`` and ``owners``, and ``live``: no more than
    ``max_owners`` have it. Spans are sorted by start and kind.
    """
    spark = docs.sparkSession
    scanned = stage_table(spark, scan(docs, repository, owner).withColumn("row", F.monotonically_increasing_id()), "credential-candidates")
    spans = scanned.select("row", "doc_id", "repository", "owner", F.inline("spans"))
    values = stage_table(spark, ownership(spans), "credential-owners")
    # At most HOT values can have that many uses.
    total = values.agg(F.coalesce(F.sum("uses"), F.lit(0))).first()[0]
    counts = values.withColumn("hot", F.col("uses") * HOT > total)
    often = spans.join(F.broadcast(counts.where("hot")), "value", "left")
    rare = often.where("hot IS NULL").select(*spans.columns).join(counts.where("NOT hot"), "value")
    judged = often.where("hot").select(*rare.columns).unionByName(rare).withColumn("live", F.col("owners") <= max_owners)
    reported = (F.col("kind") < len(PATTERNS)) | (F.col("live") & (F.col("known") | F.col("random")))
    span = F.struct("start", "kind", "end", "value", "repositories", "owners", "live")
    grouped = judged.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(F.when(reported, span))).alias("spans")).select("doc_id", "spans")
    none = scanned.where(F.size("spans") == 0).select("doc_id", F.array().cast(grouped.schema["spans"].dataType).alias("spans"))
    return grouped.unionByName(none)


def corpus_credentials(spark, tables_dir: str) -> DataFrame:
    """Credentials per document, with its source as their owner: counts by kind, the spans as text and how many look live."""
    found = find_credentials(read_table(spark, tables_dir, "documents"), "doc_id", "source")
    names = F.array(*[F.lit(kind) for kind in [*KINDS, "mention"]])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def matches(test):
        return F.size(F.filter("spans", test)).cast("long")

    def of_kind(kind):
        return matches(lambda s: s["kind"] == KINDS.index(kind))

    return found.select(
        "doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < len(KINDS))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), matches(lambda s: s["live"]).alias("n_live"), matches(lambda s: ~s["live"]).alias("n_copied"),
    )
