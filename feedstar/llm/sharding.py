"""Deal documents into shards of bounded size by extendible hashing.

A document's place is decided by the leading bits of a hash. A directory says for every
prefix which shard it belongs to. It starts as one shard; a shard above the byte limit is
split on the next bit, and all others stay whole. Spark adds up the bytes under each
prefix of every length in one pass over narrow columns. A prefix is a shard if it is small
enough and the one a bit shorter isn't. Prefixes that are still too large go on to the next
bits, without the rest. The directory is a table like any other and never visits the driver.

Rows that repeat get a number each before hashing, so many copies of one document spread
over shards like different ones. A document larger than the limit has a shard to itself.
Null texts have no bytes; null ids are dealt like any other.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstar.llm.corpus import read_table
from feedstar.session import stage_table

SHARD_BYTES = 64 << 20
COPIES = 100_000
SPARE_BITS = 4  # how much finer than the expected shards a pass looks


def prefix(place: Column, bits: int) -> Column:
    return F.shiftrightunsigned(place, 64 - bits) if bits else F.lit(0).cast("long")


def number_copies(sized: DataFrame) -> DataFrame:
    """A row for each stored one, with ``part`` and ``copy`` to tell equal ones apart.

    Many copies are written out by many tasks, ``COPIES`` in each part.
    """
    counted = sized.groupBy("doc_id", "n_bytes").count()
    parts = counted.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("count") - 1) / COPIES))))
    last = F.least(F.lit(COPIES), F.col("count") - F.col("part") * COPIES)
    return parts.repartition("doc_id", "n_bytes", "part").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), last)))


def split(sums: DataFrame, base: int, bits: int, limit: int) -> DataFrame:
    """``prefix, shard`` for every prefix of ``bits`` bits that has a shard.

    ``sums`` has the ``n_bytes`` and ``rows`` of each, and all begin with one of the still unsplit prefixes of
    ``base - 1`` bits. Prefixes that are too large and hold several rows have no shard yet.
    """
    heads = sums.withColumn("level", F.explode(F.sequence(F.lit(base), F.lit(bits)))).withColumn("head", F.expr(f"shiftrightunsigned(prefix, {bits} - level)"))
    fits = (F.sum("n_bytes") <= limit) | (F.sum("rows") == 1)
    small = heads.groupBy("level", "head").agg(fits.alias("fits")).where("fits").select("level", "head")
    # What has no small parent is a shard of its own.
    below = small.select((F.col("level") + 1).alias("_level"), F.col("head").alias("_parent"))
    shards = small.join(below, (F.col("level") == F.col("_level")) & (F.shiftrightunsigned("head", 1) == F.col("_parent")), "left_anti")
    first, size = F.expr(f"shiftleft(head, {bits} - level)"), F.expr(f"shiftleft(1L, {bits} - level)")
    name = F.when(F.col("level") == 0, "").otherwise(F.lpad(F.bin("head"), F.col("level"), F.lit("0")))
    return shards.select(F.explode(F.sequence(first, first + size - 1)).alias("prefix"), name.alias("shard"))


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """``doc_id, n_bytes, shard``: one row per document; a shard is named by its bits."""
    spark = docs.sparkSession
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    place = F.xxhash64("doc_id", "n_bytes", "part", "copy")
    rest = stage_table(spark, number_copies(sized).select("doc_id", "n_bytes", place.alias("place")), "shard-places")
    total = rest.agg(F.sum("n_bytes")).first()[0] or 0
    base, bits = 0, min(62, math.ceil(math.log2(max(1, total / max_bytes))) + SPARE_BITS)
    done = []
    while True:
        rows = rest.withColumn("prefix", prefix(F.col("place"), bits))
        sums = stage_table(spark, rows.groupBy("prefix").agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("rows")), "prefix-sums")
        placed = rows.join(split(sums, base, bits, max_bytes), "prefix", "left")
        if bits == 62:  # rows that still share a place stay together
            placed = placed.withColumn("shard", F.coalesce("shard", F.lpad(F.bin("prefix"), 62, "0")))
        placed = stage_table(spark, placed.drop("prefix"), "placed-documents")
        done.append(placed.where("shard IS NOT NULL").drop("place"))
        rest = placed.where("shard IS NULL").drop("shard")
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, done)
        base, bits = bits + 1, min(62, bits + SPARE_BITS)


def shard_corpus(spark, tables_dir: str) -> DataFrame:
    """A shard of at most 64 MiB of text for every document."""
    return assign_shards(read_table(spark, tables_dir, "documents"))
