"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def row_id(docs: DataFrame) -> Column:
    """The document id; for a null id a number from 2**62 on, made from the text.

    Documents without an id so come after all others, and only those of equal text share a number.
    """
    made = F.xxhash64(docs["text"]).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return F.coalesce(docs["doc_id"].cast("long"), made)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from training: a fixed fifth of all ids (null: not held out)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``(text, label)`` of at most ``max_rows`` labelled documents outside the held-out fifth.

    Rows are drawn by the hash of their id, so any two runs draw the same ones. The
    drawn labels are bounded by ``max_rows`` and therefore safe to broadcast. Equal
    texts count once, which keeps one much-copied document from ruling the fit.
    """
    drawn = (
        labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
        .where(F.col("_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("_id")))
        .orderBy(F.xxhash64("_id"), "_id", "label")
        .limit(max_rows)
    )
    found = docs.select(F.col("doc_id").alias("_id"), F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn), "_id")
    return found.select("text", "label")
