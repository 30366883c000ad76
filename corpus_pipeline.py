"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. ``run`` stores every stage's
result as Parquet in the shared folder of ``spark.checkpoint.dir`` and reads it back, so a
lost executor or a failed stage repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedstar.llm import decontamination, packing, quality, repeated_text, similar_texts
from feedstar.llm.corpus import read_table
from feedstar.session import stage_table


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return similar_texts.keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that appeared earlier in the corpus."""
    return repeated_text.without_repeats(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and place it, with its token ids, in training sequences."""
    return packing.pack_documents(docs, packing.default_ranks(), keep_ids=True)


STAGES = [
    ("quality classifier", quality_filter),
    ("n-gram Jaccard join", near_duplicates),
    ("suffix-array dedup", repeated_passages),
    ("benchmark decontamination", benchmark_leaks),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
