"""Store the default marts for one reporting date.

The five marts roll up from one summary of the fact table, computed once and kept
in memory (its size is bounded by categories x sites x days x weekday tokens).
Each mart is stored under its own folder, partitioned by ``as_of``; a refresh
overwrites only its own ``as_of`` partition, so reruns are idempotent and other
dates stay untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.operators import marts
from feedstar.sources.warehouse import write_partitions

MART_NAMES = [
    "mart_category_summary",
    "mart_category_source",
    "mart_peak_day",
    "mart_weekday",
    "mart_category_report",
]


def compute_marts(facts: DataFrame, categories: DataFrame, sites: DataFrame, as_of: dt.date, summary: DataFrame | None = None) -> dict[str, DataFrame]:
    s = summary if summary is not None else marts.mart_summary(facts, categories, as_of)
    return {
        "mart_category_summary": marts.mart_category_summary(s, categories, as_of),
        "mart_category_source": marts.mart_category_source(s, categories, sites, as_of),
        "mart_peak_day": marts.mart_peak_day(s, categories),
        "mart_weekday": marts.mart_weekday(s, categories),
        "mart_category_report": marts.mart_category_report(s, categories, sites, as_of),
    }


def refresh_marts(
    spark: SparkSession, facts: DataFrame | None, categories: DataFrame, sites: DataFrame, as_of: dt.date,
    marts_root: str, summary: DataFrame | None = None,
) -> DataFrame:
    """Compute and store the five marts for ``as_of``; returns ``(mart, as_of, rows)`` read back.

    ``summary`` (remaining facts counted per category, site, day and weekday, as
    kept by the warehouse) replaces the scan of ``facts``.
    """
    if summary is None:
        summary = marts.mart_summary(facts, categories, as_of)
    summary = summary.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, df in compute_marts(facts, categories, sites, as_of, summary).items():
            write_partitions(df.withColumn("as_of", F.lit(as_of)), f"{marts_root}/{name}", "as_of")
    finally:
        summary.unpersist()
    return stored_mart_counts(spark, marts_root, as_of)


def backfill_marts(spark: SparkSession, facts: DataFrame, categories: DataFrame, as_of: dt.date, path: str) -> DataFrame:
    """Store the category marts of every reporting date up to ``as_of``, a folder for each; returns them read back.

    A rerun replaces the dates that it computes and leaves later ones alone.
    """
    history = marts.mart_history(marts.mart_summary(facts, categories, as_of), categories, as_of)
    write_partitions(history, path, "as_of")
    stored = spark.read.schema(history.schema).parquet(path).where(F.col("as_of") <= F.lit(as_of))
    return stored.select(history.columns)


def stored_mart_counts(spark: SparkSession, marts_root: str, as_of: dt.date) -> DataFrame:
    counts = None
    for name in MART_NAMES:
        stored = spark.read.parquet(f"{marts_root}/{name}").filter(F.col("as_of") == F.lit(as_of))
        one = stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("mart"), F.lit(as_of).alias("as_of"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def refresh_warehouse_marts(spark: SparkSession, warehouse, as_of: dt.date) -> DataFrame:
    """Store the five marts of a warehouse's completed runs for ``as_of``.

    The marts roll up from the per-run fact summaries the loads keep, so a refresh
    reads a table bounded by categories x sites x days x weekday tokens instead of
    scanning every fact.
    """
    cats = warehouse.dimension("news_categories")
    return refresh_marts(
        spark, None, cats, warehouse.dimension("news_sites"), as_of, warehouse.path("marts"),
        summary=warehouse.mart_summary(cats, as_of),
    )
