"""Streaming jobs over a folder of news tables, run to completion with ``availableNow``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedstar.plans.jobs import reporting_date, star_base
from feedstar.session import new_work_dir
from feedstar.sources.tables import Tables, stream_source
from feedstar.sources.warehouse import Warehouse
from feedstar.streaming import facts as fact_streams
from feedstar.streaming import load as load_stream


def stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts per category maintained by a stream over the fact table."""
    work = new_work_dir(spark, "stream-daily-counts")
    stream = fact_streams.read_fact_stream(spark, *stream_source(spark, tables_dir, "news_facts"))
    q = fact_streams.start_daily_counts(stream, f"{work}/result", f"{work}/checkpoint")
    q.awaitTermination()
    return fact_streams.read_latest(spark, f"{work}/result")


def stream_category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category summary mart maintained by a stream over the fact table."""
    work = new_work_dir(spark, "stream-category-summary")
    t = Tables(spark, tables_dir)
    stream = fact_streams.read_fact_stream(spark, *stream_source(spark, tables_dir, "news_facts"))
    q = fact_streams.start_category_summary(
        stream, t.news_categories, reporting_date(spark), f"{work}/result", f"{work}/checkpoint"
    )
    q.awaitTermination()
    return fact_streams.read_latest(spark, f"{work}/result")


def stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attach the folder's star as run 0, then stream its stored snapshots through the incremental load."""
    work = new_work_dir(spark, "stream-load")
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, f"{work}/warehouse", base=star_base(t))
    snapshots = load_stream.read_snapshot_stream(spark, *stream_source(spark, tables_dir, "feed_snapshots"))
    load_stream.load_available(
        spark, snapshots, wh, t.category_aliases, t.allowed_categories, f"{work}/checkpoint", reporting_date(spark)
    )
    return load_stream.stream_facts(wh, 1)


def stream_mart_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row-per-category report maintained by a stream over the fact table."""
    work = new_work_dir(spark, "stream-category-report")
    t = Tables(spark, tables_dir)
    stream = fact_streams.read_fact_stream(spark, *stream_source(spark, tables_dir, "news_facts"))
    q = fact_streams.start_category_report(
        stream, t.news_categories, t.news_sites, reporting_date(spark), f"{work}/result", f"{work}/checkpoint"
    )
    q.awaitTermination()
    return fact_streams.read_latest(spark, f"{work}/result")
