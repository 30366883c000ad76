"""Streaming fact marts: daily counts and the category summary, kept current as facts arrive.

Facts are read with a file stream source, so the source log in the checkpoint
records which files were processed. Counts per (category, day) live in the
streaming state store, also in the checkpoint: a restart resumes from both and
neither loses nor double-counts rows. No watermark is set, so facts arriving
long after their date, or dated in the future, still count. The state holds one
row per category and day, independent of the fact volume.

Each trigger emits the complete (small) result and ``foreachBatch`` stores it
as partition ``epoch=<micro-batch id>``; a retried trigger replaces only its own
epoch, and :func:`read_latest` returns the newest complete result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedstar.functions.dates import not_after, pub_date
from feedstar.operators import marts
from feedstar.operators.sizing import broadcast_if_small
from feedstar.sources.schemas import NEWS_FACTS
from feedstar.sources.warehouse import write_partitions


def read_fact_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_trigger: int | None = None) -> DataFrame:
    """Fact files arriving in ``folder`` (those matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(NEWS_FACTS).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def daily_count_stream(facts: DataFrame) -> DataFrame:
    return facts.groupBy("category_num", pub_date(F.col("date_and_time")).alias("pub_date")).agg(
        F.count(F.lit(1)).alias("news_count")
    )


def store_epoch(result: DataFrame, path: str, epoch_id: int) -> None:
    """Store one trigger's complete result as partition ``epoch=epoch_id``."""
    write_partitions(result.withColumn("epoch", F.lit(epoch_id).cast("bigint")), path, "epoch")


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest stored result (the highest epoch), without its epoch column."""
    stored = spark.read.parquet(path)
    newest = stored.select(F.max("epoch")).scalar()
    return stored.filter(F.col("epoch") == newest).drop("epoch")


def _store(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        store_epoch(batch, path, epoch_id)

    return write


def start_daily_counts(facts: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``(category_num, pub_date, news_count)`` over all facts, stored per epoch at ``out_path``."""
    writer = (
        daily_count_stream(facts).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint).foreachBatch(_store(out_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_category_summary(
    facts: DataFrame, categories: DataFrame, as_of: dt.date, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the category summary mart for ``as_of`` stored at ``out_path`` as facts stream in.

    The stream keeps remaining facts (dated up to ``as_of``, known category)
    counted per category and day; every trigger rolls the mart up from those
    counts and overwrites the stored mart.
    """
    known = broadcast_if_small(categories.select(F.col("id").alias("category_num")).distinct())
    remaining = facts.filter(not_after(F.col("date_and_time"), as_of)).join(known, "category_num", "left_semi")
    per_day = remaining.groupBy("category_num", pub_date(F.col("date_and_time")).alias("pub_date")).agg(
        F.count(F.lit(1)).alias("n")
    )

    def refresh(batch: DataFrame, epoch_id: int) -> None:
        store_epoch(marts.mart_category_summary(batch, categories, as_of), out_path, epoch_id)

    writer = (
        per_day.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(refresh)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_category_report(
    facts: DataFrame, categories: DataFrame, sites: DataFrame, as_of: dt.date, out_path: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the one-row-per-category report for ``as_of`` current as facts stream in.

    The state is the marts' shared summary (remaining facts per category, site,
    day and weekday token), bounded by the dimensions and the calendar; every
    trigger rolls the report up from it and stores it as a new epoch.
    """
    known = broadcast_if_small(categories.select(F.col("id").alias("category_num")).distinct())
    remaining = facts.filter(not_after(F.col("date_and_time"), as_of)).join(known, "category_num", "left_semi")
    summary = remaining.groupBy(
        "category_num", "site_num", pub_date(F.col("date_and_time")).alias("pub_date"), "date_of_week"
    ).agg(F.count(F.lit(1)).alias("n"))

    def refresh(batch: DataFrame, epoch_id: int) -> None:
        store_epoch(marts.mart_category_report(batch, categories, sites, as_of), out_path, epoch_id)

    writer = summary.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(refresh)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
