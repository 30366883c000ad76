"""One scheduled run from end to end: fetch every feed, land the responses, load the news and refresh the marts.

The warehouse table ``updates`` notes each finished step of a scheduled run. Repeating a run after
a failure goes on with the first step that isn't noted, on the responses that were landed; repeating
a finished run changes nothing. ``Warehouse.roll_back`` removes the notes together with the facts, so
an undone run can be made again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.functions.dates import run_stamp
from feedstar.plans import loads, refresh
from feedstar.sources.feeds import land_feeds, landed_feeds
from feedstar.sources.warehouse import BATCH, Warehouse

FETCH, LOAD, MARTS = "fetch", "load", "marts"


def finished_steps(warehouse: Warehouse, scheduled_at: dt.datetime) -> tuple[int, list[str]]:
    """The load run that belongs to a scheduled run, and which of its steps are finished."""
    notes = warehouse.table("updates")
    mine = notes.where(F.col("run") == run_stamp(F.lit(scheduled_at))).orderBy("position").collect()
    if mine:
        return mine[0][BATCH], [r["step"] for r in mine]
    # A run that others have begun keeps its number, finished or not.
    begun = notes.agg(F.max(BATCH)).first()[0] or 0
    return max(begun + 1, warehouse.next_batch()), []


def note_steps(warehouse: Warehouse, scheduled_at: dt.datetime, batch: int, steps: list[str]) -> None:
    names = F.array(*[F.lit(step) for step in steps])
    rows = warehouse.spark.range(1).select(run_stamp(F.lit(scheduled_at)).alias("run"), F.posexplode(names).alias("position", "step"))
    warehouse.write("updates", rows, batch)


def daily_update(
    spark: SparkSession, warehouse: Warehouse, aliases: DataFrame, allowed: DataFrame, scheduled_at: dt.datetime, as_of: dt.date, timeout: float = 10.0,
) -> DataFrame:
    """Bring the warehouse up to date; returns the facts that the run added, with their names.

    Feeds that fail or are empty keep their cursors and hold up no other. ``scheduled_at``, to the minute,
    names the run and is the fetch time of its responses.
    """
    warehouse.create()
    warehouse.summarize_base()
    batch, done = finished_steps(warehouse, scheduled_at)
    responses = warehouse.path("responses")
    if FETCH not in done:
        land_feeds(warehouse.cursors(batch), responses, scheduled_at, batch, timeout)
        done.append(FETCH)
        note_steps(warehouse, scheduled_at, batch, done)
    if LOAD not in done:
        loads.load_run(spark, warehouse, landed_feeds(spark, responses, batch), aliases, allowed, batch)
        done.append(LOAD)
        note_steps(warehouse, scheduled_at, batch, done)
    if MARTS not in done:
        refresh.refresh_warehouse_marts(spark, warehouse, as_of)
        done.append(MARTS)
        note_steps(warehouse, scheduled_at, batch, done)
    return loads.run_facts(warehouse, batch)
