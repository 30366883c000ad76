"""Measures over the fact table: totals, recent counts, averages, day and weekday counts.

A fact's date is the calendar date of its printed wall clock ``date_and_time``.
"Recent" windows are calendar days ending at the reporting date ``as_of``: n=2 is
the reporting day and the day before, n=1 the reporting day alone. Facts dated
after ``as_of`` (publisher clocks ahead) never count as recent.

Every measure is one grouped aggregate over the fact scan with conditional
counts, so Spark computes partial aggregates map-side and shuffles only one row
per group and partition. Date bounds are written as ranges on ``date_and_time``
so that they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstar.functions.dates import date_range_filter, not_after, pub_date, weekday_of_date


def recent_days(facts: DataFrame, as_of: dt.date, n: int = 2) -> DataFrame:
    """Facts dated within the ``n`` calendar days that end at ``as_of``, rows unchanged."""
    first = as_of - dt.timedelta(days=n - 1)
    return facts.filter(date_range_filter(F.col("date_and_time"), first, as_of))


def _in_window(as_of: dt.date, n: int):
    first = as_of - dt.timedelta(days=n - 1)
    return date_range_filter(F.col("date_and_time"), first, as_of)


def category_totals(facts: DataFrame) -> DataFrame:
    """All-time fact count per category id, unknown ids and future dates included."""
    return facts.groupBy("category_num").agg(F.count(F.lit(1)).alias("news_all"))


def category_recent(facts: DataFrame, as_of: dt.date, n: int = 2) -> DataFrame:
    """Per category id, facts dated in the last ``n`` days up to ``as_of`` (0 when none)."""
    return facts.groupBy("category_num").agg(F.count_if(_in_window(as_of, n)).alias("news_last_day"))


def source_totals(facts: DataFrame) -> DataFrame:
    """All-time fact count per category id and site id."""
    return facts.groupBy("category_num", "site_num").agg(F.count(F.lit(1)).alias("news_all"))


def source_recent(facts: DataFrame, as_of: dt.date, n: int = 2) -> DataFrame:
    """Per category and site id, facts dated in the last ``n`` days up to ``as_of``."""
    return facts.groupBy("category_num", "site_num").agg(F.count_if(_in_window(as_of, n)).alias("news_last_day"))


def daily_average(facts: DataFrame, as_of: dt.date) -> DataFrame:
    """Mean facts per calendar day per category, idle days counted.

    The span runs from the earliest remaining fact date of any category to
    ``as_of``, the same for every category.
    """
    per_cat = (
        facts.filter(not_after(F.col("date_and_time"), as_of))
        .groupBy("category_num")
        .agg(F.count(F.lit(1)).alias("news_all"), F.min("date_and_time").alias("_first"))
    )
    # One row per category: a global window over this small result is cheap.
    first_day = F.min(pub_date(F.col("_first"))).over(Window.partitionBy())
    days = (F.datediff(F.lit(as_of), first_day) + 1).cast("bigint")
    return per_cat.select(
        "category_num",
        "news_all",
        days.alias("days"),
        (F.col("news_all") / days).cast("double").alias("avg_per_day"),
    )


def recent_average(facts: DataFrame, as_of: dt.date, n: int = 1) -> DataFrame:
    """Per category id: facts dated in the last ``n`` days and their mean per day."""
    per_cat = facts.groupBy("category_num").agg(F.count_if(_in_window(as_of, n)).alias("news_today"))
    return per_cat.withColumn("avg_last_day", (F.col("news_today") / F.lit(float(n))).cast("double"))


def daily_counts(facts: DataFrame) -> DataFrame:
    """Fact count per category id and calendar day, all dates."""
    return facts.groupBy("category_num", pub_date(F.col("date_and_time")).alias("pub_date")).agg(
        F.count(F.lit(1)).alias("news_count")
    )


def weekday_counts(facts: DataFrame) -> DataFrame:
    """Fact count per category id and printed weekday token, as stored."""
    return facts.groupBy("category_num", "date_of_week").agg(F.count(F.lit(1)).alias("news_count"))


def first_day(facts: DataFrame) -> DataFrame:
    """Earliest calendar date per category id, over all facts."""
    return facts.groupBy("category_num").agg(pub_date(F.min("date_and_time")).alias("first_day"))


def weekday_mismatches(facts: DataFrame) -> DataFrame:
    """Facts whose printed weekday differs from the weekday of their date."""
    actual = weekday_of_date(F.col("date_and_time"))
    return facts.select("id", "date_and_time", "date_of_week", actual.alias("actual_weekday")).filter(
        ~F.col("date_of_week").eqNullSafe(F.col("actual_weekday"))
    )


def remaining_facts(facts: DataFrame, categories: DataFrame, as_of: dt.date) -> DataFrame:
    """Facts the default marts count: dated up to ``as_of`` with a known category."""
    from feedstar.operators.sizing import broadcast_if_small

    known = broadcast_if_small(categories.select(F.col("id").alias("category_num")).distinct())
    return facts.filter(not_after(F.col("date_and_time"), as_of)).join(known, "category_num", "left_semi")


def category_site_day_counts(facts: DataFrame, categories: DataFrame, as_of: dt.date) -> DataFrame:
    """Remaining facts per (category, site, calendar day): the summary all marts roll up from."""
    return (
        remaining_facts(facts, categories, as_of)
        .groupBy("category_num", "site_num", pub_date(F.col("date_and_time")).alias("pub_date"))
        .agg(F.count(F.lit(1)).alias("news_count"))
    )


# Reference SQL (DuckDB) for the measures above; ``{as_of}`` is an ISO date.
CATEGORY_TOTALS_SQL = """
SELECT category_num, count(*)::BIGINT AS news_all FROM news_facts GROUP BY category_num
"""

CATEGORY_RECENT_SQL = """
SELECT category_num,
       count(*) FILTER (WHERE CAST(date_and_time AS DATE) BETWEEN DATE '{as_of}' - INTERVAL 1 DAY AND DATE '{as_of}')::BIGINT
         AS news_last_day
FROM news_facts GROUP BY category_num
"""

SOURCE_TOTALS_SQL = """
SELECT category_num, site_num, count(*)::BIGINT AS news_all FROM news_facts GROUP BY category_num, site_num
"""

SOURCE_RECENT_SQL = """
SELECT category_num, site_num,
       count(*) FILTER (WHERE CAST(date_and_time AS DATE) BETWEEN DATE '{as_of}' - INTERVAL 1 DAY AND DATE '{as_of}')::BIGINT
         AS news_last_day
FROM news_facts GROUP BY category_num, site_num
"""

DAILY_AVERAGE_SQL = """
WITH r AS (SELECT * FROM news_facts WHERE CAST(date_and_time AS DATE) <= DATE '{as_of}'),
     s AS (SELECT (DATE '{as_of}' - min(CAST(date_and_time AS DATE)) + 1)::BIGINT AS days FROM r)
SELECT category_num, count(*)::BIGINT AS news_all, any_value(s.days) AS days,
       count(*)::DOUBLE / any_value(s.days) AS avg_per_day
FROM r, s GROUP BY category_num
"""

RECENT_AVERAGE_SQL = """
SELECT category_num,
       count(*) FILTER (WHERE CAST(date_and_time AS DATE) = DATE '{as_of}')::BIGINT AS news_today,
       (count(*) FILTER (WHERE CAST(date_and_time AS DATE) = DATE '{as_of}'))::DOUBLE / 1 AS avg_last_day
FROM news_facts GROUP BY category_num
"""

DAILY_COUNTS_SQL = """
SELECT category_num, CAST(date_and_time AS DATE) AS pub_date, count(*)::BIGINT AS news_count
FROM news_facts GROUP BY 1, 2
"""

WEEKDAY_COUNTS_SQL = """
SELECT category_num, date_of_week, count(*)::BIGINT AS news_count FROM news_facts GROUP BY 1, 2
"""

RECENT_FACTS_SQL = """
SELECT id, category_num, site_num, date_and_time, date_of_week FROM news_facts
WHERE CAST(date_and_time AS DATE) BETWEEN DATE '{as_of}' - INTERVAL 1 DAY AND DATE '{as_of}'
"""

FIRST_DAY_SQL = """
SELECT category_num, min(CAST(date_and_time AS DATE)) AS first_day FROM news_facts GROUP BY 1
"""

WEEKDAY_MISMATCHES_SQL = """
SELECT id, date_and_time, date_of_week, strftime(date_and_time, '%a') AS actual_weekday
FROM news_facts WHERE date_of_week IS DISTINCT FROM strftime(date_and_time, '%a')
"""

CATEGORY_SITE_DAY_COUNTS_SQL = """
SELECT category_num, site_num, CAST(date_and_time AS DATE) AS pub_date, count(*)::BIGINT AS news_count
FROM news_facts
WHERE CAST(date_and_time AS DATE) <= DATE '{as_of}' AND category_num IN (SELECT id FROM news_categories)
GROUP BY 1, 2, 3
"""
