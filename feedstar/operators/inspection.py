"""Inspection: labelled scans, paged previews and approximate profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.functions.dates import not_after, pub_date
from feedstar.operators.sizing import broadcast_if_small


def scan_star_labeled(facts: DataFrame, categories: DataFrame, sites: DataFrame) -> DataFrame:
    """Every fact with its category and site names attached; orphans keep null names."""
    cat = broadcast_if_small(categories.groupBy(F.col("id").alias("category_num")).agg(F.min("category").alias("category")))
    site = broadcast_if_small(sites.groupBy(F.col("id").alias("site_num")).agg(F.min("site").alias("site")))
    return facts.join(cat, "category_num", "left").join(site, "site_num", "left").select(
        "id", "category_num", "category", "site_num", "site", "date_and_time", "date_of_week"
    )


def preview_rows(df: DataFrame, order: list[str], n: int, offset: int = 0) -> DataFrame:
    """Rows ``offset + 1 .. offset + n`` in ``order``: a top-k, never a full sort."""
    return df.orderBy(*order).offset(offset).limit(n)


def approx_distinct_titles(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per site: exact row count and a HyperLogLog++ estimate of distinct titles."""
    return items.groupBy("site").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("title", rsd).cast("bigint").alias("distinct_titles")
    )


def approx_daily_volume_quantiles(facts: DataFrame, as_of: dt.date, accuracy: int = 10000) -> DataFrame:
    """Per category: active days and approximate median and 90th percentile of daily counts.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error is at
    most ``days / accuracy``.
    """
    daily = (
        facts.filter(not_after(F.col("date_and_time"), as_of))
        .groupBy("category_num", pub_date(F.col("date_and_time")).alias("d"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return daily.groupBy("category_num").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.percentile_approx("n", 0.5, accuracy).cast("bigint").alias("p50"),
        F.percentile_approx("n", 0.9, accuracy).cast("bigint").alias("p90"),
    )


# Reference SQL (DuckDB).
SCAN_STAR_LABELED_SQL = """
SELECT f.id, f.category_num, c.category, f.site_num, s.site, f.date_and_time, f.date_of_week
FROM news_facts f
LEFT JOIN (SELECT id, min(category) AS category FROM news_categories GROUP BY id) c ON c.id = f.category_num
LEFT JOIN (SELECT id, min(site) AS site FROM news_sites GROUP BY id) s ON s.id = f.site_num
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM news_facts ORDER BY id LIMIT 5 OFFSET 5
"""


def sort_mart(mart: DataFrame, keys: list[str]) -> DataFrame:
    """A mart in a fixed final order; sort only at the end, never inside the plan."""
    return mart.orderBy(*keys)
