"""Warehouse integrity: constraint checks, orphan facts and cascading deletes.

Parquet tables do not enforce keys, so the rules the relational warehouse used to
enforce (NOT NULL, column lengths, primary and foreign keys) run as Spark jobs
that report the offending rows instead of failing a whole load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.operators.sizing import broadcast_if_small
from feedstar.sources.schemas import CATEGORY_MAX_CHARS, SITE_MAX_CHARS, WEEKDAY_MAX_CHARS

LENGTH_LIMITS = {
    "news_categories": {"category": CATEGORY_MAX_CHARS},
    "news_sites": {"site": SITE_MAX_CHARS},
    "news_facts": {"date_of_week": WEEKDAY_MAX_CHARS},
}


def table_violations(df: DataFrame, table_name: str, limits: dict[str, int]) -> DataFrame:
    """``(table_name, id, rule, column_name, rows)`` for one table."""
    checks = []
    for c in df.columns:
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"))))
    for c, limit in limits.items():
        # char_length counts Unicode code points.
        checks.append(
            F.when(F.char_length(F.col(c)) > limit, F.struct(F.lit("too_long").alias("rule"), F.lit(c).alias("column_name")))
        )
    per_row = df.select("id", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
    row_rules = per_row.groupBy("id", "v.rule", "v.column_name").agg(F.count(F.lit(1)).alias("rows"))
    dup = (
        df.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select("id", F.lit("duplicate_key").alias("rule"), F.lit("id").alias("column_name"), "rows")
    )
    return row_rules.unionByName(dup).select(
        F.lit(table_name).alias("table_name"), "id", "rule", "column_name", F.col("rows").cast("bigint").alias("rows")
    )


def check_constraints(categories: DataFrame, sites: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows of the three star tables that break NOT NULL, length or primary-key rules."""
    return (
        table_violations(categories, "news_categories", LENGTH_LIMITS["news_categories"])
        .unionByName(table_violations(sites, "news_sites", LENGTH_LIMITS["news_sites"]))
        .unionByName(table_violations(facts, "news_facts", LENGTH_LIMITS["news_facts"]))
    )


def find_orphans(facts: DataFrame, categories: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per fact and dimension whose key is null or has no dimension row."""

    def missing(dim: DataFrame, fk: str, name: str) -> DataFrame:
        ids = broadcast_if_small(dim.select(F.col("id").alias(fk)).filter(F.col(fk).isNotNull()).distinct())
        return facts.select("id", fk).join(ids, fk, "left_anti").select(
            "id", F.lit(name).alias("dimension"), F.col(fk).alias("value")
        )

    return missing(categories, "category_num", "category").unionByName(missing(sites, "site_num", "site"))


def cascade_delete(facts: DataFrame, sites: DataFrame, site_id: int) -> tuple[DataFrame, DataFrame]:
    """(sites without ``site_id``, facts without that site's facts); other orphans stay."""
    gone = F.col("site_num").eqNullSafe(F.lit(site_id))
    return sites.filter(~F.col("id").eqNullSafe(F.lit(site_id))), facts.filter(~gone)


# Reference SQL (DuckDB).
FIND_ORPHANS_SQL = """
SELECT id, 'category' AS dimension, category_num AS value FROM news_facts
WHERE category_num IS NULL OR category_num NOT IN (SELECT id FROM news_categories WHERE id IS NOT NULL)
UNION ALL
SELECT id, 'site', site_num FROM news_facts
WHERE site_num IS NULL OR site_num NOT IN (SELECT id FROM news_sites WHERE id IS NOT NULL)
"""

CASCADE_DELETE_SQL = """
SELECT * FROM news_facts WHERE site_num IS DISTINCT FROM 1
"""

CHECK_CONSTRAINTS_SQL = """
WITH v AS (
  SELECT 'news_categories' AS table_name, id, 'not_null' AS rule, 'id' AS column_name FROM news_categories WHERE id IS NULL
  UNION ALL SELECT 'news_categories', id, 'not_null', 'category' FROM news_categories WHERE category IS NULL
  UNION ALL SELECT 'news_categories', id, 'too_long', 'category' FROM news_categories WHERE length(category) > 100
  UNION ALL SELECT 'news_sites', id, 'not_null', 'id' FROM news_sites WHERE id IS NULL
  UNION ALL SELECT 'news_sites', id, 'not_null', 'site' FROM news_sites WHERE site IS NULL
  UNION ALL SELECT 'news_sites', id, 'too_long', 'site' FROM news_sites WHERE length(site) > 80
  UNION ALL SELECT 'news_facts', id, 'not_null', 'id' FROM news_facts WHERE id IS NULL
  UNION ALL SELECT 'news_facts', id, 'not_null', 'category_num' FROM news_facts WHERE category_num IS NULL
  UNION ALL SELECT 'news_facts', id, 'not_null', 'site_num' FROM news_facts WHERE site_num IS NULL
  UNION ALL SELECT 'news_facts', id, 'not_null', 'date_and_time' FROM news_facts WHERE date_and_time IS NULL
  UNION ALL SELECT 'news_facts', id, 'not_null', 'date_of_week' FROM news_facts WHERE date_of_week IS NULL
  UNION ALL SELECT 'news_facts', id, 'too_long', 'date_of_week' FROM news_facts WHERE length(date_of_week) > 30)
SELECT table_name, id, rule, column_name, count(*)::BIGINT AS rows FROM v GROUP BY ALL
UNION ALL
SELECT 'news_categories', id, 'duplicate_key', 'id', count(*)::BIGINT FROM news_categories WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'news_sites', id, 'duplicate_key', 'id', count(*)::BIGINT FROM news_sites WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'news_facts', id, 'duplicate_key', 'id', count(*)::BIGINT FROM news_facts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""
