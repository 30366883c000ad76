"""The feed registry: one row per feed with its saved cursor.

The cursor is the title of the newest item loaded so far; loads cut each feed at
it. ``''`` and null both mean the feed was never loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_registry(registry: DataFrame) -> DataFrame:
    """``(site, site_ord, url, cursor, loaded)``; ``cursor`` is null for never-loaded feeds."""
    cursor = F.when(F.col("last_title") != "", F.col("last_title"))
    return registry.select("site", "site_ord", "url", cursor.alias("cursor"), cursor.isNotNull().alias("loaded"))


def read_registry_json(spark: SparkSession, path: str) -> DataFrame:
    """A registry file holding a JSON object ``{site: [url, last_title], ...}``.

    Key order is registry order; ``posexplode`` over the parsed map keeps it.
    """
    text = spark.read.text(path, wholetext=True)
    entries = text.select(F.posexplode(F.from_json("value", "map<string,array<string>>")).alias("site_ord", "site", "v"))
    return entries.select(
        "site",
        F.col("site_ord").cast("bigint").alias("site_ord"),
        F.col("v")[0].alias("url"),
        F.coalesce(F.col("v")[1], F.lit("")).alias("last_title"),
    )


READ_REGISTRY_SQL = """
SELECT site, site_ord, url, nullif(last_title, '') AS cursor, nullif(last_title, '') IS NOT NULL AS loaded
FROM feed_registry
"""
