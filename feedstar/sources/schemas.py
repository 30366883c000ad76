"""Declared schemas of every table the warehouse reads or writes."""

from pyspark.sql import types as T

FEED_REGISTRY = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("site_ord", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("last_title", T.StringType()),
])

FEED_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("xml", T.StringType()),
])

NEWS_ITEMS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("site", T.StringType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("pubdate", T.StringType()),
])

CATEGORY_ALIASES = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("copies", T.StringType()),
])

ALLOWED_CATEGORIES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("position", T.IntegerType()),
])

NEWS_CATEGORIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("category", T.StringType()),
])

NEWS_SITES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("site", T.StringType()),
])

NEWS_FACTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("category_num", T.LongType()),
    T.StructField("site_num", T.LongType()),
    T.StructField("date_and_time", T.TimestampNTZType()),
    T.StructField("date_of_week", T.StringType()),
])

TABLES = {
    "feed_registry": FEED_REGISTRY,
    "feed_snapshots": FEED_SNAPSHOTS,
    "news_items": NEWS_ITEMS,
    "category_aliases": CATEGORY_ALIASES,
    "allowed_categories": ALLOWED_CATEGORIES,
    "news_categories": NEWS_CATEGORIES,
    "news_sites": NEWS_SITES,
    "news_facts": NEWS_FACTS,
}

# Warehouse column limits (characters, not bytes).
CATEGORY_MAX_CHARS = 100
SITE_MAX_CHARS = 80
WEEKDAY_MAX_CHARS = 30
