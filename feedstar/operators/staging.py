"""Staged items: deduplication, re-read detection, fingerprints and quarantine.

A staged item is one RSS item read in one fetch run: ``(batch_id, fetched_at,
site, item_pos, title, category, pubdate)``. Feeds show about two days and are
fetched daily, so the same item is read again in the next run; exact copies of
rows also occur. An item's identity is ``(title, category, pubdate, site)``,
compared exactly with nulls equal.

Every "keep the first" is a grouped ``min(struct(order..))``: it aggregates
partially on the map side, so a hot identity or feed never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.functions.dates import parse_pubdate_columns, weekday_token
from feedstar.functions.fingerprint import IDENTITY_COLUMNS, item_fingerprint
from feedstar.sources.schemas import NEWS_ITEMS

ITEM_COLUMNS = [f.name for f in NEWS_ITEMS.fields]
ITEM_KEY = ["batch_id", "site", "item_pos"]


def distinct_items(items: DataFrame) -> DataFrame:
    """One row per stored item: rows equal in ``(batch_id, site, item_pos)`` are copies."""
    return items.dropDuplicates(ITEM_KEY)


def dedup_items(items: DataFrame) -> DataFrame:
    """Within each batch, keep the smallest ``item_pos`` of rows equal in the identity fields."""
    first = items.groupBy("batch_id", *IDENTITY_COLUMNS).agg(F.min(F.struct("item_pos", "fetched_at")).alias("_first"))
    return first.select(
        "batch_id", F.col("_first.fetched_at").alias("fetched_at"), "site",
        F.col("_first.item_pos").alias("item_pos"), "title", "category", "pubdate",
    )


def unseen_items(items: DataFrame) -> DataFrame:
    """Keep only the first reading of every identity: earliest ``fetched_at``, then ``item_pos``."""
    first = items.groupBy(*IDENTITY_COLUMNS).agg(F.min(F.struct("fetched_at", "item_pos", "batch_id")).alias("_first"))
    return first.select(
        F.col("_first.batch_id").alias("batch_id"), F.col("_first.fetched_at").alias("fetched_at"), "site",
        F.col("_first.item_pos").alias("item_pos"), "title", "category", "pubdate",
    )


def with_fingerprint(items: DataFrame, out: str = "fingerprint") -> DataFrame:
    return items.withColumn(out, item_fingerprint(*[F.col(c) for c in IDENTITY_COLUMNS]))


def fingerprint_items(items: DataFrame) -> DataFrame:
    """``(batch_id, site, item_pos, fingerprint)`` per distinct stored item."""
    return with_fingerprint(distinct_items(items)).select(*ITEM_KEY, "fingerprint")


def parse_pubdates(items: DataFrame) -> DataFrame:
    """Each distinct non-null pubdate text with its weekday token, wall clock and validity.

    Parsing happens once per distinct text, after a shuffle that collapses repeats.
    """
    texts = items.select("pubdate").filter(F.col("pubdate").isNotNull()).distinct()
    ts, ok = parse_pubdate_columns(F.col("pubdate"))
    return texts.select(
        "pubdate", weekday_token(F.col("pubdate")).alias("date_of_week"), ts.alias("date_and_time"), ok.alias("valid")
    )


def rejection_reason(title: str = "title", pubdate_valid: str = "_pubdate_ok"):
    return (
        F.when(F.col(title).isNull(), F.lit("no_title"))
        .when(~F.col(pubdate_valid), F.lit("bad_pubdate"))
    )


def quarantine_staged_items(items: DataFrame) -> DataFrame:
    """Distinct staged items that cannot become facts, with the first reason that applies."""
    _, ok = parse_pubdate_columns(F.col("pubdate"))
    checked = items.withColumn("_pubdate_ok", ok).select(*ITEM_KEY, "title", "pubdate", rejection_reason().alias("reason"))
    # Copies are rejected alike, so only the few rejected rows are compared with each other.
    return distinct_items(checked.filter(F.col("reason").isNotNull()))


def read_staging_latest(items: DataFrame) -> DataFrame:
    """Rows of the newest batch, unchanged (a scalar subquery picks the batch)."""
    latest = items.select(F.max("batch_id")).scalar()
    return items.filter(F.col("batch_id") == latest)


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """A reproducible uniform sample of exactly ``min(n, rows)`` rows.

    Rows are ranked by a seeded hash of their content and the ``n`` lowest kept:
    Spark evaluates this as a per-partition top-n followed by a merge, so no
    partition ships more than ``n`` rows and the result does not depend on the
    partitioning. Another seed ranks the rows differently.
    """
    cols = [F.col(c) for c in df.columns]
    key = F.xxhash64(F.lit(seed), *cols)
    return df.withColumn("_k", key).orderBy("_k", *cols).limit(n).drop("_k")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: DDL type name, row count and non-null count, from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.col(f"_nn_{i}").alias("non_null"))
        for i, (c, t) in enumerate(df.dtypes)
    ]
    return one.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name", "e.data_type", F.col("rows").cast("bigint").alias("rows"), F.col("e.non_null").cast("bigint").alias("non_null")
    )


# Reference SQL (DuckDB).
DEDUP_ITEMS_SQL = """
SELECT batch_id, arg_min(fetched_at, item_pos) AS fetched_at, site, min(item_pos) AS item_pos, title, category, pubdate
FROM news_items GROUP BY batch_id, site, title, category, pubdate
"""

UNSEEN_ITEMS_SQL = """
WITH d AS (SELECT DISTINCT * FROM news_items),
r AS (SELECT *, row_number() OVER (PARTITION BY title, category, pubdate, site ORDER BY fetched_at, item_pos, batch_id) AS rn FROM d)
SELECT batch_id, fetched_at, site, item_pos, title, category, pubdate FROM r WHERE rn = 1
"""

READ_STAGING_SQL = """
SELECT * FROM news_items WHERE batch_id = (SELECT max(batch_id) FROM news_items)
"""

PROFILE_COLUMNS_SQL = """
SELECT * FROM (VALUES
  ('batch_id', 'bigint', (SELECT count(*) FROM news_items), (SELECT count(batch_id) FROM news_items)),
  ('fetched_at', 'timestamp_ntz', (SELECT count(*) FROM news_items), (SELECT count(fetched_at) FROM news_items)),
  ('site', 'string', (SELECT count(*) FROM news_items), (SELECT count(site) FROM news_items)),
  ('item_pos', 'int', (SELECT count(*) FROM news_items), (SELECT count(item_pos) FROM news_items)),
  ('title', 'string', (SELECT count(*) FROM news_items), (SELECT count(title) FROM news_items)),
  ('category', 'string', (SELECT count(*) FROM news_items), (SELECT count(category) FROM news_items)),
  ('pubdate', 'string', (SELECT count(*) FROM news_items), (SELECT count(pubdate) FROM news_items))
) AS t(column_name, data_type, rows, non_null)
"""

# DuckDB form of the pubDate rule: collapse white space, match the shape, build the
# wall clock; a date that does not exist yields null.
_NORM = "trim(regexp_replace({c}, '\\s+', ' ', 'g'))"
_PUBDATE_RE = "^[^,]*, (\\d{{1,2}}) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\\d{{4}}) (\\d{{2}}):(\\d{{2}})(?::(\\d{{2}}))?(?: \\S+)?$"
_PUBDATE_TS = """
CASE WHEN regexp_matches({n}, '{re}') THEN
  try_strptime(regexp_extract({n}, '{re}', 1) || ' ' || regexp_extract({n}, '{re}', 2) || ' ' ||
           regexp_extract({n}, '{re}', 3) || ' ' || regexp_extract({n}, '{re}', 4) || ':' ||
           regexp_extract({n}, '{re}', 5) || ':' ||
           coalesce(nullif(regexp_extract({n}, '{re}', 6), ''), '00'), '%d %b %Y %H:%M:%S') END"""


def pubdate_sql(col: str) -> str:
    """DuckDB expression: the wall-clock timestamp of a pubDate text column, or null."""
    n = _NORM.format(c=col)
    return _PUBDATE_TS.format(n=n, re=_PUBDATE_RE.format())


PARSE_PUBDATE_SQL = """
SELECT pubdate, CASE WHEN strpos(pubdate, ',') > 0 THEN split_part(pubdate, ',', 1) END AS date_of_week,
       """ + pubdate_sql("pubdate") + """ AS date_and_time,
       (""" + pubdate_sql("pubdate") + """) IS NOT NULL AS valid
FROM (SELECT DISTINCT pubdate FROM news_items WHERE pubdate IS NOT NULL)
"""

QUARANTINE_STAGED_ITEMS_SQL = """
SELECT batch_id, site, item_pos, title, pubdate,
       CASE WHEN title IS NULL THEN 'no_title' ELSE 'bad_pubdate' END AS reason
FROM (SELECT DISTINCT * FROM news_items)
WHERE title IS NULL OR (""" + pubdate_sql("pubdate") + """) IS NULL
"""


def publication_lag_report(items: DataFrame) -> DataFrame:
    """Per site: how far behind (or ahead of) the fetch clock publishers print their dates.

    Over distinct staged items with a readable pubDate: ``ahead`` items are dated
    after their fetch (publisher clock ahead), ``fresh`` within 24 hours before
    it, ``late_1_7d`` one to seven days before, ``late_over_7d`` older still.
    Wall clocks are compared as printed, with no zone shift, like the marts.
    """
    ts, ok = parse_pubdate_columns(F.col("pubdate"))
    lag = F.timestamp_diff("SECOND", F.col("_ts"), F.col("fetched_at"))
    day = 86400
    rows = distinct_items(items).withColumn("_ts", F.when(ok, ts))
    return rows.groupBy("site").agg(
        F.count(F.lit(1)).alias("items"),
        F.count("_ts").alias("dated"),
        F.count_if(lag < 0).alias("ahead"),
        F.count_if((lag >= 0) & (lag < day)).alias("fresh"),
        F.count_if((lag >= day) & (lag < 7 * day)).alias("late_1_7d"),
        F.count_if(lag >= 7 * day).alias("late_over_7d"),
    )


PUBLICATION_LAG_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (batch_id, site, item_pos) * FROM news_items),
t AS (SELECT site, fetched_at, """ + pubdate_sql("pubdate") + """ AS ts FROM d)
SELECT site, count(*)::BIGINT AS items, count(ts)::BIGINT AS dated,
       count(*) FILTER (WHERE epoch(fetched_at) - epoch(ts) < 0)::BIGINT AS ahead,
       count(*) FILTER (WHERE epoch(fetched_at) - epoch(ts) >= 0 AND epoch(fetched_at) - epoch(ts) < 86400)::BIGINT AS fresh,
       count(*) FILTER (WHERE epoch(fetched_at) - epoch(ts) >= 86400 AND epoch(fetched_at) - epoch(ts) < 604800)::BIGINT
         AS late_1_7d,
       count(*) FILTER (WHERE epoch(fetched_at) - epoch(ts) >= 604800)::BIGINT AS late_over_7d
FROM t GROUP BY site
"""
