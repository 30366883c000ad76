"""One job per named query, each reading the news tables of one folder.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame without
collecting it. Marts and date-bounded measures report as of the reporting date
``REPORTING_DATE``; set the Spark conf ``feedstar.as_of`` to an ISO date to report
for another day. Jobs that store results write under a fresh folder inside the
session's checkpoint folder (``spark.checkpoint.dir``) and return what they read
back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedstar.functions.dates import as_date
from feedstar.operators import audit
from feedstar.operators import cursors as cur
from feedstar.operators import facts as fm
from feedstar.operators import headlines
from feedstar.operators import inspection as insp
from feedstar.operators import keys
from feedstar.operators import marts
from feedstar.operators import quality
from feedstar.operators import staging
from feedstar.operators import taxonomy as tax
from feedstar.operators.sizing import spread
from feedstar.sources import registry as reg
from feedstar.sources import rss
from feedstar.sources.tables import Tables

# Reporting date of the marts when the session does not name one.
REPORTING_DATE = "2026-12-16"

SAMPLE_SIZE = 1000
SAMPLE_SEED = 7
PREVIEW_OFFSET = 5
PREVIEW_ROWS = 5
DELETED_SITE_ID = 1


def star_base(t: Tables) -> dict[str, DataFrame]:
    """The folder's star and registry, to attach to a warehouse as run 0."""
    return {
        "news_categories": t.news_categories,
        "news_sites": t.news_sites,
        "news_facts": t.news_facts,
        "cursors": t.feed_registry,
    }


def reporting_date(spark: SparkSession) -> dt.date:
    return as_date(spark.conf.get("feedstar.as_of", REPORTING_DATE))


# -- fact measures -----------------------------------------------------------

def category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.category_totals(Tables(spark, tables_dir).news_facts)


def category_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.category_recent(Tables(spark, tables_dir).news_facts, reporting_date(spark), 2)


def source_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.source_totals(Tables(spark, tables_dir).news_facts)


def source_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.source_recent(Tables(spark, tables_dir).news_facts, reporting_date(spark), 2)


def daily_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.daily_average(Tables(spark, tables_dir).news_facts, reporting_date(spark))


def recent_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.recent_average(Tables(spark, tables_dir).news_facts, reporting_date(spark), 1)


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.daily_counts(Tables(spark, tables_dir).news_facts)


def weekday_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.weekday_counts(Tables(spark, tables_dir).news_facts)


def recent_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.recent_days(Tables(spark, tables_dir).news_facts, reporting_date(spark), 2)


def first_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.first_day(Tables(spark, tables_dir).news_facts)


def weekday_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fm.weekday_mismatches(Tables(spark, tables_dir).news_facts)


def category_site_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fm.category_site_day_counts(t.news_facts, t.news_categories, reporting_date(spark))


def approx_daily_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insp.approx_daily_volume_quantiles(Tables(spark, tables_dir).news_facts, reporting_date(spark))


# -- marts -------------------------------------------------------------------

def _summary(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    as_of = reporting_date(spark)
    return t, as_of, marts.mart_summary(t.news_facts, t.news_categories, as_of)


def mart_category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, as_of, s = _summary(spark, tables_dir)
    return marts.mart_category_summary(s, t.news_categories, as_of)


def mart_category_summary_active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, _, s = _summary(spark, tables_dir)
    return marts.mart_category_summary_active_days(s, t.news_categories)


def mart_category_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, as_of, s = _summary(spark, tables_dir)
    return marts.mart_category_source(s, t.news_categories, t.news_sites, as_of)


def mart_peak_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, _, s = _summary(spark, tables_dir)
    return marts.mart_peak_day(s, t.news_categories)


def mart_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, _, s = _summary(spark, tables_dir)
    return marts.mart_weekday(s, t.news_categories)


def mart_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, as_of, s = _summary(spark, tables_dir)
    return marts.mart_category_report(s, t.news_categories, t.news_sites, as_of)


def mart_category_report_by_site_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, as_of, s = _summary(spark, tables_dir)
    return marts.mart_category_report_by_site_name(s, t.news_categories, t.news_sites, as_of)


def mart_category_summary_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return marts.mart_category_summary_as_written(t.news_facts, t.news_categories, reporting_date(spark))


def mart_category_source_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return marts.mart_category_source_as_written(t.news_facts, t.news_categories, t.news_sites, reporting_date(spark))


def mart_peak_day_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_peak_day_as_written(Tables(spark, tables_dir).news_facts)


def mart_weekday_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return marts.mart_weekday_as_written(t.news_facts, t.news_categories)


# -- taxonomy ----------------------------------------------------------------

_ITEM_ROW = ["batch_id", "site", "item_pos", "category"]


def map_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tax.map_categories(t.news_items.select(*_ITEM_ROW), t.category_aliases).select(*_ITEM_ROW, "mapped")


def bucket_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tax.bucket_unknown(t.news_items.select(*_ITEM_ROW), t.allowed_categories).select(*_ITEM_ROW, "bucketed")


def unify_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tax.unify_categories(
        t.news_items.select(*_ITEM_ROW), t.category_aliases, t.allowed_categories
    ).select(*_ITEM_ROW, "unified")


def compare_rule_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tax.compare_rule_copies(t.news_items, t.category_aliases, t.allowed_categories)


def category_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tax.category_frequencies(t.news_items, t.category_aliases, t.allowed_categories)


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tax.label_encode(t.news_items, t.category_aliases, t.allowed_categories)


# -- staged items ------------------------------------------------------------

def parse_pubdate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.parse_pubdates(Tables(spark, tables_dir).news_items)


def quarantine_staged_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.quarantine_staged_items(Tables(spark, tables_dir).news_items)


def dedup_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.dedup_items(Tables(spark, tables_dir).news_items)


def unseen_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.unseen_items(Tables(spark, tables_dir).news_items)


def item_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.fingerprint_items(Tables(spark, tables_dir).news_items)


def publication_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.publication_lag_report(Tables(spark, tables_dir).news_items)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.profile_columns(Tables(spark, tables_dir).news_items)


def read_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.read_staging_latest(Tables(spark, tables_dir).news_items)


def sample_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.sample_rows(Tables(spark, tables_dir).news_items, SAMPLE_SIZE, SAMPLE_SEED)


def approx_distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insp.approx_distinct_titles(Tables(spark, tables_dir).news_items)


# -- keys --------------------------------------------------------------------

def build_category_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return keys.build_category_dimension(t.news_items, t.feed_registry, t.category_aliases, t.allowed_categories)


def build_site_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return keys.build_site_dimension(t.news_items, t.news_sites, t.feed_registry)


def encode_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return keys.encode_keys(t.news_items, t.news_categories, t.news_sites, t.category_aliases, t.allowed_categories)


def assign_fact_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return keys.assign_fact_ids(t.news_items, t.news_facts, t.feed_registry)


# -- star inspection and quality ---------------------------------------------

def scan_star_labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return insp.scan_star_labeled(t.news_facts, t.news_categories, t.news_sites)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insp.preview_rows(Tables(spark, tables_dir).news_facts, ["id"], PREVIEW_ROWS, PREVIEW_OFFSET)


def find_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.find_orphans(t.news_facts, t.news_categories, t.news_sites)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.check_constraints(t.news_categories, t.news_sites, t.news_facts)


# -- feeds -------------------------------------------------------------------

def read_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.read_registry(Tables(spark, tables_dir).feed_registry)


def parse_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = rss.parse_items(Tables(spark, tables_dir).feed_snapshots)
    return items.select("snapshot_id", "site", "fetched_at", "item_pos", "title", "category", "pubdate", "malformed")


def raw_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rss.raw_items(Tables(spark, tables_dir).feed_snapshots).select(
        "snapshot_id", "site", "fetched_at", "item_pos", "item_text", "item_xml"
    )


def quarantine_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cur.quarantine_items(rss.parse_items(Tables(spark, tables_dir).feed_snapshots))


def take_until_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cur.take_until_cursor(rss.parse_items(t.feed_snapshots), t.feed_registry)


def snapshot_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    snaps = t.feed_snapshots
    return cur.snapshot_cursors(snaps, rss.parse_items(snaps), t.feed_registry)


def advance_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    snaps = t.feed_snapshots
    return cur.advance_cursors(t.feed_registry, snaps, rss.parse_items(snaps))


def feed_fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cur.feed_fetch_report(Tables(spark, tables_dir).feed_snapshots)


def _parsed_once(spark: SparkSession, snapshots: DataFrame, label: str) -> DataFrame:
    """Parsed items stored once, for jobs that read them in several branches.

    Each branch prunes different columns, so Spark would otherwise parse every
    document once per branch.
    """
    from feedstar.session import stage_table

    return stage_table(spark, rss.parse_items(snapshots), label)


def snapshot_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    snaps = t.feed_snapshots
    return cur.snapshot_item_counts(snaps, _parsed_once(spark, snaps, "parsed-items"), t.feed_registry)


def feed_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.feed_overlap(_parsed_once(spark, Tables(spark, tables_dir).feed_snapshots, "parsed-items"))


# -- audits ------------------------------------------------------------------

def find_reprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.find_reprints(Tables(spark, tables_dir).news_items)


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.feed_outages(spread(Tables(spark, tables_dir).feed_snapshots))


def category_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.category_bursts(t.news_facts, t.news_categories, reporting_date(spark))


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return headlines.trending_words(Tables(spark, tables_dir).news_items)


def suggest_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tax.suggest_aliases(t.news_items, t.category_aliases, t.allowed_categories)


def reconcile_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.reconcile_star(t.news_items, t.category_aliases, t.allowed_categories, t.news_facts, t.news_categories, t.news_sites)


# -- jobs that store results -------------------------------------------------

def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh star from every stored snapshot, cursors blank, in a new warehouse folder."""
    from feedstar.plans import loads
    from feedstar.session import new_work_dir

    t = Tables(spark, tables_dir)
    root = new_work_dir(spark, "initial-load")
    return loads.initial_load(spark, root, t.feed_snapshots, t.feed_registry, t.category_aliases, t.allowed_categories)


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attach the folder's star and registry as run 0, then append the stored snapshots as run 1."""
    from feedstar.plans import loads
    from feedstar.session import new_work_dir

    t = Tables(spark, tables_dir)
    base = star_base(t)
    return loads.incremental_load(
        spark, new_work_dir(spark, "incremental-load"), t.feed_snapshots, t.category_aliases, t.allowed_categories, 1,
        base=base,
    )


def rebuild_star_from_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    from feedstar.plans import loads
    from feedstar.session import new_work_dir

    t = Tables(spark, tables_dir)
    return loads.rebuild_star_from_staging(
        spark, t.news_items, t.feed_registry, t.category_aliases, t.allowed_categories,
        new_work_dir(spark, "rebuild-star"),
    )


def refresh_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from feedstar.plans import refresh
    from feedstar.session import new_work_dir

    t = Tables(spark, tables_dir)
    return refresh.refresh_marts(
        spark, t.news_facts, t.news_categories, t.news_sites, reporting_date(spark), new_work_dir(spark, "marts")
    )


def backfill_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category marts as of every past day, stored by reporting date."""
    from feedstar.plans import refresh
    from feedstar.session import new_work_dir

    t = Tables(spark, tables_dir)
    return refresh.backfill_marts(spark, t.news_facts, t.news_categories, reporting_date(spark), new_work_dir(spark, "mart-history"))


def distinct_headlines_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketches of every fetch run's headlines stored, then the last 7 and 30 days estimated from them."""
    from feedstar.session import new_work_dir

    t = Tables(spark, tables_dir)
    path = new_work_dir(spark, "headline-sketches")
    headlines.store_headline_sketches(t.news_items, t.category_aliases, t.allowed_categories, path)
    return headlines.distinct_headlines(spark, path)


def write_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw items of every fetch batch written as UTF-8 JSON per batch, read back."""
    from feedstar.plans import loads
    from feedstar.session import new_work_dir

    path = new_work_dir(spark, "raw")
    loads.write_raw(Tables(spark, tables_dir).feed_snapshots, path)
    schema = "snapshot_id bigint, site string, fetched_at timestamp_ntz, item_pos int, item_text string, item_xml string, batch_id bigint"
    return spark.read.schema(schema).json(path).select(
        "batch_id", "snapshot_id", "site", "fetched_at", "item_pos", "item_text"
    )


def write_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut, well-formed items of each fetch batch saved per batch before category mapping, read back."""
    from feedstar.plans import loads
    from feedstar.session import new_work_dir

    t = Tables(spark, tables_dir)
    snaps = t.feed_snapshots
    items = _parsed_once(spark, snaps, "parsed-items")
    kept = cur.cut_at_cursor(items, cur.snapshot_cursors(snaps, items, t.feed_registry))
    path = new_work_dir(spark, "staging")
    loads.write_staging(loads.staged_items(kept), path)
    from feedstar.sources.schemas import NEWS_ITEMS

    return spark.read.schema(NEWS_ITEMS).parquet(path).select(*loads.STAGED_COLUMNS)


def cascade_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete site 1 and its facts, writing the reduced tables to a new location."""
    from feedstar.session import new_work_dir

    t = Tables(spark, tables_dir)
    sites, facts = quality.cascade_delete(t.news_facts, t.news_sites, DELETED_SITE_ID)
    root = new_work_dir(spark, "cascade-delete")
    sites.write.parquet(f"{root}/news_sites")
    facts.write.parquet(f"{root}/news_facts")
    return spark.read.parquet(f"{root}/news_facts")


def fetch_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every registered feed once and land the responses; a feed that fails is a row with its error."""
    from feedstar.session import new_work_dir
    from feedstar.sources import feeds

    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    batch_id = int(now.replace(tzinfo=dt.timezone.utc).timestamp())
    return feeds.land_feeds(Tables(spark, tables_dir).feed_registry, new_work_dir(spark, "feed-snapshots"), now, batch_id, timeout=5.0)
