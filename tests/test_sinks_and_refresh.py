"""Raw and staging layers read back unchanged; mart refreshes replace only their own date."""

import datetime as dt

from pyspark.sql import functions as F

from feedstar.plans import jobs, refresh
from feedstar.sources.tables import Tables
from tests import brute


def test_write_raw_round_trip(spark, odd):
    got = sorted(
        (r["batch_id"], r["snapshot_id"], r["item_pos"], r["item_text"]) for r in jobs.write_raw(spark, odd).collect()
    )
    want = sorted((it["batch_id"], it["snapshot_id"], it["item_pos"], it["item_text"]) for it in brute.items(odd))
    assert got == want


def test_write_staging_round_trip(spark, odd):
    kept = [it for it in brute.kept_items(odd) if not it["malformed"]]
    first = {}
    for it in sorted(kept, key=lambda r: (r["fetched_at"], r["item_pos"])):
        first.setdefault((it["batch_id"], it["title"], it["category"], it["pubdate"], it["site"]), it)
    want = sorted((i["batch_id"], i["site"], i["item_pos"], i["title"] or "", i["pubdate"] or "") for i in first.values())
    got = sorted((r["batch_id"], r["site"], r["item_pos"], r["title"] or "", r["pubdate"] or "")
                 for r in jobs.write_staging(spark, odd).collect())
    assert got == want


def test_refresh_marts_is_idempotent_per_date(spark, odd, tmp_path):
    t = Tables(spark, odd)
    root = str(tmp_path / "marts")
    day, other = dt.date(2026, 12, 16), dt.date(2026, 12, 10)
    first = {r["mart"]: r["rows"] for r in refresh.refresh_marts(spark, t.news_facts, t.news_categories, t.news_sites, day, root).collect()}
    refresh.refresh_marts(spark, t.news_facts, t.news_categories, t.news_sites, other, root)
    again = {r["mart"]: r["rows"] for r in refresh.refresh_marts(spark, t.news_facts, t.news_categories, t.news_sites, day, root).collect()}
    assert first == again and set(first) == set(refresh.MART_NAMES)
    stored = spark.read.parquet(f"{root}/mart_category_summary")
    assert stored.filter(F.col("as_of") == F.lit(other)).count() > 0
    assert stored.filter(F.col("as_of") == F.lit(day)).count() == first["mart_category_summary"]
