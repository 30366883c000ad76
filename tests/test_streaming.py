"""Streams equal their batch jobs, across micro-batches and a restart from the checkpoint."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedstar.operators import facts as fm
from feedstar.sources.tables import Tables
from feedstar.streaming import facts as fs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_counts_stream_with_restart(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    table = pq.read_table(f"{sf001}/news_facts.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{landing}/part-000.parquet")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    fs.start_daily_counts(fs.read_fact_stream(spark, str(landing), files_per_trigger=1), out, ckpt).awaitTermination()
    # More facts arrive; the restarted stream resumes from its checkpoint.
    pq.write_table(table.slice(half, half), f"{landing}/part-001.parquet")
    pq.write_table(table.slice(2 * half, table.num_rows), f"{landing}/part-002.parquet")
    fs.start_daily_counts(fs.read_fact_stream(spark, str(landing), files_per_trigger=1), out, ckpt).awaitTermination()
    want = fm.daily_counts(Tables(spark, sf001).news_facts)
    assert _rows(fs.read_latest(spark, out).select("category_num", "pub_date", "news_count")) == _rows(want)


COLUMNS = ["id", "category_num", "category", "site_num", "site", "date_and_time", "date_of_week"]


def feed(snapshot, day, site, titles):
    """A snapshot made up for these tests, with its newest item first."""
    items = "".join(f"<item><title>{t}</title><category>Спорт</category><pubDate>Thu, 17 Dec 2026 10:00:00 +0300</pubDate></item>" for t in titles)
    return {"snapshot_id": snapshot, "batch_id": day, "site": site, "fetched_at": dt.datetime(2027, 1, day), "http_status": 200, "xml": f"<rss><channel>{items}</channel></rss>"}
