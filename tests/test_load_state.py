"""Load state across runs: late feeds, late snapshots, repeated and abandoned runs, tables stored as folders.

The feeds below are made up for these tests.
"""

import datetime as dt

import pytest
from feedstar.sources import rss
from feedstar.sources.tables import Tables
from feedstar.streaming import jobs as streams

SNAPSHOTS = "snapshot_id long, batch_id long, site string, fetched_at timestamp_ntz, http_status int, xml string"
REGISTRY = "site string, site_ord long, url string, last_title string"


def feed(*titles, day=1):
    items = "".join(f"<item><title>{t}</title><category>C{t[0]}</category><pubDate>Tue, {day:02d} Dec 2026 10:00:00 +0300</pubDate></item>" for t in titles)
    return f"<rss><channel>{items}</channel></rss>"


@pytest.fixture()
def taxonomy(spark, odd):
    t = Tables(spark, odd)
    return t.category_aliases, t.allowed_categories


def snapshots(spark, *rows):
    at = dt.datetime(2026, 12, 1)
    return spark.createDataFrame([(i, b, s, at + dt.timedelta(days=b), 200 if x else 500, x) for i, b, s, x in rows], SNAPSHOTS)


@pytest.mark.parametrize("channel,titles", [
    ("<item /><item><title>x</title></item>", [None, "x"]),
    ("<item><title><![CDATA[a </item> b]]></title></item>", ["a </item> b"]),
    ("<!-- <item><title>old</title></item> --><item><title>new</title></item>", ["new"]),
    ("<item><title>a <b>bold</b> c</title></item>", ["a bold c"]),
    ("<item><title>1 &lt;b&gt; 2</title></item>", ["1 <b> 2"]),
])
def test_items_are_split_at_their_own_tags(spark, channel, titles):
    rows = rss.parse_items(snapshots(spark, (1, 1, "A", f"<rss><channel>{channel}</channel></rss>"))).orderBy("item_pos").collect()
    assert [r.title for r in rows] == titles and not any(r.malformed for r in rows)


def test_streams_read_tables_stored_as_folders(spark, tmp_path, odd):
    t = Tables(spark, odd)
    for name in ("news_facts", "feed_snapshots", "news_categories", "news_sites", "category_aliases", "allowed_categories", "feed_registry"):
        getattr(t, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (streams.stream_daily_counts, streams.stream_load):
        assert sorted(map(str, job(spark, str(tmp_path)).collect())) == sorted(map(str, job(spark, odd).collect()))
