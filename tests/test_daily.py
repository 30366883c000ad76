"""A scheduled run over feeds that answer from data URLs. The feeds are made up for these tests."""

import base64
import datetime as dt

import pytest

from feedstar.plans import daily
from feedstar.plans.jobs import star_base
from feedstar.sources.tables import Tables
from feedstar.sources.warehouse import Warehouse

AS_OF = dt.date(2026, 12, 31)


def feed(encoding, titles):
    items = "".join(f"<item><title>{t}</title><category>Спорт</category><pubDate>{d}</pubDate></item>" for t, d in titles)
    text = f'<?xml version="1.0" encoding="{encoding}"?><rss><channel>{items}</channel></rss>'
    return "data:text/xml;base64," + base64.b64encode(text.encode(encoding)).decode()


def test_daily_update_goes_on_after_a_failure(spark, odd, tmp_path, monkeypatch):
    when = "Thu, 31 Dec 2026 05:00:00 +0300"
    feeds = [
        ("Север", 1, feed("windows-1251", [("Новый мост", when), ("Старый мост", when), ("Снег", when)]), "Снег"),
        ("South", 2, feed("utf-8", [("Ёлка — 5 €", when), ("No date", "soon")]), ""),
        ("Down", 3, "data:no answer", "Last"), ("Quiet", 4, feed("utf-8", []), "Old"),
    ]
    t = Tables(spark, odd)
    registry = spark.createDataFrame(feeds, "site string, site_ord long, url string, last_title string")
    warehouse = Warehouse(spark, str(tmp_path / "wh"), base=star_base(t) | {"cursors": registry})

    def update(hour):
        return daily.daily_update(spark, warehouse, t.category_aliases, t.allowed_categories, dt.datetime(2026, 12, 31, hour), AS_OF).collect()

    def fail(*_, **__):
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as broken:
        broken.setattr(daily.refresh, "refresh_warehouse_marts", fail)
        with pytest.raises(RuntimeError):
            update(6)
    with monkeypatch.context() as broken:
        broken.setattr(daily, "land_feeds", fail)
        broken.setattr(daily.loads, "load_run", fail)
        added = update(6)
        assert update(6) == added
    assert sorted((r.site, r.date_of_week) for r in added) == [("South", "Thu"), ("Север", "Thu"), ("Север", "Thu")]
    assert {r.site: r.last_title for r in warehouse.cursors().collect()} == {"Север": "Новый мост", "South": "Ёлка — 5 €", "Down": "Last", "Quiet": "Old"}
    assert [r.reason for r in warehouse.completed("quarantine").collect()] == ["bad_pubdate"]
    assert spark.read.parquet(warehouse.path("marts/mart_peak_day")).count() > 0
    assert update(7) == []
