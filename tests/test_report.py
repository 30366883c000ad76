"""The one-row report agrees with the separate marts it summarises."""

import pytest

from feedstar.plans import jobs


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_report_agrees_with_marts(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    report = {r["id"]: r for r in jobs.mart_category_report(spark, d).collect()}
    summary = {r["id"]: r for r in jobs.mart_category_summary(spark, d).collect()}
    peak = {r["id"]: r for r in jobs.mart_peak_day(spark, d).collect()}
    assert set(report) == set(summary) == set(peak)
    for i, r in report.items():
        assert (r["news_all"], r["news_last_day"]) == (summary[i]["news_all"], summary[i]["news_last_day"])
        assert r["avg_per_day"] == pytest.approx(summary[i]["avg_per_day"])
        assert (r["peak_day"], r["peak_count"]) == (peak[i]["peak_day"], peak[i]["peak_count"])
    sites_all, sites_last = {}, {}
    for r in jobs.mart_category_source(spark, d).collect():
        sites_all.setdefault(r["id"], {})[r["site_num"]] = r["news_all"]
        sites_last.setdefault(r["id"], {})[r["site_num"]] = r["news_last_day"]
    weekdays = {(r["id"], r["date_of_week"]): r["news_count"] for r in jobs.mart_weekday(spark, d).collect()}
    for i, r in report.items():
        assert r["site_all"] == sites_all.get(i, {})
        assert r["site_last_day"] == sites_last.get(i, {})
        for col, tok in [("mon", "Mon"), ("tue", "Tue"), ("wed", "Wed"), ("thu", "Thu"), ("fri", "Fri"),
                         ("sat", "Sat"), ("sun", "Sun")]:
            assert r[col] == weekdays.get((i, tok), 0)
