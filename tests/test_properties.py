"""Laws of the staging, taxonomy, sampling and quality jobs."""

import contextlib
import datetime as dt
import io

import duckdb
import pytest
from pyspark.sql import functions as F
from feedstar.operators import staging, taxonomy
from feedstar.plans import jobs
from feedstar.sources.tables import Tables


def test_sample_is_exact_reproducible_and_seeded(spark, sf001):
    items = Tables(spark, sf001).news_items
    a = staging.sample_rows(items, 1000, 7)
    b = staging.sample_rows(items.repartition(13), 1000, 7)
    c = staging.sample_rows(items, 1000, 8)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert len(rows_a) == 1000
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert rows_a != sorted(tuple(r) for r in c.collect())
    assert staging.sample_rows(items.limit(10), 1000, 7).count() == 10


def test_unify_is_idempotent_and_bounded(spark, odd):
    t = Tables(spark, odd)
    once = taxonomy.unify_categories(t.news_items, t.category_aliases, t.allowed_categories, out="u1")
    twice = taxonomy.unify_categories(once, t.category_aliases, t.allowed_categories, col="u1", out="u2")
    assert twice.filter(F.col("u1") != F.col("u2")).count() == 0
    assert once.select("u1").distinct().count() <= 13


def test_approx_distinct_titles_within_tolerance(spark, sf001):
    got = {r["site"]: (r["rows"], r["distinct_titles"]) for r in jobs.approx_distinct_titles(spark, sf001).collect()}
    exact = dict(duckdb.sql(
        f"SELECT site, count(DISTINCT title) FROM '{sf001}/news_items.parquet' GROUP BY site").fetchall())
    for site, (_, est) in got.items():
        assert abs(est - exact[site]) <= 0.05 * exact[site]


def test_daily_quantiles_rank_tolerance(spark, sf001):
    got = {r["category_num"]: r for r in jobs.approx_daily_volume_quantiles(spark, sf001).collect()}
    daily = duckdb.sql(
        f"SELECT category_num, count(*) AS n FROM '{sf001}/news_facts.parquet' "
        f"WHERE CAST(date_and_time AS DATE) <= DATE '{jobs.REPORTING_DATE}' GROUP BY category_num, CAST(date_and_time AS DATE)"
    ).fetchall()
    per = {}
    for c, n in daily:
        per.setdefault(c, []).append(n)
    for c, counts in per.items():
        counts.sort()
        days = len(counts)
        assert got[c]["days"] == days
        slack = max(1, int(0.01 * days))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = q * days
            ranks = [i + 1 for i, v in enumerate(counts) if v == got[c][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack + 1


def test_cascade_delete_law(spark, odd):
    t = Tables(spark, odd)
    kept = jobs.cascade_delete(spark, odd)
    deleted = t.news_facts.filter(F.col("site_num") == 1)
    assert kept.count() + deleted.count() == t.news_facts.count()
    assert kept.filter(F.col("site_num") == 1).count() == 0


@pytest.mark.parametrize("name", ["mart_category_summary", "mart_category_report", "recent_facts"])
def test_fact_scans_push_date_bounds(spark, sf001, name):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        getattr(jobs, name)(spark, sf001).explain("formatted")
    plan = buf.getvalue()
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("LessThan(date_and_time" in line for line in pushed), pushed
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
