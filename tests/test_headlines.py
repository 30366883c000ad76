"""Distinct headlines estimated from stored sketches, against exact counts."""

import os

import pytest

from feedstar.operators import headlines
from feedstar.plans import jobs
from feedstar.sources.tables import Tables
from tests.oracle import duckdb_frame


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_are_close(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = {(r.category, r.day): (r.last_7_days, r.last_30_days) for r in jobs.distinct_headlines_by_period(spark, tables).collect()}
    want = {(r.category, r.day.date()): (r.last_7_days, r.last_30_days) for r in duckdb_frame(tables, headlines.DISTINCT_HEADLINES_SQL).itertuples()}
    assert got.keys() == want.keys()
    assert all(abs(a - b) <= max(1, b / 20) for key in want for a, b in zip(got[key], want[key], strict=True))


def test_a_new_run_adds_its_sketches_only(spark, odd, tmp_path):
    t, path = Tables(spark, odd), str(tmp_path / "sketches")
    first = t.news_items.selectExpr("min(batch_id)").first()[0]
    headlines.store_headline_sketches(t.news_items.where(f"batch_id = {first}"), t.category_aliases, t.allowed_categories, path)
    before = {p: p.stat().st_mtime_ns for p in tmp_path.glob("sketches/*/*.parquet")}
    headlines.store_headline_sketches(t.news_items.where(f"batch_id > {first}"), t.category_aliases, t.allowed_categories, path)
    assert before and all(p.stat().st_mtime_ns == t for p, t in before.items())
    together = sorted(map(tuple, headlines.distinct_headlines(spark, path).collect()))
    assert together == sorted(map(tuple, jobs.distinct_headlines_by_period(spark, odd).collect()))
