import datetime as dt

from feedstar.operators import marts


def test_site_pairs_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(marts, "PAIRS_PER_TASK", 100)
    facts = spark.range(1, 61).selectExpr("id", "0L AS category_num", "id % 30 AS site_num", "timestamp_ntz'2026-12-16 10:00:00' AS date_and_time")
    categories, sites = spark.sql("SELECT 0L AS id, 'c' AS category"), spark.range(30).selectExpr("id", "concat('s', id) AS site")
    every = {(f"s{a}", 60 * (a == 0) + 2 * a + 30, 60 * (b == 0) + 2 * b + 30) for a in range(30) for b in range(30)}
    for small in (True, False):
        monkeypatch.setattr(marts, "is_small", lambda df: small)
        found = marts.mart_category_source_as_written(facts, categories, sites, dt.date(2026, 12, 16))
        assert {tuple(r)[2:] for r in found.collect()} == every and found.count() == 900
        if small:
            assert found.rdd.getNumPartitions() == 9
