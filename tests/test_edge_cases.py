"""Edge cases of parsing, taxonomy, dates, loads and quality rules, on small invented rows.

Every feed, title, label and site below is made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from feedstar.functions.numbers import round_half_away
from feedstar.operators import facts, marts, quality, taxonomy
from feedstar.sources import rss
from feedstar.sources.schemas import FEED_SNAPSHOTS, NEWS_CATEGORIES, NEWS_FACTS, NEWS_SITES

ALLOWED = ["Политика", "Экономика и бизнес", "Мир", "Спорт"]


def _snap(spark, xml, sid=1, site="Лента", status=200):
    return spark.createDataFrame([(sid, 1, site, dt.datetime(2022, 12, 30, 9), status, xml)], FEED_SNAPSHOTS)


def _items(spark, body):
    xml = f"<rss><channel><title>Канал</title>{body}</channel></rss>"
    return {r["item_pos"]: r for r in rss.parse_items(_snap(spark, xml)).collect()}


def test_first_category_counts_and_empty_is_empty(spark):
    got = _items(spark, "<item><title>a</title><category>Мир</category><category>Спорт</category></item>"
                        "<item><title>b</title><category></category></item><item><title>c</title></item>")
    assert got[0]["category"] == "Мир"
    assert got[1]["category"] == ""
    assert got[2]["category"] is None


def test_labels_unify_exactly(spark, tmp_path):
    aliases = spark.createDataFrame([("Экономика", "Экономика и бизнес", "acd"), ("Общество", "Политика", "ab")],
                                    "alias string, target string, copies string")
    allowed = spark.createDataFrame([(n, i) for i, n in enumerate(ALLOWED)], "name string, position int")
    labels = spark.createDataFrame([(x,) for x in ["Мир", None, "", "спорт", "Спорт ", "Спорт ", "Экономика"]],
                                   "category string")
    out = {r["category"]: r["unified"] for r in taxonomy.unify_categories(labels, aliases, allowed).collect()}
    assert out == {"Мир": "Мир", None: "Всякое другое", "": "Всякое другое", "спорт": "Всякое другое",
                   "Спорт ": "Всякое другое", "Спорт ": "Всякое другое", "Экономика": "Экономика и бизнес"}
    by_copy = taxonomy.unify_categories(labels, aliases, allowed, out="b", copy="b").filter(
        F.col("category") == "Экономика").first()["b"]
    assert by_copy == "Всякое другое"


def test_round_half_away(spark):
    df = spark.createDataFrame([(5, 2), (19, 2), (7, 3)], "s long, n long")
    assert [r[0] for r in df.select(round_half_away(F.col("s"), F.col("n"))).collect()] == [3, 10, 2]


def _star(spark):
    cats = spark.createDataFrame([(0, "Мир"), (1, "Спорт")], NEWS_CATEGORIES)
    sites = spark.createDataFrame([(0, "А" * 81), (1, "Б"), (1, "Б2")], NEWS_SITES)
    f = spark.createDataFrame([
        (1, 0, 0, dt.datetime(2022, 12, 30, 23, 0), "Fri"),
        (2, 0, 1, dt.datetime(2022, 12, 31, 1, 0), "Sat"),   # after the reporting date
        (3, 99, 1, dt.datetime(2022, 12, 29, 1, 0), "Mon"),  # unknown category, contradicting weekday
        (4, 1, None, dt.datetime(2022, 12, 28, 1, 0), "Wed"),
    ], NEWS_FACTS)
    return cats, sites, f


def test_future_facts_and_unknown_categories_are_ignored_by_default(spark):
    cats, sites, f = _star(spark)
    as_of = dt.date(2022, 12, 30)
    m1 = {r["id"]: (r["news_all"], r["news_last_day"]) for r in
          marts.mart_category_summary(marts.mart_summary(f, cats, as_of), cats, as_of).collect()}
    assert m1 == {0: (1, 1), 1: (1, 0)}
    mismatch = {r["id"]: r["actual_weekday"] for r in facts.weekday_mismatches(f).collect()}
    assert mismatch == {3: "Thu"}


def test_quality_rules(spark):
    cats, sites, f = _star(spark)
    rules = {(r["table_name"], r["id"], r["rule"], r["column_name"]): r["rows"]
             for r in quality.check_constraints(cats, sites, f).collect()}
    assert rules == {("news_sites", 0, "too_long", "site"): 1, ("news_sites", 1, "duplicate_key", "id"): 2,
                     ("news_facts", 4, "not_null", "site_num"): 1}
    orphans = sorted((r["id"], r["dimension"], r["value"]) for r in quality.find_orphans(f, cats, sites).collect())
    assert orphans == [(3, "category", 99), (4, "site", None)]
    kept_sites, kept_facts = quality.cascade_delete(f, sites, 1)
    assert sorted(r["id"] for r in kept_facts.collect()) == [1, 4]
    assert sorted(r["id"] for r in kept_sites.collect()) == [0]


def test_counts_roll_up_to_category_totals(spark, sf001):
    from feedstar.sources.tables import Tables

    f = Tables(spark, sf001).news_facts
    totals = {r["category_num"]: r["news_all"] for r in facts.category_totals(f).collect()}
    for rolled in (facts.source_totals(f), facts.weekday_counts(f), facts.daily_counts(f)):
        col = "news_all" if "news_all" in rolled.columns else "news_count"
        sums = {r[0]: r[1] for r in rolled.groupBy("category_num").agg(F.sum(col)).collect()}
        assert sums == totals


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from feedstar.plans import jobs

    before = sorted(tuple(r) for r in jobs.mart_category_summary(spark, sf001).collect())
    recent = jobs.recent_facts(spark, sf001).count()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(tuple(r) for r in jobs.mart_category_summary(spark, sf001).collect()) == before
        assert jobs.recent_facts(spark, sf001).count() == recent
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
