"""The reporting marts.

All default marts roll up from one summary: remaining facts (dated up to
``as_of``, with a known category) counted per category, site, calendar day and
printed weekday. The fact table is scanned once, partial aggregation runs
map-side, and everything after the first aggregate works on a table whose size is
bounded by categories x sites x days x weekday tokens, not by the fact count.

The ``*_as_written`` variants reproduce the original warehouse SQL literally:
they sum and average surrogate ids instead of counting rows, let future-dated
facts into the "recent" windows and keep its inner-join shapes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstar.functions.dates import age_days, pub_date
from feedstar.functions.numbers import round_half_away
from feedstar.operators.facts import remaining_facts
from feedstar.operators.sizing import broadcast_if_small, is_small
from feedstar.session import stage_table

WEEKDAY_COLUMNS = [("mon", "Mon"), ("tue", "Tue"), ("wed", "Wed"), ("thu", "Thu"), ("fri", "Fri"), ("sat", "Sat"), ("sun", "Sun")]

# Site pairs that one task writes.
PAIRS_PER_TASK = 5_000_000


def mart_summary(facts: DataFrame, categories: DataFrame, as_of: dt.date) -> DataFrame:
    """Remaining facts counted per (category_num, site_num, pub_date, date_of_week) as ``n``."""
    return (
        remaining_facts(facts.select("category_num", "site_num", "date_and_time", "date_of_week"), categories, as_of)
        .groupBy("category_num", "site_num", pub_date(F.col("date_and_time")).alias("pub_date"), "date_of_week")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _label_categories(agg: DataFrame, categories: DataFrame) -> DataFrame:
    dim = broadcast_if_small(categories.select(F.col("id").alias("category_num"), "category"))
    return agg.join(dim, "category_num", "inner").withColumnRenamed("category_num", "id")


def _recent(as_of: dt.date, n: int):
    first = as_of - dt.timedelta(days=n - 1)
    return F.col("pub_date").between(F.lit(first), F.lit(as_of))


def _category_rollup(summary: DataFrame, as_of: dt.date) -> DataFrame:
    """Per category: news_all, news_last_day, news_today, active_days and the span's avg."""
    per_cat = summary.groupBy("category_num").agg(
        F.sum("n").alias("news_all"),
        F.sum(F.when(_recent(as_of, 2), F.col("n")).otherwise(0)).alias("news_last_day"),
        F.sum(F.when(_recent(as_of, 1), F.col("n")).otherwise(0)).alias("news_today"),
        F.min("pub_date").alias("_first"),
    )
    # One row per category: a global window for the span is cheap.
    days = F.datediff(F.lit(as_of), F.min("_first").over(Window.partitionBy())) + 1
    return per_cat.withColumn("avg_per_day", (F.col("news_all") / days).cast("double"))


def mart_category_summary(summary: DataFrame, categories: DataFrame, as_of: dt.date) -> DataFrame:
    """Per category: all-time and last-day counts, mean per calendar day, mean today."""
    cat = _category_rollup(summary, as_of)
    return _label_categories(cat, categories).select(
        "id",
        "category",
        F.col("news_all").cast("bigint").alias("news_all"),
        F.col("news_last_day").cast("bigint").alias("news_last_day"),
        "avg_per_day",
        (F.col("news_today") / F.lit(1.0)).cast("double").alias("avg_last_day"),
    )


def mart_category_summary_active_days(summary: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: count and mean per active day (days with at least one fact)."""
    per_day = summary.groupBy("category_num", "pub_date").agg(F.sum("n").alias("n"))
    cat = per_day.groupBy("category_num").agg(
        F.sum("n").cast("bigint").alias("news_all"), F.count(F.lit(1)).cast("bigint").alias("active_days")
    )
    return _label_categories(cat, categories).select(
        "id", "category", "news_all", "active_days", (F.col("news_all") / F.col("active_days")).alias("avg_per_day")
    )


def mart_category_source(summary: DataFrame, categories: DataFrame, sites: DataFrame, as_of: dt.date) -> DataFrame:
    """Per category and known site id: all-time and last-two-days counts."""
    pairs = summary.groupBy("category_num", "site_num").agg(
        F.sum("n").cast("bigint").alias("news_all"),
        F.sum(F.when(_recent(as_of, 2), F.col("n")).otherwise(0)).cast("bigint").alias("news_last_day"),
    )
    site_dim = broadcast_if_small(sites.select(F.col("id").alias("site_num"), "site"))
    return _label_categories(pairs.join(site_dim, "site_num", "inner"), categories).select(
        "id", "category", "site_num", "site", "news_all", "news_last_day"
    )


def _peak(summary: DataFrame) -> DataFrame:
    per_day = summary.groupBy("category_num", "pub_date").agg(F.sum("n").alias("n"))
    # max(struct(count, date)): the busiest day, the latest one on ties.
    best = per_day.groupBy("category_num").agg(F.max(F.struct("n", "pub_date")).alias("_best"))
    return best.select(
        "category_num", F.col("_best.pub_date").alias("peak_day"), F.col("_best.n").cast("bigint").alias("peak_count")
    )


def mart_peak_day(summary: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: the calendar day with the most facts (latest on ties) and its count."""
    return _label_categories(_peak(summary), categories).select("id", "category", "peak_day", "peak_count")


def mart_history(summary: DataFrame, categories: DataFrame, as_of: dt.date) -> DataFrame:
    """The category summary and the busiest day for every reporting date up to ``as_of``, in one pass.

    One row per date and category that has published by then. Facts after a date don't count for it. Each
    date continues from the one before, so the work grows with the days and not with their square.
    """
    per_day = summary.groupBy("category_num", "pub_date").agg(F.sum("n").alias("n"))
    begun = per_day.select(F.min("pub_date")).scalar()
    days = per_day.groupBy("category_num").agg(F.min("pub_date").alias("first"))
    days = days.select("category_num", F.explode(F.sequence("first", F.lit(as_of))).alias("pub_date"))
    calendar = days.join(per_day, ["category_num", "pub_date"], "left")
    so_far = Window.partitionBy("category_num").orderBy("pub_date")
    last_two = so_far.rowsBetween(-1, 0)
    busiest = F.max(F.when(F.col("n").isNotNull(), F.struct("n", "pub_date"))).over(so_far)
    rolled = calendar.select(
        F.col("pub_date").alias("as_of"), "category_num", F.sum("n").over(so_far).alias("news_all"),
        F.coalesce(F.sum("n").over(last_two), F.lit(0)).alias("news_last_day"), busiest.alias("_best"),
    )
    return _label_categories(rolled, categories).select(
        "as_of", "id", "category", "news_all", "news_last_day", (F.col("news_all") / (F.datediff("as_of", begun) + 1)).alias("avg_per_day"),
        F.col("_best.pub_date").alias("peak_day"), F.col("_best.n").alias("peak_count"),
    )


def mart_weekday(summary: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category and printed weekday token: the fact count."""
    per = summary.groupBy("category_num", "date_of_week").agg(F.sum("n").cast("bigint").alias("news_count"))
    return _label_categories(per, categories).select("id", "category", "date_of_week", "news_count")


def mart_category_report(summary: DataFrame, categories: DataFrame, sites: DataFrame, as_of: dt.date) -> DataFrame:
    """The one-row-per-category report: totals, averages, busiest day, per-site and per-weekday counts.

    One ``GROUPING SETS`` aggregate rolls the summary up per category, per
    (category, site), per (category, day) and per (category, weekday) in a single
    pass, and one conditional aggregate per category assembles the row, so the
    fact table is scanned once. Per-site counts are maps keyed by site id (the
    schema does not change when a site is added); each map holds at most one
    entry per site, bounded by the site dimension, never by the fact count.
    """
    recent2 = F.when(_recent(as_of, 2), F.col("n")).otherwise(0)
    rolled = summary.groupingSets(
        [["category_num"], ["category_num", "site_num"], ["category_num", "pub_date"], ["category_num", "date_of_week"]],
        "category_num", "site_num", "pub_date", "date_of_week",
    ).agg(
        F.sum("n").alias("n"),
        F.sum(recent2).alias("n_last"),
        F.min("pub_date").alias("first"),
        F.grouping_id().alias("gid"),
    )
    # grouping_id bits follow the column order (category, site, day, weekday); 1 = rolled up.
    per_cat, per_site, per_day, per_weekday = 0b0111, 0b0011, 0b0101, 0b0110
    known = broadcast_if_small(sites.select(F.col("id").alias("site_num"), F.lit(True).alias("_known")).distinct())
    rolled = rolled.join(known, "site_num", "left")

    def is_(grouping):
        return F.col("gid") == grouping

    site_entry = F.when(is_(per_site) & F.col("_known").isNotNull(), F.struct("site_num", F.col("n").alias("v")))
    site_last = F.when(is_(per_site) & F.col("_known").isNotNull(), F.struct("site_num", F.col("n_last").alias("v")))
    cat = rolled.groupBy("category_num").agg(
        F.max(F.when(is_(per_cat), F.col("n"))).alias("news_all"),
        F.max(F.when(is_(per_cat), F.col("n_last"))).alias("news_last_day"),
        F.max(F.when(is_(per_cat), F.col("first"))).alias("_first"),
        F.max(F.when(is_(per_day), F.struct("n", "pub_date"))).alias("_best"),
        F.map_from_entries(F.collect_list(site_entry)).alias("site_all"),
        F.map_from_entries(F.collect_list(site_last)).alias("site_last_day"),
        *[F.sum(F.when(is_(per_weekday) & (F.col("date_of_week") == tok), F.col("n")).otherwise(0)).alias(name)
          for name, tok in WEEKDAY_COLUMNS],
    )
    # One row per category: a global window for the span is cheap.
    days = F.datediff(F.lit(as_of), F.min("_first").over(Window.partitionBy())) + 1
    return _label_categories(cat, categories).select(
        "id",
        "category",
        F.col("news_all").cast("bigint").alias("news_all"),
        F.col("news_last_day").cast("bigint").alias("news_last_day"),
        (F.col("news_all") / days).cast("double").alias("avg_per_day"),
        F.col("_best.pub_date").alias("peak_day"),
        F.col("_best.n").cast("bigint").alias("peak_count"),
        F.col("site_all").cast("map<bigint,bigint>").alias("site_all"),
        F.col("site_last_day").cast("map<bigint,bigint>").alias("site_last_day"),
        *[F.col(name).cast("bigint").alias(name) for name, _ in WEEKDAY_COLUMNS],
    )


# ---------------------------------------------------------------------------
# Literal variants of the original warehouse SQL.
# ---------------------------------------------------------------------------

def _aged(facts: DataFrame, as_of: dt.date) -> DataFrame:
    return facts.withColumn("_age", age_days(pub_date(F.col("date_and_time")), as_of))


def mart_category_summary_as_written(facts: DataFrame, categories: DataFrame, as_of: dt.date) -> DataFrame:
    """Sums and rounded means of fact ids per category; rows only where a fact has age < 1."""
    aged = _aged(facts.select("id", "category_num", "date_and_time"), as_of)
    young1 = F.col("_age") < 1
    young2 = F.col("_age") < 2
    per = aged.groupBy("category_num").agg(
        F.sum("id").alias("sum_all"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(young2, F.col("id"))).alias("sum_last_day"),
        F.sum(F.when(young1, F.col("id"))).alias("_sum1"),
        F.count_if(young1).alias("_n1"),
    ).filter(F.col("_n1") > 0)
    return _label_categories(per, categories).select(
        "id",
        "category",
        F.col("sum_last_day").cast("bigint").alias("sum_last_day"),
        F.col("sum_all").cast("bigint").alias("sum_all"),
        round_half_away(F.col("sum_all"), F.col("_n")).alias("avg_all"),
        round_half_away(F.col("_sum1"), F.col("_n1")).alias("avg_per_last_day"),
    )


def mart_category_source_as_written(
    facts: DataFrame, categories: DataFrame, sites: DataFrame, as_of: dt.date
) -> DataFrame:
    """Per category and site name, id sums, joined on category only (the original fan-out).

    Each category yields (sites with facts) x (sites with recent facts) rows, a
    number bounded by the site dimension, never by the fact count.
    """
    cat_dim = broadcast_if_small(categories.select(F.col("id").alias("category_num"), "category"))
    site_dim = broadcast_if_small(sites.select(F.col("id").alias("site_num"), "site"))
    # Summed by ids first: names are attached to one row per category and site, not to every fact.
    by_id = _aged(facts.select("id", "category_num", "site_num", "date_and_time"), as_of).groupBy("category_num", "site_num").agg(
        F.sum("id").alias("all"), F.sum(F.when(F.col("_age") < 2, F.col("id"))).alias("recent")
    )
    per = by_id.join(cat_dim, "category_num").join(site_dim, "site_num").groupBy("category_num", "category", "site").agg(
        F.sum("all").cast("bigint").alias("sum_per_site_all"), F.sum("recent").cast("bigint").alias("sum_per_site_last_day")
    )
    # Stored, as both sides of the join read it.
    per = stage_table(facts.sparkSession, per, "category-sites")
    recent = per.where("sum_per_site_last_day IS NOT NULL").select("category_num", "sum_per_site_last_day")
    sizes = per.groupBy("category_num").agg((F.count("*") * F.count("sum_per_site_last_day")).alias("pairs"))
    tasks = max(1, -(-(sizes.agg(F.sum("pairs")).first()[0] or 0) // PAIRS_PER_TASK))
    every = per.drop("sum_per_site_last_day")
    if is_small(recent):
        pairs = every.repartition(tasks, "category_num", "site").join(F.broadcast(recent), "category_num")
    else:
        # Each category's sites are split over as many tasks as its own pairs need.
        parts = sizes.select("category_num", F.ceil(F.col("pairs") / PAIRS_PER_TASK).alias("_parts")).where("_parts > 0")
        part = F.pmod(F.xxhash64("site"), F.col("_parts"))
        recent = recent.join(parts, "category_num").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
        pairs = every.join(parts, "category_num").withColumn("_part", part).drop("_parts").join(recent, ["category_num", "_part"])
    return pairs.select(F.col("category_num").alias("id"), "category", "site", "sum_per_site_all", "sum_per_site_last_day")


def mart_peak_day_as_written(facts: DataFrame) -> DataFrame:
    """Per category id: the earliest active date, standing in for the original arbitrary day."""
    return facts.groupBy("category_num").agg(pub_date(F.min("date_and_time")).alias("day_with_max_news"))


def mart_weekday_as_written(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Sum of fact ids per known category and printed weekday, over all facts."""
    per = facts.groupBy("category_num", "date_of_week").agg(F.sum("id").cast("bigint").alias("sum_pub"))
    return _label_categories(per, categories).select("id", "category", "date_of_week", "sum_pub")


# Reference SQL (DuckDB); ``{as_of}`` is an ISO date.
_REMAINING = """
remaining AS (
  SELECT f.*, CAST(f.date_and_time AS DATE) AS pub_date FROM news_facts f
  WHERE CAST(f.date_and_time AS DATE) <= DATE '{as_of}' AND f.category_num IN (SELECT id FROM news_categories))
"""

MART_CATEGORY_SUMMARY_SQL = "WITH " + _REMAINING + """,
span AS (SELECT (DATE '{as_of}' - min(pub_date) + 1) AS days FROM remaining)
SELECT c.id, c.category, count(*)::BIGINT AS news_all,
       count(*) FILTER (WHERE pub_date >= DATE '{as_of}' - INTERVAL 1 DAY)::BIGINT AS news_last_day,
       count(*)::DOUBLE / any_value(span.days) AS avg_per_day,
       (count(*) FILTER (WHERE pub_date = DATE '{as_of}'))::DOUBLE AS avg_last_day
FROM remaining r JOIN news_categories c ON c.id = r.category_num, span
GROUP BY c.id, c.category
"""

MART_CATEGORY_SUMMARY_ACTIVE_DAYS_SQL = "WITH " + _REMAINING + """
SELECT c.id, c.category, count(*)::BIGINT AS news_all, count(DISTINCT pub_date)::BIGINT AS active_days,
       count(*)::DOUBLE / count(DISTINCT pub_date) AS avg_per_day
FROM remaining r JOIN news_categories c ON c.id = r.category_num
GROUP BY c.id, c.category
"""

MART_CATEGORY_SOURCE_SQL = "WITH " + _REMAINING + """
SELECT c.id, c.category, s.id AS site_num, s.site, count(*)::BIGINT AS news_all,
       count(*) FILTER (WHERE pub_date >= DATE '{as_of}' - INTERVAL 1 DAY)::BIGINT AS news_last_day
FROM remaining r JOIN news_categories c ON c.id = r.category_num JOIN news_sites s ON s.id = r.site_num
GROUP BY c.id, c.category, s.id, s.site
"""

MART_PEAK_DAY_SQL = "WITH " + _REMAINING + """,
per_day AS (SELECT category_num, pub_date, count(*) AS n FROM remaining GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category_num ORDER BY n DESC, pub_date DESC) AS rn FROM per_day)
SELECT c.id, c.category, pub_date AS peak_day, n::BIGINT AS peak_count
FROM ranked JOIN news_categories c ON c.id = ranked.category_num WHERE rn = 1
"""

MART_WEEKDAY_SQL = "WITH " + _REMAINING + """
SELECT c.id, c.category, r.date_of_week, count(*)::BIGINT AS news_count
FROM remaining r JOIN news_categories c ON c.id = r.category_num
GROUP BY c.id, c.category, r.date_of_week
"""

MART_CATEGORY_SUMMARY_AS_WRITTEN_SQL = """
WITH aged AS (SELECT *, (DATE '{as_of}' - CAST(date_and_time AS DATE)) AS age FROM news_facts),
per AS (
  SELECT category_num, sum(id) AS sum_all, count(*) AS n,
         sum(id) FILTER (WHERE age < 2) AS sum_last_day,
         sum(id) FILTER (WHERE age < 1) AS sum1, count(*) FILTER (WHERE age < 1) AS n1
  FROM aged GROUP BY category_num)
SELECT c.id, c.category, sum_last_day::BIGINT AS sum_last_day, sum_all::BIGINT AS sum_all,
       ((2 * sum_all + n) // (2 * n))::BIGINT AS avg_all,
       ((2 * sum1 + n1) // (2 * n1))::BIGINT AS avg_per_last_day
FROM per JOIN news_categories c ON c.id = per.category_num WHERE n1 > 0
"""

MART_CATEGORY_SOURCE_AS_WRITTEN_SQL = """
WITH aged AS (
  SELECT f.id AS fid, f.category_num, s.site, (DATE '{as_of}' - CAST(f.date_and_time AS DATE)) AS age
  FROM news_facts f JOIN news_categories c ON c.id = f.category_num JOIN news_sites s ON s.id = f.site_num),
a AS (SELECT category_num, site, sum(fid) AS sum_per_site_all FROM aged GROUP BY 1, 2),
b AS (SELECT category_num, site, sum(fid) AS sum_per_site_last_day FROM aged WHERE age < 2 GROUP BY 1, 2)
SELECT c.id, c.category, a.site, a.sum_per_site_all::BIGINT AS sum_per_site_all,
       b.sum_per_site_last_day::BIGINT AS sum_per_site_last_day
FROM a JOIN b ON a.category_num = b.category_num JOIN news_categories c ON c.id = a.category_num
"""

MART_PEAK_DAY_AS_WRITTEN_SQL = """
SELECT category_num, min(CAST(date_and_time AS DATE)) AS day_with_max_news FROM news_facts GROUP BY 1
"""

MART_WEEKDAY_AS_WRITTEN_SQL = """
SELECT c.id, c.category, f.date_of_week, sum(f.id)::BIGINT AS sum_pub
FROM news_facts f JOIN news_categories c ON c.id = f.category_num
GROUP BY c.id, c.category, f.date_of_week
"""


def mart_category_report_by_site_name(summary: DataFrame, categories: DataFrame, sites: DataFrame, as_of: dt.date) -> DataFrame:
    """Per category and site name: all-time and last-two-days counts, sites sharing a name merged.

    A readable companion to the report's id-keyed maps: one row per pair, with
    renamed or duplicated site rows folded into one name.
    """
    site_dim = broadcast_if_small(sites.select(F.col("id").alias("site_num"), "site"))
    pairs = summary.join(site_dim, "site_num", "inner").groupBy("category_num", "site").agg(
        F.sum("n").cast("bigint").alias("news_all"),
        F.sum(F.when(_recent(as_of, 2), F.col("n")).otherwise(0)).cast("bigint").alias("news_last_day"),
    )
    return _label_categories(pairs, categories).select("id", "category", "site", "news_all", "news_last_day")


MART_CATEGORY_REPORT_BY_SITE_NAME_SQL = "WITH " + _REMAINING + """
SELECT c.id, c.category, s.site, count(*)::BIGINT AS news_all,
       count(*) FILTER (WHERE pub_date >= DATE '{as_of}' - INTERVAL 1 DAY)::BIGINT AS news_last_day
FROM remaining r JOIN news_categories c ON c.id = r.category_num JOIN news_sites s ON s.id = r.site_num
GROUP BY c.id, c.category, s.site
"""

MART_HISTORY_SQL = "WITH " + _REMAINING + """,
per_day AS (SELECT category_num, pub_date, count(*) AS n FROM remaining GROUP BY ALL),
dates AS (SELECT unnest(generate_series(min(pub_date), DATE '{as_of}', INTERVAL 1 DAY))::DATE AS as_of, min(pub_date) AS first FROM per_day)
SELECT as_of, c.id, c.category, sum(n)::BIGINT AS news_all, coalesce(sum(n) FILTER (WHERE pub_date >= as_of - 1), 0)::BIGINT AS news_last_day,
       sum(n)::DOUBLE / (as_of - any_value(first) + 1) AS avg_per_day, arg_max(pub_date, n * 1000000 + (pub_date - DATE '1970-01-01')) AS peak_day, max(n)::BIGINT AS peak_count
FROM dates JOIN per_day ON pub_date <= as_of JOIN news_categories c ON c.id = category_num GROUP BY as_of, c.id, c.category
"""
