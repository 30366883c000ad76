"""Headlines over time: rising topics, and distinct headlines of any period from stored sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedstar.operators.taxonomy import CATCH_ALL, unify_categories
from feedstar.sources.warehouse import write_partitions

WEEKS_BEFORE = 4
TOP_WORDS = 10

# 2**15 registers: a standard error of 0.6 %, and at most 32 KiB a sketch. Sketches of few headlines are much smaller.
SKETCH_BITS = 15


def trending_words(items: DataFrame) -> DataFrame:
    """Per week, the words whose number of headlines is furthest above what the four weeks before lead one to expect.

    A headline counts once, in the week of its first fetch. The first four weeks have too little before them
    and are left out.
    """
    week = F.trunc(F.col("fetched_at").cast("date"), "week")
    headlines = items.where("title IS NOT NULL").groupBy("site", "title").agg(F.min("fetched_at").alias("fetched_at")).withColumn("week", week)
    words = F.array_distinct(F.transform(F.regexp_extract_all("title", F.lit(r"[\p{L}\p{Nd}]+"), 0), F.lower))
    counted = headlines.select("week", F.explode(words).alias("word")).groupBy("word", "week").agg(F.count("*").alias("headlines"))
    before = Window.partitionBy("word").orderBy(F.unix_date("week")).rangeBetween(-7 * WEEKS_BEFORE, -7)
    counted = counted.withColumn("before", F.coalesce(F.sum("headlines").over(before), F.lit(0)))

    # One row a week: each week's headlines also count for the four weeks after it.
    later = F.sequence(F.lit(0), F.lit(WEEKS_BEFORE))
    totals = headlines.groupBy("week").agg(F.count("*").alias("n")).select("n", F.explode(later).alias("ago"), "week")
    totals = totals.groupBy(F.date_add("week", F.col("ago") * 7).alias("week")).agg(
        F.sum(F.when(F.col("ago") == 0, F.col("n"))).alias("all_headlines"), F.coalesce(F.sum(F.when(F.col("ago") > 0, F.col("n"))), F.lit(0)).alias("all_before")
    )
    first = items.select(F.date_add(F.min(week), 7 * WEEKS_BEFORE)).scalar()
    joined = counted.where(F.col("week") >= first).join(F.broadcast(totals), "week")

    # Whole numbers, so that equal words tie: the surplus times the headlines before, which are the same for a week.
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("headlines", "before", "all_headlines", "all_before")}
    surplus = F.when(F.col("all_before") == 0, exact["headlines"]).otherwise(exact["headlines"] * exact["all_before"] - exact["before"] * exact["all_headlines"])
    expected = F.when(F.col("all_before") == 0, 0.0).otherwise(F.col("all_headlines") * F.col("before") / F.col("all_before"))
    place = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("surplus"), "word"))
    ranked = joined.withColumn("surplus", surplus).withColumn("rank", place).where(F.col("rank") <= TOP_WORDS)
    return ranked.select(F.col("week").alias("week_start"), "rank", "word", "headlines", expected.alias("expected"))


def store_headline_sketches(items: DataFrame, aliases: DataFrame, allowed: DataFrame, path: str) -> None:
    """Store a sketch of the headlines of each fetch run and category under ``path``.

    Only the folders of the runs in ``items`` are written, so a new run leaves all others alone. A run that
    passes midnight has a sketch for each day. Items without a title leave an empty sketch, which keeps the day known.
    """
    # An empty string would not count; the prefix makes it one like any other.
    titles = unify_categories(items, aliases, allowed).select(
        "batch_id", F.col("unified").alias("category"), F.col("fetched_at").cast("date").alias("day"), F.concat(F.lit("="), "title").alias("title")
    )
    sketches = titles.groupBy("batch_id", "category", "day").agg(F.hll_sketch_agg("title", SKETCH_BITS).alias("sketch"))
    write_partitions(sketches, path, "batch_id")


def distinct_headlines(spark: SparkSession, path: str, periods: tuple[int, ...] = (7, 30)) -> DataFrame:
    """``category, day, last_<n>_days``: estimated distinct headlines of the ``n`` days that end with ``day``.

    Reads stored sketches only. There is a row for each day between the first and the last fetch on which the
    longest period holds a headline.
    """
    stored = spark.read.schema("category string, day date, sketch binary, batch_id long").parquet(path)
    daily = stored.groupBy("category", "day").agg(F.hll_union_agg("sketch").alias("sketch"))
    last = stored.select(F.max("day")).scalar()
    ended = daily.select("category", "sketch", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("ago"), "day")
    ended = ended.withColumn("day", F.date_add("day", F.col("ago"))).where(F.col("day") <= last)
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("sketch")))).alias(f"last_{n}_days") for n in periods]
    return ended.groupBy("category", "day").agg(*counts).where(F.col(f"last_{max(periods)}_days") > 0)


# Reference SQL (DuckDB).
TRENDING_WORDS_SQL = """
WITH h AS (
  SELECT site, title, date_trunc('week', min(fetched_at))::DATE AS week,
         list_distinct(list_transform(regexp_extract_all(title, '[\\p{L}\\p{Nd}]+'), lambda x: lower(x))) AS words
  FROM news_items WHERE title IS NOT NULL GROUP BY site, title),
w AS (SELECT week, word, count(*) AS n FROM (SELECT week, unnest(words) AS word FROM h) GROUP BY ALL),
t AS (SELECT week, count(*) AS n FROM h GROUP BY week),
b AS (SELECT a.week, a.n, coalesce(sum(c.n), 0) AS before FROM t a LEFT JOIN t c ON c.week < a.week AND c.week >= a.week - 28 GROUP BY ALL),
x AS (
  SELECT a.week, a.word, a.n, coalesce(sum(c.n), 0) AS before FROM w a LEFT JOIN w c ON c.word = a.word AND c.week < a.week AND c.week >= a.week - 28 GROUP BY ALL),
r AS (
  SELECT x.week AS week_start, word, x.n AS headlines, CASE WHEN b.before = 0 THEN 0 ELSE (b.n * x.before)::DOUBLE / b.before::DOUBLE END AS expected,
         row_number() OVER (PARTITION BY x.week ORDER BY CASE WHEN b.before = 0 THEN x.n ELSE x.n * b.before - b.n * x.before END DESC, word) AS rank
  FROM x JOIN b USING (week) WHERE x.week >= (SELECT date_trunc('week', min(fetched_at))::DATE + 28 FROM news_items))
SELECT week_start, rank::INTEGER AS rank, word, headlines, expected FROM r WHERE rank <= 10
"""

# Exact counts, which the estimates approach.
DISTINCT_HEADLINES_SQL = """
WITH i AS (
  SELECT i.title, i.fetched_at::DATE AS d,
         CASE WHEN coalesce(a.target, i.category) IN (SELECT name FROM allowed_categories) THEN coalesce(a.target, i.category) ELSE '""" + CATCH_ALL + """' END AS category
  FROM news_items i LEFT JOIN category_aliases a ON a.alias = i.category),
h AS (SELECT DISTINCT category, title, d FROM i WHERE title IS NOT NULL),
days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS day FROM i)
SELECT category, day, count(DISTINCT title) FILTER (WHERE d > day - 7) AS last_7_days, count(DISTINCT title) AS last_30_days
FROM days JOIN h ON d <= day AND d > day - 30 GROUP BY ALL
"""
