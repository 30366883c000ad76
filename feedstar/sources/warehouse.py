"""The warehouse on plain Parquet: star tables, layers and cursor versions.

Every table is partitioned by ``load_batch``, the id of the load run that wrote
the rows. A run overwrites only its own partitions (dynamic partition overwrite),
reads its starting state (dimensions, last fact id, fingerprints, cursors) from
earlier completed runs only, and writes its cursor version last. A run is
complete once its cursor version exists, so a retried or replayed run rewrites
the same rows and changes nothing, and marts read only completed runs.

Layout under the warehouse root::

    news_categories/load_batch=N/   id, category
    news_sites/load_batch=N/        id, site
    news_facts/load_batch=N/pub_date=D/
                                    id, category_num, site_num, date_and_time,
                                    date_of_week, item_hash, batch_id
    fact_summary/load_batch=N/      category_num, site_num, pub_date, date_of_week, n
                                    (the run's facts counted per category, site, day, weekday)
    runs/load_batch=N/              max_fact_id (highest fact id after the run)
    updates/load_batch=N/           run, position, step (finished steps of a scheduled run)
    cursors/load_batch=N/           site, site_ord, url, last_title
    snapshot_tops/load_batch=N/     snapshot_id, site, fetched_at, top_title, cursor
                                    (every snapshot the run loaded, with its newest headline and
                                    the one it was cut at)
    quarantine/load_batch=N/        snapshot_id, site, fetched_at, item_pos, reason
    raw/batch_id=B/                 UTF-8 JSON raw items of fetch batch B
    staging/batch_id=B/             staged items of fetch batch B
    marts/<mart>/as_of=YYYY-MM-DD/  stored marts
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstar.sources.schemas import FEED_REGISTRY, NEWS_CATEGORIES, NEWS_SITES

BATCH = "load_batch"

FACTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("category_num", T.LongType()),
    T.StructField("site_num", T.LongType()),
    T.StructField("date_and_time", T.TimestampNTZType()),
    T.StructField("date_of_week", T.StringType()),
    T.StructField("pub_date", T.DateType()),
    T.StructField("item_hash", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

QUARANTINE = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])

# Facts are also split by publication date, so date-bounded reads (marts, the
# fingerprint lookup of re-read items) prune whole folders.
SUBPARTITIONS = {"news_facts": ["pub_date"]}

SNAPSHOT_TOPS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("top_title", T.StringType()),
    T.StructField("cursor", T.StringType()),
])

RUNS = T.StructType([T.StructField("max_fact_id", T.LongType())])

UPDATES = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("step", T.StringType()),
])

FACT_SUMMARY = T.StructType([
    T.StructField("category_num", T.LongType()),
    T.StructField("site_num", T.LongType()),
    T.StructField("pub_date", T.DateType()),
    T.StructField("date_of_week", T.StringType()),
    T.StructField("n", T.LongType()),
])

STAR_TABLES = {
    "news_categories": NEWS_CATEGORIES,
    "news_sites": NEWS_SITES,
    "news_facts": FACTS,
    "fact_summary": FACT_SUMMARY,
    "runs": RUNS,
    "updates": UPDATES,
    "snapshot_tops": SNAPSHOT_TOPS,
    "cursors": T.StructType([*FEED_REGISTRY.fields, T.StructField("cursor_at", T.TimestampNTZType())]),
    "quarantine": QUARANTINE,
}


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A typed DataFrame with no rows, built on the JVM side."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_partitions(df: DataFrame, path: str, *partition_cols: str, fmt: str = "parquet") -> None:
    """Write ``df`` replacing only the partitions of ``partition_cols`` present in it, a few files each."""
    (
        df.hint("rebalance", *partition_cols).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def timed_cursors(registry: DataFrame) -> DataFrame:
    """Registry rows with ``cursor_at``, when the snapshot behind a cursor was fetched (null: unknown)."""
    at = F.col("cursor_at") if "cursor_at" in registry.columns else F.lit(None)
    return registry.select("site", "site_ord", "url", "last_title", at.cast("timestamp_ntz").alias("cursor_at"))


def summarize_facts(facts: DataFrame) -> DataFrame:
    """Facts counted per category, site, calendar day and printed weekday."""
    return facts.groupBy(
        "category_num", "site_num", F.col("date_and_time").cast("date").alias("pub_date"), "date_of_week"
    ).agg(F.count(F.lit(1)).alias("n"))


class Warehouse:
    """Star tables and layers under one root folder (local, HDFS or object store).

    ``base`` attaches an existing star in place as completed run 0: a dict with
    ``news_categories``, ``news_sites``, ``news_facts`` and ``cursors`` (a feed
    registry). Attached tables are read where they are and never copied; new
    runs write only under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.base = self._attached(base) if base else {}

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def create(self) -> None:
        """Create every star table that does not exist yet (no rows)."""
        for name, schema in STAR_TABLES.items():
            empty = empty_frame(self.spark, _with_batch(schema))
            empty.write.mode("ignore").partitionBy(BATCH, *SUBPARTITIONS.get(name, [])).parquet(self.path(name))

    def _attached(self, base: dict[str, DataFrame]) -> dict[str, DataFrame]:
        zero = F.lit(0).cast("bigint").alias(BATCH)
        out = {
            "news_categories": base["news_categories"].select("id", "category", zero),
            "news_sites": base["news_sites"].select("id", "site", zero),
            "news_facts": base["news_facts"].select(
                "id", "category_num", "site_num", "date_and_time", "date_of_week",
                F.col("date_and_time").cast("date").alias("pub_date"),
                F.lit(None).cast("string").alias("item_hash"), F.lit(None).cast("bigint").alias("batch_id"), zero,
            ),
            "cursors": timed_cursors(base["cursors"]).select("*", zero),
        }
        # The attached star's highest fact id, found by one scan when a run needs it.
        out["runs"] = base["news_facts"].agg(F.max("id").cast("bigint").alias("max_fact_id")).select("max_fact_id", zero)
        return out

    def table(self, name: str) -> DataFrame:
        stored = self.spark.read.schema(_with_batch(STAR_TABLES[name])).parquet(self.path(name))
        if name in self.base:
            return self.base[name].unionByName(stored.filter(F.col(BATCH) > 0))
        return stored

    def completed_batches(self) -> DataFrame:
        """Load runs whose cursor version has been written."""
        return self.table("cursors").select(BATCH).distinct()

    def before(self, name: str, batch: int) -> DataFrame:
        """Rows of completed runs earlier than ``batch``."""
        done = self.completed_batches().filter(F.col(BATCH) < batch)
        return self.table(name).filter(F.col(BATCH) < batch).join(done, BATCH, "left_semi")

    def completed(self, name: str) -> DataFrame:
        """Rows of completed runs."""
        return self.table(name).join(self.completed_batches(), BATCH, "left_semi")

    def write(self, name: str, df: DataFrame, batch: int) -> None:
        cols = [f.name for f in STAR_TABLES[name].fields]
        extra = SUBPARTITIONS.get(name, [])
        rows = df.select(*cols)
        if extra:
            rows = rows.hint("rebalance", *extra)
        # The run's folder is replaced as a whole, so a repeated run leaves none of its earlier rows.
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(*extra) if extra else writer).parquet(f"{self.path(name)}/{BATCH}={batch}")

    def roll_back(self, first: int) -> None:
        """Undo load run ``first`` and all later ones: their facts, dimension rows and cursors.

        The cursors go first, which makes a run incomplete, so nothing reads a run that is half
        undone. Repeating this after a failure finishes it; the runs can then be loaded again.
        Raw and staged layers stay until a new load replaces them.
        """
        runs = self.table("cursors").select(BATCH).unionByName(self.table("runs").select(BATCH))
        undone = [r[0] for r in runs.where(F.col(BATCH) >= first).distinct().orderBy(F.desc(BATCH)).collect()]
        for name in ["cursors", *[n for n in STAR_TABLES if n not in ("cursors", "runs")], "runs"]:
            for run in undone:
                self.write(name, empty_frame(self.spark, STAR_TABLES[name]), run)

    def adopt(self, categories: DataFrame, sites: DataFrame, facts: DataFrame, registry: DataFrame, batch: int = 0) -> None:
        """Take over an existing star (for example, one exported from a relational warehouse) as run ``batch``.

        Adopted facts carry no fingerprints, so items loaded before adoption are
        not recognised again; the registry cursors cut re-read items instead.
        This copies the star; ``Warehouse(..., base=...)`` attaches it in place.
        """
        self.create()
        self.write("news_categories", categories, batch)
        self.write("news_sites", sites, batch)
        adopted = facts.select(
            "id", "category_num", "site_num", "date_and_time", "date_of_week",
            F.col("date_and_time").cast("date").alias("pub_date"),
            F.lit(None).cast("string").alias("item_hash"), F.lit(None).cast("bigint").alias("batch_id"),
        )
        self.write("news_facts", adopted, batch)
        self.write("fact_summary", summarize_facts(adopted), batch)
        self.write("runs", facts.agg(F.max("id").cast("bigint").alias("max_fact_id")), batch)
        self.write("cursors", timed_cursors(registry), batch)

    def summarize_base(self) -> None:
        """Store the attached star's fact summary as run 0, once (one scan of its facts)."""
        self.create()
        stored = self.spark.read.schema(_with_batch(FACT_SUMMARY)).parquet(self.path("fact_summary"))
        if "news_facts" in self.base and stored.filter(F.col(BATCH) == 0).isEmpty():
            self.write("fact_summary", summarize_facts(self.base["news_facts"]), 0)

    def mart_summary(self, categories: DataFrame | None = None, as_of=None) -> DataFrame:
        """Completed runs' fact summaries combined: the input every mart rolls up from.

        Optionally limited to dates up to ``as_of`` and to ids of ``categories``.
        Its size is bounded by categories x sites x days x weekday tokens.
        """
        rows = self.completed("fact_summary")
        if as_of is not None:
            rows = rows.filter(F.col("pub_date") <= F.lit(as_of))
        if categories is not None:
            from feedstar.operators.sizing import broadcast_if_small

            known = broadcast_if_small(categories.select(F.col("id").alias("category_num")).distinct())
            rows = rows.join(known, "category_num", "left_semi")
        return rows.groupBy("category_num", "site_num", "pub_date", "date_of_week").agg(F.sum("n").alias("n"))

    def last_fact_id(self, batch: int):
        """Scalar: the highest fact id of completed runs before ``batch`` (0 if none)."""
        return self.before("runs", batch).select(F.coalesce(F.max("max_fact_id"), F.lit(0)).cast("bigint")).scalar()

    def cursors(self, batch: int | None = None) -> DataFrame:
        """The newest completed cursor version (before ``batch`` when given)."""
        versions = self.completed("cursors") if batch is None else self.before("cursors", batch)
        newest = versions.select(F.max(BATCH)).scalar()
        return versions.filter(F.col(BATCH) == newest).drop(BATCH)

    def first_cursors(self, registry: DataFrame, batch: int) -> DataFrame:
        """The cursors that feeds had before any snapshot of theirs was loaded here."""
        versions = self.before("cursors", batch).select(*registry.columns).unionByName(registry)
        return versions.where("cursor_at IS NULL")

    def next_batch(self) -> int:
        """The id after the newest completed run; a run that failed before completing gives its id to the next."""
        newest = self.completed_batches().agg(F.max(BATCH)).first()[0]
        return 1 if newest is None else int(newest) + 1

    def star_facts(self) -> DataFrame:
        """Facts of completed runs in the fact table's own columns."""
        return self.completed("news_facts").select("id", "category_num", "site_num", "date_and_time", "date_of_week")

    def dimension(self, name: str) -> DataFrame:
        return self.completed(name).drop(BATCH)
