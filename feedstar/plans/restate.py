"""Give loaded facts their right category after the category rules were corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedstar.operators.sizing import broadcast_if_small
from feedstar.operators.staging import with_fingerprint
from feedstar.operators.taxonomy import unify_categories
from feedstar.session import stage_table


def restate_categories(
    spark: SparkSession, facts: DataFrame, categories: DataFrame, items: DataFrame, aliases: DataFrame, allowed: DataFrame, out_root: str
) -> DataFrame:
    """Write corrected ``news_facts`` and ``news_categories`` to a new ``out_root``; returns old and new category per fact.

    A fact's publisher label is found in the staged ``items`` by its fingerprint (``item_hash``);
    a fact without one there keeps its category. Ids of facts and categories never change, and
    new categories take the next free ids in the order of their first fact.
    """
    # Fingerprints travel as bytes, half as long as their text, and titles not at all.
    labels = unify_categories(with_fingerprint(items, "item_hash"), aliases, allowed)
    labels = labels.select(F.unhex("item_hash").alias("_item"), "unified").dropDuplicates(["_item"])
    old = broadcast_if_small(categories.select(F.col("id").alias("category_num"), F.col("category").alias("old_category")))
    named = facts.drop("category").withColumn("_item", F.unhex("item_hash")).drop("item_hash").join(labels, "_item", "left").join(old, "category_num", "left")
    named = named.withColumnRenamed("category_num", "old_category_num").withColumn("category", F.coalesce("unified", "old_category")).drop("unified")
    # Stored, as new categories must be numbered before the facts can be written.
    named = stage_table(spark, named, "named-facts").withColumn("item_hash", F.lower(F.hex("_item"))).drop("_item")

    first = named.where(F.col("category").isNotNull()).groupBy("category").agg(F.min("id").alias("_first"))
    # The window holds one row per new category name.
    place = F.row_number().over(Window.orderBy("_first"))
    highest = categories.select(F.coalesce(F.max("id"), F.lit(-1))).scalar()
    added = first.join(categories.select("category"), "category", "left_anti").select((highest + place).cast("long").alias("id"), "category")
    categories.select("id", "category").unionByName(added).write.mode("errorifexists").parquet(f"{out_root}/news_categories")

    # A name that several ids carry stays with the id that a fact has, or else takes the lowest.
    ids = broadcast_if_small(spark.read.parquet(f"{out_root}/news_categories").groupBy("category").agg(F.min("id").alias("_id")))
    same = F.col("category").eqNullSafe(F.col("old_category"))
    restated = named.join(ids, "category", "left").withColumn("category_num", F.when(same, F.col("old_category_num")).otherwise(F.col("_id")))
    restated.drop("_id").write.mode("errorifexists").option("compression", "zstd").parquet(f"{out_root}/news_facts")
    return spark.read.parquet(f"{out_root}/news_facts").select("id", "old_category_num", "old_category", "category_num", "category")
