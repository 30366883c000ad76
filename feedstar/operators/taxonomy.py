"""Category taxonomy: publisher labels to the unified categories.

Each publisher prints its own labels. An alias table maps labels to unified
targets by exact equality (case, spaces and every code point matter), and any
value outside the allowed list, null and '' included, goes to the catch-all.
The rules are data (``category_aliases`` and ``allowed_categories``), so the
taxonomy changes without code changes. Historical rule copies are kept in the
alias table's ``copies`` letters and can be replayed one at a time.

Label counts are tiny next to the item count, so every operator that only needs
per-label results aggregates the items by raw label first and unifies the few
distinct labels afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstar.operators.sizing import broadcast_if_small

# The unified category for every label outside the allowed list ("everything else").
CATCH_ALL = "Всякое другое"

RULE_COPIES = ("a", "b", "c", "d")


def alias_rules(aliases: DataFrame, copy: str | None = None) -> DataFrame:
    """``(alias, target)``, one row per alias, optionally limited to one rule copy."""
    rules = aliases
    if copy is not None:
        rules = rules.filter(F.instr(F.col("copies"), copy) > 0)
    rules = rules.filter(F.col("alias").isNotNull())
    # The alias column is a key; min() keeps the mapping a function even if not.
    return rules.groupBy("alias").agg(F.min("target").alias("target"))


def map_categories(
    items: DataFrame, aliases: DataFrame, col: str = "category", out: str = "mapped", copy: str | None = None
) -> DataFrame:
    """Add ``out``: the alias target of ``col`` on an exact match, else ``col`` unchanged."""
    rules = broadcast_if_small(alias_rules(aliases, copy).withColumnsRenamed({"alias": "_alias", "target": "_target"}))
    joined = items.join(rules, F.col(col) == F.col("_alias"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_target"), F.col(col))).drop("_alias", "_target")


def bucket_unknown(items: DataFrame, allowed: DataFrame, col: str = "category", out: str = "bucketed") -> DataFrame:
    """Add ``out``: ``col`` when it is exactly an allowed name, else the catch-all."""
    names = broadcast_if_small(allowed.select(F.col("name").alias("_allowed")).filter("_allowed IS NOT NULL").distinct())
    joined = items.join(names, F.col(col) == F.col("_allowed"), "left")
    return joined.withColumn(out, F.when(F.col("_allowed").isNotNull(), F.col(col)).otherwise(F.lit(CATCH_ALL))).drop(
        "_allowed"
    )


def unify_categories(
    items: DataFrame,
    aliases: DataFrame,
    allowed: DataFrame,
    col: str = "category",
    out: str = "unified",
    copy: str | None = None,
) -> DataFrame:
    """Add ``out``: alias mapping first, then the catch-all for anything not allowed."""
    mapped = map_categories(items, aliases, col=col, out="_mapped", copy=copy)
    return bucket_unknown(mapped, allowed, col="_mapped", out=out).drop("_mapped")


def unify_as_of(items: DataFrame, versions: DataFrame, allowed: DataFrame, at: str = "fetched_at") -> DataFrame:
    """Add ``rule_from`` and ``unified``: the category by the rules in force at time ``at`` of each item.

    ``versions`` has ``alias, target, valid_from``; a version holds until the next one of its alias, and a null
    target maps to nothing. ``rule_from`` is null where the alias had no version yet. The versions of an alias
    travel as one sorted array, so items meet one row of rules however often these changed.
    """
    history = versions.where("alias IS NOT NULL").groupBy(F.col("alias").alias("_alias")).agg(
        F.sort_array(F.collect_set(F.struct("valid_from", "target"))).alias("_versions")
    )
    joined = items.join(broadcast_if_small(history), F.col("category") == F.col("_alias"), "left")
    begun = F.filter("_versions", lambda v: v["valid_from"] <= F.col(at))
    ruled = joined.withColumn("_rule", F.try_element_at(begun, F.lit(-1))).withColumn("rule_from", F.col("_rule.valid_from"))
    ruled = ruled.withColumn("_mapped", F.coalesce("_rule.target", "category")).drop("_alias", "_versions", "_rule")
    return bucket_unknown(ruled, allowed, col="_mapped", out="unified").drop("_mapped")


def compared_form(label: Column) -> Column:
    """A label as it is compared: in small letters, with single spaces and none around it."""
    return F.trim(F.regexp_replace(F.lower(label), r"\p{IsWhite_Space}+", " "))


def suggest_aliases(items: DataFrame, aliases: DataFrame, allowed: DataFrame) -> DataFrame:
    """Publisher labels without a rule, with the known label that each most resembles and its target.

    Resemblance is the edit distance of the compared forms. A suggestion may differ in at most a quarter of the
    longer form's letters; a label without one has nulls. Only forms of like length are compared.
    """
    rules = alias_rules(aliases).select(F.col("alias").alias("nearest"), "target")
    names = allowed.select(F.col("name").alias("nearest")).where("nearest IS NOT NULL").distinct()
    known = rules.unionByName(names.join(rules.select("nearest"), "nearest", "left_anti").withColumn("target", F.col("nearest")))
    unknown = items.where("category IS NOT NULL").groupBy("category").agg(F.count("*").alias("items"))
    unknown = unknown.join(broadcast_if_small(known.select(F.col("nearest").alias("category"))), "category", "left_anti")
    unknown = unknown.withColumn("form", compared_form(F.col("category")))

    # A suggestion is at most a third of the label's own length away, so no other lengths can decide.
    size = F.length("known_form")
    lengths = F.sequence(F.ceil(size * 3 / 4).cast("int"), F.floor(size * 3 / 2).cast("int"))
    by_length = known.withColumn("known_form", compared_form(F.col("nearest"))).withColumn("size", F.explode(lengths))
    forms = unknown.select("form", F.length("form").alias("size")).distinct()
    met = forms.join(broadcast_if_small(by_length), "size").withColumn("distance", F.levenshtein("form", "known_form"))
    best = met.groupBy("form").agg(F.min(F.struct("distance", "nearest", "target", F.greatest("size", F.length("known_form")).alias("longer"))).alias("b"))
    best = best.where(F.col("b.distance") * 4 <= F.col("b.longer")).select("form", "b.nearest", "b.target", "b.distance")
    return unknown.join(best, "form", "left").select("category", "items", "nearest", "target", "distance")


def compare_rule_copies(items: DataFrame, aliases: DataFrame, allowed: DataFrame) -> DataFrame:
    """Per raw label: item count, unified label under all rules and under each copy."""
    labels = items.groupBy("category").agg(F.count(F.lit(1)).alias("items"))
    out = unify_categories(labels, aliases, allowed, out="unified")
    for copy in RULE_COPIES:
        out = unify_categories(out, aliases, allowed, out=f"unified_{copy}", copy=copy)
    copies = [F.col(f"unified_{c}") for c in RULE_COPIES]
    differs = ~((copies[0] == copies[1]) & (copies[0] == copies[2]) & (copies[0] == copies[3]))
    return out.select(
        "category", "items", "unified", *[f"unified_{c}" for c in RULE_COPIES], differs.alias("differs")
    )


def category_frequencies(items: DataFrame, aliases: DataFrame, allowed: DataFrame) -> DataFrame:
    """Item counts per raw label (stage 'raw') and per unified category (stage 'unified')."""
    raw = items.groupBy("category").agg(F.count(F.lit(1)).alias("items"))
    unified = (
        unify_categories(raw, aliases, allowed, out="label")
        .groupBy("label")
        .agg(F.sum("items").alias("items"))
        .select(F.lit("unified").alias("stage"), "label", "items")
    )
    raw_rows = raw.select(F.lit("raw").alias("stage"), F.col("category").alias("label"), "items")
    return raw_rows.unionByName(unified)


def label_encode(items: DataFrame, aliases: DataFrame, allowed: DataFrame) -> DataFrame:
    """Alternative codes: distinct unified categories numbered from 0 in code-point order.

    Spark orders strings by their UTF-8 bytes, which is code-point order.
    """
    labels = items.select("category").distinct()
    unified = unify_categories(labels, aliases, allowed, out="category_u").select(
        F.col("category_u").alias("category")
    ).distinct()
    # One row per unified category (13 at most), so a global window is cheap.
    w = Window.orderBy("category")
    return unified.select("category", (F.row_number().over(w) - 1).cast("bigint").alias("code"))


# Reference SQL (DuckDB).
_UNIFY = """
CASE WHEN coalesce({a}.target, {src}) IN (SELECT name FROM allowed_categories WHERE name IS NOT NULL)
     THEN coalesce({a}.target, {src}) ELSE 'Всякое другое' END"""

MAP_CATEGORIES_SQL = """
SELECT i.batch_id, i.site, i.item_pos, i.category, coalesce(a.target, i.category) AS mapped
FROM news_items i LEFT JOIN category_aliases a ON a.alias = i.category
"""

BUCKET_UNKNOWN_SQL = """
SELECT batch_id, site, item_pos, category,
       CASE WHEN category IN (SELECT name FROM allowed_categories WHERE name IS NOT NULL) THEN category
            ELSE 'Всякое другое' END AS bucketed
FROM news_items
"""

UNIFY_CATEGORIES_SQL = """
SELECT i.batch_id, i.site, i.item_pos, i.category, """ + _UNIFY.format(a="a", src="i.category") + """ AS unified
FROM news_items i LEFT JOIN category_aliases a ON a.alias = i.category
"""

COMPARE_RULE_COPIES_SQL = """
WITH l AS (SELECT category, count(*)::BIGINT AS items FROM news_items GROUP BY category),
u AS (
  SELECT l.category, l.items,
    """ + _UNIFY.format(a="a", src="l.category") + """ AS unified,
    """ + _UNIFY.format(a="aa", src="l.category") + """ AS unified_a,
    """ + _UNIFY.format(a="ab", src="l.category") + """ AS unified_b,
    """ + _UNIFY.format(a="ac", src="l.category") + """ AS unified_c,
    """ + _UNIFY.format(a="ad", src="l.category") + """ AS unified_d
  FROM l
  LEFT JOIN category_aliases a ON a.alias = l.category
  LEFT JOIN (SELECT * FROM category_aliases WHERE copies LIKE '%a%') aa ON aa.alias = l.category
  LEFT JOIN (SELECT * FROM category_aliases WHERE copies LIKE '%b%') ab ON ab.alias = l.category
  LEFT JOIN (SELECT * FROM category_aliases WHERE copies LIKE '%c%') ac ON ac.alias = l.category
  LEFT JOIN (SELECT * FROM category_aliases WHERE copies LIKE '%d%') ad ON ad.alias = l.category)
SELECT *, NOT (unified_a = unified_b AND unified_a = unified_c AND unified_a = unified_d) AS differs FROM u
"""

CATEGORY_FREQUENCIES_SQL = """
SELECT 'raw' AS stage, category AS label, count(*)::BIGINT AS items FROM news_items GROUP BY category
UNION ALL
SELECT 'unified', """ + _UNIFY.format(a="a", src="i.category") + """ AS label, count(*)::BIGINT
FROM news_items i LEFT JOIN category_aliases a ON a.alias = i.category GROUP BY 2
"""

LABEL_ENCODE_SQL = """
WITH u AS (
  SELECT DISTINCT """ + _UNIFY.format(a="a", src="i.category") + """ AS category
  FROM news_items i LEFT JOIN category_aliases a ON a.alias = i.category)
SELECT category, (row_number() OVER (ORDER BY category COLLATE "binary") - 1)::BIGINT AS code FROM u
"""

# Plain comparison of every label with every known one.
SUGGEST_ALIASES_SQL = """
WITH k AS (
  SELECT alias AS label, target FROM category_aliases
  UNION ALL SELECT DISTINCT name, name FROM allowed_categories WHERE name NOT IN (SELECT alias FROM category_aliases)),
kf AS (SELECT label, target, trim(regexp_replace(lower(label), '[\\s\\x{85}\\x{a0}\\p{Z}]+', ' ', 'g')) AS form FROM k),
u AS (
  SELECT category, count(*) AS items, trim(regexp_replace(lower(category), '[\\s\\x{85}\\x{a0}\\p{Z}]+', ' ', 'g')) AS form
  FROM news_items WHERE category IS NOT NULL AND category NOT IN (SELECT label FROM k) GROUP BY category),
letters AS (SELECT DISTINCT unnest(string_split(form, '')) AS c FROM (SELECT form FROM kf UNION ALL SELECT form FROM u)),
-- The distance function counts bytes, so every letter gets a byte of its own.
codes AS (SELECT string_agg(c, '' ORDER BY c) AS source, string_agg(chr((31 + n)::INTEGER), '' ORDER BY c) AS code FROM (SELECT c, row_number() OVER (ORDER BY c) AS n FROM letters WHERE c <> '')),
d AS (
  SELECT u.category, u.items, kf.label, kf.target, levenshtein(translate(u.form, source, code), translate(kf.form, source, code)) AS distance, greatest(length(u.form), length(kf.form)) AS longer,
         row_number() OVER (PARTITION BY u.category ORDER BY levenshtein(translate(u.form, source, code), translate(kf.form, source, code)), kf.label) AS place
  FROM u, kf, codes)
SELECT category, items, CASE WHEN 4 * distance <= longer THEN label END AS nearest, CASE WHEN 4 * distance <= longer THEN target END AS target,
       CASE WHEN 4 * distance <= longer THEN distance END::INTEGER AS distance
FROM d WHERE place = 1
"""
