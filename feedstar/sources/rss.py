"""RSS 2.0 documents to item rows, inside Spark.

A snapshot is one fetched feed document. It is split into ``<item>`` elements
with a regular expression, so one malformed item (a bare ``&``, say) rejects only
itself instead of the whole channel; ``posexplode`` numbers the items in document
order. Each item is then parsed with Spark's built-in ``from_xml``: tag names
match case-insensitively, CDATA and entities are decoded, text is not trimmed,
and the first ``title``, ``category`` and ``pubDate`` element counts. All of it
is JVM-side, per row, with no Python.

Snapshot rows can be stored twice. Where items keep their XML, only the snapshots
that are stored twice are shuffled, before parsing. Without it, copies are removed
after parsing, on the small item rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstar.operators.sizing import broadcast_if_small, spread

# An <item> element, self-closing or not. Comments and CDATA sections count as units, so an
# item tag inside one neither opens nor closes an item; units outside items match too and
# are dropped by ``item_elements``.
ITEM_PATTERN = (
    r"(?s)<!--.*?-->|<item(?:\s[^>]*)?/>"
    r"|<item(?:\s[^>]*)?>(?:[^<]++|<!\[CDATA\[.*?\]\]>|<!--.*?-->|<(?!/item\s*>))*+</item\s*>"
    r"|<!\[CDATA\[.*?\]\]>"
)

ITEM_SCHEMA = "title array<string>, category array<string>, pubDate array<string>, _corrupt_record string"
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

SNAPSHOT_KEY = ["snapshot_id", "site", "fetched_at"]


def item_elements(xml: Column) -> Column:
    """The source of every ``<item>`` element of a document, in order."""
    return F.filter(F.regexp_extract_all(xml, F.lit(ITEM_PATTERN), 0), lambda x: x.startswith("<item"))


def split_items(snapshots: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per ``<item>`` element: snapshot columns, ``item_pos`` and ``item_xml``."""
    cols = keep or ["snapshot_id", "batch_id", "site", "fetched_at"]
    return spread(snapshots).select(
        *cols, F.posexplode(item_elements(F.col("xml"))).alias("item_pos", "item_xml")
    ).withColumn("item_pos", F.col("item_pos").cast("int"))


def count_items(xml: Column) -> Column:
    """Number of ``<item>`` elements in a document, malformed ones included; 0 for null."""
    return F.coalesce(F.size(item_elements(xml)), F.lit(0))


def _first(arr: Column) -> Column:
    # Absent element: null array. A lone empty element: an empty array.
    return F.when(arr.isNull(), F.lit(None).cast("string")).when(F.size(arr) == 0, F.lit("")).otherwise(arr[0])


def _text(arr: Column, tag: str) -> Column:
    # The parser returns inner tags as source; the element's text is read only where one may occur.
    inner = F.xpath_string(F.col("item_xml"), F.lit(f"string(/item/{tag}[1])"))
    return F.when(arr[0].contains("<"), inner).otherwise(_first(arr))


def parse_item_fields(items: DataFrame) -> DataFrame:
    """Add ``title``, ``category``, ``pubdate`` and ``malformed`` from ``item_xml``."""
    parsed = items.withColumn("_p", F.from_xml(F.col("item_xml"), ITEM_SCHEMA, XML_OPTIONS))
    malformed = F.col("_p._corrupt_record").isNotNull()
    return parsed.select(
        *[c for c in items.columns],
        F.when(~malformed, _text(F.col("_p.title"), "title")).alias("title"),
        F.when(~malformed, _text(F.col("_p.category"), "category")).alias("category"),
        F.when(~malformed, _text(F.col("_p.pubDate"), "pubDate")).alias("pubdate"),
        malformed.alias("malformed"),
    )


def dedup_snapshot_items(items: DataFrame) -> DataFrame:
    """Drop items of snapshot rows stored twice, keeping the data clustered by snapshot."""
    return items.repartition("snapshot_id").dropDuplicates(["snapshot_id", "item_pos"])


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each snapshot with a document once; only those that are stored several times are shuffled."""
    stored = snapshots.where("xml IS NOT NULL")
    repeated = stored.groupBy(F.col("snapshot_id").alias("_repeated")).agg(F.count("*").alias("_n")).where("_n > 1").select("_repeated")
    repeated = broadcast_if_small(repeated)
    same = F.col("snapshot_id") == F.col("_repeated")
    return stored.join(repeated, same, "left_anti").unionByName(stored.join(repeated, same, "left_semi").dropDuplicates(["snapshot_id"]))


def parse_items(snapshots: DataFrame, with_raw: bool = False) -> DataFrame:
    """Distinct snapshots split into items with their first title, category and pubDate.

    ``with_raw`` also keeps each item's tag-free text (``item_text``) and source
    XML (``item_xml``), so one pass over the documents feeds both the raw layer
    and the load.
    """
    if with_raw:
        text = F.when(~F.col("malformed"), F.xpath_string(F.col("item_xml"), F.lit("string(/item)")))
        return parse_item_fields(split_items(distinct_snapshots(snapshots))).withColumn("item_text", text)
    return dedup_snapshot_items(parse_item_fields(split_items(snapshots.where("xml IS NOT NULL"))).drop("item_xml"))


def raw_items(snapshots: DataFrame) -> DataFrame:
    """Raw layer: each item's full text without tags, and its source XML unchanged."""
    items = split_items(distinct_snapshots(snapshots))
    checked = items.withColumn("_p", F.from_xml(F.col("item_xml"), "_corrupt_record string", XML_OPTIONS))
    text = F.when(
        F.col("_p._corrupt_record").isNull(), F.xpath_string(F.col("item_xml"), F.lit("string(/item)"))
    )
    return checked.select("snapshot_id", "batch_id", "site", "fetched_at", "item_pos", text.alias("item_text"), "item_xml")
