"""Readers for staging copies saved as column-oriented JSON.

Older staging copies hold one JSON object per file, ``{column: {row index:
value}}``. Each file is parsed as a map of maps, exploded to (row index, column,
value) cells and pivoted back to rows on the declared columns, so every file is
read by its own task and rows never meet on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.sources.schemas import NEWS_ITEMS

STAGED_TEXT_COLUMNS = ["title", "category", "pubdate", "site"]


def read_column_json(spark: SparkSession, path: str, columns: list[str] = STAGED_TEXT_COLUMNS) -> DataFrame:
    """Rows of column-oriented JSON files, with ``source`` (the file) and ``row_index``."""
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("source"), F.from_json("value", "map<string,map<string,string>>").alias("doc")
    )
    cells = files.select("source", F.explode("doc").alias("column", "values")).select(
        "source", "column", F.explode("values").alias("row_index", "value")
    )
    rows = cells.groupBy("source", F.col("row_index").cast("int").alias("row_index")).pivot("column", columns).agg(
        F.first("value")
    )
    return rows.select("source", "row_index", *columns)


def staged_items_from_column_json(spark: SparkSession, path: str, batch_id: int, fetched_at) -> DataFrame:
    """A legacy staging copy as staged items of one batch; row order becomes ``item_pos``."""
    rows = read_column_json(spark, path)
    return rows.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(str(fetched_at)).cast("timestamp_ntz").alias("fetched_at"),
        "site",
        F.col("row_index").alias("item_pos"),
        "title",
        "category",
        "pubdate",
    ).select(*[f.name for f in NEWS_ITEMS.fields])
