"""Read the news tables of one folder with their declared schemas.

Every table is one Parquet dataset named ``<table>.parquet`` inside the folder.
Reading with a declared schema skips inference and lets Catalyst prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedstar.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One news table, typed as declared in :mod:`feedstar.sources.schemas`."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file filter with which a file stream reads one table.

    A table written by Spark is a folder of part files and is streamed as it is. Streams
    cannot read a single file's path, so a one-file table is picked out of its parent.
    """
    stored = table_path(tables_dir, name)
    files = spark.read.schema(TABLES[name]).parquet(stored).inputFiles()
    single = len(files) == 1 and files[0].endswith(f"/{name}.parquet")
    return (tables_dir, f"{name}.parquet") if single else (stored, "*.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, dir).news_facts`` reads that table."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
