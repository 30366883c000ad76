"""Fetch registered feeds and land each response as a snapshot row.

Fetching runs inside Spark tasks: the registry is spread over partitions and
each task fetches its feeds with ``mapInPandas``, so a thousand feeds fetch in
parallel across executors rather than serially on one machine. Every feed gives
exactly one row per run, with the HTTP status, the body as text when the status
is 200, and the error text when the request failed.

``land_feeds`` stores a run's rows before anything reads them, so that later
steps and retries see the same documents without asking the publishers again.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedstar.sources.schemas import FEED_SNAPSHOTS
from feedstar.sources.warehouse import write_partitions

FETCH_SCHEMA = (
    "snapshot_id bigint, batch_id bigint, site string, fetched_at timestamp_ntz, "
    "http_status int, xml string, url string, error string"
)
NO_RESPONSE = 0  # http_status of a feed that could not be reached


def fetch_feeds(
    registry: DataFrame, fetched_at: dt.datetime, batch_id: int, partitions: int | None = None, timeout: float = 10.0,
) -> DataFrame:
    """One snapshot row per registered feed; all rows of a run share ``fetched_at`` and ``batch_id``.

    A document is decoded by its byte order mark, its XML declaration or the
    response's charset, whichever comes first, and as UTF-8 when it has none.
    The result is lazy: every action on it fetches again (see ``land_feeds``).
    """
    n = partitions or max(1, registry.sparkSession.sparkContext.defaultParallelism)

    def fetch(batches):
        # Defined here so that it ships to executors by value: workers need only
        # the standard library and pandas, not this package.
        import codecs
        import re
        import urllib.error
        import urllib.request

        def decode(body, charset):
            if body.startswith(codecs.BOM_UTF8):
                return body.decode("utf-8-sig", errors="replace")
            if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
                return body.decode("utf-16", errors="replace")
            declared = re.match(rb"\s*<\?xml[^>]*?encoding\s*=\s*[\"']([\w.-]+)", body)
            for name in (declared and declared[1].decode("ascii", "replace"), charset):
                try:
                    if name:
                        return body.decode(name, errors="replace")
                except LookupError:  # not a known encoding
                    continue
            return body.decode("utf-8", errors="replace")

        def fetch_one(url):
            try:
                with urllib.request.urlopen(url, timeout=timeout) as resp:
                    status = getattr(resp, "status", None) or 200
                    body = resp.read()
                    charset = resp.headers.get_content_charset()
                return status, decode(body, charset) if status == 200 else None, None
            except urllib.error.HTTPError as e:
                return e.code, None, str(e)
            except Exception as e:  # any network failure is recorded, not raised
                return NO_RESPONSE, None, f"{type(e).__name__}: {e}"

        for pdf in batches:
            rows = [fetch_one(u) for u in pdf["url"]]
            yield pd.DataFrame({
                "snapshot_id": pdf["snapshot_id"],
                "batch_id": batch_id,
                "site": pdf["site"],
                "fetched_at": pd.Series([fetched_at] * len(pdf), dtype="datetime64[us]"),
                "http_status": pd.Series([r[0] for r in rows], dtype="int32"),
                "xml": [r[1] for r in rows],
                "url": pdf["url"],
                "error": [r[2] for r in rows],
            })

    # Feeds are numbered in registry order below the batch, so ids are unique over all runs.
    number = F.row_number().over(Window.orderBy("site_ord", "site", "url")).cast("bigint")
    feeds = registry.select("site", "url", (F.lit(batch_id).cast("bigint") * (1 << 31) + number).alias("snapshot_id"))
    return feeds.repartition(n, F.col("snapshot_id")).mapInPandas(fetch, FETCH_SCHEMA)


def land_feeds(registry: DataFrame, path: str, fetched_at: dt.datetime, batch_id: int, timeout: float = 10.0) -> DataFrame:
    """Fetch every feed once, store the responses under ``path/batch_id=...`` and return the stored rows.

    They start with the columns of ``feed_snapshots``, so any load run takes them as they are.
    """
    write_partitions(fetch_feeds(registry, fetched_at, batch_id, timeout=timeout), path, "batch_id")
    return landed_feeds(registry.sparkSession, path, batch_id)


def landed_feeds(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The responses that ``land_feeds`` stored for one run."""
    landed = spark.read.schema(FETCH_SCHEMA).parquet(path).where(F.col("batch_id") == batch_id)
    return landed.select(*FEED_SNAPSHOTS.names, "url", "error")


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10000, mode: str = "append") -> None:
    """Copy a star table or mart into a relational warehouse over JDBC, in batched inserts."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)
