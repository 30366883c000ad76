"""Broadcast a join side only when its size is proven small."""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension and taxonomy tables hold one row per category, site or alias. Up to
# this many rows they are shipped to every executor; beyond it the join falls
# back to a shuffle join chosen by Spark.
DIMENSION_BROADCAST_ROWS = 1_000_000

# Size checks already made in this application, keyed by the plan and the exact
# files it reads; new or rewritten files give a new key and a new count.
_CHECKED: OrderedDict = OrderedDict()
_CHECKED_LIMIT = 512


def _check_key(df: DataFrame, max_rows: int):
    files = tuple(sorted(df.inputFiles()))
    if not files:
        return None
    return (df.sparkSession.sparkContext.applicationId, df.semanticHash(), files, max_rows)


def is_small(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (counting at most ``max_rows + 1``)."""
    key = _check_key(df, max_rows)
    if key is not None and key in _CHECKED:
        _CHECKED.move_to_end(key)
        return _CHECKED[key]
    small = df.limit(max_rows + 1).count() <= max_rows
    if key is not None:
        _CHECKED[key] = small
        if len(_CHECKED) > _CHECKED_LIMIT:
            _CHECKED.popitem(last=False)
    return small


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap for stored
    dimension tables (Parquet answers counts from its footers), and its result is
    reused while the table's files stay the same.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a join side that is shuffled whatever Spark estimates, so it never passes through the driver.

    For sides with a row per item or snapshot, which grow with the input.
    """
    return df.hint("merge")


def spread(df: DataFrame) -> DataFrame:
    """Repartition round-robin to the cluster's parallelism when ``df`` has fewer partitions.

    For CPU-heavy per-row work (XML parsing, date parsing) on an input that the
    scan reads as a few large splits. A large input already arrives in at least
    that many partitions and is left as it is, so no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
