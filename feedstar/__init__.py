"""feedstar: a Spark-native news-feed warehouse.

It ingests publisher RSS feeds (full, incremental and streaming loads), keeps raw,
staging and warehouse layers, unifies each publisher's categories into one taxonomy,
maintains a deduplicated star schema with stable keys, and computes publication-volume
marts by category, source, day and weekday.

Subpackages:

- ``sources``: typed table readers, RSS splitting and parsing, feed fetching and the
  raw, staging and warehouse sinks.
- ``functions``: column expressions (publication-date parsing, weekday tokens,
  fingerprints, exact rounded means).
- ``operators``: DataFrame-to-DataFrame building blocks (taxonomy, cursors,
  deduplication, keys, metrics, marts, data quality, inspection).
- ``plans``: the load jobs (initial, incremental, rebuild) and the mart refresh, plus
  one job per named query that reads a folder of tables.
- ``streaming``: Structured Streaming versions of the loads and marts.
"""

__version__ = "0.1.0"
