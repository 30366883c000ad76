import datetime as dt

from feedstar.operators import staging
from feedstar.sources.schemas import NEWS_ITEMS

AT = dt.datetime(2026, 12, 1, 6)


def test_only_rejected_items_are_compared_with_each_other(spark):
    rows = [(1, AT, "a", 0, None, "x", "Tue, 01 Dec 2026 10:00 +0300"), (1, AT, "a", 1, "t", "x", "Tue, 31 Feb 2026 10:00"), (1, AT, "a", 2, "t", "x", "Tue,  1 Dec 2026 10:00:59 ")]
    items = spark.createDataFrame(rows * 2, NEWS_ITEMS)
    found = staging.quarantine_staged_items(items)
    assert sorted((r["item_pos"], r["reason"]) for r in found.collect()) == [(0, "no_title"), (1, "bad_pubdate")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter")
