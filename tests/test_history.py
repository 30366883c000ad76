"""Outages of feeds and rules with a history, on rows made up for these tests."""

import datetime as dt

from feedstar.operators import taxonomy

DAY = [dt.datetime(2026, 12, d) for d in range(1, 10)]
NEWS = "<rss><channel><item><title>a & b</title></item></channel></rss>"


def test_categories_by_the_rules_in_force(spark):
    versions = spark.createDataFrame([("Bank", "Money", DAY[2]), ("Bank", None, DAY[4]), ("Bank", "Gone", DAY[6]), (None, "Money", DAY[0])], "alias string, target string, valid_from timestamp_ntz")
    allowed = spark.createDataFrame([("Money",), ("Bank",)], "name string")
    items = spark.createDataFrame([("Bank", DAY[1]), ("Bank", DAY[2]), ("Bank", DAY[5]), ("Bank", DAY[8]), ("bank", DAY[3]), (None, DAY[3])], "category string, fetched_at timestamp_ntz")
    got = {(r.category, r.fetched_at): (r.rule_from, r.unified) for r in taxonomy.unify_as_of(items, versions, allowed).collect()}
    assert got == {
        ("Bank", DAY[1]): (None, "Bank"), ("Bank", DAY[2]): (DAY[2], "Money"), ("Bank", DAY[5]): (DAY[4], "Bank"), ("Bank", DAY[8]): (DAY[6], taxonomy.CATCH_ALL),
        ("bank", DAY[3]): (None, taxonomy.CATCH_ALL), (None, DAY[3]): (None, taxonomy.CATCH_ALL),
    }
