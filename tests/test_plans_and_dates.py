"""Plans stay JVM-side; the pubDate rule holds on generated texts."""

import contextlib
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedstar.functions.dates import parse_pubdate_columns, weekday_token
from feedstar.plans import jobs
from tests import brute

QUERY_JOBS = [
    "category_totals", "category_recent", "source_totals", "source_recent", "daily_average", "recent_average",
    "daily_counts", "weekday_counts", "recent_facts", "first_day", "weekday_mismatches", "category_site_day_counts",
    "approx_daily_volume_quantiles", "mart_category_summary", "mart_category_summary_active_days",
    "mart_category_source", "mart_peak_day", "mart_weekday", "mart_category_report",
    "mart_category_report_by_site_name", "mart_category_summary_as_written", "mart_category_source_as_written",
    "mart_peak_day_as_written", "mart_weekday_as_written", "map_categories", "bucket_unknown", "unify_categories",
    "compare_rule_copies", "category_frequencies", "label_encode", "parse_pubdate", "quarantine_staged_items",
    "dedup_items", "unseen_items", "item_fingerprint", "profile_columns", "read_staging", "sample_items",
    "approx_distinct_titles", "publication_lag_report", "build_category_dimension", "build_site_dimension",
    "encode_keys", "assign_fact_ids", "scan_star_labeled", "preview_rows", "find_orphans", "check_constraints",
    "read_registry", "parse_items", "raw_items", "quarantine_items", "take_until_cursor", "snapshot_cursors",
    "advance_cursors", "feed_fetch_report", "snapshot_item_counts",
]


@pytest.mark.parametrize("name", QUERY_JOBS)
def test_no_python_in_query_plans(spark, odd, name):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        getattr(jobs, name)(spark, odd).explain("formatted")
    plan = buf.getvalue()
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan, marker


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec", "jan", "Foo"]
SPACE = st.sampled_from([" ", "  ", "\t", " \n "])


@st.composite
def pubdates(draw):
    day = draw(st.integers(0, 40))
    text = (
        draw(st.sampled_from(["Mon", "Tue", "Sun", "Xyz", ""])) + draw(st.sampled_from([",", ", ", ",  ", ""]))
        + draw(st.sampled_from(["", "0"])) + str(day) + draw(SPACE) + draw(st.sampled_from(MONTHS)) + draw(SPACE)
        + str(draw(st.integers(1999, 2031))) + draw(SPACE)
        + f"{draw(st.integers(0, 25)):02d}:{draw(st.integers(0, 61)):02d}"
        + draw(st.sampled_from(["", ":00", ":59", ":60", ":7"]))
        + draw(st.sampled_from(["", " +0300", " GMT", "  +0000", " a b", " "]))
    )
    return draw(st.sampled_from(["", " "])) + text


@settings(max_examples=3, deadline=None)
@given(st.lists(pubdates(), min_size=50, max_size=120))
def test_pubdate_rule_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    ts, ok = parse_pubdate_columns(F.col("p"))
    got = [(r["p"], r["ts"], r["ok"], r["w"]) for r in df.select("p", ts.alias("ts"), ok.alias("ok"),
                                                                  weekday_token(F.col("p")).alias("w")).collect()]
    for p, t, valid, w in got:
        want = brute.parse_pubdate(p)
        assert t == want, p
        assert valid == (want is not None)
        assert w == brute.weekday_token(p)
