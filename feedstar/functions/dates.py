"""Publication dates: RSS ``pubDate`` text to the publisher's wall clock.

Publishers print ``Www, d Mon yyyy HH:mm[:ss] [zone]``. The warehouse keeps the
printed wall clock and ignores the zone, so ``Fri, 30 Dec 2022 00:30:00 +0300``
stays on 30 December whatever the session time zone. The printed weekday token is
kept as it is, even when it contradicts the date.

Everything here is a built-in Spark expression: no Python runs per row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations used by RFC 822 dates, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# English weekday abbreviations, Monday first.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

# After white-space runs are collapsed: anything without a comma, a comma, a space,
# day, month, year, HH:mm with optional :ss, then an optional space-free zone token.
PUBDATE_PATTERN = (
    r"^[^,]*, (\d{1,2}) (" + "|".join(MONTHS) + r") (\d{4}) (\d{2}):(\d{2})(?::(\d{2}))?(?: \S+)?$"
)


def normalize_spaces(text: Column) -> Column:
    """White-space runs become one space; the ends are trimmed."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def weekday_token(pubdate: Column) -> Column:
    """The text before the first comma, untouched; null when there is no comma."""
    return F.when(F.instr(pubdate, ",") > 0, F.substring_index(pubdate, ",", 1))


def parse_pubdate_columns(pubdate: Column) -> tuple[Column, Column]:
    """(wall-clock timestamp_ntz or null, valid flag) for a pubDate text column.

    The timestamp is null when the text does not have the expected shape or names
    a date or time that does not exist (``31 Feb``, ``25:00``).
    """

    def clock(part: Column) -> Column:
        seconds = F.when(part[5] == "", F.lit(0)).otherwise(part[5].cast("int"))
        month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), part[1]).cast("int")
        day, year, hour, minute = (part[i].cast("int") for i in (0, 2, 3, 4))
        # make_timestamp rolls second 60 into the next minute; a printed :60 is invalid.
        return F.when(seconds < 60, F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds))

    def read(text: Column) -> Column:
        parts = F.split(F.regexp_replace(text, PUBDATE_PATTERN, "$1 $2 $3 $4 $5 $6"), " ")
        return F.when(F.regexp_like(text, F.lit(PUBDATE_PATTERN)), computed_once(parts, clock))

    ts = computed_once(normalize_spaces(pubdate), read)
    return ts, ts.isNotNull()


def pub_date(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp, with no zone shift."""
    return ts.cast("date")


def day_start(day: _dt.date) -> Column:
    """Midnight at the start of ``day`` as a timestamp_ntz literal, independent of any time zone."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def date_range_filter(ts: Column, first: _dt.date, last: _dt.date) -> Column:
    """``first <= date(ts) <= last`` written as a timestamp range.

    A range on the raw column reaches the Parquet scan as pushed filters, which a
    predicate on ``to_date(ts)`` would not.
    """
    return (ts >= day_start(first)) & (ts < day_start(last + _dt.timedelta(days=1)))


def not_after(ts: Column, as_of: _dt.date) -> Column:
    """``date(ts) <= as_of`` as a pushable timestamp bound."""
    return ts < day_start(as_of + _dt.timedelta(days=1))


def age_days(day: Column, as_of: _dt.date) -> Column:
    """Whole calendar days from ``day`` to ``as_of`` (negative for future days)."""
    return F.datediff(F.lit(as_of), day)


def weekday_of_date(ts: Column) -> Column:
    """English three-letter weekday of the timestamp's calendar date."""
    return F.date_format(ts, "EEE")


def run_stamp(ts: Column) -> Column:
    """Label of a run: day-month-year-hour-minute of its clock."""
    return F.date_format(ts, "dd-MM-yyyy-HH-mm")


def as_date(value: str | _dt.date) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)
