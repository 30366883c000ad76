"""Exact integer arithmetic for means of surrogate ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(total: Column, count: Column) -> Column:
    """``round(total / count)`` with halves away from zero, computed exactly in integers.

    A floating or fixed-scale mean can round 2.49999.. up to 3; integer division
    cannot. Null when ``count`` is 0.
    """
    t = total.cast("decimal(38,0)")
    c = count.cast("decimal(38,0)")
    magnitude = F.call_function("div", F.abs(t) * 2 + c, c * 2)
    return F.when(count > 0, F.when(t < 0, -magnitude).otherwise(magnitude).cast("bigint"))
