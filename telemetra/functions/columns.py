"""Column builders: pure expressions that run inside whole-stage code generation.

They work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from telemetra import config

MICROS_PER_DAY = 86_400_000_000


def nan_to_null(c: str | Column) -> Column:
    """Treat NaN as missing."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Elapsed days from start to end, floored (negative spans floor downwards)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = F.timestamp_diff("MICROSECOND", s, e)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def add_fractional_days(ts: str | Column, days: str | Column) -> Column:
    """Timestamp plus a fractional number of days, to the microsecond."""
    t = F.col(ts) if isinstance(ts, str) else ts
    d = F.col(days) if isinstance(days, str) else days
    return F.timestamp_add("MICROSECOND", F.round(d * F.lit(MICROS_PER_DAY)).cast("bigint"), t)


def band(value: str | Column, bands: Sequence[tuple[float, str]], otherwise: str = config.HEALTHY) -> Column:
    """Map a number to the first label whose inclusive upper bound it meets; null stays null."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for bound, label in bands:
        expr = F.when(v <= bound, F.lit(label)) if expr is None else expr.when(v <= bound, F.lit(label))
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(otherwise)))


def clip(value: str | Column, low: float, high: float) -> Column:
    """Clip into [low, high]; a null stays null (unlike least/greatest, which skip nulls)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.isNull(), v).when(v < low, F.lit(low)).when(v > high, F.lit(high)).otherwise(v)


def cycle_urgency(rul_clipped: str | Column) -> Column:
    return band(rul_clipped, config.CYCLE_URGENCY_BANDS)


def calendar_urgency(rul_days: str | Column) -> Column:
    return band(rul_days, config.CALENDAR_URGENCY_BANDS)


def rul_category(rul_days: str | Column) -> Column:
    return band(rul_days, config.RUL_CATEGORY_BANDS)


def asymmetric_penalty(error: str | Column) -> Column:
    """Late predictions (error >= 0) cost exp(error/10) - 1, early ones exp(-error/13) - 1."""
    d = F.col(error) if isinstance(error, str) else error
    return F.when(d < 0, F.exp(-d / 13.0) - 1.0).otherwise(F.exp(d / 10.0) - 1.0)


def fixed_decimals(value: Column, digits: int) -> Column:
    """Plain decimal text (no grouping separators) rounded half away from zero."""
    return F.round(value.cast("decimal(38,10)"), digits).cast(f"decimal(38,{digits})").cast("string")


def in_range(c: str, low: float | None, high: float | None) -> Column:
    """Inclusive range test; a missing side is open.  Null or NaN fails."""
    v = F.col(c)
    cond = v.isNotNull() & ~F.isnan(v.cast("double"))
    if low is not None:
        cond = cond & (v >= low)
    if high is not None:
        cond = cond & (v <= high)
    return F.coalesce(cond, F.lit(False))


def ntz_literal(moment) -> Column:
    """A zone-free timestamp literal from a datetime, independent of the session time zone."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def json_object(text: Column, schema: str) -> Column:
    """Parse text that is exactly one JSON object; null for anything else, also for text after the object."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", strict)
    return F.when(F.ltrim(text).startswith("{") & (F.size(parsed) == 1), parsed[0])
