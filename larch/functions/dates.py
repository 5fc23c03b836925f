"""Date column builders: layout clean-up, business days, ages, rendering."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Monday, the origin for counting weekdays in closed form.
_MONDAY = "1970-01-05"


def _ymd(y: Column, m: Column, d: Column) -> Column:
    """A date from integer parts, or null when they name no calendar day."""
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.try_to_date(text, "yyyy-MM-dd")


def standardize_date(c: Column) -> Column:
    """Parse dates typed in mixed layouts.

    Blanks are trimmed and '/' or '.' become '-'. Layouts are tried in order:
    yyyy-M-d, d-M-yyyy, M-d-yyyy, M-d-yy (years 2000-2099); ``yyyy`` is exactly
    four digits and ``yy`` exactly two. Anything else is null.
    """
    s = F.translate(F.trim(c), "/.", "--")
    parts = F.split(s, "-")
    p0, p1, p2 = (F.element_at(parts, i) for i in (1, 2, 3))
    shaped = s.rlike(r"^[0-9]+-[0-9]+-[0-9]+$")

    def num(p: Column) -> Column:
        return F.when(F.length(p) <= 9, p.try_cast("int"))

    first4 = F.length(p0) == 4
    last4 = F.length(p2) == 4
    last2 = F.length(p2) == 2
    candidates = [
        F.when(first4, _ymd(num(p0), num(p1), num(p2))),
        F.when(last4, _ymd(num(p2), num(p1), num(p0))),
        F.when(last4, _ymd(num(p2), num(p0), num(p1))),
        F.when(last2, _ymd(num(p2) + 2000, num(p0), num(p1))),
    ]
    return F.when(shaped, F.coalesce(*candidates))


def _weekdays_before(d: Column) -> Column:
    """Number of Monday-Friday dates from the origin up to, not including, ``d``."""
    n = F.datediff(d, F.lit(_MONDAY))
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def business_days(start: Column, end: Column,
                  holidays: Sequence[dt.date | str] = ()) -> Column:
    """Weekdays from ``start`` to ``end`` inclusive, less weekday holidays in range.

    Closed form, no per-day rows: 0 when start is after end, null when either
    is null. Each holiday counts once.
    """
    count = F.greatest(F.lit(0), _weekdays_before(F.date_add(end, 1)) - _weekdays_before(start))
    if holidays:
        days = F.array_distinct(F.array(*[F.lit(str(h)).cast("date") for h in holidays]))
        off = F.size(F.filter(days, lambda h: (h >= start) & (h <= end)
                              & ~F.dayofweek(h).isin(1, 7)))
        count = F.greatest(F.lit(0), count - off)
    return F.when(start.isNotNull() & end.isNotNull(), count.cast("int"))


def whole_years(birth: Column, on: Column) -> Column:
    """Completed years from ``birth`` to ``on`` (an unfinished year does not count)."""
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth)))
    return (F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def to_minute(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm`` (seconds dropped, not rounded)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm")


def days_between(start: Column, end: Column, absolute: bool = False) -> Column:
    """Signed (or absolute) days from ``start`` to ``end``."""
    d = F.datediff(end, start)
    return F.abs(d) if absolute else d


def whole_days_between(start_ts: Column, end_ts: Column) -> Column:
    """Whole days (floor) between two timestamps without zone, whatever the session's time zone."""
    gap = end_ts.cast("timestamp_ntz") - start_ts.cast("timestamp_ntz")
    days = F.extract(F.lit("DAY"), gap)
    return F.when(gap < F.expr("INTERVAL '1' DAY") * days, days - 1).otherwise(days).cast("int")
