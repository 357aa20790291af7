"""Time expressions: UTC days and months, date spans and fixed-length periods.

Days and months are derived from the epoch value of the instant, so they are
UTC whatever the session time zone is.  Span bounds are literal instants, so
Catalyst folds them and pushes the range down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
EPOCH = dt.date(1970, 1, 1)

END_BOUNDS = ("midnight", "day")


def as_date(value) -> dt.date:
    """Accept a ``date``, ``datetime`` or ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def check_span(start, end) -> tuple[dt.date, dt.date]:
    """Validate a span and return it as dates; start must not be after end."""
    s, e = as_date(start), as_date(end)
    if s > e:
        raise ValueError(f"span start {s} is after its end {e}")
    return s, e


def instant(day: dt.date) -> Column:
    """00:00 UTC of ``day`` as a timestamp literal."""
    seconds = (as_date(day) - EPOCH).days * 86_400
    return F.timestamp_seconds(F.lit(seconds))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, independent of the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """The UTC calendar month of an instant as ``yyyy-MM``."""
    return F.date_format(utc_day(ts), "yyyy-MM")


def in_span(ts: Column | str, start, end, end_bound: str = "midnight") -> Column:
    """Rows posted inside the span ``start``..``end``.

    ``end_bound='midnight'`` keeps ``start 00:00 <= ts <= end 00:00``: the
    archive's historical rule, under which the end day only counts at
    midnight.  ``end_bound='day'`` keeps the whole end day
    (``ts < end + 1 day``).
    """
    if end_bound not in END_BOUNDS:
        raise ValueError(f"end_bound must be one of {END_BOUNDS}")
    s, e = check_span(start, end)
    ts = F.col(ts) if isinstance(ts, str) else ts
    lower = ts >= instant(s)
    if end_bound == "midnight":
        return lower & (ts <= instant(e))
    return lower & (ts < instant(e + dt.timedelta(days=1)))


def months_between_days(start, end) -> list[str]:
    """The ``yyyy-MM`` months that a span touches, in order."""
    s, e = check_span(start, end)
    out, y, m = [], s.year, s.month
    while (y, m) <= (e.year, e.month):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_range(start, end) -> tuple[dt.date, dt.date]:
    """First day of the start month and first day after the end month."""
    s, e = check_span(start, end)
    first = s.replace(day=1)
    nxt = dt.date(e.year + (e.month == 12), 1 if e.month == 12 else e.month + 1, 1)
    return first, nxt


def period_count(start, end, days: int) -> int:
    """Number of ``days``-long periods that cover the span (the last may be short)."""
    if int(days) < 1:
        raise ValueError("days must be at least 1")
    s, e = check_span(start, end)
    n_days = (e - s).days + 1
    return -(-n_days // int(days))


def period_index(ts: Column | str, start, days: int) -> Column:
    """0-based index of the ``days``-long period (from ``start`` 00:00 UTC) holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    origin = (as_date(start) - EPOCH).days * MICROS_PER_DAY
    return F.floor((F.unix_micros(ts) - F.lit(origin)) / F.lit(int(days) * MICROS_PER_DAY))


def period_end_day(index: Column, start, end, days: int) -> Column:
    """Last day of period ``index``: ``min(start + (i+1)*days - 1, end)``."""
    s, e = check_span(start, end)
    last = F.date_add(F.lit(s), (index * int(days) + int(days) - 1).cast("int"))
    return F.least(last, F.lit(e))


def period_start_day(index: Column, start, days: int) -> Column:
    return F.date_add(F.lit(as_date(start)), (index * int(days)).cast("int"))


def in_period(ts: Column | str, index: Column, start, end, days: int,
              end_bound: str = "midnight") -> Column:
    """Whether ``ts`` lies inside its period under the chosen end bound.

    With ``'midnight'`` a period keeps ``period_end 00:00`` and nothing later
    that day, which is the archive's historical rule; ``'day'`` keeps the whole
    last day of each period.
    """
    if end_bound not in END_BOUNDS:
        raise ValueError(f"end_bound must be one of {END_BOUNDS}")
    ts = F.col(ts) if isinstance(ts, str) else ts
    end_day = period_end_day(index, start, end, days)
    end_micros = F.unix_date(end_day).cast("long") * F.lit(MICROS_PER_DAY)
    if end_bound == "midnight":
        return F.unix_micros(ts) <= end_micros
    return F.unix_micros(ts) < end_micros + F.lit(MICROS_PER_DAY)
