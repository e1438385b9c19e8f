"""Event-time column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation, and none depends on the session time zone: created_time text
is read as UTC by appending an explicit offset, and ticks and windows are
computed from epoch seconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachflow.settings import SLIDE_SECONDS, TICK_SECONDS, TIME_PATTERN, WINDOW_SECONDS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as UTC; NULL unless it has exactly that
    form and names a real calendar time (2024-02-30 is NULL)."""
    text = _col(text)
    return F.when(
        text.rlike(TIME_PATTERN),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )


def epoch_seconds(ts) -> Column:
    return F.unix_seconds(_col(ts))


def tick_of(ts, tick_seconds: int = TICK_SECONDS) -> Column:
    """Index of the tumbling tick holding ``ts``: floor(epoch seconds / tick)."""
    return F.floor(epoch_seconds(ts) / F.lit(tick_seconds)).cast("long")


def tick_start(tick, tick_seconds: int = TICK_SECONDS) -> Column:
    """Start instant of a tick index."""
    return F.timestamp_seconds(_col(tick) * F.lit(tick_seconds))


def last_tick_start(window_end, tick_seconds: int = TICK_SECONDS) -> Column:
    """Start of the last tick inside a half-open window ending at ``window_end``."""
    last = F.floor((epoch_seconds(window_end) - F.lit(1)) / F.lit(tick_seconds)).cast("long")
    return tick_start(last, tick_seconds)


def sliding_window(ts, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> Column:
    """Spark's epoch-aligned half-open sliding window struct (start, end)."""
    return F.window(_col(ts), f"{length} seconds", f"{slide} seconds")


def shared_window_starts(t1, t2, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> Column:
    """Array of start indexes (in slides) of every window holding both instants.

    Window k is [k*slide, k*slide + length). It holds both times when
    k <= floor(min/slide) and k >= floor((max - length)/slide) + 1. An empty
    array when the two are ``length`` or more apart.
    """
    s1, s2 = epoch_seconds(t1), epoch_seconds(t2)
    lo = F.least(s1, s2)
    hi = F.greatest(s1, s2)
    k_hi = F.floor(lo / F.lit(slide)).cast("long")
    k_lo = (F.floor((hi - F.lit(length)) / F.lit(slide)) + F.lit(1)).cast("long")
    return F.when(k_lo <= k_hi, F.sequence(k_lo, k_hi)).otherwise(F.array().cast("array<bigint>"))


def window_bounds(k, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS):
    """(window_start, window_end) columns for a window start index."""
    start = F.timestamp_seconds(_col(k) * F.lit(slide))
    end = F.timestamp_seconds(_col(k) * F.lit(slide) + F.lit(length))
    return start.alias("window_start"), end.alias("window_end")


def utc_text(ts) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` in UTC, fraction dropped, whatever the
    session time zone."""
    secs = epoch_seconds(ts)
    day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
    in_day = secs - F.floor(secs / F.lit(86400)).cast("long") * F.lit(86400)
    hh = F.lpad(F.floor(in_day / F.lit(3600)).cast("string"), 2, "0")
    mm = F.lpad(F.floor((in_day % F.lit(3600)) / F.lit(60)).cast("string"), 2, "0")
    ss = F.lpad((in_day % F.lit(60)).cast("string"), 2, "0")
    return F.concat(day.cast("string"), F.lit(" "), hh, F.lit(":"), mm, F.lit(":"), ss)


def utc_date_text(ts) -> Column:
    """The UTC day of an instant as ``yyyy-MM-dd``."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / F.lit(86400)).cast("int")).cast("string")
