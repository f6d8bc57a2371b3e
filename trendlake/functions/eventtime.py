"""Event time from the millisecond text that posts carry.

All conversions are done on integers and are independent of the session time zone:
dates are whole UTC days since the epoch and windows are aligned to the epoch.
"""

from pyspark.sql import Column, functions as F

# The last millisecond of the year 9999 UTC: the largest count a timestamp can hold.
MAX_EPOCH_MS = 253402300799999

MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000


def epoch_ms(text: Column) -> Column:
    """Epoch milliseconds as a long, or null.

    Only text made of ASCII digits alone (no sign, point, exponent or spaces) whose
    value is at most ``MAX_EPOCH_MS`` counts; anything else, overflowing text included,
    is null instead of an error, so one bad post never stops a job.
    """
    ms = F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("long"))
    return F.when(ms <= F.lit(MAX_EPOCH_MS), ms)


def ms_to_timestamp(ms: Column) -> Column:
    """Timestamp of an epoch-millisecond long."""
    return F.timestamp_millis(ms)


def epoch_ms_to_timestamp(text: Column) -> Column:
    """Event time of millisecond text, fraction kept; null when the text is not valid."""
    return ms_to_timestamp(epoch_ms(text))


def ms_to_date(ms: Column) -> Column:
    """UTC date of an epoch-millisecond long."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def epoch_ms_to_date(text: Column) -> Column:
    """UTC date of millisecond text; null when the text is not valid."""
    return ms_to_date(epoch_ms(text))


def epoch_ms_to_window_start_ms(ms: Column, size_ms: int) -> Column:
    """Start, in epoch milliseconds, of the epoch-aligned window of ``size_ms`` holding ``ms``."""
    return ms - F.pmod(ms, F.lit(size_ms))


def timestamp_to_epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncating microseconds."""
    return F.unix_millis(ts)


def timestamp_to_date(ts: Column) -> Column:
    """UTC date of a timestamp, whatever the session time zone."""
    us = F.unix_micros(ts)
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(US_PER_DAY))) / F.lit(US_PER_DAY)).cast("int"))


def truncate_timestamp(ts: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ts`` (a UTC hour for one hour)."""
    us = F.unix_micros(ts)
    size_us = size_ms * 1000
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))
