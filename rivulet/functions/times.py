"""Reading event times that arrive as text.

Times are UTC wall-clock text ``yyyy-MM-dd HH:mm:ss``, sometimes with a fraction of a second. Anything
else (other separators, junk, impossible dates) reads as null instead of failing the job, so ANSI mode can
stay on. The result is an instant (``timestamp``) that does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact layouts accepted: seconds, optionally followed by a dot and 1 to 6 fraction digits.
SECONDS_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
FRACTION_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock_ts(text: Column | str, fraction: bool = True) -> Column:
    """Parse UTC wall-clock text to a timestamp; null when the text is not an exact, real time.

    The layout is checked first, so a cast can read the time, which takes far less work than a formatter with a pattern.
    """
    t = _col(text)
    layout = FRACTION_LAYOUT if fraction else SECONDS_LAYOUT
    return F.when(t.rlike(layout), F.concat(t, F.lit("Z")).try_cast("timestamp"))


def wall_clock_date(text: Column | str, fraction: bool = True) -> Column:
    """Calendar date of UTC wall-clock text, null when the text is not a readable time."""
    t = _col(text)
    return F.when(wall_clock_ts(t, fraction).isNotNull(), F.to_date(F.substring(t, 1, 10)))


def month_start(text: Column | str, fraction: bool = True) -> Column:
    """First day of the calendar month of UTC wall-clock text."""
    return F.trunc(wall_clock_date(text, fraction), "month")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def epoch_floor(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` length holding the instant ``ts``.

    Equal to ``window(ts, ...).start`` for tumbling windows, but usable several times in one projection.
    """
    micros = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / micros) * micros)
