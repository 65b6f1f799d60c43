"""Timestamps from the separate date and time text columns.

Rule: the date is a real calendar date ``yyyy-MM-dd`` and the time is
``HH:mm:ss`` (hour 00-23, minute and second 00-59), optionally followed by a
dot and digits, which are dropped, so every timestamp has whole seconds. Text
in any other form, or a NULL part, gives NULL. The text is UTC and the result
is a ``TIMESTAMP_NTZ``, so no session time zone ever shifts it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_TEXT = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?\z"
# A stored checkpoint: date and time with an optional fraction, cut to the microsecond.
MARK_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?\z"

TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_ts(date, time) -> Column:
    """Whole-second ``TIMESTAMP_NTZ`` of a date and a time column, NULL if malformed."""
    d, t = _col(date), _col(time)
    well_formed = d.rlike(DATE_TEXT) & t.rlike(TIME_TEXT)
    text = F.concat(d, F.lit(" "), F.substring(t, 1, 8))
    # try_cast yields NULL for impossible calendar dates such as 2023-02-30.
    return F.when(well_formed, text.try_cast("timestamp_ntz"))


def mark_ts(text) -> Column:
    """A checkpoint text ``yyyy-MM-dd HH:mm:ss[.ffffff]`` as ``TIMESTAMP_NTZ``."""
    t = _col(text)
    return F.when(t.rlike(MARK_TEXT), F.substring(t, 1, 26).try_cast("timestamp_ntz"))


def ntz(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from a ``datetime`` or ``yyyy-MM-dd HH:mm:ss[.f]`` text.

    The value goes through text, so neither the Python process's nor the
    session's time zone can shift it.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def ts_text(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp, as the scorer receives it."""
    return F.date_format(_col(ts), TEXT_FORMAT)
