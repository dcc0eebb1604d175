"""Strict, zone-free parsing of the feeds' text times.

Each format is checked with an anchored pattern (``\\z``: not even a line break may follow), and the captured parts are
assembled with ``try_make_timestamp_ntz``. The wall-clock value is therefore
never shifted by the session time zone (no daylight-saving gaps), and an
impossible date such as 30 February yields null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor trip and ping times: MM-dd-yyyy HH:mm:ss, every field zero-padded.
VENDOR_TIME = r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2}):(\d{2})\z"
# Year-first times seen in some trip records: yyyy-MM-dd HH:mm:ss.
ISO_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
# E-hail request times: M/d/yyyy H:mm with optional :ss.
APP_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?\z"


def _assemble(year: Column, month: Column, day: Column, hour: Column, minute: Column,
              second: Column) -> Column:
    in_range = (hour < 24) & (minute < 60) & (second < 60)
    return F.when(in_range, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def _fixed(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).cast("int")


def parse_vendor_time(text: Column) -> Column:
    """MM-dd-yyyy HH:mm:ss as timestamp_ntz, null unless it matches exactly and is real.

    One pattern test, then fixed-position substrings: cheaper than a capture
    per field on a feed of billions of rows.
    """
    return F.when(
        text.rlike(VENDOR_TIME),
        _assemble(_fixed(text, 7, 4), _fixed(text, 1, 2), _fixed(text, 4, 2),
                  _fixed(text, 12, 2), _fixed(text, 15, 2), _fixed(text, 18, 2)),
    )


def parse_iso_time(text: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss as timestamp_ntz, null unless it matches exactly and is real."""
    return F.when(
        text.rlike(ISO_TIME),
        _assemble(_fixed(text, 1, 4), _fixed(text, 6, 2), _fixed(text, 9, 2),
                  _fixed(text, 12, 2), _fixed(text, 15, 2), _fixed(text, 18, 2)),
    )


def parse_app_time(text: Column) -> Column:
    """M/d/yyyy H:mm[:ss] as timestamp_ntz, null unless it matches and is real."""
    parts = F.split(text, "[/ :]")
    second = F.coalesce(F.get(parts, 5).cast("int"), F.lit(0))
    return F.when(
        text.rlike(APP_TIME),
        _assemble(F.get(parts, 2).cast("int"), F.get(parts, 0).cast("int"),
                  F.get(parts, 1).cast("int"), F.get(parts, 3).cast("int"),
                  F.get(parts, 4).cast("int"), second),
    )


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return (c.isNotNull() & ~F.isnan(c) & (c != F.lit(float("inf")))
            & (c != F.lit(float("-inf"))))


# Zone-free truncation. date_trunc and date_format read a timestamp_ntz through
# the session time zone; building the result from its calendar parts keeps
# the wall clock and the timestamp_ntz type whatever the session zone is.

def hour_start(ts: Column) -> Column:
    """The timestamp_ntz truncated to its hour."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def minute_start(ts: Column) -> Column:
    """The timestamp_ntz truncated to its minute."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                                F.lit(0))


def month_label(ts: Column) -> Column:
    """yyyy-MM of a timestamp_ntz."""
    return F.concat_ws("-", F.year(ts).cast("string"), F.lpad(F.month(ts).cast("string"), 2, "0"))


def wall_seconds(ts: Column) -> Column:
    """Seconds of the wall clock since 1970, for differences that no time zone shifts."""
    return (F.unix_date(ts.cast("date")).cast("bigint") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
            + F.second(ts))
