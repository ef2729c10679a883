"""Calendar expressions in UTC: batch intervals, batch keys, hours and days.

The arithmetic works on epoch microseconds, so results do not depend on the
session time zone; only the batch-key text and its parsing use the session
zone, which the jobs set to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_or_name

BATCH_KEY_FORMAT = "yyyy-MM-dd_HH_mm_ss"
# Archive batch folders are named Tweets.<batch key>.csv.
BATCH_DIR_PATTERN = "^Tweets\\.(\\d{4}-\\d{2}-\\d{2}_\\d{2}_\\d{2}_\\d{2})\\.csv$"
MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def _floor_micros(ts: Column, step: int) -> Column:
    m = F.unix_micros(ts)
    return m - F.pmod(m, F.lit(step))


def interval_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned interval of the given length holding ts."""
    return F.timestamp_micros(_floor_micros(col_or_name(ts), seconds * 1_000_000))


def interval_end(ts: Column | str, seconds: int) -> Column:
    """End of the epoch-aligned interval of the given length holding ts."""
    step = seconds * 1_000_000
    return F.timestamp_micros(_floor_micros(col_or_name(ts), step) + F.lit(step))


def hour_of(ts: Column | str) -> Column:
    """ts truncated to its UTC hour."""
    return interval_start(ts, 3600)


def day_of(ts: Column | str) -> Column:
    """UTC calendar date of ts."""
    days = F.floor(F.unix_micros(col_or_name(ts)) / F.lit(MICROS["day"])).cast("int")
    return F.date_from_unix_date(days)


def batch_key(ts: Column | str) -> Column:
    """Batch label yyyy-MM-dd_HH_mm_ss of a batch time."""
    return F.date_format(col_or_name(ts), BATCH_KEY_FORMAT)


def batch_key_of_dir(batch_dir: Column | str) -> Column:
    """The yyyy-MM-dd_HH_mm_ss part of a Tweets.<key>.csv folder name, else null."""
    key = F.regexp_extract(col_or_name(batch_dir), BATCH_DIR_PATTERN, 1)
    return F.when(key != F.lit(""), key)


def batch_time_of_key(key: Column | str) -> Column:
    """Batch time encoded by a batch key, as UTC; null when it is not a valid time."""
    return F.try_to_timestamp(col_or_name(key), F.lit(BATCH_KEY_FORMAT))


def batch_time_of_dir(batch_dir: Column | str) -> Column:
    return batch_time_of_key(batch_key_of_dir(batch_dir))


def strict_date(text: Column | str) -> Column:
    """A yyyy-MM-dd date, null unless the text is exactly a real calendar date."""
    c = col_or_name(text)
    return F.when(c.rlike("^\\d{4}-\\d{2}-\\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def loose_date(text: Column | str) -> Column:
    """Year-month-day with 1- or 2-digit month and day, surrounding whitespace ignored.

    Null when the text is not a real calendar date.
    """
    c = F.regexp_replace(col_or_name(text), "^[\\t\\n\\x0B\\f\\r\\x1C-\\x1F ]+|[\\t\\n\\x0B\\f\\r\\x1C-\\x1F ]+$", "")
    return F.when(c.rlike("^\\d{4}-\\d{1,2}-\\d{1,2}$"), F.try_to_date(c, "yyyy-M-d"))
