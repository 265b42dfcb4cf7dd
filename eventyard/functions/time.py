"""Time bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def minute_start(ts: Column) -> Column:
    """The UTC minute containing ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_MINUTE)))


def seconds_to_reset(ts: Column) -> Column:
    """60 minus the whole seconds of ``ts`` within its minute (1 to 60)."""
    return (F.lit(60) - F.pmod(F.floor(F.unix_micros(ts) / MICROS_PER_SECOND), F.lit(60))).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def add_millis(ts: Column, millis: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + millis.cast("bigint") * 1000)


def add_seconds(ts: Column, seconds: int | Column) -> Column:
    if not isinstance(seconds, Column):
        seconds = F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(ts) + seconds.cast("bigint") * MICROS_PER_SECOND)
