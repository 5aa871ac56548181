"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in microseconds. Avoids ``timestampdiff``, which uses the session time zone."""
    return ((end - start).cast("decimal(19,6)") * MICROS_PER_SECOND).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional days."""
    return micros_between(start, end) / MICROS_PER_DAY


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_ntz_literal(_EPOCH), timestamp)


def from_epoch_micros(micros: int) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz`` literal."""
    return timestamp_ntz_literal(_EPOCH + timedelta(microseconds=micros))


def day_of(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(column).cast("date")
