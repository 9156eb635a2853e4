"""Date and timestamp helpers.

Hours are in UTC, as are dates unless a time zone is given. These helpers use epoch arithmetic
instead of the session calendar, so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlens.functions.sql import any_of

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
ONE_DAY = timedelta(days=1)


def timestamp_literal(value: date | datetime) -> Column:
    """Build a timestamp literal, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit((value - EPOCH) // timedelta(microseconds=1)))


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` value recorded in UTC to a timestamp."""
    since_epoch = timestamp_ntz - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_seconds(since_epoch.cast("decimal(20, 6)"))


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to ``timestamp``, returning null on overflow."""
    return F.timestamp_micros(F.try_add(F.unix_micros(timestamp), F.lit(micros)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(F.floor(F.unix_millis(timestamp) / DAY_MS).cast("int"))


def local_date(timestamp: Column | str, timezone: str) -> Column:
    """Return the date of ``timestamp`` in ``timezone``. Day length varies at DST transitions."""
    return utc_date(
        timestamp if timezone == "UTC" else F.from_utc_timestamp(timestamp, timezone)
    )


def local_midnight(day: date, timezone: str) -> Column:
    """Return the start of ``day`` in ``timezone``, even if a DST transition skips 00:00."""
    return F.to_utc_timestamp(timestamp_literal(day), timezone)


def overlapping_days(days: Iterable[date], timezone: str) -> set[date]:
    """Return UTC dates that may share a day in ``timezone`` with any of ``days`` (UTC or local)."""
    offsets = (0,) if timezone == "UTC" else (-1, 0, 1)
    return {day + offset * ONE_DAY for day in days for offset in offsets}


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month containing ``timestamp``."""
    return F.trunc(utc_date(timestamp), "month")


def hour_number(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to hours since the epoch, rounded down."""
    return F.floor(F.unix_millis(timestamp) / HOUR_MS)


def hour_start(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of ``epoch_hour``."""
    return F.timestamp_millis(epoch_hour * HOUR_MS)


def hour_date(epoch_hour: Column) -> Column:
    """Return the UTC date of ``epoch_hour``."""
    return utc_date(hour_start(epoch_hour))


def is_on_the_hour(timestamp: Column | str) -> Column:
    """Check whether ``timestamp`` falls exactly on an hour boundary."""
    return F.unix_micros(timestamp) % (HOUR_MS * 1000) == 0


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + ONE_DAY * offset for offset in range((end - start).days + 1)]


def _merge_date_ranges(ranges: Iterable[tuple[date, date]]) -> list[list[date]]:
    """Merge overlapping or adjacent inclusive date ranges into half-open ranges."""
    merged: list[list[date]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end + ONE_DAY)
        else:
            merged.append([start, end + ONE_DAY])
    return merged


def within_days(timestamp: str, ranges: Iterable[tuple[date, date]]) -> Column:
    """Check whether ``timestamp`` falls within any of the inclusive date ``ranges``.

    Uses plain range predicates, which can be pushed down to the file scan to skip row groups.
    """
    column = F.col(timestamp)
    conditions = (
        (column >= timestamp_literal(start)) & (column < timestamp_literal(end))
        for start, end in _merge_date_ranges(ranges)
    )
    return any_of(conditions)


def within_dates(date_col: str, ranges: Iterable[tuple[date, date]]) -> Column:
    """Apply the same check as :func:`within_days` to a date column."""
    conditions = (
        (F.col(date_col) >= start) & (F.col(date_col) < end)
        for start, end in _merge_date_ranges(ranges)
    )
    return any_of(conditions)


def on_days(timestamp: str, days: Iterable[date]) -> Column:
    """Check whether ``timestamp`` falls on any of ``days``."""
    return within_days(timestamp, ((day, day) for day in days))
