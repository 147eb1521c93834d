"""Exchange time helpers: local timestamps, regular trading hours, weekdays and half-hour slots.

Local timestamps use ``timestamp_ntz``, so they are independent of the Spark session and system time zones.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from barloom.functions.frames import with_columns, comma_join

EXCHANGE_ZONE = "America/New_York"
OPEN_MINUTE = 9 * 60 + 30
CLOSE_MINUTE = 16 * 60
OPEN_HOUR = 9
FULL_HOURS = range(10, 16)

# A cutoff is the as-of time of a feature snapshot: every half hour from 10:00 to 15:30.
FIRST_CUTOFF = time(10, 0)
LAST_CUTOFF = time(15, 30)
SLOT_MINUTES = 30
SLOTS_PER_DAY = 12

MINUTE_MILLIS = 60_000
DAY_MILLIS = 86_400_000
FIRST_MILLIS = -62_135_596_800_000  # start of year 1
LAST_MILLIS = 253_402_300_799_999  # end of year 9999
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_LOCAL_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_EPOCH_WEEKDAY = 3  # 1970-01-01 was a Thursday

# Indices of the trading session's half hours within a week starting on Thursday. A membership test against these
# needs only one time zone conversion.
_SESSION_HALF_HOURS = [
    ((weekday - _EPOCH_WEEKDAY) % 7 * 24 * 60 + minute) // SLOT_MINUTES
    for weekday in range(5)
    for minute in range(OPEN_MINUTE, CLOSE_MINUTE, SLOT_MINUTES)
]


def datetime_literal(moment: date | datetime) -> str:
    """Return a SQL ``DATE`` or ``TIMESTAMP_NTZ`` literal."""
    return (
        f"TIMESTAMP_NTZ '{moment}'"
        if isinstance(moment, datetime)
        else f"DATE '{moment}'"
    )


def date_array(dates: Iterable[date]) -> str:
    """Return SQL for an array of dates, which may be empty."""
    return f"CAST(array({comma_join(map(datetime_literal, dates))}) AS ARRAY<DATE>)"


def to_epoch_millis(local_dt: datetime) -> int:
    """Convert an exchange-local datetime to epoch milliseconds."""
    return (local_dt.replace(tzinfo=ZoneInfo(EXCHANGE_ZONE)) - _EPOCH) // timedelta(
        milliseconds=1
    )


def to_exchange_datetime(epoch_millis: int) -> datetime:
    """Convert epoch milliseconds to a naive exchange-local datetime."""
    return (
        (_EPOCH + timedelta(milliseconds=epoch_millis))
        .astimezone(ZoneInfo(EXCHANGE_ZONE))
        .replace(tzinfo=None)
    )


def epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01, matching Spark's ``unix_date``."""
    return day.toordinal() - _EPOCH.toordinal()


def _local_millis(epoch_millis: str) -> str:
    utc_ts = f"timestamp_millis(if({epoch_millis} BETWEEN {FIRST_MILLIS} AND {LAST_MILLIS}, {epoch_millis}, NULL))"
    return f"unix_millis(from_utc_timestamp({utc_ts}, '{EXCHANGE_ZONE}'))"


def exchange_time(epoch_millis: str) -> str:
    """Return SQL for the exchange-local timestamp, which is null outside the years 1 to 9999."""
    return (
        f"timestampadd(MILLISECOND, {_local_millis(epoch_millis)}, {_LOCAL_EPOCH_SQL})"
    )


def exchange_date(epoch_millis: str) -> str:
    """Return SQL for the exchange-local date."""
    return (
        f"date_from_unix_date(int(floor({_local_millis(epoch_millis)} / {DAY_MILLIS})))"
    )


def exchange_minute(epoch_millis: str) -> str:
    """Return SQL for the minutes since midnight in exchange time."""
    return f"int(pmod({_local_millis(epoch_millis)}, {DAY_MILLIS}) div {MINUTE_MILLIS})"


def exchange_hour(epoch_millis: str) -> str:
    """Return SQL for the hour of day in exchange time."""
    return f"int({exchange_minute(epoch_millis)} div 60)"


def in_session(epoch_millis: str) -> str:
    """Return a SQL predicate for regular trading hours: weekdays from 09:30 (inclusive) to 16:00 (exclusive)."""
    half_hour = f"int(pmod({_local_millis(epoch_millis)}, {7 * DAY_MILLIS}) div {SLOT_MINUTES * MINUTE_MILLIS})"
    return f"({half_hour} IN ({comma_join(_SESSION_HALF_HOURS)}))"


def exchange_clock(epoch_millis: str) -> dict[str, str]:
    """Return SQL for the exchange-local ``ts``, ``date``, ``hour``, ``minute`` and ``day_of_week`` (Monday is 0)."""
    return {
        "ts": exchange_time(epoch_millis),
        "date": exchange_date(epoch_millis),
        "hour": exchange_hour(epoch_millis),
        "minute": f"{exchange_minute(epoch_millis)} % 60",
        "day_of_week": f"weekday({exchange_date(epoch_millis)})",
    }


def bucket_start(bucket_minutes: object) -> str:
    """Return SQL that floors a row's ``hour`` and ``minute`` to the start of its bucket, in minutes since midnight."""
    return f"((hour * 60 + minute) div {bucket_minutes} * {bucket_minutes})"


def at_hour(day: str, hour: str) -> str:
    """Return SQL for the local timestamp at the start of ``hour`` on ``day``."""
    return f"timestampadd(HOUR, {hour}, CAST({day} AS TIMESTAMP_NTZ))"


def hour_start(moment: datetime) -> datetime:
    """Truncate a datetime to the hour."""
    return moment.replace(minute=0, second=0, microsecond=0)


def week_start(day: str) -> str:
    """Return SQL for the Monday on or before a date."""
    return f"date_sub({day}, weekday({day}))"


def weekday_number(day: str) -> str:
    """Return SQL for a consecutive weekday index. Saturday and Sunday map to the preceding Friday."""
    return f"(int(floor((unix_date({day}) + {_EPOCH_WEEKDAY}) / 7)) * 5 + least(weekday({day}), 4))"


def add_weekdays(day: str, count: int) -> str:
    """Return SQL that adds ``count`` weekdays to a date. Holidays are not skipped."""
    offset = f"(least(weekday({day}), 4) + {count})"
    return f"date_add({week_start(day)}, int({offset} + 2 * ({offset} div 5)))"


def slot_at_or_before(moment: datetime) -> int:
    """Return the slot index of the latest cutoff at or before ``moment``. Every calendar day has twelve slots."""
    elapsed = moment - datetime.combine(moment.date(), FIRST_CUTOFF)
    slot_of_day = max(
        -1, min(SLOTS_PER_DAY - 1, elapsed // timedelta(minutes=SLOT_MINUTES))
    )
    return epoch_day(moment) * SLOTS_PER_DAY + slot_of_day


def slot_at_or_after(moment: datetime) -> int:
    """Return the slot index of the earliest cutoff at or after ``moment``."""
    return slot_at_or_before(moment - timedelta.resolution) + 1


def slot_after(day: str, hour: str, minute: str) -> str:
    """Return SQL for the slot index of the first cutoff strictly after a time within the trading session."""
    return f"int(unix_date({day}) * {SLOTS_PER_DAY} + ({hour} * 60 + {minute} - {OPEN_MINUTE}) div {SLOT_MINUTES})"


def slot_day(slot: str) -> str:
    """Return SQL for the epoch day of a slot index, matching ``unix_date``."""
    return f"int(floor({slot} / {SLOTS_PER_DAY}))"


def slot_cutoff(slot: str) -> str:
    """Return SQL for the cutoff timestamp of a slot index."""
    minute = (
        f"{FIRST_CUTOFF.hour * 60} + pmod({slot}, {SLOTS_PER_DAY}) * {SLOT_MINUTES}"
    )
    return f"timestampadd(MINUTE, {slot_day(slot)} * {24 * 60}L + {minute}, {_LOCAL_EPOCH_SQL})"


def slot_name(cutoff: datetime) -> str:
    """Format a cutoff as the slot name under which its output is stored, such as ``15-30``."""
    return f"{cutoff:%H-%M}"


def with_slot_columns(df: DataFrame) -> DataFrame:
    """Add the ``date`` and ``slot`` name columns derived from ``cutoff``."""
    padded_parts = [
        f"lpad(string({part}(cutoff)), 2, '0')" for part in ("hour", "minute")
    ]
    return with_columns(
        df, date="to_date(cutoff)", slot=f"concat_ws('-', {', '.join(padded_parts)})"
    )


def with_hour_columns(df: DataFrame) -> DataFrame:
    """Add the ``date`` and ``hour`` columns derived from ``cutoff``."""
    return with_columns(df, date="to_date(cutoff)", hour="hour(cutoff)")
