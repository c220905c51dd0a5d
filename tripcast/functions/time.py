"""Time helpers that do not depend on the session time zone.

Weather times are instants (``timestamp``); trip times are wall-clock values
(``timestamp_ntz``). Functions such as ``hour`` or ``to_date`` read an instant
in the session zone, so a job run with another zone would move readings into
other slots. These helpers go through epoch microseconds instead and always
give UTC (or an explicit offset) wall-clock values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date-time: date, 'T' or space, hours and minutes, optional
# seconds and fraction, optional 'Z' or +hh:mm / -hh:mm offset.
ISO_DATETIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"
)
OFFSET_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:?\d{2})$"
PLAIN_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock(instant: Column, offset_seconds: Column | int = 0) -> Column:
    """The wall-clock time (``timestamp_ntz``) of an instant at a fixed offset
    from UTC; offset 0 gives UTC."""
    micros = F.unix_micros(instant)
    if not isinstance(offset_seconds, int) or offset_seconds:
        micros = micros + F.lit(offset_seconds).cast("bigint") * F.lit(1_000_000)
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def parse_iso_instant(text: Column) -> Column:
    """Parse ISO-8601 text to an instant, honouring its offset.

    Text that is not a date-time (wrong shape, impossible month or hour,
    blank) gives NULL. A value without an offset is read as UTC.
    """
    trimmed = F.trim(text)
    with_zone = F.when(
        trimmed.rlike(OFFSET_SUFFIX_PATTERN), trimmed
    ).otherwise(F.concat(trimmed, F.lit("Z")))
    return F.when(
        trimmed.rlike(ISO_DATETIME_PATTERN), F.try_to_timestamp(with_zone)
    )


def parse_utc_text(text: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' text as a UTC instant; anything else is NULL."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(PLAIN_UTC_PATTERN),
        F.try_to_timestamp(F.concat(F.regexp_replace(trimmed, " ", "T"), F.lit("Z"))),
    )


def utc_hour(instant: Column) -> Column:
    """Hour of day 0-23 of an instant in UTC."""
    return F.hour(wall_clock(instant))


def utc_weekday(instant: Column, sunday: int = 1) -> Column:
    """Weekday of an instant in UTC, numbered from ``sunday`` (1: 1-7, 0: 0-6)."""
    return F.dayofweek(wall_clock(instant)) - F.lit(1 - sunday)


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(wall_clock(instant))


def utc_hour_start(instant: Column) -> Column:
    """The instant truncated to its whole UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_micros(instant) / F.lit(3_600_000_000)) * F.lit(3600)
    )


def utc_fields(instant: Column) -> dict[str, Column]:
    """Year, month, day, hour, minute, second and microsecond of an instant
    in UTC, as integers.

    Text is built from these rather than with ``date_format``, which reads a
    wall-clock value through the session zone and would move a UTC time that
    the session zone skips (a daylight-saving gap) by an hour.
    """
    clock = wall_clock(instant)
    return {
        "year": F.year(clock),
        "month": F.month(clock),
        "day": F.dayofmonth(clock),
        "hour": F.hour(clock),
        "minute": F.minute(clock),
        "second": F.second(clock),
        "micros": F.pmod(F.unix_micros(instant), F.lit(1_000_000)),
    }


def utc_text(instant: Column, template: str, *fields: str) -> Column:
    """``format_string(template, fields...)`` over the instant's UTC fields,
    e.g. ``utc_text(ts, "%04d-%02d", "year", "month")``."""
    parts = utc_fields(instant)
    return F.format_string(template, *[parts[name] for name in fields])
