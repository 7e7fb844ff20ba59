"""Time parsing and rendering, independent of the session time zone where it matters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000

# ISO-8601 calendar date, and date-time with optional fraction and offset
# (Z, +03, +0300 or +03:00).
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATE_TIME = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
)
# The same date-time with its offset required.
ISO_OFFSET_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def blank_to_null(text: Column) -> Column:
    """Empty text reads as missing."""
    return F.nullif(text, F.lit(""))


def is_iso_text(text: Column) -> Column:
    """Text is an ISO-8601 date or date-time."""
    return F.regexp_like(text, F.lit(ISO_DATE)) | F.regexp_like(text, F.lit(ISO_DATE_TIME))


def parse_instant(text: Column) -> Column:
    """ISO date or date-time text to a UTC instant, kept to the millisecond.

    Text without an offset is taken as UTC.  Null when the text is null,
    empty, not ISO-8601 or not a real date.
    """
    t = blank_to_null(text)
    return F.when(is_iso_text(t), F.date_trunc("millisecond", F.try_to_timestamp(t)))


def parse_offset_instant(text: Column) -> Column:
    """Like :func:`parse_instant`, but only date-times that name their offset."""
    t = blank_to_null(text)
    return F.when(F.regexp_like(t, F.lit(ISO_OFFSET_DATE_TIME)), F.date_trunc("millisecond", F.try_to_timestamp(t)))


def parse_date_midnight(text: Column) -> Column:
    """``YYYY-MM-DD`` text as that date at 00:00 without zone; null for any other text."""
    t = blank_to_null(text)
    return F.when(F.regexp_like(t, F.lit(ISO_DATE)), F.try_to_date(t, "yyyy-MM-dd").cast("timestamp_ntz"))


def parse_local_midnight(text: Column) -> Column:
    """ISO date or date-time text as its own date at 00:00 without zone.

    Null when the text is null, empty, not ISO-8601 or not a real date.
    """
    t = blank_to_null(text)
    timed = F.when(F.regexp_like(t, F.lit(ISO_DATE_TIME)), t.try_cast("timestamp_ntz"))
    return F.coalesce(parse_date_midnight(t), timed.cast("date").cast("timestamp_ntz"))


def is_bad_time_text(text: Column, parsed: Column) -> Column:
    """Text that is present and non-empty but did not parse."""
    return blank_to_null(text).isNotNull() & parsed.isNull()


def render_seconds(ts: Column) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` in the session zone, fraction cut."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
