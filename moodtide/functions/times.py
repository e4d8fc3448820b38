"""Parsing of free-text creation times, independent of the session time zone. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"^(?!0000)\d{4}"
_STARTS_WITH_DATE = _YEAR + r"(?:-\d\d?(?:-\d\d?(?:[ T]|\z)|\z)|\z)"
_DATE_AND_TIME = _YEAR + r"-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_OFFSET_LENGTH = len("+00:00")
_MICROS_PER_HOUR = 3_600_000_000


def parse_local_date(created_at: Column | str) -> Column:
    """Parse the date as written, without time zone conversion. A bare year or month resolves to its first day."""
    value = F.trim(created_at)
    return F.when(value.rlike(_STARTS_WITH_DATE), value.try_cast("date"))


def parse_utc_timestamp(created_at: Column | str) -> Column:
    """Parse a full ISO date and time into a timestamp. A value without a time zone is treated as UTC."""
    value = F.trim(created_at)
    # Subtract the offset manually, because Spark does not parse offsets beyond 18 hours.
    offset = F.right(value, F.lit(_OFFSET_LENGTH)).try_cast("interval hour to minute")
    adjusted_ts = (
        _parse_as_utc(F.left(value, F.length(value) - _OFFSET_LENGTH)) - offset
    )
    utc_ts = F.when(
        value.rlike(rf"{_DATE_AND_TIME}Z?\z"),
        _parse_as_utc(F.substring_index(value, "Z", 1)),
    )
    return utc_ts.when(value.rlike(rf"{_DATE_AND_TIME}{_OFFSET}\z"), adjusted_ts)


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate to the UTC hour. ``date_trunc`` uses the session time zone, which may have a half-hour offset."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def more_than_hours_after(
    end_ts: Column | str, start_ts: Column | str, hours: int
) -> Column:
    """Return whether the elapsed time from ``start_ts`` to ``end_ts`` exceeds ``hours``."""
    return F.unix_micros(end_ts) - F.unix_micros(start_ts) > hours * _MICROS_PER_HOUR


def _parse_as_utc(datetime_str: Column) -> Column:
    return F.concat(datetime_str, F.lit("Z")).try_cast("timestamp_ltz")
