"""Receipt times: validation and wall-clock arithmetic.

Stored times are strings 'yyyy-MM-dd HH:mm:ss' of store wall-clock time
with no zone. Validation and every derived field work on the text itself,
so results never depend on the session time zone or its daylight-saving
changes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillpoint.schemas import TIME_FORMAT

# Exact shape of a stored time: four-digit year, two-digit fields.
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_time(ts: Column | str = "timestamp") -> Column:
    """True when the text is a real date and time written exactly as yyyy-MM-dd HH:mm:ss.

    False for null. Checks the shape, a real calendar date (year 0001 or
    later, the month's own number of days, leap years included), hours 00-23
    and minutes and seconds 00-59. Plain integer checks, no date parsing.
    """
    t = _col(ts)
    year = F.substring(t, 1, 4).cast("int")
    month = F.substring(t, 6, 2).cast("int")
    day = F.substring(t, 9, 2).cast("int")
    hour = F.substring(t, 12, 2).cast("int")
    minute = F.substring(t, 15, 2).cast("int")
    second = F.substring(t, 18, 2).cast("int")
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    month_days = (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    valid = F.when(
        t.rlike(TIME_SHAPE),
        (year >= 1)
        & month.between(1, 12)
        & (day >= 1)
        & (day <= month_days)
        & (hour <= 23)
        & (minute <= 59)
        & (second <= 59),
    ).otherwise(F.lit(False))
    return F.coalesce(valid, F.lit(False))


def is_bad_time(ts: Column | str = "timestamp") -> Column:
    """True when the time is null or not a valid yyyy-MM-dd HH:mm:ss time."""
    return ~is_valid_time(ts)


def hour_of_day(ts: Column | str = "timestamp", checked: bool = False) -> Column:
    """Wall-clock hour (int) of a valid time; null for anything else.

    ``checked=True`` skips the validity test for rows already filtered on it.
    """
    t = _col(ts)
    hour = F.substring(t, 12, 2).cast("int")
    return hour if checked else F.when(is_valid_time(t), hour)


def sale_date(ts: Column | str = "timestamp", checked: bool = False) -> Column:
    """Calendar date part ('yyyy-MM-dd') of a valid time; null otherwise.

    ``checked=True`` skips the validity test for rows already filtered on it.
    """
    t = _col(ts)
    day = F.substring(t, 1, 10)
    return day if checked else F.when(is_valid_time(t), day)


def wall_clock_seconds(ts: Column | str = "timestamp", checked: bool = False) -> Column:
    """Seconds since 1970-01-01 00:00:00 of the wall-clock reading, null if invalid.

    Computed from the text alone, as if every day had 24 hours, which is the
    store's own clock arithmetic. ``checked=True`` skips the validity test
    for rows already filtered on it.
    """
    t = _col(ts)
    days = F.unix_date(F.to_date(F.substring(t, 1, 10), "yyyy-MM-dd")).cast("long")
    secs = (
        days * 86400
        + F.substring(t, 12, 2).cast("long") * 3600
        + F.substring(t, 15, 2).cast("long") * 60
        + F.substring(t, 18, 2).cast("long")
    )
    return secs if checked else F.when(is_valid_time(t), secs)


def format_wall_clock(value: str | None) -> Column:
    """A wall-clock time literal normalised to yyyy-MM-dd HH:mm:ss.

    ``None`` means the session's current local time.
    """
    if value is None:
        return F.date_format(F.localtimestamp(), TIME_FORMAT)
    return F.date_format(F.to_timestamp_ntz(F.lit(value), F.lit(TIME_FORMAT)), TIME_FORMAT)
