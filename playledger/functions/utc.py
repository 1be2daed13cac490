"""UTC date and time helpers for Unix timestamps in seconds.

Spark's built-in conversions depend on the session time zone. These helpers use only timezone-naive
values, so hours and dates are the same on any cluster. ``uts`` is a column name or SQL expression.
"""

import calendar
import os
import sys
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_sub,
    day,
    expr,
    lit,
    month,
    next_day,
    trunc,
    weekday,
    when,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Set to an ISO timestamp in UTC to override the current time and make reports reproducible.
AS_OF_ENV_VAR = "PLAYLEDGER_AS_OF"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def resolve_report_time(as_of: datetime | None = None) -> datetime:
    """Return ``as_of``, falling back to ``$PLAYLEDGER_AS_OF`` and then the current UTC time."""
    env_value = os.environ.get(AS_OF_ENV_VAR)
    return as_of or (datetime.fromisoformat(env_value) if env_value else utc_now())


def to_uts(moment: date | datetime) -> int:
    """Convert a date or datetime to Unix seconds. Naive values are treated as UTC."""
    time_tuple = (
        moment.utctimetuple() if isinstance(moment, datetime) else moment.timetuple()
    )
    return calendar.timegm(time_tuple)


def years_from(moment: date | datetime) -> range:
    """Return all years from ``moment`` onward, open-ended to allow for any clock skew."""
    return range(moment.year, sys.maxsize)


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def utc_time(uts: str = "played_uts") -> Column:
    """Convert Unix seconds to a ``timestamp_ntz`` in UTC."""
    return expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + ({uts}) * INTERVAL 1 SECOND")


def utc_hour_start(uts: str = "played_uts") -> Column:
    """Truncate the timestamp to the hour, returning a ``timestamp_ntz``."""
    return utc_time(f"{uts} - pmod({uts}, {SECONDS_PER_HOUR})")


def utc_hour(uts: str = "played_uts") -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return expr(f"int(pmod({uts}, {SECONDS_PER_DAY}) div {SECONDS_PER_HOUR})")


def utc_date(uts: str = "played_uts") -> Column:
    """Return the UTC date of the timestamp."""
    return expr(f"date_from_unix_date(floor(({uts}) / {SECONDS_PER_DAY}))")


def utc_week_start(uts: str = "played_uts") -> Column:
    """Return the Sunday on or before the timestamp's UTC date."""
    return date_sub(next_day(utc_date(uts), "Sunday"), 7)


def utc_month_start(uts: str = "played_uts") -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(uts), "month")


def utc_year(uts: str = "played_uts") -> Column:
    """Return the UTC year of the timestamp."""
    return year(utc_date(uts))


def date_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the year, month, day and weekday columns of the time dimension. Monday is 0."""
    return {
        "cal_year": year(date_col),
        "cal_month": month(date_col),
        "cal_day": day(date_col),
        "cal_weekday": weekday(date_col),
    }


def date_and_hour(uts: str = "played_uts") -> dict[str, Column]:
    """Return the date and hour columns that form the time dimension's natural key."""
    return {"cal_date": utc_date(uts), "cal_hour": utc_hour(uts)}


def parse_utc_timestamp(col_name: str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` as a ``timestamp_ntz``. Any other input returns null."""
    is_well_formed = col(col_name).rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z")
    return when(is_well_formed, expr(f"try_cast({col_name} AS timestamp_ntz)"))
