"""The platform's three time ranges and their lookback windows."""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import add_months, coalesce, col, date_sub, when

# The length of each range as (months, days), shortest first.
_RANGE_LENGTHS = {"short_term": (0, 28), "medium_term": (6, 0), "long_term": (12, 0)}

TIME_RANGES = tuple(_RANGE_LENGTHS)


def range_start(time_range: str, end: date) -> date:
    """Return a range's start date from its exclusive ``end``, clamping the day to month end."""
    months, days = _RANGE_LENGTHS[time_range]
    year, month_index = divmod(end.year * 12 + end.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return date(year, month_index + 1, min(end.day, last_day)) - timedelta(days)


def range_start_column(time_range_col: str, end_col: str) -> Column:
    """Compute :func:`range_start` as a column expression. Unknown ranges return null."""
    start_dates = (
        when(col(time_range_col) == name, date_sub(add_months(end_col, -months), days))
        for name, (months, days) in _RANGE_LENGTHS.items()
    )
    return coalesce(*start_dates)
