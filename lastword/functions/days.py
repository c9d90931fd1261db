"""Expressions for dates, day ids (yyyymmdd ints), month ids (yyyymm ints) and load timestamps.

None of these depend on the session time zone or raise on invalid values.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_sub,
    dayofmonth,
    lit,
    weekday,
    when,
)

from lastword.feeds import LOAD_DATE

FIRST_DAY_ID = 19000101
LAST_DAY_ID = 99991231


def date_from_id(day_id: Column | str) -> Column:
    """Convert a day id to a date, or null for invalid ids such as 0, 240315 or 20240230."""
    day_id = col(day_id) if isinstance(day_id, str) else day_id
    year = (day_id / 10000).cast("int")
    month = (day_id / 100).cast("int") % 100
    day = day_id % 100
    month_start = add_months(lit(date(1900, 1, 1)), (year - 1900) * 12 + month - 1)
    parsed_date = date_add(month_start, day - 1)
    in_range = day_id.between(FIRST_DAY_ID, LAST_DAY_ID) & month.between(1, 12)
    return when(in_range & (dayofmonth(parsed_date) == day), parsed_date)


def day_id(day: Column | str) -> Column:
    return month_id(day) * 100 + dayofmonth(day)


def month_id(day: Column | str) -> Column:
    return F.year(day) * 100 + F.month(day)


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing `day`."""
    return date_sub(day, weekday(day))


def load_day() -> Column:
    return col(LOAD_DATE).cast("date")


def loaded_before(day: date) -> Column:
    """Return whether a row was loaded before 00:00 on `day`; false for a null `load_date`."""
    return col(LOAD_DATE).isNotNull() & (col(LOAD_DATE) < _start_of_day(day))


def loaded_since(day: date) -> Column:
    """Return whether a row was loaded at or after 00:00 on `day`; false for a null `load_date`."""
    return col(LOAD_DATE).isNotNull() & (col(LOAD_DATE) >= _start_of_day(day))


def _start_of_day(day: date) -> Column:
    return lit(day.isoformat()).cast("timestamp_ntz")
