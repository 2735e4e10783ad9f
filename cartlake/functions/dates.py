"""Calendar attributes. Days and hours are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    quarter,
    timestamp_seconds,
    unix_seconds,
    weekday,
    weekofyear,
    year,
)

from cartlake.functions.base import ColumnOrName, expression
from cartlake.functions.keys import UNKNOWN_KEY

_HOUR = 3_600
_DAY = 86_400


@expression
def utc_day(time: ColumnOrName) -> Column:
    return date_from_unix_date(floor(unix_seconds(time) / _DAY).cast("int"))


@expression
def utc_hour(time: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return floor(pmod(unix_seconds(time), _DAY) / _HOUR)


@expression
def utc_hour_start(time: ColumnOrName) -> Column:
    return timestamp_seconds(floor(unix_seconds(time) / _HOUR) * _HOUR)


@expression
def date_key(day: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer, or ``UNKNOWN_KEY`` if it is null."""
    key = year(day) * 10_000 + month(day) * 100 + dayofmonth(day)
    return coalesce(key, lit(UNKNOWN_KEY)).cast("long")


@expression
def calendar_attributes(day: ColumnOrName) -> dict[str, Column]:
    """Return date attributes keyed by column name. Weeks are ISO weeks, and Monday is day 1."""
    return {
        "day_of_month": dayofmonth(day).cast("long"),
        "day_of_week": (weekday(day) + 1).cast("long"),
        "day_name": date_format(day, "EEEE"),
        "week_of_year": weekofyear(day).cast("long"),
        "month_number": month(day).cast("long"),
        "month_name": date_format(day, "MMMM"),
        "year_month": date_format(day, "yyyy-MM"),
        "quarter_number": quarter(day).cast("long"),
        "quarter_name": concat(lit("Q"), quarter(day).cast("string")),
        "year": year(day).cast("long"),
        "is_weekend": weekday(day) >= 5,
    }
