"""Calendar attributes of a report date, independent of the session time zone and locale."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    dayname,
    dayofmonth,
    dayofweek,
    lit,
    month,
    monthname,
    quarter,
    trunc,
    unix_date,
    weekday,
    weekofyear,
    year,
)

from admart.functions.columns import ColumnOrName, as_column

SATURDAY = 5
PERIOD_LENGTHS = ("day", "week", "month", "quarter", "year")


def date_key(date: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)


def period_start(date: ColumnOrName, period: str) -> Column:
    """Truncate the date to the start of `period`, which must be one of `PERIOD_LENGTHS`."""
    if period not in PERIOD_LENGTHS:
        raise ValueError(
            f"A period must be one of {', '.join(PERIOD_LENGTHS)}, not {period!r}."
        )
    return as_column(date) if period == "day" else trunc(date, period)


def week_start(date: ColumnOrName = "ad_date") -> Column:
    """Return the Monday on or before the date."""
    return period_start(date, "week").alias("week_start")


def month_start(date: ColumnOrName = "ad_date") -> Column:
    """Return the first day of the date's month."""
    return period_start(date, "month").alias("month_start")


def is_weekend(date: ColumnOrName = "ad_date") -> Column:
    """Return true for Saturday and Sunday, and false for other days or a null date."""
    return coalesce(weekday(date) >= SATURDAY, lit(False)).alias("is_weekend")


def calendar_attributes(date: ColumnOrName) -> dict[str, Column]:
    """Return date dimension attributes, using ISO weeks, calendar years and Sunday as weekday 0."""
    return {
        "year": year(date),
        "quarter": quarter(date),
        "month": month(date),
        "month_name": monthname(date),
        "week_of_year": weekofyear(date),
        "day_of_month": dayofmonth(date),
        "day_of_week": dayofweek(date) - 1,
        "day_name": dayname(date),
        "is_weekend": is_weekend(date),
    }


def calendar_day_window(*partition_keys: str) -> WindowSpec:
    """Build a window whose range frames count calendar days, including days with no data.

    Use it on data aggregated to one row per key and day, so the date range bounds partition size.
    """
    return Window.partitionBy(*partition_keys).orderBy(unix_date("ad_date"))
