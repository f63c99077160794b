"""Date parsing. Invalid dates return null instead of raising an error."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    floor,
    last_day,
    lit,
    make_date,
    trunc,
    when,
)

from dugout.functions.core import ColumnOrName, as_column

DateStyle = Literal["iso", "compact", "number"]


def normalize_date(value: ColumnOrName, style: DateStyle = "iso") -> Column:
    """Parse an ``iso`` string (2018-05-03, 2018-5-3), a ``compact`` string (20180503) or a yyyyMMdd ``number``."""
    value = as_column(value)
    if style == "iso":
        return when(
            value.rlike(r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"), value.try_cast("date")
        )
    if style == "compact":
        return when(
            value.rlike(r"\A\d{8}\z"), normalize_date(value.try_cast("int"), "number")
        )
    if style != "number":
        raise ValueError(f"Unknown date style: {style!r}")
    year = floor(value / 10_000)
    month = floor(value / 100) % 100
    day = value % 100
    # make_date fails on invalid dates, so validate the month first and then the day of the month.
    is_valid_month = value.between(1000_01_01, 9999_12_31) & month.between(1, 12)
    is_valid_day = day.between(1, dayofmonth(last_day(make_date(year, month, lit(1)))))
    return when(is_valid_month, when(is_valid_day, make_date(year, month, day)))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")
