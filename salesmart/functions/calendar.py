"""Calendar expressions.

Days are always UTC days computed from epoch seconds, so results do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.text import as_column

SECONDS_PER_DAY = 86400

# Open end of the current version of a history row: 9999-12-31 00:00:00 UTC.
OPEN_END_SECONDS = 253402214400
# Start of the unknown customer member: 1900-01-01 00:00:00 UTC.
UNKNOWN_START_SECONDS = -2208988800

MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def open_end() -> Column:
    return F.timestamp_seconds(F.lit(OPEN_END_SECONDS))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of an instant."""
    secs = F.unix_seconds(as_column(ts))
    return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))


def date_key(d: Column | str) -> Column:
    """Integer yyyyMMdd of a date."""
    d = as_column(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def parse_mdy(text: Column | str) -> Column:
    """Month/day/year text with one- or two-digit month and day and a four-digit year; else NULL."""
    text = as_column(text)
    return F.when(text.rlike(MDY_PATTERN), F.try_to_date(text, "M/d/yyyy"))


def calendar_attributes(d: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date, in dimension column order.

    Weekday counts Sunday as 1.  The week of the year counts Sunday-start weeks,
    with the days before the year's first Sunday in week 0.
    """
    d = as_column(d)
    dow = F.dayofweek(d)
    doy = F.dayofyear(d)
    return {
        "date_key": date_key(d),
        "full_date": d,
        "day_of_week": dow.cast("long"),
        "day_name": F.date_format(d, "EEEE"),
        "day_of_month": F.dayofmonth(d).cast("long"),
        "day_of_year": doy.cast("long"),
        "week_of_year": F.floor((doy + 7 - dow) / 7).cast("long"),
        "month_number": F.month(d).cast("long"),
        "month_name": F.date_format(d, "MMMM"),
        "quarter_number": F.quarter(d).cast("long"),
        "year_number": F.year(d).cast("long"),
        "is_weekend": dow.isin(1, 7),
    }
