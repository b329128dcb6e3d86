"""Date column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month, day and year of an export date such as 8/3/2021.
EXPORT_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def month_of(date: Column) -> Column:
    """The month, as YYYY-MM, of a text month/day/year; null unless that is a real date."""
    month, day, year = (F.regexp_extract(date, EXPORT_DATE, i) for i in (1, 2, 3))
    day_text = F.concat(year, F.lit("-"), F.lpad(month, 2, "0"), F.lit("-"), F.lpad(day, 2, "0"))
    return F.when(day_text.try_cast("date").isNotNull(), F.substring(day_text, 1, 7))
