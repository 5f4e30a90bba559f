"""Month/day/year date text.

Only text that is exactly 1-2 digits, '/', 1-2 digits, '/', 4 digits is read, as
month/day/year, and only if that day exists. Every other shape (ISO dates, two-digit years,
a time of day, surrounding spaces) gives NULL; nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_us_date(text: Column) -> Column:
    """Parse month/day/year text to a date behind the shape guard."""
    return F.when(text.rlike(US_DATE_SHAPE), F.try_to_date(text, "M/d/yyyy"))


def year_month(date: Column) -> Column:
    """Calendar month label such as ``2021-03``."""
    return F.date_format(date, "yyyy-MM")
