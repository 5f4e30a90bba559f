"""Scalar building blocks: type conversion, date parsing and zero filling."""

from salesmart.functions.convert import conform, convert_value
from salesmart.functions.dates import parse_us_date, year_month
from salesmart.functions.fill import zero_fill

__all__ = ["conform", "convert_value", "parse_us_date", "year_month", "zero_fill"]
