"""Revenue sums over landed sales lines, per delivered file, to be added up on reading.

Each function takes the text lines of one micro-batch. Keeping the file's name beside the group
lets a reader leave out files that turn out to have a wrong header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.convert import convert_value
from salesmart.functions.dates import parse_us_date, year_month
from salesmart.schema import COLUMN_BY_NAME, SOURCE_FILE

MONTHLY_KEYS = ["year_month"]
STORE_DAILY_KEYS = ["store_email", "sale_date"]

# Fields of a delivered line that the sums below need.
FIELDS = ["store_email", "sale_date", "sale_total_price", "sale_quantity"]


def _converted(name: str) -> Column:
    return convert_value(F.col(name), COLUMN_BY_NAME[name]).alias(name)


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Revenue and number of sales per calendar month of the parsed sale date."""
    dated = lines.select(
        SOURCE_FILE,
        year_month(parse_us_date(F.col("sale_date"))).alias("year_month"),
        _converted("sale_total_price"),
    ).where(F.col("year_month").isNotNull())
    return dated.groupBy(SOURCE_FILE, *MONTHLY_KEYS).agg(
        F.sum("sale_total_price").alias("total_revenue"),
        F.count(F.lit(1)).alias("number_of_sales"),
    )


def store_daily_revenue(lines: DataFrame) -> DataFrame:
    """Revenue, sales and units per store email (NULL is a group) and sale day."""
    dated = lines.select(
        SOURCE_FILE,
        "store_email",
        parse_us_date(F.col("sale_date")).alias("sale_date"),
        _converted("sale_total_price"),
        _converted("sale_quantity"),
    ).where(F.col("sale_date").isNotNull())
    return dated.groupBy(SOURCE_FILE, *STORE_DAILY_KEYS).agg(
        F.sum("sale_total_price").alias("revenue"),
        F.count(F.lit(1)).alias("sales"),
        F.sum("sale_quantity").cast("long").alias("units"),
    )
