"""Approximate aggregates for inputs too large for exact distinct counts or medians.

Distinct customers use HyperLogLog++ sketches (``approx_count_distinct``) that merge on the
map side, so memory per group is a fixed few kilobytes however many rows the group holds.
Medians use Spark's quantile summaries (``percentile_approx``), also bounded per group and
merged across tasks. Counts and means stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import year_month

# Relative standard error of the distinct-count sketch: well inside a 5% error budget.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most 1/10,000 of the group.
QUANTILE_ACCURACY = 10_000


def approx_customers_per_country(sales: DataFrame) -> DataFrame:
    """Estimated distinct customers and exact sales per customer country."""
    return sales.groupBy("customer_country").agg(
        F.approx_count_distinct("customer_email", DISTINCT_RSD).alias("customer_count_estimate"),
        F.count(F.lit(1)).alias("sales"),
    )


def approx_unique_customers_monthly(sales: DataFrame) -> DataFrame:
    """Estimated distinct customers and exact sales per calendar month."""
    return sales.groupBy(year_month(F.col("sale_date")).alias("year_month")).agg(
        F.approx_count_distinct("customer_email", DISTINCT_RSD).alias("unique_customers_estimate"),
        F.count(F.lit(1)).alias("number_of_orders"),
    )


def approx_median_check_per_store(sales: DataFrame) -> DataFrame:
    """Approximate median sale amount with exact mean and count per store."""
    return sales.groupBy("store_name", "store_city", "store_country").agg(
        F.percentile_approx("sale_total_price", 0.5, QUANTILE_ACCURACY).alias("median_estimate"),
        F.avg("sale_total_price").alias("avg_check_value"),
        F.count(F.lit(1)).alias("number_of_transactions"),
    )
