"""Approximate aggregates stay within their error budget of the exact answers."""

from pyspark.sql import Window
from pyspark.sql import functions as F

import oracle
from salesmart import jobs
from salesmart.functions.dates import year_month


def test_distinct_customers_within_five_percent(spark):
    folder = oracle.scale_dir("sf0.01")
    sales = jobs.view(spark, folder)
    exact = sales.groupBy(F.col("customer_country").alias("country")).agg(
        F.countDistinct("customer_email").alias("exact")
    )
    approx = jobs.approx_customers_per_country(spark, folder)
    rows = approx.join(exact, approx["customer_country"].eqNullSafe(exact["country"])).collect()
    assert len(rows) == exact.count()
    assert rows
    for r in rows:
        assert abs(r.customer_count_estimate - r.exact) <= max(1, 0.05 * r.exact)


def test_monthly_distinct_customers_within_five_percent(spark):
    folder = oracle.scale_dir("sf0.01")
    sales = jobs.view(spark, folder)
    exact = sales.groupBy(year_month(F.col("sale_date")).alias("year_month")).agg(
        F.countDistinct("customer_email").alias("exact"), F.count(F.lit(1)).alias("orders")
    )
    rows = jobs.approx_unique_customers_monthly(spark, folder).join(exact, "year_month").collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r.number_of_orders == r.orders
        assert abs(r.unique_customers_estimate - r.exact) <= max(1, 0.05 * r.exact)


def test_median_estimate_is_a_middle_value(spark):
    folder = oracle.scale_dir("sf0.01")
    sales = jobs.view(spark, folder).where(F.col("sale_total_price").isNotNull())
    keys = ["store_name", "store_city", "store_country"]
    store = Window.partitionBy(*keys)
    ranked = sales.select(
        *keys,
        "sale_total_price",
        F.percent_rank().over(store.orderBy("sale_total_price")).alias("rank"),
        F.count(F.lit(1)).over(store).alias("n"),
    )
    approx = jobs.approx_median_check_per_store(spark, folder)
    joined = ranked.join(
        approx, [ranked[k].eqNullSafe(approx[k]) for k in keys]
    ).where(F.col("sale_total_price") == F.col("median_estimate"))
    # the estimate is one of the group's values and sits near the middle of its order
    worst = joined.groupBy(*[ranked[k] for k in keys]).agg(
        F.min(F.abs(F.col("rank") - 0.5)).alias("gap"), F.first("n").alias("n")
    ).collect()
    assert worst
    for r in worst:
        assert r.gap <= 0.5 / max(r.n - 1, 1) + 0.01
