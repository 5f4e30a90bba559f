"""The 21 published reports, and variants with true medians or NULL-safe product matching.

Every report is a function ``name(sales) -> DataFrame`` over the sales view
(``salesmart.operators.star.sales_view`` or ``denormalize``). Aggregations run with Spark's
partial (map-side) aggregation, so a hot group such as the online store is combined inside
each task before the shuffle. Top-k reports sort and limit in one step, which Spark plans as
a per-task top-k followed by one small merge. A report's last step fills NULL in numeric
columns with 0, keys included; text stays NULL.

Semantics kept on purpose: ``product_category`` is the pet category; an order, purchase,
check, sale and transaction are all one sales row; means are per sale; products, stores and
suppliers are grouped by name where the report says so, so namesakes merge; the ``median_*``
columns (and the store report's ``min``/``max``) are copies of the mean, with ``*_exact``
variants computing the real statistics. Top-k ties go to the smaller key, NULLs first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import year_month
from salesmart.functions.fill import zero_fill
from salesmart.operators.ranking import medians
from salesmart.plans.workspace import ensure_checkpoint_dir

REV = "sale_total_price"
QTY = "sale_quantity"


def top_k(df: DataFrame, by: str, k: int, keys: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``by`` (NULL last); ties to the smaller keys, NULLs first."""
    order = [F.col(by).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in keys]
    return df.orderBy(*order).limit(k)


def _with_month(sales: DataFrame) -> DataFrame:
    return sales.withColumn("year_month", year_month(F.col("sale_date")))


def _with_medians(sales: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: ``mean``, ``median``, ``least``, ``most``, ``total`` and number of ``sales``.

    Everything comes from one stored count per group and value, so the sales are read once.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    counts = sales.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_sales")).checkpoint()
    total = F.sum(F.col(value) * F.col("_sales"))
    kind = sales.schema[value].dataType
    money = isinstance(kind, T.DecimalType)
    mean = total / F.sum(F.when(F.col(value).isNotNull(), F.col("_sales")))
    groups = counts.groupBy(*keys).agg(
        mean.cast(T.DecimalType(kind.precision + 4, kind.scale + 4) if money else "double").alias("mean"),
        F.min(value).alias("least"),
        F.max(value).alias("most"),
        total.cast(T.DecimalType(kind.precision + 10, kind.scale) if money else "long").alias("total"),
        F.sum("_sales").alias("sales"),
    )
    middle = medians(counts, keys, value, "_sales").select(
        *[F.col(k).alias(f"_{k}") for k in keys], "median"
    )
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return groups.join(middle, same, "left").drop(*[f"_{k}" for k in keys])


# Products -----------------------------------------------------------------------------------


def top_10_products(sales: DataFrame) -> DataFrame:
    """Ten product names with the most units sold, with revenue and number of sales."""
    agg = sales.groupBy("product_name").agg(
        F.sum(QTY).alias("total_quantity_sold"),
        F.sum(REV).alias("total_revenue"),
        F.count(F.lit(1)).alias("number_of_transactions"),
    )
    return zero_fill(top_k(agg, "total_quantity_sold", 10, ["product_name"]))


def revenue_by_category(sales: DataFrame) -> DataFrame:
    """Revenue, units, sales and mean sale per pet category."""
    agg = sales.groupBy("product_category").agg(
        F.sum(REV).alias("total_revenue"),
        F.sum(QTY).alias("total_quantity_sold"),
        F.count(F.lit(1)).alias("number_of_sales"),
        F.avg(REV).alias("avg_order_value"),
    )
    return zero_fill(agg)


def product_ratings_reviews(sales: DataFrame) -> DataFrame:
    """Rating range, review count, units and revenue per product id and name."""
    agg = sales.groupBy("product_id", "product_name").agg(
        F.avg("product_rating").alias("avg_rating"),
        F.max("product_rating").alias("max_rating"),
        F.min("product_rating").alias("min_rating"),
        F.max("product_reviews").alias("total_reviews"),
        F.sum(QTY).alias("times_sold"),
        F.sum(REV).alias("total_revenue"),
    )
    return zero_fill(agg)


# Customers ----------------------------------------------------------------------------------

_CUSTOMER_KEYS = ["customer_email", "customer_first_name", "customer_last_name", "customer_country"]


def top_10_customers(sales: DataFrame) -> DataFrame:
    """Ten customers who spent the most, with purchases, mean sale and units."""
    agg = sales.groupBy(*_CUSTOMER_KEYS).agg(
        F.sum(REV).alias("total_spent"),
        F.count(F.lit(1)).alias("number_of_purchases"),
        F.avg(REV).alias("avg_order_value"),
        F.sum(QTY).alias("total_items_bought"),
    )
    return zero_fill(top_k(agg, "total_spent", 10, _CUSTOMER_KEYS))


def customer_distribution(sales: DataFrame) -> DataFrame:
    """Distinct customers, revenue and mean sale (per sale) per customer country."""
    agg = sales.groupBy("customer_country").agg(
        F.count_distinct("customer_email").alias("customer_count"),
        F.sum(REV).alias("total_revenue_from_country"),
        F.avg(REV).alias("avg_customer_spending"),
    )
    return zero_fill(agg)


_BUYER_KEYS = ["customer_email", "customer_first_name", "customer_last_name"]


def avg_check_per_customer(sales: DataFrame) -> DataFrame:
    """Mean sale, spend and purchases per customer; the median column copies the mean."""
    agg = sales.groupBy(*_BUYER_KEYS).agg(
        F.avg(REV).alias("avg_check_value"),
        F.sum(REV).alias("total_spent"),
        F.count(F.lit(1)).alias("number_of_purchases"),
    )
    return zero_fill(agg.withColumn("median_check_value", F.col("avg_check_value")))


def avg_check_per_customer_exact(sales: DataFrame) -> DataFrame:
    """As ``avg_check_per_customer`` with the true median sale amount."""
    found = _with_medians(sales, _BUYER_KEYS, REV).select(
        *_BUYER_KEYS,
        F.col("mean").alias("avg_check_value"),
        F.col("total").alias("total_spent"),
        F.col("sales").alias("number_of_purchases"),
        F.col("median").alias("median_check_value"),
    )
    return zero_fill(found)


# Time ---------------------------------------------------------------------------------------


def _trends(sales: DataFrame, period: Column, name: str) -> DataFrame:
    agg = sales.groupBy(period.alias(name)).agg(
        F.sum(REV).alias("total_revenue"),
        F.sum(QTY).alias("total_quantity"),
        F.avg(REV).alias("avg_order_value"),
        F.count(F.lit(1)).alias("number_of_orders"),
        F.count_distinct("customer_email").alias("unique_customers"),
    )
    return zero_fill(agg)


def monthly_trends(sales: DataFrame) -> DataFrame:
    """Revenue, units, mean sale, sales and distinct customers per calendar month."""
    return _trends(sales, year_month(F.col("sale_date")), "year_month")


def yearly_trends(sales: DataFrame) -> DataFrame:
    """Revenue, units, mean sale, sales and distinct customers per year."""
    return _trends(sales, F.year("sale_date"), "year")


def compare_with_previous(
    periods: DataFrame, period: str, value: str, prefix: str = "revenue"
) -> DataFrame:
    """Each period's value against the previous period present, as change and growth in %.

    The previous value is 0 when there is none or it is NULL; growth is 0 when it is 0. The
    window has no partition key, so ``periods`` must already be aggregated to one row per
    period (a few hundred months), never sales rows.
    """
    ordered = Window.orderBy(F.col(period).asc_nulls_first())
    prev = F.coalesce(F.lag(value).over(ordered), F.lit(0))
    with_prev = periods.select(period, value, prev.alias("prev_month_revenue"))
    cur, prv = F.col(value), F.col("prev_month_revenue")
    growth = F.when(prv == 0, F.lit(0.0)).otherwise(
        (cur - prv).cast("double") / prv.cast("double") * 100.0
    )
    return with_prev.select(
        period,
        value,
        "prev_month_revenue",
        growth.alias(f"{prefix}_growth"),
        (cur - prv).alias(f"{prefix}_change"),
    )


def monthly_revenue_comparison(sales: DataFrame) -> DataFrame:
    """Monthly revenue against the previous month that had sales."""
    monthly = sales.groupBy(year_month(F.col("sale_date")).alias("year_month")).agg(
        F.sum(REV).alias("current_revenue")
    )
    compared = compare_with_previous(monthly, "year_month", "current_revenue")
    return zero_fill(compared)


def avg_order_size_monthly(sales: DataFrame) -> DataFrame:
    """Mean units per sale, units and sales per month; the median column copies the mean."""
    agg = _with_month(sales).groupBy("year_month").agg(
        F.avg(QTY).alias("avg_items_per_order"),
        F.sum(QTY).alias("total_items"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    return zero_fill(agg.withColumn("median_items_per_order", F.col("avg_items_per_order")))


def avg_order_size_monthly_exact(sales: DataFrame) -> DataFrame:
    """As ``avg_order_size_monthly`` with the true median of units per sale."""
    found = _with_medians(_with_month(sales), ["year_month"], QTY).select(
        "year_month",
        F.col("mean").alias("avg_items_per_order"),
        F.col("total").alias("total_items"),
        F.col("sales").alias("total_orders"),
        F.col("median").alias("median_items_per_order"),
    )
    return zero_fill(found)


# Stores -------------------------------------------------------------------------------------


def top_5_stores(sales: DataFrame) -> DataFrame:
    """Five store names with the most revenue."""
    agg = sales.groupBy("store_name").agg(
        F.sum(REV).alias("total_revenue"),
        F.sum(QTY).alias("total_items_sold"),
        F.count(F.lit(1)).alias("number_of_transactions"),
        F.count_distinct("customer_email").alias("unique_customers"),
        F.avg(REV).alias("avg_order_value"),
    )
    return zero_fill(top_k(agg, "total_revenue", 5, ["store_name"]))


def sales_by_city(sales: DataFrame) -> DataFrame:
    """Revenue, units, sales, store count and mean sale per store city and country."""
    agg = sales.groupBy("store_city", "store_country").agg(
        F.sum(REV).alias("total_revenue"),
        F.sum(QTY).alias("total_items_sold"),
        F.count(F.lit(1)).alias("number_of_transactions"),
        F.count_distinct("store_name").alias("number_of_stores"),
        F.avg(REV).alias("avg_order_value"),
    )
    return zero_fill(agg)


def sales_by_country(sales: DataFrame) -> DataFrame:
    """Revenue, units, sales, store and city counts per store country."""
    agg = sales.groupBy("store_country").agg(
        F.sum(REV).alias("total_revenue"),
        F.sum(QTY).alias("total_items_sold"),
        F.count(F.lit(1)).alias("number_of_transactions"),
        F.count_distinct("store_name").alias("number_of_stores"),
        F.count_distinct("store_city").alias("number_of_cities"),
    )
    return zero_fill(agg)


_STORE_KEYS = ["store_name", "store_city", "store_country"]


def avg_check_per_store(sales: DataFrame) -> DataFrame:
    """Mean sale, revenue and sales per store; median, min and max copy the mean."""
    agg = sales.groupBy(*_STORE_KEYS).agg(
        F.avg(REV).alias("avg_check_value"),
        F.sum(REV).alias("total_revenue"),
        F.count(F.lit(1)).alias("number_of_transactions"),
    )
    mean = F.col("avg_check_value")
    copies = [mean.alias(f"{name}_check_value") for name in ("median", "min", "max")]
    return zero_fill(agg.select("*", *copies))


def avg_check_per_store_exact(sales: DataFrame) -> DataFrame:
    """As ``avg_check_per_store`` with the true median, minimum and maximum sale amounts."""
    found = _with_medians(sales, _STORE_KEYS, REV).select(
        *_STORE_KEYS,
        F.col("mean").alias("avg_check_value"),
        F.col("total").alias("total_revenue"),
        F.col("sales").alias("number_of_transactions"),
        F.col("median").alias("median_check_value"),
        F.col("least").alias("min_check_value"),
        F.col("most").alias("max_check_value"),
    )
    return zero_fill(found)


# Suppliers ----------------------------------------------------------------------------------


def top_5_suppliers(sales: DataFrame) -> DataFrame:
    """Five suppliers (name and country) with the most revenue."""
    keys = ["supplier_name", "supplier_country"]
    agg = sales.groupBy(*keys).agg(
        F.sum(REV).alias("total_revenue"),
        F.sum(QTY).alias("total_items_sold"),
        F.count(F.lit(1)).alias("number_of_transactions"),
        F.avg(REV).alias("avg_order_value"),
        F.count_distinct("product_name").alias("distinct_products_sold"),
    )
    return zero_fill(top_k(agg, "total_revenue", 5, keys))


def avg_price_per_supplier(sales: DataFrame) -> DataFrame:
    """Price range, distinct products and mean rating per supplier name, weighted by sales."""
    agg = sales.groupBy("supplier_name").agg(
        F.avg("product_price").alias("avg_product_price"),
        F.min("product_price").alias("min_product_price"),
        F.max("product_price").alias("max_product_price"),
        F.count_distinct("product_name").alias("distinct_products"),
        F.avg("product_rating").alias("avg_product_rating"),
    )
    return zero_fill(agg)


def supplier_sales_by_country(sales: DataFrame) -> DataFrame:
    """Revenue, units, sales, suppliers, mean sale and mean price per supplier country."""
    agg = sales.groupBy("supplier_country").agg(
        F.sum(REV).alias("total_revenue"),
        F.sum(QTY).alias("total_items_sold"),
        F.count(F.lit(1)).alias("number_of_transactions"),
        F.count_distinct("supplier_name").alias("number_of_suppliers"),
        F.avg(REV).alias("avg_order_value"),
        F.avg("product_price").alias("avg_product_price"),
    )
    return zero_fill(agg)


# Product quality ----------------------------------------------------------------------------


def highest_rated_products(sales: DataFrame) -> DataFrame:
    """Distinct rated products with rating and reviews, best first (ratings of 0 stay)."""
    rows = (
        sales.select("product_id", "product_name", "product_rating", "product_reviews")
        .where(F.col("product_rating").isNotNull())
        .distinct()
    )
    return zero_fill(rows.orderBy(F.col("product_rating").desc_nulls_last()))


def lowest_rated_products(sales: DataFrame) -> DataFrame:
    """Distinct products rated above 0, worst first."""
    rows = (
        sales.select("product_id", "product_name", "product_rating", "product_reviews")
        .where(F.col("product_rating") > 0)
        .distinct()
    )
    return zero_fill(rows.orderBy(F.col("product_rating").asc_nulls_first()))


def rating_sales_correlation(sales: DataFrame) -> DataFrame:
    """Mean units, mean revenue and distinct products per rating value (no coefficient)."""
    agg = (
        sales.where(F.col("product_rating").isNotNull())
        .groupBy("product_rating")
        .agg(
            F.avg(QTY).alias("avg_quantity_by_rating"),
            F.avg(REV).alias("avg_revenue_by_rating"),
            F.count_distinct("product_id").alias("number_of_products_in_rating"),
        )
    )
    return zero_fill(agg)


def most_reviewed_products(sales: DataFrame) -> DataFrame:
    """Distinct products with a review count, most reviewed first."""
    rows = (
        sales.select("product_id", "product_name", "product_reviews", "product_rating")
        .where(F.col("product_reviews").isNotNull())
        .distinct()
    )
    return zero_fill(rows.orderBy(F.col("product_reviews").desc_nulls_last()))


# The 21 published reports, in publishing order.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "top_10_products": top_10_products,
    "revenue_by_category": revenue_by_category,
    "product_ratings_reviews": product_ratings_reviews,
    "top_10_customers": top_10_customers,
    "customer_distribution": customer_distribution,
    "avg_check_per_customer": avg_check_per_customer,
    "monthly_trends": monthly_trends,
    "yearly_trends": yearly_trends,
    "monthly_revenue_comparison": monthly_revenue_comparison,
    "avg_order_size_monthly": avg_order_size_monthly,
    "top_5_stores": top_5_stores,
    "sales_by_city": sales_by_city,
    "sales_by_country": sales_by_country,
    "avg_check_per_store": avg_check_per_store,
    "top_5_suppliers": top_5_suppliers,
    "avg_price_per_supplier": avg_price_per_supplier,
    "supplier_sales_by_country": supplier_sales_by_country,
    "highest_rated_products": highest_rated_products,
    "lowest_rated_products": lowest_rated_products,
    "rating_sales_correlation": rating_sales_correlation,
    "most_reviewed_products": most_reviewed_products,
}

# Reports that show product ids and so need the product lookup.
NEEDS_PRODUCT_ID: frozenset[str] = frozenset(
    {
        "product_ratings_reviews",
        "highest_rated_products",
        "lowest_rated_products",
        "rating_sales_correlation",
        "most_reviewed_products",
    }
)
