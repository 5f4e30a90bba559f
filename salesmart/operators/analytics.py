"""Further analyses over the sales view and the delivered lines.

Each function reads the sales view (``sales``), conformed lines (``lines``) or raw text
lines, and returns an aggregated DataFrame. Windows always run over data that is already
aggregated (one row per month, per store or per customer and month), never over sales rows,
and every per-customer step pre-aggregates to (customer, month) pairs before it shuffles, so
a customer holding a third of all sales costs at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_us_date, year_month
from salesmart.schema import SOURCE_FILE

REV = "sale_total_price"
QTY = "sale_quantity"


def _month_index(label: Column) -> Column:
    """Months since year 0 of a ``yyyy-MM`` label, so that calendar gaps can be measured."""
    return F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int") - 1


def _dated(lines: DataFrame) -> DataFrame:
    """Conformed lines whose sale date parses, with the parsed date as ``sale_date``."""
    return lines.withColumn("sale_date", parse_us_date(F.col("sale_date"))).where(
        F.col("sale_date").isNotNull()
    )


def parse_sale_dates(text_lines: DataFrame) -> DataFrame:
    """Each distinct ``sale_date`` text (NULL included) with its parsed date and row count."""
    counted = text_lines.groupBy(F.col("sale_date").alias("sale_date_text")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return counted.select(
        "sale_date_text", parse_us_date(F.col("sale_date_text")).alias("sale_date"), "row_count"
    )


def category_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, units and sales per pet category and calendar month."""
    return sales.groupBy("product_category", year_month(F.col("sale_date")).alias("year_month")).agg(
        F.sum(REV).alias("total_revenue"),
        F.sum(QTY).alias("total_quantity"),
        F.count(F.lit(1)).alias("number_of_sales"),
    )


def seller_performance(lines: DataFrame) -> DataFrame:
    """Revenue, units, sales, distinct customers and active period per seller email."""
    return _dated(lines).groupBy("seller_email").agg(
        F.sum(REV).alias("total_revenue"),
        F.sum(QTY).alias("total_quantity"),
        F.count(F.lit(1)).alias("number_of_sales"),
        F.count_distinct("customer_email").alias("unique_customers"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )


def pet_type_revenue(lines: DataFrame) -> DataFrame:
    """Revenue, sales and buyers per owner's pet type and product's pet category."""
    return _dated(lines).groupBy("customer_pet_type", "pet_category").agg(
        F.sum(REV).alias("total_revenue"),
        F.count(F.lit(1)).alias("number_of_sales"),
        F.count_distinct("customer_email").alias("buyers"),
    )


def customer_purchase_span(sales: DataFrame) -> DataFrame:
    """First and last purchase, sales, spend and active months per customer email."""
    return (
        sales.where(F.col("customer_email").isNotNull())
        .groupBy("customer_email")
        .agg(
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
            F.count(F.lit(1)).alias("number_of_sales"),
            F.sum(REV).alias("total_spent"),
            F.count_distinct(year_month(F.col("sale_date"))).alias("active_months"),
        )
    )


def _customer_months(sales: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs with the customer's first month."""
    pairs = (
        sales.where(F.col("customer_email").isNotNull())
        .select("customer_email", year_month(F.col("sale_date")).alias("year_month"))
        .distinct()
    )
    per_customer = Window.partitionBy("customer_email")
    return pairs.withColumn("first_month", F.min("year_month").over(per_customer))


def new_customers_monthly(sales: DataFrame) -> DataFrame:
    """Per month: customers buying for the first time and customers who bought before."""
    pairs = _customer_months(sales)
    return pairs.groupBy("year_month").agg(
        F.count_if(F.col("year_month") == F.col("first_month")).alias("new_customers"),
        F.count_if(F.col("year_month") > F.col("first_month")).alias("returning_customers"),
    )


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Active customers per first-purchase month and number of months since it."""
    pairs = _customer_months(sales)
    since = (_month_index(F.col("year_month")) - _month_index(F.col("first_month"))).cast("int")
    return pairs.groupBy(
        F.col("first_month").alias("cohort_month"), since.alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_customers"))


def store_share_in_country(sales: DataFrame) -> DataFrame:
    """Each store's revenue and its share of its country's store revenue."""
    stores = sales.groupBy("store_country", "store_city", "store_name").agg(
        F.sum(REV).alias("store_revenue")
    )
    country = F.sum("store_revenue").over(Window.partitionBy("store_country"))
    with_country = stores.withColumn("country_revenue", country.cast("decimal(22,2)"))
    share = F.when(
        F.col("country_revenue") != 0,
        F.col("store_revenue").cast("double") / F.col("country_revenue").cast("double"),
    )
    return with_country.select(
        "store_country", "store_city", "store_name", "store_revenue", "country_revenue",
        share.alias("revenue_share"),
    )


def top_3_products_per_category(sales: DataFrame) -> DataFrame:
    """The three product names with the most revenue in each pet category."""
    revenue = (
        sales.where(F.col("product_name").isNotNull())
        .groupBy("product_category", "product_name")
        .agg(F.sum(REV).alias("revenue"))
    )
    ranking = Window.partitionBy("product_category").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_name").asc()
    )
    ranked = revenue.withColumn("rank", F.row_number().over(ranking))
    return ranked.where(F.col("rank") <= 3).select(
        "product_category", F.col("rank").cast("int").alias("rank"), "product_name", "revenue"
    )


def supplier_category_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, units and sales per supplier name and pet category."""
    return sales.groupBy("supplier_name", "product_category").agg(
        F.sum(REV).alias("total_revenue"),
        F.sum(QTY).alias("total_quantity"),
        F.count(F.lit(1)).alias("number_of_sales"),
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per month with sales (0 when every amount is NULL), one row per month."""
    return sales.groupBy(year_month(F.col("sale_date")).alias("year_month")).agg(
        F.coalesce(F.sum(REV), F.lit(0)).alias("revenue")
    )


def running_revenue_by_month(sales: DataFrame) -> DataFrame:
    """Monthly revenue with its running total since the first month."""
    months = monthly_revenue(sales)
    so_far = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("year_month", "revenue", F.sum("revenue").over(so_far).alias("cumulative_revenue"))


def rolling_3_month_revenue(sales: DataFrame) -> DataFrame:
    """Monthly revenue with the total of this and the two calendar months before it."""
    months = monthly_revenue(sales).withColumn("_m", _month_index(F.col("year_month")))
    trailing = Window.orderBy("_m").rangeBetween(-2, 0)
    return months.select("year_month", "revenue", F.sum("revenue").over(trailing).alias("revenue_3m"))


def year_over_year_monthly(sales: DataFrame) -> DataFrame:
    """Monthly revenue against the same calendar month one year earlier."""
    months = monthly_revenue(sales).withColumn("_m", _month_index(F.col("year_month")))
    prior = months.select(
        (F.col("_m") + 12).alias("_m"), F.col("revenue").alias("prior_year_revenue")
    )
    joined = months.join(prior, "_m", "left")
    pct = F.when(
        F.col("prior_year_revenue") != 0,
        (F.col("revenue") - F.col("prior_year_revenue")).cast("double")
        / F.col("prior_year_revenue").cast("double")
        * 100.0,
    )
    return joined.select("year_month", "revenue", "prior_year_revenue", pct.alias("yoy_change_pct"))


def price_total_mismatch(lines: DataFrame) -> DataFrame:
    """Per month (NULL for undated lines): lines whose total differs from price times units."""
    checked = lines.where(
        F.col("product_price").isNotNull()
        & F.col(QTY).isNotNull()
        & F.col(REV).isNotNull()
    )
    expected = F.col("product_price") * F.col(QTY)
    return checked.groupBy(year_month(parse_us_date(F.col("sale_date"))).alias("year_month")).agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(F.col(REV) != expected).alias("mismatched_rows"),
        F.sum(F.col(REV) - expected).cast("decimal(24,2)").alias("difference"),
    )


def expired_at_sale(lines: DataFrame) -> DataFrame:
    """Per product name: sales after the expiry date or before the release date."""
    dated = _dated(lines)
    expiry = parse_us_date(F.col("product_expiry_date"))
    release = parse_us_date(F.col("product_release_date"))
    issues = F.array(
        F.when(expiry < F.col("sale_date"), F.lit("expired")),
        F.when(release > F.col("sale_date"), F.lit("before_release")),
    )
    flagged = dated.select("product_name", QTY, F.explode(issues).alias("issue")).where(
        F.col("issue").isNotNull()
    )
    return flagged.groupBy("product_name", "issue").agg(
        F.count(F.lit(1)).alias("sales"), F.sum(QTY).alias("units")
    )


def rating_revenue_coefficient(sales: DataFrame) -> DataFrame:
    """Pearson correlation of product rating and sale amount over rated sales."""
    pairs = sales.where(F.col("product_rating").isNotNull() & F.col(REV).isNotNull()).select(
        F.col("product_rating").cast("double").alias("x"), F.col(REV).cast("double").alias("y")
    )
    agg = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr("x", "y").alias("_r"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
    )
    valid = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("pairs", F.when(valid, F.col("_r")).alias("correlation"))


def also_bought_products(sales: DataFrame) -> DataFrame:
    """For each product name, the five others whose buyers overlap most with its own.

    ``overlap`` is the number of customers who bought both over the number who bought at least
    one. Sales are reduced to distinct (customer, product) pairs first, so a customer holding a
    third of all sales brings each product once; what one customer adds is bounded by the
    catalogue. Pairs are counted once per direction-free pair, on the map side before the shuffle.
    """
    bought = (
        sales.where(F.col("customer_email").isNotNull() & F.col("product_name").isNotNull())
        .select("customer_email", "product_name")
        .distinct()
    )
    buyers = bought.groupBy("product_name").agg(F.count(F.lit(1)).alias("buyers"))
    one, other = bought.alias("one"), bought.alias("other")
    shared = (
        one.join(other, "customer_email")
        .where(F.col("one.product_name") < F.col("other.product_name"))
        .groupBy(F.col("one.product_name").alias("a"), F.col("other.product_name").alias("b"))
        .agg(F.count(F.lit(1)).alias("shared_buyers"))
        .join(buyers.select(F.col("product_name").alias("a"), F.col("buyers").alias("buyers_a")), "a")
        .join(buyers.select(F.col("product_name").alias("b"), F.col("buyers").alias("buyers_b")), "b")
        .withColumn(
            "overlap",
            F.col("shared_buyers") / (F.col("buyers_a") + F.col("buyers_b") - F.col("shared_buyers")),
        )
    )
    directions = F.array(
        F.struct(F.col("a").alias("product_name"), F.col("b").alias("also_bought")),
        F.struct(F.col("b").alias("product_name"), F.col("a").alias("also_bought")),
    )
    best = Window.partitionBy("product_name").orderBy(
        F.col("overlap").desc(), F.col("shared_buyers").desc(), "also_bought"
    )
    return (
        shared.select(F.inline(directions), "shared_buyers", "overlap")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= 5)
        .select("product_name", "rank", "also_bought", "shared_buyers", "overlap")
    )


def late_revenue(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """How each month's revenue grows as lines land after it, to know when its report is final.

    ``lines`` are conformed. ``months_late`` counts calendar months from the sale to the landing of its
    file, in UTC. ``revenue_so_far`` adds up the month's revenue to this lateness, and ``share_so_far``
    is its share of the whole. Sales are summed per month and lateness first, so the running totals see
    a few rows per month.
    """
    landed = listing.groupBy(F.col("file_name").alias(SOURCE_FILE)).agg(
        F.to_utc_timestamp(F.min("landed_at"), F.current_timezone()).alias("landed")
    )
    sold = lines.select(parse_us_date(F.col("sale_date")).alias("sold"), "sale_total_price", SOURCE_FILE)

    def month_number(date: Column) -> Column:
        return F.year(date) * 12 + F.month(date)

    late = month_number(F.col("landed")) - month_number(F.col("sold"))
    revenue = F.coalesce(F.sum("sale_total_price"), F.lit(0)).cast("decimal(22,2)")
    found = (
        sold.where("sold IS NOT NULL")
        .join(landed, SOURCE_FILE)
        .groupBy(year_month(F.col("sold")).alias("year_month"), late.alias("months_late"))
        .agg(F.count(F.lit(1)).alias("sales"), revenue.alias("revenue"))
    )
    month = Window.partitionBy("year_month")
    so_far = F.sum("revenue").over(month.orderBy("months_late"))
    whole = F.sum("revenue").over(month).cast("double")
    return found.select(
        "*",
        so_far.cast("decimal(32,2)").alias("revenue_so_far"),
        F.when(whole != 0, so_far.cast("double") / whole).alias("share_so_far"),
    )
