"""Runnable jobs: each takes a session and a folder of delivered tables and returns a result.

The folder holds ``pet_sales.parquet`` (delivered sales lines as text, one row per line, with
the name of the file each came from), ``sale_files.parquet`` (the listing of delivered
files), ``load_log.parquet`` (steps of earlier loads) and ``published_customers.parquet``
(the customer dimension as last published). Every job reads whole tables and returns a lazy
DataFrame. Jobs that write tables take a ``target`` folder, where a rerun replaces what was there;
without one they write to a fresh folder under the session's checkpoint folder. They return one row
per written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.convert import conform, convert_value
from salesmart.operators import analytics, approx, checks, customers, reports, star
from salesmart.plans import exports as export_loads
from salesmart.plans import erasure, incremental, refresh, repair
from salesmart.plans.versions import VersionedTables
from salesmart.plans.workspace import new_work_dir
from salesmart.schema import SOURCE_COLUMNS, SOURCE_FILE
from salesmart.sources import exports, files
from salesmart.sources.tables import read_delivered, read_table, write_table

# Names under which the star's tables are published beside the delivered files.
_PUBLISHED_TABLES = {
    "dim_category": "published_categories",
    "dim_pet": "published_pets",
    "dim_customer": "published_customers",
    "dim_product": "published_products",
    "dim_seller": "published_sellers",
    "dim_store": "published_stores",
    "dim_supplier": "published_suppliers",
    "fact_sale": "published_sales",
}


def sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered sales lines as text."""
    return read_delivered(spark, folder, "pet_sales")


def sale_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listing of delivered files."""
    return read_delivered(spark, folder, "sale_files")


def conformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered lines converted to their declared types."""
    return conform(sales_lines(spark, folder))


def view(
    spark: SparkSession, folder: str, product_ids: bool = False, null_safe: bool = False
) -> DataFrame:
    """The sales view over all delivered lines; ``product_ids`` adds the product lookup."""
    lines = conformed_lines(spark, folder)
    dim_product = star.dimension(lines, "dim_product") if product_ids else None
    return star.sales_view(lines, dim_product, null_safe_products=null_safe)


# Star schema --------------------------------------------------------------------------------


def land_sales(spark: SparkSession, folder: str) -> DataFrame:
    return star.landing(conformed_lines(spark, folder))


def parse_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.parse_sale_dates(sales_lines(spark, folder))


def dim_category(spark: SparkSession, folder: str) -> DataFrame:
    return star.dimension(conformed_lines(spark, folder), "dim_category")


def dim_pet(spark: SparkSession, folder: str) -> DataFrame:
    return star.dimension(conformed_lines(spark, folder), "dim_pet")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return star.dimension(conformed_lines(spark, folder), "dim_customer")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return star.dimension(conformed_lines(spark, folder), "dim_product")


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    return star.dimension(conformed_lines(spark, folder), "dim_seller")


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return star.dimension(conformed_lines(spark, folder), "dim_store")


def dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return star.dimension(conformed_lines(spark, folder), "dim_supplier")


def fact_sale(spark: SparkSession, folder: str) -> DataFrame:
    # Every dimension and the facts read the lines; they are converted once. Of stored dimensions
    # Spark knows the size, so it broadcasts the small ones and does not shuffle the facts for them.
    work = new_work_dir(spark, "fact_sale")
    write_table(conformed_lines(spark, folder), work, "land_sales")
    lines = read_table(spark, work, "land_sales")
    for name, table in star.dimensions(lines).items():
        write_table(table, work, name)
    return star.fact_sale(lines, {d: read_table(spark, work, d) for d in star.DIMENSION_BY_TABLE})


def sales_view(spark: SparkSession, folder: str) -> DataFrame:
    return view(spark, folder, product_ids=True)


# Reports ------------------------------------------------------------------------------------


def top_10_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_10_products(view(spark, folder))


def top_10_products_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_10_products(view(spark, folder, null_safe=True))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_category(view(spark, folder))


def product_ratings_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_ratings_reviews(view(spark, folder, product_ids=True))


def top_10_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_10_customers(view(spark, folder))


def customer_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_distribution(view(spark, folder))


def avg_check_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_check_per_customer(view(spark, folder))


def avg_check_per_customer_exact(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_check_per_customer_exact(view(spark, folder))


def monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_trends(view(spark, folder))


def yearly_trends(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yearly_trends(view(spark, folder))


def monthly_revenue_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_comparison(view(spark, folder))


def avg_order_size_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_order_size_monthly(view(spark, folder))


def avg_order_size_monthly_exact(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_order_size_monthly_exact(view(spark, folder))


def top_5_stores(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_5_stores(view(spark, folder))


def sales_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_city(view(spark, folder))


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_country(view(spark, folder))


def avg_check_per_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_check_per_store(view(spark, folder))


def avg_check_per_store_exact(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_check_per_store_exact(view(spark, folder))


def top_5_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_5_suppliers(view(spark, folder))


def avg_price_per_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_price_per_supplier(view(spark, folder))


def supplier_sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.supplier_sales_by_country(view(spark, folder))


def highest_rated_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.highest_rated_products(view(spark, folder, product_ids=True))


def lowest_rated_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lowest_rated_products(view(spark, folder, product_ids=True))


def rating_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_sales_correlation(view(spark, folder, product_ids=True))


def most_reviewed_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.most_reviewed_products(view(spark, folder, product_ids=True))


# Ingest -------------------------------------------------------------------------------------


def ingest_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    return files.ingest_sales_files(sales_lines(spark, folder), sale_files(spark, folder))


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    return files.ingest_audit(sales_lines(spark, folder), sale_files(spark, folder))


def drop_repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered sale once, in its declared types."""
    once = files.drop_repeated_deliveries(sales_lines(spark, folder), sale_files(spark, folder))
    return once.select(
        *[convert_value(F.col(c.name), c).alias(c.name) for c in SOURCE_COLUMNS], SOURCE_FILE, "copies"
    )


def infer_sales_schema(spark: SparkSession, folder: str) -> DataFrame:
    return files.infer_sales_schema(sales_lines(spark, folder))


# Checks -------------------------------------------------------------------------------------


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_not_null(conformed_lines(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique(conformed_lines(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_domains(sales_lines(spark, folder))


def check_customer_references(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_customer_references(
        sales_lines(spark, folder),
        read_delivered(spark, folder, "published_customers"),
        sale_files(spark, folder),
    )


def duplicate_sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    return checks.duplicate_sale_rows(sales_lines(spark, folder))


def email_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    return checks.email_case_variants(sales_lines(spark, folder))


# Further analyses ---------------------------------------------------------------------------


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_monthly_revenue(view(spark, folder))


def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.seller_performance(conformed_lines(spark, folder))


def pet_type_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.pet_type_revenue(conformed_lines(spark, folder))


def customer_purchase_span(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_purchase_span(view(spark, folder))


def new_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.new_customers_monthly(view(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_cohort_retention(view(spark, folder))


def store_share_in_country(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_share_in_country(view(spark, folder))


def top_3_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_3_products_per_category(view(spark, folder))


def supplier_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.supplier_category_revenue(view(spark, folder))


def running_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.running_revenue_by_month(view(spark, folder))


def rolling_3_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_3_month_revenue(view(spark, folder))


def year_over_year_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.year_over_year_monthly(view(spark, folder))


def price_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_total_mismatch(conformed_lines(spark, folder))


def expired_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.expired_at_sale(conformed_lines(spark, folder))


def rating_revenue_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rating_revenue_coefficient(view(spark, folder))


def late_revenue(spark: SparkSession, folder: str) -> DataFrame:
    listing = sale_files(spark, folder)
    return analytics.late_revenue(files.ingest_sales_files(sales_lines(spark, folder), listing), listing)


# Approximate aggregates ---------------------------------------------------------------------


def approx_customers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_customers_per_country(view(spark, folder))


def approx_unique_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_unique_customers_monthly(view(spark, folder))


def approx_median_check_per_store(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_median_check_per_store(view(spark, folder))


# Whole jobs that write tables ---------------------------------------------------------------


def build_star(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or new_work_dir(spark, "build_star")
    return refresh.build_star(sales_lines(spark, folder), sale_files(spark, folder), target)


def publish_reports(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or new_work_dir(spark, "publish_reports")
    return refresh.publish_reports(view(spark, folder, product_ids=True), target)


def refresh_sales_mart(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or new_work_dir(spark, "refresh_sales_mart")
    return refresh.refresh_sales_mart(sales_lines(spark, folder), sale_files(spark, folder), target)


def refresh_with_quarantine(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    target = target or new_work_dir(spark, "refresh_with_quarantine")
    return refresh.refresh_with_quarantine(
        sales_lines(spark, folder), sale_files(spark, folder), target
    )


def refresh_versioned(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rows of every table in two versions: files landed before 2024, then all files.

    A version without any readable file is refused and has no rows.
    """
    target = target or new_work_dir(spark, "refresh_versioned")
    lines, listing = sales_lines(spark, folder), sale_files(spark, folder)
    versions = VersionedTables(spark, target)
    counts = spark.createDataFrame([], "version int, table_name string, row_count long")
    early = F.col("landed_at") < F.lit("2024-01-01T00:00:00Z").cast("timestamp")
    for version, landed in ((1, listing.where(early)), (2, listing)):
        try:
            refresh.refresh_versioned(lines, landed, target, version)
        except files.NoReadableFilesError:
            continue
        for name in versions.tables(version):
            rows = versions.read(name, version).agg(
                F.lit(version).alias("version"),
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
            )
            counts = counts.unionByName(rows)
    return counts


def damaged_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Files and lines of the new CSV exports that cannot be loaded."""
    split = exports.split_exports(read_delivered(spark, folder, "raw_exports"))
    return exports.damage_report(split).drop("raw")


def load_raw_exports(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The landing table after loading the new CSV exports from their text."""
    target = target or new_work_dir(spark, "load_raw_exports")
    export_loads.load_exports(read_delivered(spark, folder, "raw_exports"), target)
    return VersionedTables(spark, target).read("land_sales")


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.quarantine_report(sales_lines(spark, folder), sale_files(spark, folder))


def resume_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.resume_refresh(sale_files(spark, folder), read_delivered(spark, folder, "load_log"))


def upsert_customer_dim(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The merged customer dimension, committed to ``target`` as its next version."""
    versions = VersionedTables(spark, target or new_work_dir(spark, "upsert_customer_dim"))
    merged = customers.upsert_customer_dim(
        read_delivered(spark, folder, "published_customers"),
        sales_lines(spark, folder),
        sale_files(spark, folder),
    )
    run = versions.new_folder()
    write_table(merged, run, "dim_customer")
    versions.replace({"dim_customer": f"{run}/dim_customer"})
    return versions.read("dim_customer")


def customer_drift(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_drift(
        read_delivered(spark, folder, "published_customers"), sales_lines(spark, folder)
    )


def customer_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_scores(view(spark, folder))


def check_star_references(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the published sales whose dimension row is gone."""
    tables = {
        "category_id": "published_categories",
        "pet_id": "published_pets",
        "customer_id": "published_customers",
        "product_id": "published_products",
        "seller_id": "published_sellers",
        "store_id": "published_stores",
        "supplier_id": "published_suppliers",
    }
    return checks.check_references(
        read_delivered(spark, folder, "published_sales"),
        {key: (name, read_delivered(spark, folder, name)) for key, name in tables.items()},
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each customer's attributes over the accepted files."""
    listing = sale_files(spark, folder)
    accepted = files.ingest_sales_files(sales_lines(spark, folder), listing)
    return customers.customer_history(accepted, listing)


def also_bought_products(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.also_bought_products(view(spark, folder))


def reconcile_published_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Published sales per month against the files that the load log calls loaded."""
    return refresh.reconcile_sales(
        sales_lines(spark, folder),
        sale_files(spark, folder),
        read_delivered(spark, folder, "load_log"),
        read_delivered(spark, folder, "published_sales"),
    )


def published_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The star that earlier loads left behind, by table name."""
    return {table: read_delivered(spark, folder, name) for table, name in _PUBLISHED_TABLES.items()}


def repair_published_star(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """The facts of all loaded files, which replace those of the published star."""
    return repair.repair_star(
        published_star(spark, folder),
        sales_lines(spark, folder),
        sale_files(spark, folder),
        read_delivered(spark, folder, "load_log"),
        target or new_work_dir(spark, "repair_published_star"),
    )


def erase_customers(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The published customers after those who asked for it were erased."""
    return erasure.erase_customers(
        read_delivered(spark, folder, "erasure_requests"),
        read_delivered(spark, folder, "published_customers"),
        read_delivered(spark, folder, "published_pets"),
        sales_lines(spark, folder),
        target or new_work_dir(spark, "erase_customers"),
    )


def refresh_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The facts that the files not loaded yet add to the published star."""
    target = new_work_dir(spark, "refresh_incremental")
    incremental.adopt_star(
        published_star(spark, folder), read_delivered(spark, folder, "load_log"), target
    )
    return incremental.load_new_files(sales_lines(spark, folder), sale_files(spark, folder), target)
