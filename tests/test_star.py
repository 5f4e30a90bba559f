"""Building the star from small made-up lines: keys, lookups, validation and reruns."""

import os
from statistics import median
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from lines import line, lines_df, listing_df
from salesmart.functions.convert import conform
from salesmart.operators import star
from salesmart.operators.keys import with_surrogate_key
from salesmart.plans import refresh
from salesmart.plans.workspace import all_at_once


def clean_lines(spark):
    return lines_df(
        spark,
        [
            line(),
            line(),  # a repeated line stays two facts
            line(id="2", customer_email="bo@example.test", customer_first_name="Bo"),
            line(id="3", pet_category="Cats", product_name="Cat Toy", sale_date="12/31/2024"),
            line(id="4", sale_date="2021-03-07"),  # unparsable date keeps its fact row
        ],
    )


def test_dimension_ids_follow_sorted_attributes(spark):
    dim = star.dimension(conform(clean_lines(spark)), "dim_customer").orderBy("id").collect()
    assert [r.id for r in dim] == [1, 2]
    assert [r.customer_email for r in dim] == ["ana@example.test", "bo@example.test"]


def test_fact_keys_and_null_rules(spark):
    lines = lines_df(
        spark,
        [
            line(),
            line(id="2", customer_email=None),
            line(id="3", product_color=None),
            line(id="4", customer_postal_code=None),
        ],
    )
    conformed = conform(lines)
    fact = star.fact_sale(conformed, star.dimensions(conformed)).collect()
    by_qty = {r.id: r for r in fact}
    assert len(fact) == 4 and len(by_qty) == 4
    rows = sorted(fact, key=lambda r: (r.customer_id is None, r.product_id is None))
    # NULL email: no customer key; NULL product attribute: no product key
    assert sum(r.customer_id is None for r in fact) == 1
    assert sum(r.product_id is None for r in fact) == 1
    # a NULL non-key attribute still finds its own customer row (NULL equals NULL)
    assert len({r.customer_id for r in rows if r.customer_id is not None}) == 2


def test_build_star_writes_nine_tables_and_repeats_on_rerun(spark, scratch):
    lines = clean_lines(spark)
    files = listing_df(spark, ["a.csv"])
    target = os.path.join(scratch, "star")
    first = {r.table_name: r.row_count for r in refresh.build_star(lines, files, target).collect()}
    assert set(first) == set(refresh.STAR_TABLES)
    assert first["land_sales"] == first["fact_sale"] == 5
    assert first["dim_category"] == 2
    tables = refresh.read_star(spark, target)
    dims_before = {t: sorted(tables[t].collect()) for t in refresh.STAR_TABLES if t.startswith("dim_")}
    refresh.build_star(lines, files, target).collect()
    tables = refresh.read_star(spark, target)
    dims_after = {t: sorted(tables[t].collect()) for t in refresh.STAR_TABLES if t.startswith("dim_")}
    assert dims_before == dims_after
    assert tables["fact_sale"].count() == 5


def test_failed_validation_writes_nothing(spark, scratch):
    bad = lines_df(spark, [line(), line(id="2", product_rating="12.5", store_email=None)])
    target = os.path.join(scratch, "star")
    with pytest.raises(refresh.ValidationError) as failure:
        refresh.build_star(bad, listing_df(spark, ["a.csv"]), target)
    text = "\n".join(failure.value.violations)
    assert "product_rating" in text and "out_of_range" in text
    assert "store_email" in text
    assert not os.path.exists(target)


def test_rejected_files_do_not_reach_the_star(spark, scratch):
    lines = lines_df(spark, [line(), line(source_file="b.csv", id="9")])
    files = listing_df(spark, ["a.csv"]).union(listing_df(spark, ["b.csv"], header="id,oops"))
    target = os.path.join(scratch, "star")
    counts = {r.table_name: r.row_count for r in refresh.build_star(lines, files, target).collect()}
    assert counts["land_sales"] == 1


def test_quarantine_reasons_in_order(spark, scratch):
    lines = lines_df(
        spark,
        [
            line(),
            line(id="2", seller_email=None, product_price="n/a"),
            line(id="3", product_price="1,234.50"),
            line(id="4", store_email="other@example.test", store_city="Cusco"),
            line(id="5", store_email="other@example.test", store_city="Quito"),
        ],
    )
    good, bad = refresh.quarantine_split(lines)
    reasons = {r.id: r.reason for r in bad.collect()}
    assert reasons == {"2": "null_key", "3": "bad_value", "4": "key_conflict", "5": "key_conflict"}
    assert [r.id for r in good.collect()] == ["1"]


def test_quarantine_report_counts_per_file_and_reason(spark):
    lines = lines_df(
        spark,
        [
            line(),
            line(source_file="b.csv", id="2", customer_email=None),
            line(source_file="b.csv", id="3", customer_email=None),
            line(source_file="b.csv", id="4", product_quantity="2.5"),
            line(source_file="c.csv", id="5", supplier_email="s@example.test", supplier_city="Rome"),
            line(source_file="b.csv", id="6", supplier_email="s@example.test", supplier_city="Bari"),
            line(source_file="skipped.csv", id="7", customer_email=None),
        ],
    )
    files = listing_df(spark, ["a.csv", "b.csv", "c.csv"])
    got = {
        (r.file_name, r.reason): r.quarantined_lines
        for r in refresh.quarantine_report(lines, files).collect()
    }
    # Brute force: judge each accepted line by hand.
    assert got == {
        ("b.csv", "null_key"): 2,
        ("b.csv", "bad_value"): 1,
        ("b.csv", "key_conflict"): 1,
        ("c.csv", "key_conflict"): 1,
    }


def test_quarantine_refresh_same_with_and_without_broadcast(spark, scratch):
    lines = lines_df(
        spark,
        [
            line(),
            line(id="2", customer_email=None),
            line(id="3", store_email="other@example.test", store_city="Cusco"),
            line(id="4", store_email="other@example.test", store_city="Quito"),
            line(id="5", store_email="other@example.test", store_city="Quito"),
        ],
    )
    files = listing_df(spark, ["a.csv"])

    def quarantined(target):
        counts = {r.table_name: r.row_count for r in refresh.refresh_with_quarantine(lines, files, target).collect()}
        rows = spark.read.parquet(os.path.join(target, "quarantine")).collect()
        return counts, sorted((r.id, r.reason) for r in rows)

    broadcast = quarantined(os.path.join(scratch, "broadcast"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = quarantined(os.path.join(scratch, "shuffled"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert broadcast == shuffled
    assert broadcast[1] == [("2", "null_key"), ("3", "key_conflict"), ("4", "key_conflict"), ("5", "key_conflict")]
    assert broadcast[0]["fact_sale"] == 1


def test_a_failed_validation_names_every_conflict(spark):
    rows = [
        line(id=str(i), store_email=f"s{i % 60}@example.test", store_city="Lima" if i < 60 else "Rome")
        for i in range(120)
    ]
    with pytest.raises(refresh.ValidationError) as failure:
        refresh.validate(lines_df(spark, rows))
    text = "\n".join(failure.value.violations)
    assert all(f"s{i}@example.test" in text for i in range(60))


def test_facts_do_not_depend_on_how_lines_are_split(spark):
    rows = [line(id=str(i), sale_quantity=str(i % 7 + 1), sale_date=f"{i % 12 + 1}/3/2021") for i in range(60)]
    tables = []
    for parts in (1, 5):
        lines = conform(lines_df(spark, rows).repartition(parts))
        tables.append(sorted(star.build_star_tables(lines)["fact_sale"].collect()))
    assert tables[0] == tables[1]
    assert [r.id for r in tables[0]] == list(range(1, 61))


def test_publish_reports_stores_each_report(spark, scratch):
    sales = star.sales_view(conform(clean_lines(spark)))
    target = os.path.join(scratch, "reports")
    counts = {r.table_name: r.row_count for r in refresh.publish_reports(sales, target, ["monthly_trends", "top_10_products"]).collect()}
    assert counts == {"monthly_trends": 2, "top_10_products": 2}
    assert spark.read.parquet(os.path.join(target, "monthly_trends")).count() == 2


def test_equal_facts_are_numbered_by_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        # A third of all rows are equal.
        rows = spark.range(30_000).select((F.col("id") % 3 * (F.col("id") + 1)).alias("v"))
        numbered = with_surrogate_key(rows, ["v"], repeated=True)
        assert [r.id for r in numbered.select("id").orderBy("id").collect()] == list(range(1, 30_001))
        assert numbered.where("v = 0").agg(F.max("id")).first()[0] == 10_000
        tasks = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
        assert max(tasks) <= 2 * median(tasks)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_every_violation_is_named_with_its_whole_value(spark):
    start = "x" * 300
    rows = [line(store_name=start + end) for end in ("a", "b")]
    rows += [line(store_name="s", supplier_email=None, product_rating="4,5")]
    with pytest.raises(refresh.ValidationError) as failure:
        refresh.validate(lines_df(spark, rows))
    named = sorted(failure.value.violations)
    assert [v.split(":")[0] for v in named] == ["check_domains"] * 2 + ["check_not_null", "check_unique"]
    assert f"sample_value='{start}a'" in named[1] and "violating_rows=2" in named[1]
    assert "dim_supplier" in named[2] and "dim_store" in named[3]


def test_rows_that_find_nothing_are_spread_over_tasks(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines = conform(lines_df(spark, [line(id=str(i), product_expiry_date=None) for i in range(800)]))
        found = star.sales_view(lines, star.dimension(lines, "dim_product"))
        assert found.where("product_id is null").count() == 800
        tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert len(tasks) == 8 and max(tasks) < 200
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_conflicting_emails_are_found_without_sorting_lines(spark):
    rows = [line(), line(store_city="Cusco"), line(seller_email="b@example.test", seller_country=None)]
    found = refresh.conflicting_emails(refresh.first_reasons(lines_df(spark, rows)))
    assert [tuple(r) for r in found.collect()] == [("dim_store", "shop@example.test")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_a_quarantining_refresh_keeps_text_and_converts_once(spark, scratch):
    rows = [
        line(product_price=" 5 ", customer_email=None),
        line(id="+2", store_email="s@example.test", store_city="Cusco"),
        line(id="03", store_email="s@example.test", store_city="Quito"),
        line(id="04", sale_quantity=" 7"),
        line(id="5", product_color=None),
        line(id="5", product_color=None),
    ]
    target = os.path.join(scratch, "mart")
    refresh.refresh_with_quarantine(lines_df(spark, rows), listing_df(spark, ["a.csv"]), target).collect()
    table = lambda name: spark.read.parquet(os.path.join(target, name))
    aside = table("quarantine").select("id", "product_price", "reason").collect()
    assert sorted(tuple(r) for r in aside) == [
        ("+2", "19.99", "key_conflict"), ("03", "19.99", "key_conflict"), ("1", " 5 ", "null_key")
    ]
    landed = table("land_sales").select("id", "sale_quantity").collect()
    assert sorted(tuple(r) for r in landed) == [(4, 7), (5, 2), (5, 2)]
    keys = table("fact_sale").select("category_id", "customer_id", "store_id", "product_id").collect()
    assert sorted(tuple(r)[:3] for r in keys) == [(1, 1, 1)] * 3
    assert [r.product_id for r in keys].count(None) == 2


def test_facts_with_unique_keys_need_no_digest_of_their_entities(spark):
    lines = conform(clean_lines(spark))
    dims = star.dimensions(lines)
    general, by_email = star.fact_sale(lines, dims), star.fact_sale(lines, dims, unique_keys=True)
    assert sorted(map(repr, by_email.collect())) == sorted(map(repr, general.collect()))


def test_jobs_run_together_and_an_error_is_raised(spark):
    together = Barrier(2, timeout=60)

    def job(n):
        together.wait()
        return spark.range(n).count()

    assert all_at_once(spark, job, [3, 5]) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        all_at_once(spark, lambda n: 1 // n, [1, 0, 1])
