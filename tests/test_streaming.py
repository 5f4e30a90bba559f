"""Streaming jobs over made-up files landing in two waves, with a restart in between."""

import os

from lines import line, lines_df, listing_df
from salesmart.functions.convert import conform
from salesmart.streaming import aggregates, landing


def land(spark, folder, rows):
    lines_df(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def run_monthly(spark, folder, listing, checkpoint, output):
    lines = landing.read_landing_lines(spark, folder, 1)
    query = landing.start_sums(
        lines, aggregates.monthly_revenue, checkpoint, output, available_now=True
    )
    query.awaitTermination()
    assert query.exception() is None
    return {
        r.year_month: (str(r.total_revenue), r.number_of_sales)
        for r in landing.added_up(spark, output, listing, aggregates.MONTHLY_KEYS).collect()
    }


def test_monthly_revenue_survives_restarts_and_counts_late_lines(spark, scratch):
    folder = os.path.join(scratch, "landing")
    checkpoint = os.path.join(scratch, "checkpoint")
    output = os.path.join(scratch, "output")
    listing = listing_df(spark, ["a.csv", "b.csv", "late.csv"]).union(
        listing_df(spark, ["bad.csv"], header="id,oops")
    )
    land(spark, folder, [line(), line(sale_date="3/9/2021", sale_total_price="10.00")])
    first = run_monthly(spark, folder, listing, checkpoint, output)
    assert first == {"2021-03": ("49.98", 2)}

    land(spark, folder, [line(source_file="b.csv", sale_date="4/1/2021", sale_total_price=None)])
    land(spark, folder, [line(source_file="bad.csv")])
    # a line more than a year older than the others still updates its month
    land(spark, folder, [line(source_file="late.csv", sale_date="1/15/2020"), line(source_file="late.csv", sale_date="unknown")])
    second = run_monthly(spark, folder, listing, checkpoint, output)
    assert second == {"2021-03": ("49.98", 2), "2021-04": ("None", 1), "2020-01": ("39.98", 1)}

    # a run with nothing new changes nothing
    assert run_monthly(spark, folder, listing, checkpoint, output) == second


def test_ingest_appends_each_line_once(spark, scratch):
    folder = os.path.join(scratch, "landing")
    checkpoint = os.path.join(scratch, "checkpoint")
    output = os.path.join(scratch, "output")
    listing = listing_df(spark, ["a.csv", "b.csv"])

    def run():
        lines = conform(landing.read_landing_lines(spark, folder))
        query = landing.start_append(lines, checkpoint, output, available_now=True)
        query.awaitTermination()
        return landing.of_accepted_files(spark.read.parquet(output), listing)

    land(spark, folder, [line(), line()])
    assert run().count() == 2
    land(spark, folder, [line(source_file="b.csv", product_price="19.994")])
    result = run()
    assert result.count() == 3
    assert {str(r.product_price) for r in result.collect()} == {"19.99"}
    assert run().count() == 3


def test_store_daily_revenue_groups_null_email(spark, scratch):
    folder = os.path.join(scratch, "landing")
    listing = listing_df(spark, ["a.csv"])
    land(spark, folder, [line(), line(store_email=None), line(store_email=None, sale_quantity="3")])
    output = os.path.join(scratch, "output")
    query = landing.start_sums(
        landing.read_landing_lines(spark, folder),
        aggregates.store_daily_revenue,
        os.path.join(scratch, "ck"),
        output,
        available_now=True,
    )
    query.awaitTermination()
    rows = {r.store_email: (r.sales, r.units) for r in landing.added_up(spark, output, listing, aggregates.STORE_DAILY_KEYS).collect()}
    assert rows == {"shop@example.test": (1, 2), None: (2, 5)}


def test_a_file_listed_and_landed_while_the_streams_run_counts(spark, scratch):
    folder, listed = os.path.join(scratch, "landing"), os.path.join(scratch, "listing")
    land(spark, folder, [line()])
    listing_df(spark, ["a.csv"]).write.parquet(listed)
    lines = landing.read_landing_lines(spark, folder)
    place = lambda name: (os.path.join(scratch, f"{name}-checkpoint"), os.path.join(scratch, name))
    queries = [
        landing.start_sums(lines, aggregates.monthly_revenue, *place("monthly")),
        landing.start_sums(lines, aggregates.store_daily_revenue, *place("daily")),
        landing.start_append(conform(lines), *place("lines")),
    ]
    try:
        for query in queries:
            query.processAllAvailable()
        land(spark, folder, [line(source_file="b.csv"), line(source_file="c.csv")])
        listing_df(spark, ["b.csv"]).write.mode("append").parquet(listed)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()

    def counts():
        listing = spark.read.parquet(listed)
        monthly = landing.added_up(spark, place("monthly")[1], listing, aggregates.MONTHLY_KEYS)
        daily = landing.added_up(spark, place("daily")[1], listing, aggregates.STORE_DAILY_KEYS)
        rows = landing.of_accepted_files(spark.read.parquet(place("lines")[1]), listing)
        return monthly.first().number_of_sales, daily.first().sales, rows.count()

    assert counts() == (2, 2, 2)
    listing_df(spark, ["c.csv"]).write.mode("append").parquet(listed)  # listed after it landed
    assert counts() == (3, 3, 3)


def test_small_files_share_a_batch_up_to_its_bytes(spark, scratch):
    folder = os.path.join(scratch, "landing")
    for name in "abcdef":
        land(spark, folder, [line(source_file=f"{name}.csv")])

    def batches(size):
        lines = landing.read_landing_lines(spark, folder, bytes_per_batch=size)
        place = os.path.join(scratch, str(size))
        query = landing.start_sums(lines, aggregates.monthly_revenue, f"{place}-checkpoint", place, available_now=True)
        query.awaitTermination()
        assert spark.read.parquet(place).count() == 6
        return len([n for n in os.listdir(place) if n.startswith(landing.BATCH_COLUMN)])

    assert (batches(1), batches(1 << 30)) == (6, 1)


def test_sums_read_only_the_fields_they_need(spark, scratch):
    place = lambda name: os.path.join(scratch, f"narrow-{name}")
    land(spark, place("landing"), [line(), line(sale_quantity="3", sale_total_price=None)])
    seen = []

    def sums(batch):
        seen.append(batch.columns)
        return aggregates.store_daily_revenue(batch)

    lines = landing.read_landing_lines(spark, place("landing"))
    query = landing.start_sums(
        lines, sums, place("checkpoint"), place("sums"), available_now=True, fields=aggregates.FIELDS
    )
    query.awaitTermination()
    assert seen == [["source_file", "store_email", "sale_date", "sale_total_price", "sale_quantity"]]
    day = landing.added_up(spark, place("sums"), listing_df(spark, ["a.csv"]), aggregates.STORE_DAILY_KEYS).first()
    assert (day.store_email, str(day.revenue), day.sales, day.units) == ("shop@example.test", "39.98", 2, 5)
