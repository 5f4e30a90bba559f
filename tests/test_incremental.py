"""Loading new files into a star; all lines are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lines import line, lines_df, listing_df
from salesmart.functions.convert import conform
from salesmart.operators import customers
from salesmart.plans import incremental, refresh

LOG = "run_id bigint, file_name string, step string, started_at timestamp, finished_at timestamp"
THEN = dt.datetime(2024, 1, 1)


@pytest.fixture()
def mart(spark, scratch):
    """A star that holds the two sales of ``a.csv``, ready for new files."""
    first = lines_df(spark, [line(), line(id="2", customer_email="bo@example.test")])
    refresh.write_star(conform(first), f"{scratch}/old")
    star = refresh.read_star(spark, f"{scratch}/old")
    star.pop("land_sales")
    log = spark.createDataFrame([(4, "a.csv", "star", THEN, THEN)], LOG)
    incremental.adopt_star(star, log, f"{scratch}/mart")
    return f"{scratch}/mart"


def delivered(spark):
    rows = [
        line(),
        line(id="2", customer_email="bo@example.test"),
        line("b.csv", id="3", customer_age="35"),
        line("b.csv", id="4", customer_email="al@example.test", product_color=None),
        line("b.csv", id="4", customer_email="al@example.test", product_color=None),
        line("b.csv", id="5", sale_quantity="many"),
        line("b.csv", id="6", store_email=None),
    ]
    return lines_df(spark, rows), listing_df(spark, ["a.csv", "b.csv"])


def test_adds_new_lines_once_and_keeps_known_ids(spark, mart):
    lines, listing = delivered(spark)
    before = {r.customer_email: r.id for r in incremental.read_mart(spark, mart)["dim_customer"].collect()}
    added = incremental.load_new_files(lines, listing, mart).collect()
    assert sorted(r.id for r in added) == [3, 4, 5]
    star = incremental.read_mart(spark, mart)
    people = {r.customer_email: r for r in star["dim_customer"].collect()}
    assert {k: people[k].id for k in before} == before
    assert people["ana@example.test"].customer_age == 35
    assert people["al@example.test"].id == 3
    assert sorted((r.customer_id, r.product_id) for r in added if r.product_id) == [
        (before["ana@example.test"], 1)
    ]
    assert star["dim_product"].count() == 2
    assert star["fact_sale"].count() == 5
    reasons = spark.read.parquet(f"{mart}/quarantine").groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in reasons} == {"bad_value": 1, "null_key": 1}
    assert spark.read.parquet(f"{mart}/monthly_trends").first().number_of_orders == 5
    assert incremental.load_new_files(lines, listing, mart).count() == 0
    assert incremental.read_mart(spark, mart)["fact_sale"].count() == 5


def test_a_stopped_load_starts_again(spark, mart, monkeypatch):
    lines, listing = delivered(spark)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(incremental, "publish_reports", stop)
        with pytest.raises(RuntimeError):
            incremental.load_new_files(lines, listing, mart)
    assert incremental.read_mart(spark, mart)["fact_sale"].count() == 2
    assert incremental.load_new_files(lines, listing, mart).count() == 3
    assert incremental.read_mart(spark, mart)["fact_sale"].count() == 5
    steps = spark.read.parquet(f"{mart}/load_log").where("file_name = 'b.csv' AND step = 'star'")
    assert steps.where(F.col("finished_at").isNotNull()).count() == 1


def test_history_starts_a_version_where_values_change(spark):
    days = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    ages = ["30", "30", None, "30"]
    names = ["d.csv", "c.csv", "b.csv", "a.csv"]
    rows = [line(n, customer_age=a) for n, a in zip(names, ages)]
    rows += [line("d.csv", id="0", customer_age="99"), line("d.csv", customer_age="30")]
    listing = listing_df(spark, names[:1], landed=days[0])
    for name, day in zip(names[1:], days[1:]):
        listing = listing.union(listing_df(spark, [name], landed=day))
    found = customers.customer_history(conform(lines_df(spark, rows)), listing).orderBy("version")
    assert [(r.version, r.customer_age, r.valid_from, r.valid_to) for r in found.collect()] == [
        (1, 30, days[0], days[2]),
        (2, None, days[2], days[3]),
        (3, 30, days[3], None),
    ]
