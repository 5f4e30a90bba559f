"""Ranks and medians from counts, against plain Python on small made-up rows."""

import datetime as dt
import random
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.operators import customers, ranking

COUNTS = "store string, city string, amount int, n long"


def test_running_total_over_many_tasks(spark):
    rows = [(f"k{i:03}", i % 7) for i in range(500)]
    table = spark.createDataFrame(random.Random(1).sample(rows, 500), "k string, n int")
    found = {r.k: r.before for r in ranking.running_total(table, ["k"], "n", "before").collect()}
    assert found == {k: sum(n for _, n in rows[:i]) for i, (k, _) in enumerate(rows)}


def test_medians_of_uneven_groups(spark):
    dice = random.Random(2)
    # The shop without a name holds most rows.
    sales = [((None, "Oslo"), dice.randrange(300)) for _ in range(3000)]
    sales += [((f"s{i}", None), dice.randrange(9)) for i in range(40) for _ in range(i % 4 + 1)]
    rows = [(*shop, amount, 1) for shop, amount in sales] + [("no amounts", None, None, 3)]
    counts = spark.createDataFrame(rows, COUNTS).groupBy("store", "city", "amount").agg(F.sum("n").alias("n"))
    found = ranking.medians(counts, ["store", "city"], "amount", "n").collect()
    amounts = {}
    for shop, amount in sales:
        amounts.setdefault(shop, []).append(amount)
    assert {(r.store, r.city): r["median"] for r in found} == {
        shop: statistics.median(held) for shop, held in amounts.items()
    }


def sold(spark, rows):
    return spark.createDataFrame(rows, "customer_email string, sale_date date, sale_total_price decimal(12,2)")


def test_customer_scores(spark):
    day = dt.date(2024, 1, 1)
    spends = {"a": 10, "b": 10, "c": 20, "d": 30}
    rows = [(who, day, Decimal(much)) for who, much in spends.items()]
    rows += [("d", day + dt.timedelta(9), None), (None, day + dt.timedelta(50), Decimal(7))]
    found = {r.customer_email: r for r in customers.customer_scores(sold(spark, rows)).collect()}
    assert {who: r.spend_score for who, r in found.items()} == {"a": 1, "b": 1, "c": 3, "d": 4}
    assert {who: r.recency_score for who, r in found.items()} == {"a": 1, "b": 1, "c": 1, "d": 4}
    assert {who: r.days_since_last for who, r in found.items()} == {"a": 9, "b": 9, "c": 9, "d": 0}
    assert found["d"].purchases == 2 and found["d"].frequency_score == 4


def test_no_customers_have_no_scores(spark):
    assert customers.customer_scores(sold(spark, [])).collect() == []
