"""Customer drift against published customers, checked by hand on small made-up rows."""

from lines import line, lines_df
from salesmart.operators import customers

PUBLISHED = "id bigint, customer_first_name string, customer_last_name string, customer_age int, customer_email string, customer_country string, customer_postal_code string"


def published_df(spark, rows):
    return spark.createDataFrame(rows, PUBLISHED)


def test_customer_drift_names_changed_columns_and_counts_lines(spark):
    published = published_df(
        spark,
        [
            (1, "Ana", "Lima", 34, "ana@example.test", "Chile", "8320000"),
            (1, "Ana", "Lima", 34, "ana@example.test", "Chile", "8320000"),  # repeated row
            (2, "Bo", "Berg", None, "bo@example.test", "Peru", None),
            (3, "Cy", "Moss", 50, "cy@example.test", "Peru", "1"),
            (4, "Di", "Ray", 20, None, "Peru", "2"),
        ],
    )
    lines = lines_df(
        spark,
        [
            line(),
            line(id="2"),
            line(id="3", customer_country="Chile ", customer_age="35"),
            line(id="4", customer_email="bo@example.test", customer_first_name="Bo",
                 customer_last_name="Berg", customer_age=None, customer_country="Peru",
                 customer_postal_code=None),
            line(id="5", customer_email="bo@example.test", customer_first_name="Bo",
                 customer_last_name="Berg", customer_age="n/a", customer_country="Peru",
                 customer_postal_code="15001"),
            line(id="6", customer_email=None),
            line(id="7", customer_email="new@example.test"),
        ],
    )
    got = {
        r.id: (r.customer_email, r.changed_columns, r.drifted_sets, r.drifted_lines, r.delivered_lines)
        for r in customers.customer_drift(published, lines).collect()
    }
    # Worked out by hand: Ana's third line changes age and country; Bo's unconvertible age
    # reads as NULL like the published one, so only the postal code differs; Cy is not
    # delivered and the NULL-email customer matches nothing.
    assert got == {
        1: ("ana@example.test", "customer_age,customer_country", 1, 1, 3),
        2: ("bo@example.test", "customer_postal_code", 1, 1, 2),
    }
