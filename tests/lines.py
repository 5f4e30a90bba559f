"""Small delivered sales lines built by the tests; all names and values are made up."""

import datetime as dt

from salesmart.schema import DECLARED_HEADER, SOURCE_NAMES, TEXT_SCHEMA_WITH_FILE

BASE = {
    "id": "1",
    "customer_first_name": "Ana",
    "customer_last_name": "Lima",
    "customer_age": "34",
    "customer_email": "ana@example.test",
    "customer_country": "Chile",
    "customer_postal_code": "8320000",
    "customer_pet_type": "dog",
    "customer_pet_name": "Rex",
    "customer_pet_breed": "Beagle",
    "seller_first_name": "Tom",
    "seller_last_name": "Berg",
    "seller_email": "tom@example.test",
    "seller_country": "Norway",
    "seller_postal_code": "0150",
    "product_name": "Dog Food",
    "product_category": "Food",
    "product_price": "19.99",
    "product_quantity": "40",
    "sale_date": "3/7/2021",
    "sale_customer_id": "7",
    "sale_seller_id": "8",
    "sale_product_id": "9",
    "sale_quantity": "2",
    "sale_total_price": "39.98",
    "store_name": "Paw Shop",
    "store_location": "1 Main St",
    "store_city": "Lima",
    "store_state": "LM",
    "store_country": "Peru",
    "store_phone": "555-0100",
    "store_email": "shop@example.test",
    "pet_category": "Dogs",
    "product_weight": "2.50",
    "product_color": "brown",
    "product_size": "M",
    "product_brand": "Acme",
    "product_material": "mixed",
    "product_description": "Tasty, \"crunchy\"\nfood",
    "product_rating": "4.5",
    "product_reviews": "120",
    "product_release_date": "1/2/2020",
    "product_expiry_date": "1/2/2023",
    "supplier_name": "Feedco",
    "supplier_contact": "Eva",
    "supplier_email": "sales@feedco.test",
    "supplier_phone": "555-0199",
    "supplier_address": "2 Mill Rd",
    "supplier_city": "Oslo",
    "supplier_country": "Norway",
}


def line(source_file="a.csv", **changes):
    row = dict(BASE, **changes)
    return tuple(row[n] for n in SOURCE_NAMES) + (source_file,)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, TEXT_SCHEMA_WITH_FILE)


def listing_df(spark, names, header=DECLARED_HEADER, landed=None):
    landed = landed or dt.datetime(2024, 1, 1)
    rows = [(n, landed, 100, header) for n in names]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, byte_size bigint, header string")
