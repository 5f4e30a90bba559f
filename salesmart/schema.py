"""Declared layout of the delivered sales files and of the star schema built from them.

A delivered file is a CSV export with one line per sale and 50 fields. Every field arrives as
text; ``SOURCE_COLUMNS`` says which type each one must convert to. The star schema splits a
line into seven dimensions and one fact, declared in ``DIMENSIONS``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class SourceColumn:
    """One field of a delivered line.

    ``kind`` is ``"varchar"`` (text with a length limit), ``"text"`` (no limit), ``"int"`` or
    ``"decimal"``. ``size`` is the varchar length or the decimal precision; ``scale`` is the
    decimal scale.
    """

    name: str
    kind: str
    size: int | None = None
    scale: int | None = None

    @property
    def is_numeric(self) -> bool:
        return self.kind in ("int", "decimal")

    @property
    def spark_type(self) -> T.DataType:
        if self.kind == "int":
            return T.IntegerType()
        if self.kind == "decimal":
            return T.DecimalType(self.size, self.scale)
        return T.StringType()


# The 50 fields of a delivered sales line, in file order, with their declared types.
# The three date fields are kept as text of at most 50 characters and parsed where needed.
SOURCE_COLUMNS: tuple[SourceColumn, ...] = (
    SourceColumn("id", "int"),
    SourceColumn("customer_first_name", "varchar", 255),
    SourceColumn("customer_last_name", "varchar", 255),
    SourceColumn("customer_age", "int"),
    SourceColumn("customer_email", "varchar", 255),
    SourceColumn("customer_country", "varchar", 255),
    SourceColumn("customer_postal_code", "varchar", 50),
    SourceColumn("customer_pet_type", "varchar", 100),
    SourceColumn("customer_pet_name", "varchar", 100),
    SourceColumn("customer_pet_breed", "varchar", 100),
    SourceColumn("seller_first_name", "varchar", 255),
    SourceColumn("seller_last_name", "varchar", 255),
    SourceColumn("seller_email", "varchar", 255),
    SourceColumn("seller_country", "varchar", 255),
    SourceColumn("seller_postal_code", "varchar", 50),
    SourceColumn("product_name", "varchar", 255),
    SourceColumn("product_category", "varchar", 100),
    SourceColumn("product_price", "decimal", 10, 2),
    SourceColumn("product_quantity", "int"),
    SourceColumn("sale_date", "varchar", 50),
    SourceColumn("sale_customer_id", "int"),
    SourceColumn("sale_seller_id", "int"),
    SourceColumn("sale_product_id", "int"),
    SourceColumn("sale_quantity", "int"),
    SourceColumn("sale_total_price", "decimal", 12, 2),
    SourceColumn("store_name", "varchar", 255),
    SourceColumn("store_location", "varchar", 255),
    SourceColumn("store_city", "varchar", 100),
    SourceColumn("store_state", "varchar", 100),
    SourceColumn("store_country", "varchar", 255),
    SourceColumn("store_phone", "varchar", 50),
    SourceColumn("store_email", "varchar", 255),
    SourceColumn("pet_category", "varchar", 100),
    SourceColumn("product_weight", "decimal", 8, 2),
    SourceColumn("product_color", "varchar", 100),
    SourceColumn("product_size", "varchar", 50),
    SourceColumn("product_brand", "varchar", 100),
    SourceColumn("product_material", "varchar", 100),
    SourceColumn("product_description", "text"),
    SourceColumn("product_rating", "decimal", 3, 2),
    SourceColumn("product_reviews", "int"),
    SourceColumn("product_release_date", "varchar", 50),
    SourceColumn("product_expiry_date", "varchar", 50),
    SourceColumn("supplier_name", "varchar", 255),
    SourceColumn("supplier_contact", "varchar", 255),
    SourceColumn("supplier_email", "varchar", 255),
    SourceColumn("supplier_phone", "varchar", 50),
    SourceColumn("supplier_address", "text"),
    SourceColumn("supplier_city", "varchar", 100),
    SourceColumn("supplier_country", "varchar", 255),
)

SOURCE_NAMES: tuple[str, ...] = tuple(c.name for c in SOURCE_COLUMNS)
COLUMN_BY_NAME: dict[str, SourceColumn] = {c.name: c for c in SOURCE_COLUMNS}

# Column that names the delivered file a line came from.
SOURCE_FILE = "source_file"

# The header line a delivered file must start with to be accepted.
DECLARED_HEADER: str = ",".join(SOURCE_NAMES)

# Date fields written as month/day/year text.
DATE_COLUMNS: tuple[str, ...] = ("sale_date", "product_release_date", "product_expiry_date")

# Every delivered field read as text, as the CSV reader sees it before conversion.
TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in SOURCE_NAMES])
TEXT_SCHEMA_WITH_FILE = T.StructType(
    list(TEXT_SCHEMA.fields) + [T.StructField(SOURCE_FILE, T.StringType(), True)]
)

# Every delivered field in its declared type: the landing table.
LANDING_SCHEMA = T.StructType(
    [T.StructField(c.name, c.spark_type, True) for c in SOURCE_COLUMNS]
    + [T.StructField(SOURCE_FILE, T.StringType(), True)]
)


@dataclass(frozen=True)
class Dimension:
    """A dimension of the star: distinct tuples of ``columns`` taken from the sales lines.

    ``sources`` names the sales field each column comes from (they differ only where a column is
    renamed). ``natural_key`` is the column that must be NOT NULL (and ``unique`` says whether it
    must also be UNIQUE). ``fact_key`` is the fact's foreign-key column. ``lookup`` is how the
    fact finds its row: ``"strict"`` matches with plain equality, so a NULL attribute never
    matches; ``"entity"`` matches NULL to NULL but gives no key when the natural key is NULL.
    """

    table: str
    columns: tuple[str, ...]
    sources: tuple[str, ...]
    natural_key: str
    unique: bool
    fact_key: str
    lookup: str


DIMENSIONS: tuple[Dimension, ...] = (
    Dimension(
        "dim_category", ("category",), ("pet_category",), "category", True, "category_id", "strict"
    ),
    Dimension(
        "dim_pet",
        ("pet_type", "pet_name", "pet_breed", "customer_email"),
        ("customer_pet_type", "customer_pet_name", "customer_pet_breed", "customer_email"),
        "customer_email",
        False,
        "pet_id",
        "strict",
    ),
    Dimension(
        "dim_customer",
        (
            "customer_first_name",
            "customer_last_name",
            "customer_age",
            "customer_email",
            "customer_country",
            "customer_postal_code",
        ),
        (
            "customer_first_name",
            "customer_last_name",
            "customer_age",
            "customer_email",
            "customer_country",
            "customer_postal_code",
        ),
        "customer_email",
        True,
        "customer_id",
        "entity",
    ),
    Dimension(
        "dim_product",
        (
            "product_name",
            "product_category",
            "product_price",
            "product_quantity",
            "product_weight",
            "product_color",
            "product_size",
            "product_brand",
            "product_material",
            "product_description",
            "product_rating",
            "product_reviews",
            "product_release_date",
            "product_expiry_date",
        ),
        (
            "product_name",
            "product_category",
            "product_price",
            "product_quantity",
            "product_weight",
            "product_color",
            "product_size",
            "product_brand",
            "product_material",
            "product_description",
            "product_rating",
            "product_reviews",
            "product_release_date",
            "product_expiry_date",
        ),
        "product_name",
        False,
        "product_id",
        "strict",
    ),
    Dimension(
        "dim_seller",
        (
            "seller_first_name",
            "seller_last_name",
            "seller_email",
            "seller_country",
            "seller_postal_code",
        ),
        (
            "seller_first_name",
            "seller_last_name",
            "seller_email",
            "seller_country",
            "seller_postal_code",
        ),
        "seller_email",
        True,
        "seller_id",
        "entity",
    ),
    Dimension(
        "dim_store",
        (
            "store_name",
            "store_location",
            "store_city",
            "store_state",
            "store_country",
            "store_phone",
            "store_email",
        ),
        (
            "store_name",
            "store_location",
            "store_city",
            "store_state",
            "store_country",
            "store_phone",
            "store_email",
        ),
        "store_email",
        True,
        "store_id",
        "entity",
    ),
    Dimension(
        "dim_supplier",
        (
            "supplier_name",
            "supplier_contact",
            "supplier_email",
            "supplier_phone",
            "supplier_address",
            "supplier_city",
            "supplier_country",
        ),
        (
            "supplier_name",
            "supplier_contact",
            "supplier_email",
            "supplier_phone",
            "supplier_address",
            "supplier_city",
            "supplier_country",
        ),
        "supplier_email",
        True,
        "supplier_id",
        "entity",
    ),
)

DIMENSION_BY_TABLE: dict[str, Dimension] = {d.table: d for d in DIMENSIONS}

# Dimensions whose natural key must never be NULL (the product dimension has no such key).
NOT_NULL_DIMENSIONS: tuple[str, ...] = (
    "dim_category",
    "dim_pet",
    "dim_customer",
    "dim_seller",
    "dim_store",
    "dim_supplier",
)

# Columns of the denormalised sales view that all reports read.
SALES_VIEW_COLUMNS: tuple[str, ...] = (
    "sale_date",
    "sale_quantity",
    "sale_total_price",
    "product_category",
    "product_id",
    "product_name",
    "product_rating",
    "product_reviews",
    "product_price",
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_country",
    "store_name",
    "store_city",
    "store_country",
    "supplier_name",
    "supplier_country",
)
