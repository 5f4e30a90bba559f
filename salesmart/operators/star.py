"""The star schema: landing table, seven dimensions, the sales fact and the sales view.

Every builder takes *conformed* lines (the 50 fields in their declared types, see
``salesmart.functions.conform``) and returns a DataFrame; nothing is collected.

Dimensions are the distinct attribute tuples of an entity over all lines, numbered by
``with_surrogate_key``. The fact keeps one row per line and finds its seven keys with left
equi-joins. Spark picks broadcast-hash joins for small dimensions from their measured size
(adaptive execution) and sort-merge joins for large ones; hot keys such as a store that
holds a tenth of all sales are split by adaptive skew handling, so no join is forced here.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_us_date
from salesmart.operators.keys import digest, lookup_key, with_surrogate_key
from salesmart.schema import (
    DIMENSION_BY_TABLE,
    DIMENSIONS,
    SALES_VIEW_COLUMNS,
    SOURCE_FILE,
    SOURCE_NAMES,
    Dimension,
)

# Fact columns in stored order.
FACT_COLUMNS: tuple[str, ...] = (
    "id",
    "sale_date",
    "sale_quantity",
    "sale_total_price",
    "category_id",
    "pet_id",
    "customer_id",
    "product_id",
    "seller_id",
    "store_id",
    "supplier_id",
)

# Lookups that broadcast well come first so their keys are dropped before the fact
# is shuffled for the large ones.
_LOOKUP_ORDER = (
    "dim_category",
    "dim_seller",
    "dim_store",
    "dim_supplier",
    "dim_customer",
    "dim_pet",
    "dim_product",
)


def landing(conformed: DataFrame) -> DataFrame:
    """The landing table: every delivered line in its declared types, dates still text."""
    return conformed.select(*SOURCE_NAMES, SOURCE_FILE)


def _source_value(dim: Dimension, column: str, source: str) -> Column:
    value = F.col(source)
    if dim.table == "dim_product" and column in ("product_release_date", "product_expiry_date"):
        value = parse_us_date(value)
    return value


def entity_values(dim: Dimension) -> list[Column]:
    """The values of a dimension's columns in one conformed line."""
    return [_source_value(dim, c, s) for c, s in zip(dim.columns, dim.sources)]


def entity_columns(dim: Dimension) -> list[Column]:
    """``entity_values`` under the names of the dimension's columns."""
    return [value.alias(c) for value, c in zip(entity_values(dim), dim.columns)]


def dimension(conformed: DataFrame, table: str) -> DataFrame:
    """Distinct attribute tuples of one entity over all lines, with ids 1..n.

    The ``distinct`` aggregates on the map side first, so a tuple that repeats in a third of
    all lines costs one row per task before the shuffle.
    """
    dim = DIMENSION_BY_TABLE[table]
    tuples = conformed.select(*entity_columns(dim)).distinct()
    return with_surrogate_key(tuples, dim.columns)


def dimensions(conformed: DataFrame) -> dict[str, DataFrame]:
    """All seven dimensions, keyed by table name."""
    return {d.table: dimension(conformed, d.table) for d in DIMENSIONS}


def _matched_plainly(dim: Dimension, null_safe: bool) -> list[str]:
    """The dimension's columns in which a NULL matches nothing."""
    if dim.lookup == "strict":
        return [] if null_safe else list(dim.columns)
    return [c for c in dim.columns if dim.lookup == "entity" and c == dim.natural_key]


def _lookup_key(dim: Dimension, values: Sequence[Column], null_safe: bool = False) -> Column:
    """What a row looks up in ``dim``, whose columns it holds as ``values``, in order.

    Strict lookups match with plain equality. Entity lookups match the natural key with plain equality
    (so a NULL email finds nothing) and the other attributes NULL to NULL.
    """
    return lookup_key(values, [values[dim.columns.index(c)] for c in _matched_plainly(dim, null_safe)])


def _lookup(
    rows: DataFrame,
    dim_df: DataFrame,
    dim: Dimension,
    key: str,
    null_safe: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Replace ``key`` (see ``_lookup_key``) by the id of its row in ``dim_df``, ``dim.fact_key``.

    With ``unique``, ``key`` is the natural key.
    """
    plain = _matched_plainly(dim, null_safe)
    if unique:
        known = dim_df.select(F.col("id").alias(dim.fact_key), F.col(dim.natural_key).alias("_known"))
        return rows.join(known, rows[key] == known["_known"], "left").drop(key, "_known")
    known = (dim_df.dropna(subset=plain) if plain else dim_df).select(
        F.col("id").alias(dim.fact_key), F.unhex(digest(*[F.col(c) for c in dim.columns])).alias("_known")
    )
    return rows.join(known, rows[key] == known["_known"], "left").drop(key, "_known")


def fact_sale(
    conformed: DataFrame,
    dims: Mapping[str, DataFrame],
    null_safe_products: bool = False,
    unique_keys: bool = False,
) -> DataFrame:
    """The sales fact: one row per line, parsed date, two measures and seven keys.

    ``id`` numbers the facts by their content, so the same lines give the same table however
    they are split into files or tasks; identical facts are interchangeable. Category, pet and product keys match
    with plain equality (a NULL attribute leaves the key NULL); customer, seller, store and
    supplier keys match NULL to NULL but stay NULL when the entity's email is NULL.
    ``null_safe_products`` matches products NULL to NULL as well.

    ``unique_keys`` says that no line lacks a category or email and that each of them comes with one
    attribute set, as the star's constraints demand; then they alone find their rows.

    Each line is reduced to its measures and a short key per dimension before anything is shuffled.
    """
    null_safe = {"dim_product": null_safe_products}
    texts, keys = [], []
    for table in _LOOKUP_ORDER:
        dim = DIMENSION_BY_TABLE[table]
        if unique_keys and dim.unique:
            natural = _source_value(dim, dim.natural_key, dim.sources[dim.columns.index(dim.natural_key)])
            texts.append(natural.alias(f"_{table}"))
            keys.append(F.col(f"_{table}"))
            continue
        # Values become text in a step of their own, since the key needs each of them several times.
        names = [f"_{table}_{c}" for c in dim.columns]
        texts += [value.cast("string").alias(name) for value, name in zip(entity_values(dim), names)]
        key = _lookup_key(dim, [F.col(name) for name in names], null_safe.get(table, False))
        keys.append(key.alias(f"_{table}"))
    measures = ("sale_date", "sale_quantity", "sale_total_price")
    sale_date = parse_us_date(F.col("sale_date")).alias("sale_date")
    rows = conformed.select(sale_date, *measures[1:], *texts).select(*measures, *keys)
    for table in _LOOKUP_ORDER:
        dim = DIMENSION_BY_TABLE[table]
        unique = unique_keys and dim.unique
        rows = _lookup(rows, dims[table], dim, f"_{table}", null_safe.get(table, False), unique)
    return with_surrogate_key(rows.select(*FACT_COLUMNS[1:]), FACT_COLUMNS[1:], repeated=True)


def denormalize(star: Mapping[str, DataFrame]) -> DataFrame:
    """The sales view from a stored star: dated facts joined back to five dimensions.

    ``product_category`` is the pet category of ``dim_category``. A NULL key leaves all
    columns of that entity NULL; repeated lines stay repeated.
    """
    fact = (
        star["fact_sale"]
        .where(F.col("sale_date").isNotNull())
        .withColumnRenamed("product_id", "_fk_product")
    )
    cat = star["dim_category"].select(
        F.col("id").alias("_cat_id"), F.col("category").alias("product_category")
    )
    prod = star["dim_product"].select(
        F.col("id").alias("_prod_id"),
        F.col("id").alias("product_id"),
        "product_name",
        "product_rating",
        "product_reviews",
        "product_price",
    )
    cust = star["dim_customer"].select(
        F.col("id").alias("_cust_id"),
        "customer_first_name",
        "customer_last_name",
        "customer_email",
        "customer_country",
    )
    store = star["dim_store"].select(
        F.col("id").alias("_store_id"), "store_name", "store_city", "store_country"
    )
    supp = star["dim_supplier"].select(
        F.col("id").alias("_supp_id"), "supplier_name", "supplier_country"
    )
    view = (
        fact.join(cat, fact["category_id"] == cat["_cat_id"], "left")
        .join(store, fact["store_id"] == store["_store_id"], "left")
        .join(supp, fact["supplier_id"] == supp["_supp_id"], "left")
        .join(cust, fact["customer_id"] == cust["_cust_id"], "left")
        .join(prod, fact["_fk_product"] == prod["_prod_id"], "left")
    )
    return view.select(*SALES_VIEW_COLUMNS)


def _when_present(present: Column, value: Column, name: str) -> Column:
    return F.when(present, value).alias(name)


def sales_view(
    conformed: DataFrame,
    dim_product: DataFrame | None = None,
    null_safe_products: bool = False,
) -> DataFrame:
    """The sales view computed straight from conformed lines.

    It equals ``denormalize`` over the star built from the same lines: a dimension row found
    through a key holds exactly the line's own attributes, so only ``product_id`` needs a
    lookup. Without ``dim_product`` the view has ``product_id`` NULL and no join at all,
    which is all that reports not showing product ids need. Customer, store and supplier
    columns are NULL where that entity's email is NULL; product columns are NULL where any of
    the 14 product attributes is NULL (unless ``null_safe_products``, where every line finds
    its own product).
    """
    prod_dim = DIMENSION_BY_TABLE["dim_product"]
    dated = conformed.select(
        *[F.col(c) for c in conformed.columns if c not in prod_dim.columns],
        *entity_columns(prod_dim),
        parse_us_date(F.col("sale_date")).alias("_sale_date"),
    ).where(F.col("_sale_date").isNotNull())
    matched = F.lit(True)
    if not null_safe_products:
        for c in prod_dim.columns:
            matched = matched & F.col(c).isNotNull()
    if dim_product is not None:
        key = _lookup_key(prod_dim, [F.col(c) for c in prod_dim.columns], null_safe_products)
        dated = _lookup(dated.withColumn("_key", key), dim_product, prod_dim, "_key", null_safe_products)
    else:
        dated = dated.withColumn(prod_dim.fact_key, F.lit(None).cast("long"))
    has_customer = F.col("customer_email").isNotNull()
    has_store = F.col("store_email").isNotNull()
    has_supplier = F.col("supplier_email").isNotNull()
    return dated.select(
        F.col("_sale_date").alias("sale_date"),
        "sale_quantity",
        "sale_total_price",
        F.col("pet_category").alias("product_category"),
        F.col(prod_dim.fact_key).alias("product_id"),
        _when_present(matched, F.col("product_name"), "product_name"),
        _when_present(matched, F.col("product_rating"), "product_rating"),
        _when_present(matched, F.col("product_reviews"), "product_reviews"),
        _when_present(matched, F.col("product_price"), "product_price"),
        _when_present(has_customer, F.col("customer_first_name"), "customer_first_name"),
        _when_present(has_customer, F.col("customer_last_name"), "customer_last_name"),
        _when_present(has_customer, F.col("customer_email"), "customer_email"),
        _when_present(has_customer, F.col("customer_country"), "customer_country"),
        _when_present(has_store, F.col("store_name"), "store_name"),
        _when_present(has_store, F.col("store_city"), "store_city"),
        _when_present(has_store, F.col("store_country"), "store_country"),
        _when_present(has_supplier, F.col("supplier_name"), "supplier_name"),
        _when_present(has_supplier, F.col("supplier_country"), "supplier_country"),
    )


def build_star_tables(conformed: DataFrame) -> dict[str, DataFrame]:
    """Landing table, seven dimensions and the fact, keyed by table name."""
    dims = dimensions(conformed)
    star: dict[str, DataFrame] = {"land_sales": landing(conformed)}
    star.update(dims)
    star["fact_sale"] = fact_sale(conformed, dims)
    return star
