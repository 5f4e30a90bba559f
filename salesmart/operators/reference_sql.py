"""Reference SQL (DuckDB dialect) stating what the sales-mart queries return.

These statements are independent restatements used to test the Spark jobs: they read the
delivered tables registered as views under their own names (``pet_sales``, ``sale_files``,
``load_log``, ``published_customers``) and build the star the slow, obvious way, with
``row_number()`` ids and the fact joined back to its dimensions. Each query's SQL lives in
``sql/<name>.sql`` beside this module and may use the shared CTEs below:

``conformed``  every delivered line, fields converted to their declared types
``dim_*``      the seven dimensions with ids
``fact``       the sales fact (without its open ``id``)
``sales``      the sales view: dated facts joined back to five dimensions
"""

from __future__ import annotations

from importlib import resources

from salesmart.schema import DIMENSIONS, SOURCE_COLUMNS, SourceColumn

_INT = r"' *[+-]?[0-9]+ *'"
_DEC = r"' *[+-]?[0-9]+(\.[0-9]+)? *'"
_DATE_SHAPE = r"'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'"


def _convert(col: SourceColumn, source: str) -> str:
    if col.kind == "int":
        return f"CASE WHEN regexp_full_match({source}, {_INT}) THEN TRY_CAST(trim({source}) AS INTEGER) END"
    if col.kind == "decimal":
        return (
            f"CASE WHEN regexp_full_match({source}, {_DEC}) "
            f"THEN TRY_CAST(trim({source}) AS DECIMAL({col.size},{col.scale})) END"
        )
    return source


def us_date(expr: str) -> str:
    """Month/day/year text to a date behind the shape guard."""
    return f"CASE WHEN regexp_full_match({expr}, {_DATE_SHAPE}) THEN CAST(TRY_STRPTIME({expr}, '%m/%d/%Y') AS DATE) END"


def _conformed_cte(source: str = "pet_sales") -> str:
    cols = ",\n    ".join(f"{_convert(c, c.name)} AS {c.name}" for c in SOURCE_COLUMNS)
    return f"conformed AS (\n  SELECT\n    {cols},\n    source_file\n  FROM {source}\n)"


def _dim_value(table: str, column: str, source: str) -> str:
    if table == "dim_product" and column in ("product_release_date", "product_expiry_date"):
        return us_date(source)
    return source


def _dim_cte(dim) -> str:
    picks = ", ".join(
        f"{_dim_value(dim.table, c, s)} AS {c}" for c, s in zip(dim.columns, dim.sources)
    )
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in dim.columns)
    cols = ", ".join(dim.columns)
    return (
        f"{dim.table} AS (\n  SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS id, {cols}\n"
        f"  FROM (SELECT DISTINCT {picks} FROM conformed)\n)"
    )


def _fact_cte() -> str:
    joins = []
    keys = []
    for dim in DIMENSIONS:
        alias = dim.table
        conds = []
        for c, s in zip(dim.columns, dim.sources):
            left = _dim_value(dim.table, c, f"l.{s}")
            if dim.lookup == "strict" or c == dim.natural_key:
                conds.append(f"{left} = {alias}.{c}")
            else:
                conds.append(f"{left} IS NOT DISTINCT FROM {alias}.{c}")
        joins.append(f"  LEFT JOIN {alias} ON " + " AND ".join(conds))
        keys.append(f"{alias}.id AS {dim.fact_key}")
    return (
        "fact AS (\n  SELECT "
        + us_date("l.sale_date")
        + " AS sale_date, l.sale_quantity, l.sale_total_price, "
        + ", ".join(keys)
        + "\n  FROM conformed l\n"
        + "\n".join(joins)
        + "\n)"
    )


_SALES_CTE = """sales AS (
  SELECT f.sale_date, f.sale_quantity, f.sale_total_price,
    c.category AS product_category,
    p.id AS product_id, p.product_name, p.product_rating, p.product_reviews, p.product_price,
    cu.customer_first_name, cu.customer_last_name, cu.customer_email, cu.customer_country,
    st.store_name, st.store_city, st.store_country,
    su.supplier_name, su.supplier_country
  FROM fact f
  LEFT JOIN dim_category c ON f.category_id = c.id
  LEFT JOIN dim_product p ON f.product_id = p.id
  LEFT JOIN dim_customer cu ON f.customer_id = cu.id
  LEFT JOIN dim_store st ON f.store_id = st.id
  LEFT JOIN dim_supplier su ON f.supplier_id = su.id
  WHERE f.sale_date IS NOT NULL
)"""

# The shared CTE chain: conformed lines, seven dimensions, fact and sales view.
SALES_MART_CTES: str = ",\n".join(
    [_conformed_cte()] + [_dim_cte(d) for d in DIMENSIONS] + [_fact_cte(), _SALES_CTE]
)


def query_body(name: str) -> str:
    """The SQL text of ``sql/<name>.sql``."""
    return resources.files("salesmart.operators").joinpath(f"sql/{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """A complete DuckDB statement for query ``name`` over the delivered tables."""
    body = query_body(name).strip().rstrip(";")
    return f"WITH {SALES_MART_CTES}\nSELECT * FROM (\n{body}\n)"


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    folder = resources.files("salesmart.operators").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
