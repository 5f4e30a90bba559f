WITH v AS (
  SELECT column_name, value
  FROM (UNPIVOT (SELECT * EXCLUDE (source_file) FROM pet_sales) ON COLUMNS(*)
        INTO NAME column_name VALUE value)
), t AS (
  SELECT column_name,
    bool_and(regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL) AS is_int,
    bool_and(regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL) AS is_bigint,
    bool_and(regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS is_double,
    bool_and(lower(value) IN ('true', 'false')) AS is_boolean
  FROM v GROUP BY 1
), names AS (
  SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (source_file) FROM pet_sales)
)
SELECT n.column_name,
  CASE WHEN t.is_int THEN 'int' WHEN t.is_bigint THEN 'bigint' WHEN t.is_double THEN 'double'
       WHEN t.is_boolean THEN 'boolean' ELSE 'string' END AS inferred_type
FROM names n LEFT JOIN t USING (column_name)
