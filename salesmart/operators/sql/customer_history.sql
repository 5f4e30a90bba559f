WITH accepted AS (
  SELECT c.*, f.landed_at FROM conformed c JOIN sale_files f ON f.file_name = c.source_file
  WHERE c.customer_email IS NOT NULL
    AND f.header = (SELECT string_agg(column_name, ',' ORDER BY column_index)
                    FROM (SELECT column_name, row_number() OVER () AS column_index
                          FROM (DESCRIBE SELECT * EXCLUDE (source_file) FROM pet_sales)))
), states AS (
  SELECT *, {'a': customer_first_name, 'b': customer_last_name, 'c': customer_age,
             'd': customer_country, 'e': customer_postal_code}::VARCHAR AS shown
  FROM accepted
  QUALIFY row_number() OVER (
    PARTITION BY customer_email, source_file
    ORDER BY id DESC NULLS LAST, customer_first_name DESC NULLS LAST, customer_last_name DESC NULLS LAST,
      customer_age DESC NULLS LAST, customer_country DESC NULLS LAST, customer_postal_code DESC NULLS LAST) = 1
), marked AS (
  SELECT *, lag(shown) OVER (PARTITION BY customer_email ORDER BY landed_at, source_file) AS before
  FROM states
)
SELECT customer_email,
  row_number() OVER (PARTITION BY customer_email ORDER BY landed_at, source_file) AS version,
  customer_first_name, customer_last_name, customer_age, customer_country, customer_postal_code,
  landed_at AS valid_from,
  lead(landed_at) OVER (PARTITION BY customer_email ORDER BY landed_at, source_file) AS valid_to
FROM marked WHERE before IS DISTINCT FROM shown
