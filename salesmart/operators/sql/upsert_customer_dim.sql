WITH src AS (
  SELECT customer_email, customer_first_name, customer_last_name, customer_age,
    customer_country, customer_postal_code
  FROM (
    SELECT c.*, row_number() OVER (
      PARTITION BY c.customer_email
      ORDER BY f.landed_at DESC NULLS LAST, c.source_file DESC NULLS LAST, c.id DESC NULLS LAST,
        c.customer_first_name DESC NULLS LAST, c.customer_last_name DESC NULLS LAST,
        c.customer_age DESC NULLS LAST, c.customer_country DESC NULLS LAST,
        c.customer_postal_code DESC NULLS LAST) AS rn
    FROM conformed c LEFT JOIN sale_files f ON f.file_name = c.source_file
    WHERE c.customer_email IS NOT NULL
  ) WHERE rn = 1
), top AS (SELECT COALESCE(MAX(id), 0) AS m FROM published_customers)
SELECT p.id,
  CASE WHEN s.customer_email IS NOT NULL THEN s.customer_first_name ELSE p.customer_first_name END AS customer_first_name,
  CASE WHEN s.customer_email IS NOT NULL THEN s.customer_last_name ELSE p.customer_last_name END AS customer_last_name,
  CASE WHEN s.customer_email IS NOT NULL THEN s.customer_age ELSE p.customer_age END AS customer_age,
  p.customer_email,
  CASE WHEN s.customer_email IS NOT NULL THEN s.customer_country ELSE p.customer_country END AS customer_country,
  CASE WHEN s.customer_email IS NOT NULL THEN s.customer_postal_code ELSE p.customer_postal_code END AS customer_postal_code,
  CASE WHEN s.customer_email IS NOT NULL AND (
      s.customer_first_name IS DISTINCT FROM p.customer_first_name
      OR s.customer_last_name IS DISTINCT FROM p.customer_last_name
      OR s.customer_age IS DISTINCT FROM p.customer_age
      OR s.customer_country IS DISTINCT FROM p.customer_country
      OR s.customer_postal_code IS DISTINCT FROM p.customer_postal_code)
    THEN 'updated' ELSE 'unchanged' END AS change
FROM published_customers p LEFT JOIN src s ON s.customer_email = p.customer_email
UNION ALL
SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY s.customer_email) AS id,
  s.customer_first_name, s.customer_last_name, s.customer_age, s.customer_email,
  s.customer_country, s.customer_postal_code, 'inserted'
FROM src s WHERE s.customer_email NOT IN (SELECT customer_email FROM published_customers)
