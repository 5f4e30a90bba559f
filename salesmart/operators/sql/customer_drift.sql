WITH sets AS (
  SELECT customer_email, customer_first_name, customer_last_name, customer_age,
    customer_country, customer_postal_code, COUNT(*) AS n
  FROM conformed
  WHERE customer_email IS NOT NULL
  GROUP BY customer_email, customer_first_name, customer_last_name, customer_age,
    customer_country, customer_postal_code
), pub AS (
  SELECT DISTINCT id, customer_email, customer_first_name, customer_last_name, customer_age,
    customer_country, customer_postal_code
  FROM published_customers
), pairs AS (
  SELECT p.id, p.customer_email, p.customer_first_name AS pf, p.customer_last_name AS pl,
    p.customer_age AS pa, p.customer_country AS pc, p.customer_postal_code AS pp, s.n,
    s.customer_first_name IS DISTINCT FROM p.customer_first_name AS c_first,
    s.customer_last_name IS DISTINCT FROM p.customer_last_name AS c_last,
    s.customer_age IS DISTINCT FROM p.customer_age AS c_age,
    s.customer_country IS DISTINCT FROM p.customer_country AS c_country,
    s.customer_postal_code IS DISTINCT FROM p.customer_postal_code AS c_postal
  FROM pub p JOIN sets s ON s.customer_email = p.customer_email
)
SELECT id, customer_email,
  concat_ws(',',
    CASE WHEN bool_or(c_first) THEN 'customer_first_name' END,
    CASE WHEN bool_or(c_last) THEN 'customer_last_name' END,
    CASE WHEN bool_or(c_age) THEN 'customer_age' END,
    CASE WHEN bool_or(c_country) THEN 'customer_country' END,
    CASE WHEN bool_or(c_postal) THEN 'customer_postal_code' END) AS changed_columns,
  COUNT(*) FILTER (WHERE c_first OR c_last OR c_age OR c_country OR c_postal) AS drifted_sets,
  CAST(SUM(CASE WHEN c_first OR c_last OR c_age OR c_country OR c_postal THEN n ELSE 0 END) AS BIGINT) AS drifted_lines,
  CAST(SUM(n) AS BIGINT) AS delivered_lines
FROM pairs
GROUP BY id, customer_email, pf, pl, pa, pc, pp
HAVING COUNT(*) FILTER (WHERE c_first OR c_last OR c_age OR c_country OR c_postal) > 0
