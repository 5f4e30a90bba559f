WITH asked AS (
  SELECT DISTINCT lower(regexp_replace(customer_email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS address
  FROM erasure_requests WHERE customer_email IS NOT NULL
), people AS (
  SELECT *, lower(regexp_replace(customer_email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS address
  FROM published_customers
), pets AS (
  SELECT lower(regexp_replace(customer_email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS address, COUNT(*) AS n
  FROM published_pets GROUP BY 1
), bought AS (
  SELECT lower(regexp_replace(customer_email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS address, COUNT(*) AS n
  FROM pet_sales GROUP BY 1
)
SELECT p.id,
  CASE WHEN a.address IS NULL THEN customer_first_name END AS customer_first_name,
  CASE WHEN a.address IS NULL THEN customer_last_name END AS customer_last_name,
  CASE WHEN a.address IS NULL THEN customer_age END AS customer_age,
  CASE WHEN a.address IS NULL THEN customer_email ELSE 'erased-' || p.id END AS customer_email,
  customer_country,
  CASE WHEN a.address IS NULL THEN customer_postal_code END AS customer_postal_code,
  CASE WHEN a.address IS NULL THEN 0 ELSE COALESCE(pets.n, 0) END AS erased_pets,
  CASE WHEN a.address IS NULL THEN 0 ELSE COALESCE(bought.n, 0) END AS erased_lines
FROM people p
LEFT JOIN asked a ON p.address = a.address
LEFT JOIN pets ON pets.address = a.address
LEFT JOIN bought ON bought.address = a.address
