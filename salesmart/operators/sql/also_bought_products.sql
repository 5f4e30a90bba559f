WITH bought AS (
  SELECT DISTINCT customer_email AS email, product_name AS product FROM sales
  WHERE customer_email IS NOT NULL AND product_name IS NOT NULL
), pairs AS (
  SELECT a.product AS product_name, b.product AS also_bought, COUNT(*) AS shared_buyers
  FROM bought a JOIN bought b ON a.email = b.email AND a.product <> b.product
  GROUP BY ALL
), rated AS (
  SELECT *, shared_buyers / (
    SELECT COUNT(DISTINCT email) FROM bought WHERE product IN (product_name, also_bought)
  ) AS overlap
  FROM pairs
)
SELECT product_name,
  row_number() OVER (
    PARTITION BY product_name ORDER BY overlap DESC, shared_buyers DESC, also_bought) AS rank,
  also_bought, shared_buyers, overlap
FROM rated QUALIFY rank <= 5
