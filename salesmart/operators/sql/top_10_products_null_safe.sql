SELECT product_name,
  COALESCE(total_quantity_sold, 0) AS total_quantity_sold,
  COALESCE(total_revenue, 0) AS total_revenue,
  number_of_transactions
FROM (
  SELECT product_name,
    CAST(SUM(sale_quantity) AS BIGINT) AS total_quantity_sold,
    CAST(SUM(sale_total_price) AS DECIMAL(22,2)) AS total_revenue,
    COUNT(*) AS number_of_transactions
  FROM conformed
  WHERE CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN CAST(TRY_STRPTIME(sale_date, '%m/%d/%Y') AS DATE) END IS NOT NULL
  GROUP BY product_name
  ORDER BY total_quantity_sold DESC NULLS LAST, product_name ASC NULLS FIRST
  LIMIT 10
)
