SELECT customer_pet_type, pet_category,
  CAST(SUM(sale_total_price) AS DECIMAL(22,2)) AS total_revenue,
  COUNT(*) AS number_of_sales,
  COUNT(DISTINCT customer_email) AS buyers
FROM conformed
WHERE CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      THEN CAST(TRY_STRPTIME(sale_date, '%m/%d/%Y') AS DATE) END IS NOT NULL
GROUP BY 1, 2
