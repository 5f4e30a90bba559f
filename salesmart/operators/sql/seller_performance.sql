SELECT seller_email,
  CAST(SUM(sale_total_price) AS DECIMAL(22,2)) AS total_revenue,
  CAST(SUM(sale_quantity) AS BIGINT) AS total_quantity,
  COUNT(*) AS number_of_sales,
  COUNT(DISTINCT customer_email) AS unique_customers,
  MIN(d) AS first_sale, MAX(d) AS last_sale
FROM (SELECT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN CAST(TRY_STRPTIME(sale_date, '%m/%d/%Y') AS DATE) END AS d FROM conformed)
WHERE d IS NOT NULL
GROUP BY seller_email
