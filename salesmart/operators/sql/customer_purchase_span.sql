SELECT customer_email, MIN(sale_date) AS first_sale, MAX(sale_date) AS last_sale,
  COUNT(*) AS number_of_sales,
  CAST(SUM(sale_total_price) AS DECIMAL(22,2)) AS total_spent,
  COUNT(DISTINCT strftime(sale_date, '%Y-%m')) AS active_months
FROM sales WHERE customer_email IS NOT NULL GROUP BY 1
