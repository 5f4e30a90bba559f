SELECT customer_email, customer_first_name, customer_last_name,
  COALESCE(CAST(round(AVG(sale_total_price), 6) AS DECIMAL(16,6)), 0) AS avg_check_value,
  COALESCE(CAST(SUM(sale_total_price) AS DECIMAL(22,2)), 0) AS total_spent,
  COUNT(*) AS number_of_purchases,
  COALESCE(MEDIAN(CAST(sale_total_price AS DOUBLE)), 0) AS median_check_value
FROM sales
GROUP BY customer_email, customer_first_name, customer_last_name
