SELECT store_name, store_city, store_country,
  COALESCE(CAST(round(AVG(sale_total_price), 6) AS DECIMAL(16,6)), 0) AS avg_check_value,
  COALESCE(CAST(SUM(sale_total_price) AS DECIMAL(22,2)), 0) AS total_revenue,
  COUNT(*) AS number_of_transactions,
  COALESCE(MEDIAN(CAST(sale_total_price AS DOUBLE)), 0) AS median_check_value,
  COALESCE(MIN(sale_total_price), 0) AS min_check_value,
  COALESCE(MAX(sale_total_price), 0) AS max_check_value
FROM sales
GROUP BY store_name, store_city, store_country
