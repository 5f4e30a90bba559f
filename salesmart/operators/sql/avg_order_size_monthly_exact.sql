SELECT strftime(sale_date, '%Y-%m') AS year_month,
  COALESCE(AVG(sale_quantity), 0) AS avg_items_per_order,
  COALESCE(CAST(SUM(sale_quantity) AS BIGINT), 0) AS total_items,
  COUNT(*) AS total_orders,
  COALESCE(MEDIAN(CAST(sale_quantity AS DOUBLE)), 0) AS median_items_per_order
FROM sales
GROUP BY 1
