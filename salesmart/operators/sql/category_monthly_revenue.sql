SELECT product_category, strftime(sale_date, '%Y-%m') AS year_month,
  CAST(SUM(sale_total_price) AS DECIMAL(22,2)) AS total_revenue,
  CAST(SUM(sale_quantity) AS BIGINT) AS total_quantity,
  COUNT(*) AS number_of_sales
FROM sales GROUP BY 1, 2
