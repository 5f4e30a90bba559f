WITH months AS (
  SELECT strftime(sale_date, '%Y-%m') AS year_month,
    year(sale_date) * 12 + month(sale_date) - 1 AS m,
    CAST(COALESCE(SUM(sale_total_price), 0) AS DECIMAL(22,2)) AS revenue
  FROM sales GROUP BY 1, 2
)
SELECT a.year_month, a.revenue,
  CAST((SELECT SUM(b.revenue) FROM months b WHERE b.m BETWEEN a.m - 2 AND a.m) AS DECIMAL(32,2))
    AS revenue_3m
FROM months a
