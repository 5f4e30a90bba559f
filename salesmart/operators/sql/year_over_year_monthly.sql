WITH months AS (
  SELECT strftime(sale_date, '%Y-%m') AS year_month,
    year(sale_date) * 12 + month(sale_date) - 1 AS m,
    CAST(COALESCE(SUM(sale_total_price), 0) AS DECIMAL(22,2)) AS revenue
  FROM sales GROUP BY 1, 2
)
SELECT a.year_month, a.revenue, b.revenue AS prior_year_revenue,
  CASE WHEN b.revenue <> 0
    THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) * 100.0 END
    AS yoy_change_pct
FROM months a LEFT JOIN months b ON b.m = a.m - 12
