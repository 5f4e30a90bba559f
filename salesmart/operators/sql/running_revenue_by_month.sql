SELECT year_month, revenue,
  CAST(SUM(revenue) OVER (ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DECIMAL(32,2)) AS cumulative_revenue
FROM (SELECT strftime(sale_date, '%Y-%m') AS year_month,
        CAST(COALESCE(SUM(sale_total_price), 0) AS DECIMAL(22,2)) AS revenue
      FROM sales GROUP BY 1)
