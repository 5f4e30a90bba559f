WITH stores AS (
  SELECT store_country, store_city, store_name,
    CAST(SUM(sale_total_price) AS DECIMAL(22,2)) AS store_revenue
  FROM sales GROUP BY 1, 2, 3
), countries AS (
  SELECT store_country, CAST(SUM(sale_total_price) AS DECIMAL(22,2)) AS country_revenue
  FROM sales GROUP BY 1
)
SELECT s.store_country, s.store_city, s.store_name, s.store_revenue, c.country_revenue,
  CASE WHEN c.country_revenue <> 0
    THEN CAST(s.store_revenue AS DOUBLE) / CAST(c.country_revenue AS DOUBLE) END AS revenue_share
FROM stores s JOIN countries c ON s.store_country IS NOT DISTINCT FROM c.store_country
