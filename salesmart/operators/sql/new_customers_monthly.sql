WITH pairs AS (
  SELECT DISTINCT customer_email, strftime(sale_date, '%Y-%m') AS ym FROM sales
  WHERE customer_email IS NOT NULL
), firsts AS (SELECT customer_email, MIN(ym) AS first_ym FROM pairs GROUP BY 1)
SELECT p.ym AS year_month,
  COUNT(*) FILTER (WHERE p.ym = f.first_ym) AS new_customers,
  COUNT(*) FILTER (WHERE p.ym > f.first_ym) AS returning_customers
FROM pairs p JOIN firsts f USING (customer_email)
GROUP BY 1
