WITH pairs AS (
  SELECT DISTINCT customer_email, date_trunc('month', sale_date) AS m FROM sales
  WHERE customer_email IS NOT NULL
), firsts AS (SELECT customer_email, MIN(m) AS first_m FROM pairs GROUP BY 1)
SELECT strftime(f.first_m, '%Y-%m') AS cohort_month,
  CAST(date_diff('month', f.first_m, p.m) AS INTEGER) AS months_since,
  COUNT(*) AS active_customers
FROM pairs p JOIN firsts f USING (customer_email)
GROUP BY 1, 2
