WITH buyers AS (
  SELECT customer_email, MAX(sale_date) AS last_sale, COUNT(*) AS purchases,
    CAST(COALESCE(SUM(sale_total_price), 0) AS DECIMAL(22,2)) AS total_spent
  FROM sales WHERE customer_email IS NOT NULL GROUP BY 1
)
SELECT customer_email,
  date_diff('day', last_sale, (SELECT MAX(last_sale) FROM buyers)) AS days_since_last,
  purchases, total_spent,
  1 + 5 * (rank() OVER (ORDER BY last_sale) - 1) // (SELECT COUNT(*) FROM buyers) AS recency_score,
  1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // (SELECT COUNT(*) FROM buyers) AS frequency_score,
  1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // (SELECT COUNT(*) FROM buyers) AS spend_score
FROM buyers
