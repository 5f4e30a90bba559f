SELECT product_category, CAST(rank AS INTEGER) AS rank, product_name, revenue FROM (
  SELECT product_category, product_name, revenue,
    row_number() OVER (PARTITION BY product_category
                       ORDER BY revenue DESC NULLS LAST, product_name ASC) AS rank
  FROM (SELECT product_category, product_name,
          CAST(SUM(sale_total_price) AS DECIMAL(22,2)) AS revenue
        FROM sales WHERE product_name IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 3
