SELECT strftime(CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(TRY_STRPTIME(sale_date, '%m/%d/%Y') AS DATE) END, '%Y-%m') AS year_month,
  COUNT(*) AS checked_rows,
  COUNT(*) FILTER (WHERE sale_total_price <> product_price * sale_quantity) AS mismatched_rows,
  CAST(SUM(sale_total_price - product_price * sale_quantity) AS DECIMAL(24,2)) AS difference
FROM conformed
WHERE product_price IS NOT NULL AND sale_quantity IS NOT NULL AND sale_total_price IS NOT NULL
GROUP BY 1
