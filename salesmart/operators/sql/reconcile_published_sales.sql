WITH delivered AS (
  SELECT CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    THEN strftime(TRY_STRPTIME(sale_date, '%m/%d/%Y'), '%Y-%m') END AS year_month, sale_total_price
  FROM conformed
  WHERE source_file IN (SELECT file_name FROM load_log WHERE step = 'star' AND finished_at IS NOT NULL)
    AND source_file IN (
      SELECT file_name FROM sale_files
      WHERE header = (SELECT string_agg(column_name, ',' ORDER BY column_index)
                      FROM (SELECT column_name, row_number() OVER () AS column_index
                            FROM (DESCRIBE SELECT * EXCLUDE (source_file) FROM pet_sales))))
), sides AS (
  SELECT year_month, 1 AS d, 0 AS p, sale_total_price AS dr, 0 AS pr FROM delivered
  UNION ALL
  SELECT strftime(sale_date, '%Y-%m'), 0, 1, 0, sale_total_price FROM published_sales
)
SELECT year_month, SUM(d) AS delivered_sales, SUM(p) AS published_sales,
  SUM(p) - SUM(d) AS sales_difference,
  COALESCE(SUM(dr), 0) AS delivered_revenue, COALESCE(SUM(pr), 0) AS published_revenue,
  COALESCE(SUM(pr), 0) - COALESCE(SUM(dr), 0) AS revenue_difference
FROM sides GROUP BY year_month
