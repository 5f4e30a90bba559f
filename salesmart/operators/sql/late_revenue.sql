WITH sold AS (
  SELECT CAST(TRY_STRPTIME(c.sale_date, '%m/%d/%Y') AS DATE) AS sold, c.sale_total_price, f.landed_at
  FROM conformed c JOIN sale_files f ON c.source_file = f.file_name
  WHERE regexp_full_match(c.sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND f.header = (SELECT string_agg(column_name, ',' ORDER BY column_index)
                    FROM (SELECT column_name, row_number() OVER () AS column_index
                          FROM (DESCRIBE SELECT * EXCLUDE (source_file) FROM pet_sales)))
), per_month AS (
  SELECT strftime(sold, '%Y-%m') AS year_month,
    CAST(datediff('month', sold, CAST(landed_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS months_late,
    COUNT(*) AS sales,
    CAST(COALESCE(SUM(sale_total_price), 0) AS DECIMAL(22,2)) AS revenue
  FROM sold WHERE sold IS NOT NULL GROUP BY 1, 2
)
SELECT *,
  CAST(SUM(revenue) OVER (PARTITION BY year_month ORDER BY months_late) AS DECIMAL(32,2)) AS revenue_so_far,
  CAST(SUM(revenue) OVER (PARTITION BY year_month ORDER BY months_late) AS DOUBLE)
    / NULLIF(CAST(SUM(revenue) OVER (PARTITION BY year_month) AS DOUBLE), 0) AS share_so_far
FROM per_month
