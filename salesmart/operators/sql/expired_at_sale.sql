WITH dated AS (
  SELECT product_name, sale_quantity,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      THEN CAST(TRY_STRPTIME(sale_date, '%m/%d/%Y') AS DATE) END AS d,
    CASE WHEN regexp_full_match(product_expiry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      THEN CAST(TRY_STRPTIME(product_expiry_date, '%m/%d/%Y') AS DATE) END AS expiry,
    CASE WHEN regexp_full_match(product_release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      THEN CAST(TRY_STRPTIME(product_release_date, '%m/%d/%Y') AS DATE) END AS release
  FROM conformed
), issues AS (
  SELECT product_name, sale_quantity, 'expired' AS issue FROM dated WHERE d IS NOT NULL AND expiry < d
  UNION ALL
  SELECT product_name, sale_quantity, 'before_release' FROM dated WHERE d IS NOT NULL AND release > d
)
SELECT product_name, issue, COUNT(*) AS sales, CAST(SUM(sale_quantity) AS BIGINT) AS units
FROM issues GROUP BY 1, 2
