SELECT sale_date AS sale_date_text,
  CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    THEN CAST(TRY_STRPTIME(sale_date, '%m/%d/%Y') AS DATE) END AS sale_date,
  COUNT(*) AS row_count
FROM pet_sales
GROUP BY sale_date
