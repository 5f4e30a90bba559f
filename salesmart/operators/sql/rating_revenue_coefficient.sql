SELECT COUNT(*) AS pairs,
  CASE WHEN COUNT(*) >= 2 AND var_pop(CAST(product_rating AS DOUBLE)) > 0
        AND var_pop(CAST(sale_total_price AS DOUBLE)) > 0
    THEN corr(CAST(product_rating AS DOUBLE), CAST(sale_total_price AS DOUBLE)) END AS correlation
FROM sales
WHERE product_rating IS NOT NULL AND sale_total_price IS NOT NULL
