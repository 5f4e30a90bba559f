SELECT lower(regexp_replace(customer_email, '^\s+|\s+$', '', 'g')) AS normalized_email,
  COUNT(DISTINCT customer_email) AS spellings,
  COUNT(*) AS rows
FROM pet_sales
WHERE customer_email IS NOT NULL
GROUP BY 1
HAVING COUNT(DISTINCT customer_email) >= 2
