SELECT p.customer_email, COUNT(*) AS rows, MIN(f.landed_at) AS first_landed
FROM pet_sales p
LEFT JOIN sale_files f ON f.file_name = p.source_file
WHERE p.customer_email IS NOT NULL
  AND p.customer_email NOT IN (SELECT customer_email FROM published_customers)
GROUP BY p.customer_email
