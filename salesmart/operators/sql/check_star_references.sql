WITH used AS (
  UNPIVOT (SELECT category_id, pet_id, customer_id, product_id, seller_id, store_id, supplier_id
           FROM published_sales)
  ON category_id, pet_id, customer_id, product_id, seller_id, store_id, supplier_id
  INTO NAME column_name VALUE missing_id
),
known AS (
  SELECT 'category_id' AS column_name, 'published_categories' AS table_name, id FROM published_categories
  UNION ALL SELECT 'pet_id', 'published_pets', id FROM published_pets
  UNION ALL SELECT 'customer_id', 'published_customers', id FROM published_customers
  UNION ALL SELECT 'product_id', 'published_products', id FROM published_products
  UNION ALL SELECT 'seller_id', 'published_sellers', id FROM published_sellers
  UNION ALL SELECT 'store_id', 'published_stores', id FROM published_stores
  UNION ALL SELECT 'supplier_id', 'published_suppliers', id FROM published_suppliers
)
SELECT t.table_name, u.column_name, u.missing_id, u.fact_rows
FROM (SELECT column_name, missing_id, count(*) AS fact_rows FROM used GROUP BY ALL) u
JOIN (SELECT DISTINCT column_name, table_name FROM known) t ON t.column_name = u.column_name
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.column_name = u.column_name AND k.id = u.missing_id)
