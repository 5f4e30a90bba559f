WITH accepted AS (
  SELECT * FROM pet_sales
  WHERE source_file IN (
    SELECT file_name FROM sale_files
    WHERE header = (SELECT string_agg(column_name, ',' ORDER BY column_index)
                    FROM (SELECT column_name, row_number() OVER () AS column_index
                          FROM (DESCRIBE SELECT * EXCLUDE (source_file) FROM pet_sales))))
), first_pass AS (
  SELECT *,
    CASE WHEN pet_category IS NULL OR customer_email IS NULL OR seller_email IS NULL OR store_email IS NULL OR supplier_email IS NULL THEN 'null_key'
    WHEN (id IS NOT NULL AND (CASE WHEN regexp_full_match(id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(id) AS INTEGER) END) IS NULL)
      OR length(customer_first_name) > 255
      OR length(customer_last_name) > 255
      OR (customer_age IS NOT NULL AND (CASE WHEN regexp_full_match(customer_age, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(customer_age) AS INTEGER) END) IS NULL)
      OR length(customer_email) > 255
      OR length(customer_country) > 255
      OR length(customer_postal_code) > 50
      OR length(customer_pet_type) > 100
      OR length(customer_pet_name) > 100
      OR length(customer_pet_breed) > 100
      OR length(seller_first_name) > 255
      OR length(seller_last_name) > 255
      OR length(seller_email) > 255
      OR length(seller_country) > 255
      OR length(seller_postal_code) > 50
      OR length(product_name) > 255
      OR length(product_category) > 100
      OR (product_price IS NOT NULL AND (CASE WHEN regexp_full_match(product_price, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST(trim(product_price) AS DECIMAL(10,2)) END) IS NULL)
      OR (product_quantity IS NOT NULL AND (CASE WHEN regexp_full_match(product_quantity, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(product_quantity) AS INTEGER) END) IS NULL)
      OR length(sale_date) > 50
      OR (sale_customer_id IS NOT NULL AND (CASE WHEN regexp_full_match(sale_customer_id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(sale_customer_id) AS INTEGER) END) IS NULL)
      OR (sale_seller_id IS NOT NULL AND (CASE WHEN regexp_full_match(sale_seller_id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(sale_seller_id) AS INTEGER) END) IS NULL)
      OR (sale_product_id IS NOT NULL AND (CASE WHEN regexp_full_match(sale_product_id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(sale_product_id) AS INTEGER) END) IS NULL)
      OR (sale_quantity IS NOT NULL AND (CASE WHEN regexp_full_match(sale_quantity, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(sale_quantity) AS INTEGER) END) IS NULL)
      OR (sale_total_price IS NOT NULL AND (CASE WHEN regexp_full_match(sale_total_price, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST(trim(sale_total_price) AS DECIMAL(12,2)) END) IS NULL)
      OR length(store_name) > 255
      OR length(store_location) > 255
      OR length(store_city) > 100
      OR length(store_state) > 100
      OR length(store_country) > 255
      OR length(store_phone) > 50
      OR length(store_email) > 255
      OR length(pet_category) > 100
      OR (product_weight IS NOT NULL AND (CASE WHEN regexp_full_match(product_weight, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST(trim(product_weight) AS DECIMAL(8,2)) END) IS NULL)
      OR length(product_color) > 100
      OR length(product_size) > 50
      OR length(product_brand) > 100
      OR length(product_material) > 100
      OR (product_rating IS NOT NULL AND (CASE WHEN regexp_full_match(product_rating, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST(trim(product_rating) AS DECIMAL(3,2)) END) IS NULL)
      OR (product_reviews IS NOT NULL AND (CASE WHEN regexp_full_match(product_reviews, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(product_reviews) AS INTEGER) END) IS NULL)
      OR length(product_release_date) > 50
      OR length(product_expiry_date) > 50
      OR length(supplier_name) > 255
      OR length(supplier_contact) > 255
      OR length(supplier_email) > 255
      OR length(supplier_phone) > 50
      OR length(supplier_city) > 100
      OR length(supplier_country) > 255
    THEN 'bad_value' END AS first_reason
  FROM accepted
), clean AS (
  SELECT
    customer_first_name AS customer_first_name,
    customer_last_name AS customer_last_name,
    CASE WHEN regexp_full_match(customer_age, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(customer_age) AS INTEGER) END AS customer_age,
    customer_email AS customer_email,
    customer_country AS customer_country,
    customer_postal_code AS customer_postal_code,
    seller_first_name AS seller_first_name,
    seller_last_name AS seller_last_name,
    seller_email AS seller_email,
    seller_country AS seller_country,
    seller_postal_code AS seller_postal_code,
    store_name AS store_name,
    store_location AS store_location,
    store_city AS store_city,
    store_state AS store_state,
    store_country AS store_country,
    store_phone AS store_phone,
    store_email AS store_email,
    supplier_name AS supplier_name,
    supplier_contact AS supplier_contact,
    supplier_email AS supplier_email,
    supplier_phone AS supplier_phone,
    supplier_address AS supplier_address,
    supplier_city AS supplier_city,
    supplier_country AS supplier_country
  FROM first_pass WHERE first_reason IS NULL
), conflict_dim_customer AS (
  SELECT customer_email AS email FROM (SELECT DISTINCT customer_first_name, customer_last_name, customer_age, customer_email, customer_country, customer_postal_code FROM clean)
  GROUP BY customer_email HAVING COUNT(*) > 1
),
conflict_dim_seller AS (
  SELECT seller_email AS email FROM (SELECT DISTINCT seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code FROM clean)
  GROUP BY seller_email HAVING COUNT(*) > 1
),
conflict_dim_store AS (
  SELECT store_email AS email FROM (SELECT DISTINCT store_name, store_location, store_city, store_state, store_country, store_phone, store_email FROM clean)
  GROUP BY store_email HAVING COUNT(*) > 1
),
conflict_dim_supplier AS (
  SELECT supplier_email AS email FROM (SELECT DISTINCT supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city, supplier_country FROM clean)
  GROUP BY supplier_email HAVING COUNT(*) > 1
),
judged AS (
  SELECT f.source_file,
    COALESCE(f.first_reason, CASE WHEN f.customer_email IN (SELECT email FROM conflict_dim_customer)
      OR f.seller_email IN (SELECT email FROM conflict_dim_seller)
      OR f.store_email IN (SELECT email FROM conflict_dim_store)
      OR f.supplier_email IN (SELECT email FROM conflict_dim_supplier)
    THEN 'key_conflict' END) AS reason
  FROM first_pass f
), counted AS (
  SELECT source_file, reason, COUNT(*) AS quarantined_lines
  FROM judged WHERE reason IS NOT NULL GROUP BY source_file, reason
), landed AS (
  SELECT file_name, MIN(landed_at) AS landed_at FROM sale_files GROUP BY file_name
)
SELECT c.source_file AS file_name, l.landed_at, c.reason, c.quarantined_lines
FROM counted c LEFT JOIN landed l ON l.file_name = c.source_file
