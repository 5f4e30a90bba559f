SELECT f.file_name,
  CASE WHEN f.header IS NULL THEN 'unreadable'
       WHEN f.header <> (SELECT string_agg(column_name, ',' ORDER BY column_index)
                         FROM (SELECT column_name, row_number() OVER () AS column_index
                               FROM (DESCRIBE SELECT * EXCLUDE (source_file) FROM pet_sales)))
         THEN 'bad_header'
       WHEN COALESCE(c.n, 0) = 0 THEN 'empty'
       ELSE 'read' END AS status,
  CAST(COALESCE(c.n, 0) AS BIGINT) AS row_count
FROM sale_files f
LEFT JOIN (SELECT source_file, COUNT(*) AS n FROM pet_sales GROUP BY source_file) c
  ON c.source_file = f.file_name
