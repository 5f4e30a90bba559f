SELECT f.file_name, f.landed_at, l.last_run_id,
  CASE WHEN l.last_run_id IS NOT NULL THEN 'stopped' ELSE 'new' END AS reason
FROM sale_files f
LEFT JOIN (SELECT file_name, MAX(run_id) AS last_run_id,
             bool_or(step = 'star' AND finished_at IS NOT NULL) AS done
           FROM load_log GROUP BY 1) l USING (file_name)
WHERE f.header IS NOT NULL AND NOT COALESCE(l.done, false)
