-- uses: role_cells
SELECT table_name, wave, variable_code,
       CASE WHEN cell IS NULL THEN '(null)' WHEN cell = '' THEN '(empty)' ELSE cell END AS token,
       count(*) AS n_cells
FROM role_cells WHERE is_missing GROUP BY ALL
