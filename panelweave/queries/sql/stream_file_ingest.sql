-- uses: checked_lines
SELECT wave, file_role, count(line_id) - count(reason) AS n_accepted, count(reason) AS n_rejected,
       coalesce(sum(n_filled) FILTER (reason IS NULL), 0)::BIGINT AS n_filled,
       count(DISTINCT filled['hkimlik']) FILTER (reason IS NULL) AS n_households
FROM source_files LEFT JOIN checked_lines USING (wave, file_role)
GROUP BY wave, file_role
