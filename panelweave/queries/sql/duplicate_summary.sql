-- uses: duplicate_keys
SELECT coalesce(sum(n_rows), 0)::BIGINT AS n_rows, count(*) AS n_keys,
       count(DISTINCT individual_id) AS n_people,
       (SELECT count(*) FROM panel WHERE is_duplicate) AS n_flagged_rows
FROM duplicate_keys
