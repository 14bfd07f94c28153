-- uses: panel
WITH keyed AS (
    SELECT *, wave < max(wave) OVER () AS older,
           count(*) OVER (PARTITION BY wave, individual_id, survey_year) AS copies
    FROM panel
)
SELECT wave, count(*) AS n_rows, count(DISTINCT individual_id) AS n_people,
       CASE WHEN older THEN count(*) FILTER (flagged_before) END AS n_flagged_before,
       count(*) FILTER (is_duplicate) AS n_flagged_after
FROM (SELECT *, bool_or(older AND copies > 1) OVER (PARTITION BY individual_id) AS flagged_before
      FROM keyed)
GROUP BY wave, older
